"""Exact BM25 top-k search for many queries over a sharded inverted index.

Shards are built within each partition, without a shuffle. Only per-term document frequencies are
aggregated, so every shard scores with corpus-wide statistics and the results merge exactly.

Queries are broadcast in blocks of bounded size. Each block searches the shards in batches of
increasing size, using the k-th best scores from earlier batches as thresholds. Later shards
therefore prune more and return few rows.
"""

import io
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.frames import select_id_and_text
from shelfcast.llm.text import iter_chunks, map_chunks
from shelfcast.llm.wand import SCORE_STEP, Bm25, Searcher, Shard, term_counts
from shelfcast.storage.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    create_small_dataframe,
)

SHARD_BYTES = 16 << 20
WAVE_GROWTH = 8

_ARRAYS_SCHEMA = ", ".join(f"{name} binary" for name in Shard._fields)
_SHARD_SCHEMA = f"shard_id long, n_docs long, n_words long, {_ARRAYS_SCHEMA}"
_HIT_SCHEMA = "query_id long, doc_id long, score double"
_RANKED_SCHEMA = f"{_HIT_SCHEMA}, rank int"


class SearchIndex(NamedTuple):
    """An inverted index stored as two ordinary DataFrames that can be saved and reloaded."""

    shards: DataFrame
    frequencies: DataFrame


def _serialise_array(array: np.ndarray) -> bytes:
    """Serialise an integer array, downcasting to the smallest unsigned dtype where possible."""
    if array.min(initial=0) >= 0 and array.max(initial=0) < 2**32:
        array = array.astype(np.min_scalar_type(int(array.max(initial=0))))
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def _deserialise_arrays(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield [np.load(io.BytesIO(value.as_py())) for value in row]


def _index_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    shard = Shard.build(list(iter_chunks([docs])))
    row = {
        "shard_id": shard.doc_ids[0],
        "n_docs": len(docs),
        "n_words": int(shard.lengths.sum()),
    }
    row |= {name: _serialise_array(array) for name, array in shard._asdict().items()}
    return pa.RecordBatch.from_pylist([row])


def _shard_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for terms, sizes in _deserialise_arrays(batches):
        yield pa.record_batch(
            {"term": terms.astype(np.int64), "n_docs": sizes.astype(np.int64)}
        )


def build_index(docs: DataFrame) -> SearchIndex:
    """Build an inverted index of all documents. Terms are alphanumeric runs, with A-Z lowercased.

    A null or empty text counts as a document and matches nothing. Irregular rows are handled
    according to the package conventions.
    """
    shards = materialize(
        map_chunks(select_id_and_text(docs), _index_shard, _SHARD_SCHEMA, SHARD_BYTES)
    )
    posting_sizes = shards.select("terms", "list_sizes")
    by_term = posting_sizes.mapInArrow(
        _shard_frequencies, "term long, n_docs long"
    ).groupBy("term")
    return SearchIndex(
        shards, materialize(by_term.agg(F.sum("n_docs").alias("n_docs")))
    )


def _extract_query_terms(queries: pa.RecordBatch) -> pa.RecordBatch:
    query_idx, terms, _ = term_counts(queries["text"])
    offsets = np.searchsorted(query_idx, np.arange(len(queries) + 1))
    term_lists = arrays.to_list_array(offsets, terms)
    return pa.record_batch({"query_id": queries["doc_id"], "terms": term_lists})


def _search_shards(
    block: Broadcast,
    thresholds: Broadcast,
    bm25: Bm25,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    query_ids, queries, vocabulary, idf = block.value
    for shard_arrays in _deserialise_arrays(batches):
        searcher = Searcher(Shard(*shard_arrays), vocabulary, idf, bm25)
        doc_ids, scores = zip(
            *searcher.top_of_each(queries, k, thresholds.value), strict=True
        )
        del searcher
        yield pa.record_batch(
            {
                "query_id": np.repeat(query_ids, [len(hits) for hits in doc_ids]),
                "doc_id": np.concatenate(doc_ids),
                "score": np.concatenate(scores),
            }
        )


def _load_query_block(queries: DataFrame, index: SearchIndex, n_docs: int) -> tuple:
    """Return query ids, per-query term indices, the sorted vocabulary and its IDF weights."""
    table = queries.toArrow().sort_by("query_id")
    terms = table["terms"].combine_chunks()
    vocabulary, term_idx = np.unique(terms.flatten().to_numpy(), return_inverse=True)
    query_terms = queries.select(F.explode("terms").alias("term")).distinct()
    matched = index.frequencies.join(query_terms, "term", "left_semi").toArrow()
    doc_freqs = np.zeros(len(vocabulary))
    doc_freqs[np.searchsorted(vocabulary, matched["term"].to_numpy())] = matched[
        "n_docs"
    ].to_numpy()
    idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    terms_by_query = np.split(term_idx.astype(np.int32), terms.offsets.to_numpy()[1:-1])
    return table["query_id"].to_numpy(), terms_by_query, vocabulary, idf


def _split_shard_batches(shards: DataFrame, n_shards: int) -> Iterator[DataFrame]:
    """Split shards by hash into batches of increasing size, starting at about one per core."""
    bucket = F.pmod(F.xxhash64("shard_id"), F.lit(n_shards))
    start = 0
    end = shards.sparkSession.sparkContext.defaultParallelism
    while start < n_shards:
        yield shards.filter((bucket >= start) & (bucket < end)).select(*Shard._fields)
        start, end = end, end * WAVE_GROWTH


def _search_block(
    block: tuple, shard_batches: list[DataFrame], bm25: Bm25, k: int
) -> DataFrame:
    spark = shard_batches[0].sparkSession
    query_ids = block[0]
    block_bc = spark.sparkContext.broadcast(block)
    min_scores = np.full(len(query_ids), SCORE_STEP)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    )
    top_k = create_small_dataframe(spark, [], _RANKED_SCHEMA)
    for shards in shard_batches:
        kth_hits = top_k.filter(F.col("rank") == k).toArrow()
        min_scores[np.searchsorted(query_ids, kth_hits["query_id"].to_numpy())] = (
            kth_hits["score"].to_numpy()
        )
        thresholds_bc = spark.sparkContext.broadcast(min_scores)
        hits = shards.mapInArrow(
            partial(_search_shards, block_bc, thresholds_bc, bm25, k), _HIT_SCHEMA
        )
        ranked = hits.union(top_k.drop("rank")).withColumn("rank", rank)
        top_k = materialize(ranked.filter(F.col("rank") <= k))
        thresholds_bc.destroy()
    block_bc.destroy()
    return top_k


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 2_000_000,
) -> DataFrame:
    """Return the top k documents by BM25 score for each (`query_id`, `text`) row.

    Each distinct term in a query's full text counts once, and a match must contain at least one.
    Ties are broken by ascending `doc_id`. Queries with no matches, including null or empty ones,
    produce no rows. Queries are broadcast in blocks of about `block_terms` terms.

    Returns `query_id`, `doc_id`, `score` and a 1-based `rank`. Irregular rows are handled according
    to the package conventions.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    texts = select_id_and_text(
        queries.select(F.col("query_id").alias("doc_id"), "text")
    )
    terms = materialize(
        map_chunks(texts, _extract_query_terms, "query_id long, terms array<long>")
    )
    totals = index.shards.agg(F.count("*"), F.sum("n_docs"), F.sum("n_words"))
    n_shards, n_docs, n_words = totals.first()
    n_terms = n_words and terms.agg(F.sum(F.size("terms"))).first()[0]
    n_blocks = math.ceil((n_terms or 0) / block_terms)

    spark = queries.sparkSession
    shard_batches = list(_split_shard_batches(index.shards, n_shards))
    results_path = create_scratch_folder(spark)
    for block_id in range(n_blocks):
        in_block = F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)) == block_id
        block = _load_query_block(
            terms.filter(in_block & (F.size("terms") > 0)), index, n_docs
        )
        if len(block[0]):
            with scratch_scope():
                top_k = _search_block(
                    block, shard_batches, Bm25(n_words / n_docs, k1, b), k
                )
                top_k.write.parquet(results_path, mode="append")
    return spark.read.schema(_RANKED_SCHEMA).parquet(results_path)
