"""Line deduplication: drop boilerplate lines, such as menus and footers, shared by many documents.

Most lines are unique. Two Bloom filters eliminate those map-side, so only candidate duplicates are
shuffled for an exact count.
"""

from collections import defaultdict
from functools import partial
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfcast.llm import arrays, bloom
from shelfcast.llm.frames import join_side_table, deduplicate_by_id, sanitised_text
from shelfcast.llm.text import map_chunks
from shelfcast.storage.scratch import materialize

_CANDIDATE_SCHEMA = "key binary, doc_id long, lines array<int>"


def _lines_by_key(text: bytes) -> dict[bytes, list[int]]:
    """Map each normalised line to its line numbers. `bytes` methods only affect ASCII characters."""
    line_numbers = defaultdict(list)
    for line_number, line in enumerate(text.lower().split(b"\n")):
        if key := line.strip():
            line_numbers[key].append(line_number)
    return line_numbers


def _hash_keys(docs: pa.RecordBatch) -> tuple[list[dict[bytes, list[int]]], np.ndarray]:
    keys_per_doc = [
        _lines_by_key(text) for text in docs["text"].cast(pa.binary()).to_pylist()
    ]
    hashes = np.fromiter(
        (xxh3_64_intdigest(key) for keys in keys_per_doc for key in keys), np.uint64
    )
    return keys_per_doc, hashes.view(np.int64)


def _key_hash_batch(docs: pa.RecordBatch) -> pa.RecordBatch:
    keys_per_doc, hashes = _hash_keys(docs)
    offsets = arrays.sizes_to_offsets([len(keys) for keys in keys_per_doc])
    return pa.record_batch({"hashes": arrays.to_list_array(offsets, hashes)})


def _compact_key(key: bytes) -> bytes:
    """Return the key unchanged if it is shorter than 32 bytes, otherwise its SHA-256 digest."""
    return key if len(key) < 32 else sha256(key).digest()


def _candidate_batch(twice: Broadcast, docs: pa.RecordBatch) -> pa.RecordBatch:
    keys_per_doc, hashes = _hash_keys(docs)
    is_candidate = bloom.might_be_duplicate(twice.value, hashes)
    candidates = list(
        compress((item for keys in keys_per_doc for item in keys.items()), is_candidate)
    )
    columns = {
        "key": pa.array([_compact_key(key) for key, _ in candidates], pa.binary()),
        "doc_id": np.repeat(
            docs["doc_id"].to_numpy(), [len(keys) for keys in keys_per_doc]
        )[is_candidate],
        "lines": pa.array(
            [line_numbers for _, line_numbers in candidates], pa.list_(pa.int32())
        ),
    }
    return pa.record_batch(columns)


def find_candidate_lines(texts_df: DataFrame, max_filter_bytes: int) -> DataFrame:
    """Return `key`, `doc_id` and `lines` for every key that occurs in multiple documents.

    The result may also include a few Bloom filter false positives.
    """
    hashes_df = materialize(map_chunks(texts_df, _key_hash_batch, "hashes array<long>"))
    n_hashes = hashes_df.agg(F.sum(F.size("hashes"))).first()[0] or 0
    duplicate_filter = bloom.build_duplicate_filter(
        hashes_df, n_hashes, max_filter_bytes
    )
    broadcast_filter = texts_df.sparkSession.sparkContext.broadcast(duplicate_filter)
    return map_chunks(
        texts_df, partial(_candidate_batch, broadcast_filter), _CANDIDATE_SCHEMA
    )


def _confirm_duplicate_lines(
    candidates_df: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    counts_df = candidates_df.groupBy("key").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first")
    )
    # Materialize so that the join shuffles both sides and AQE can split skewed partitions.
    frequent_keys_df = materialize(counts_df.filter(F.col("n") >= min_documents))
    lines_df = candidates_df.join(frequent_keys_df, "key").select(
        "doc_id", "first", F.posexplode("lines")
    )
    if keep_first:
        lines_df = lines_df.filter(
            (F.col("doc_id") != F.col("first")) | (F.col("pos") > 0)
        )
    return lines_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("col")).alias("dropped_lines")
    )


def _join_remaining_lines(lines: Column, drop_indices: Column) -> Column:
    """Concatenate the lines not listed in `drop_indices`, which must be sorted ascending.

    Runs in linear time by expanding the indices into a boolean mask up to the last dropped line.
    """

    def build_mask_segment(line_number: Column, position: Column) -> Column:
        n_kept = line_number - F.coalesce(
            F.get(drop_indices, position - 1) + 1, F.lit(0)
        )
        return F.array_append(F.array_repeat(F.lit(False), n_kept), True)

    drop_mask = F.flatten(F.transform(drop_indices, build_mask_segment))
    remaining_lines = F.zip_with(
        lines, drop_mask, lambda line, drop: F.when(drop, None).otherwise(line)
    )
    return F.array_join(remaining_lines, "\n")


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    max_filter_bytes: int = 128 << 20,
) -> DataFrame:
    """Drop lines whose deduplication key occurs in at least `min_documents` documents.

    Texts are split on line feeds; a null or empty text counts as one empty line. The key is the
    line with surrounding ASCII whitespace stripped and A-Z lowercased. Blank lines are always kept,
    and duplicates within a document count once. With `keep_first`, each key's first occurrence in
    the document with the smallest id is kept.

    The broadcast Bloom filter is capped at `max_filter_bytes` and needs two bytes per distinct
    duplicated key. A smaller filter causes more false positives to be shuffled, but does not change
    the result.

    Returns the documents with the remaining `text`, `n_lines` (the original line count) and
    `dropped_lines` (zero-based line numbers). Invalid rows and duplicate ids are handled according
    to the package conventions.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    docs = deduplicate_by_id(docs)
    candidates_df = materialize(
        find_candidate_lines(docs.select("doc_id", sanitised_text()), max_filter_bytes)
    )
    return (
        join_side_table(
            docs, _confirm_duplicate_lines(candidates_df, min_documents, keep_first)
        )
        .withColumn("dropped_lines", F.coalesce("dropped_lines", F.array()))
        .withColumn("text", F.split(sanitised_text(), "\n"))
        .withColumn("n_lines", F.size("text"))
        .withColumn(
            "text", _join_remaining_lines(F.col("text"), F.col("dropped_lines"))
        )
    )
