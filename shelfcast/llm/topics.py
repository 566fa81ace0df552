"""Unsupervised topic clustering using spherical k-means over hashed bag-of-words vectors.

Vectors are mean-centred per language first; otherwise the clusters would only separate languages.
They are materialised once, and the means and each k-means iteration aggregate over all of them.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.frames import (
    join_side_table,
    deduplicate_by_id,
    sanitised_text,
    with_rank,
)
from shelfcast.llm.text import ALPHANUMERIC, apply_in_chunks, map_chunks, split_words
from shelfcast.storage.scratch import materialize, scratch_scope

N_FEATURES = 256
N_REFINEMENTS = 25

# Vectors are summed as fixed-point integers so that results do not depend on partitioning.
FIXED_POINT_SCALE = 2**28

BAGS_PER_CHUNK = 512

# Maps a batch of stored bags of words to each row's group key and the vector to aggregate.
_Grouping = Callable[[pa.RecordBatch], tuple[pa.Array, np.ndarray]]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def _bags_of_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's L2-normalised vector of square-root term counts, and its word count."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    flat_idx = arrays.group_indices(words.offsets) * N_FEATURES + (
        words.hashes() & N_FEATURES - 1
    )
    counts = np.bincount(flat_idx, minlength=len(texts) * N_FEATURES).reshape(
        -1, N_FEATURES
    )
    return _normalise_rows(np.sqrt(counts)), words.counts()


class TopicModel(NamedTuple):
    language_means: dict[str | None, np.ndarray]
    centres: np.ndarray

    def assign(self, texts: pa.Array, languages: pa.Array) -> pa.StructArray:
        bags, n_words = _bags_of_words(texts)
        bags -= [
            self.language_means.get(x, np.zeros(N_FEATURES))
            for x in languages.to_pylist()
        ]
        topics = (bags @ self.centres.T).argmax(axis=1)
        return pa.StructArray.from_arrays([topics, n_words], ["topic", "n_words"])


def _pack_bags(docs: pa.RecordBatch) -> pa.RecordBatch:
    # Quantise so a language's only vector equals its mean, leaving no rounding noise to cluster.
    quantised = np.rint(_bags_of_words(docs["text"])[0] * FIXED_POINT_SCALE)
    bags = (quantised / FIXED_POINT_SCALE).astype(np.float32)
    packed = arrays.to_binary_array(np.arange(len(docs) + 1) * N_FEATURES, bags.ravel())
    keys = arrays.splitmix64(docs["doc_id"].to_numpy())
    return pa.record_batch([keys, docs["lang"], packed], ["key", "lang", "bag"])


def _factorize_with_nulls(values: pa.Array) -> tuple[list, np.ndarray]:
    """Return the distinct values, including null, and each row's index into them."""
    encoded = values.dictionary_encode(null_encoding="encode")
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy()


def _by_language(rows: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    bags = np.frombuffer(b"".join(rows["bag"].to_pylist()), np.float32)
    return rows["lang"], bags.reshape(-1, N_FEATURES)


def _centre_bags(means: dict, rows: pa.RecordBatch) -> np.ndarray:
    languages, bags = _by_language(rows)
    unique_langs, codes = _factorize_with_nulls(languages)
    return _normalise_rows(
        bags - np.array([means[lang] for lang in unique_langs])[codes]
    )


def _by_first_topic(means: dict, rows: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    return rows["topic"], _centre_bags(means, rows)


def _by_nearest_topic(
    model: TopicModel, rows: pa.RecordBatch
) -> tuple[pa.Array, np.ndarray]:
    bags = _centre_bags(model.language_means, rows)
    return pa.array((bags @ model.centres.T).argmax(axis=1)), bags


def _partial_sums(
    grouping: _Grouping, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each group's fixed-point vector sum, with the row count as the last element."""
    sums = defaultdict(int)
    for batch in batches:
        for start in range(0, len(batch), BAGS_PER_CHUNK):
            groups, vectors = grouping(batch.slice(start, BAGS_PER_CHUNK))
            quantised = np.rint(vectors * FIXED_POINT_SCALE).astype(np.int64)
            keys, codes = _factorize_with_nulls(groups)
            for code, key in enumerate(keys):
                members = quantised[codes == code]
                sums[key] += np.append(members.sum(axis=0), len(members))
    if sums:
        yield pa.record_batch(
            {"group": pa.array([*sums], groups.type), "sums": [*sums.values()]}
        )


def _group_means(bags: DataFrame, grouping: _Grouping, group_type: str) -> dict:
    """Compute each group's mean vector in a single pass."""
    partials = bags.mapInArrow(
        partial(_partial_sums, grouping), f"group {group_type}, sums array<long>"
    )
    totals = (
        partials.select("group", F.posexplode("sums"))
        .groupBy("group", "pos")
        .sum("col")
    )
    sums = defaultdict(lambda: np.zeros(N_FEATURES + 1))
    for group, pos, total in totals.collect():
        sums[group][pos] = total
    return {
        group: row[:-1] / row[-1] / FIXED_POINT_SCALE for group, row in sums.items()
    }


def _compute_centroids(
    bags: DataFrame, grouping: _Grouping, n_topics: int
) -> np.ndarray:
    means = _group_means(bags, grouping, "long")
    return _normalise_rows(
        np.array([means.get(n, np.zeros(N_FEATURES)) for n in range(n_topics)])
    )


def fit_topics(docs: DataFrame, n_topics: int = 8) -> TopicModel:
    """Cluster all documents on their full text, initialising topics round-robin by id hash."""
    docs = deduplicate_by_id(docs).select(
        "doc_id", F.col("lang").cast("string"), sanitised_text()
    )
    with scratch_scope():
        bags = materialize(
            map_chunks(docs, _pack_bags, "key long, lang string, bag binary")
        )
        means = _group_means(bags, _by_language, "string")
        if not means:
            return TopicModel({}, np.zeros((1, N_FEATURES)))
        topic = (F.col("rank") % n_topics).alias("topic")
        initial_df = join_side_table(
            bags, with_rank(bags.select("key"), "key").select("key", topic), "key"
        )
        centroids = _compute_centroids(
            initial_df, partial(_by_first_topic, means), n_topics
        )
        for _ in range(N_REFINEMENTS - 1):
            model = TopicModel(means, centroids)
            centroids = _compute_centroids(
                bags, partial(_by_nearest_topic, model), n_topics
            )
            if np.array_equal(centroids, model.centres):
                break
    return TopicModel(means, centroids)


def with_topics(docs: DataFrame, model: TopicModel) -> DataFrame:
    """Add each document's nearest `topic` and `n_words`. Ties go to the lowest topic index."""

    @F.arrow_udf("topic long, n_words long")
    def assign_topics_udf(texts: pa.Array, languages: pa.Array) -> pa.Array:
        return apply_in_chunks(model.assign, texts, languages)

    assignment = assign_topics_udf(sanitised_text(), F.col("lang").cast("string"))
    assigned_df = deduplicate_by_id(docs).withColumn("topic", assignment)
    return assigned_df.withColumns(
        {name: F.col("topic")[name] for name in ("topic", "n_words")}
    )
