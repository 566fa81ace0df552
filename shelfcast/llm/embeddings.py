"""Near-duplicate embedding detection using cross-polytope LSH and exact cosine verification."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.cross_polytope import CrossPolytopeHash
from shelfcast.llm.frames import deduplicate_by_id
from shelfcast.llm.linking import link_similar

# Number of vector components to rotate per batch, sized to fit in the CPU cache.
COMPONENTS_PER_BATCH = 1 << 17


def _unit_vectors(
    vectors: pa.ListArray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalise the vectors at `indices`, which must all have the same dimension.

    Returns the indices of the finite, non-zero vectors and their float64 unit vectors.
    """
    components = (
        vectors.take(indices)
        .flatten()
        .cast(pa.float64())
        .to_numpy(zero_copy_only=False)
    )
    matrix = components.reshape(len(indices), -1)
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    is_valid = (np.isfinite(max_abs) & (max_abs > 0)).ravel()
    # Scale first to avoid overflow or underflow when squaring extreme components.
    scaled = matrix[is_valid] / max_abs[is_valid]
    return indices[is_valid], scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _vector_sizes(vectors: pa.ListArray) -> np.ndarray:
    return vectors.value_lengths().fill_null(0).to_numpy()


def _lsh_buckets(
    hashers: dict[int, CrossPolytopeHash],
    vectors: pa.ListArray,
    scope_hashes: np.ndarray,
) -> pa.ListArray:
    sizes = _vector_sizes(vectors)
    row_buckets = [np.empty(0, np.int64)] * len(vectors)
    for dim, hasher in hashers.items():
        dim_indices = np.flatnonzero(sizes == dim)
        batch_size = 1 + COMPONENTS_PER_BATCH // hasher.width
        for start in range(0, len(dim_indices), batch_size):
            indices, unit_vecs = _unit_vectors(
                vectors, dim_indices[start : start + batch_size]
            )
            for i, buckets in zip(
                indices, hasher.buckets(unit_vecs) if len(indices) else (), strict=True
            ):
                row_buckets[i] = buckets ^ scope_hashes[i]
    return pa.array(row_buckets, pa.list_(pa.int64()))


def _comparable_indices(contents: pa.StructArray, group: str, dim: int) -> np.ndarray:
    groups, vectors = contents.flatten()
    in_group = groups.to_numpy(zero_copy_only=False) == np.array(group, object)
    return np.flatnonzero(in_group & (_vector_sizes(vectors) == dim))


class AngularDistance(NamedTuple):
    """Angular distance between vectors of the same group and dimension.

    A centre is represented as a (group, unit vector) pair.
    """

    threshold: float

    @property
    def reach(self) -> float:
        return math.acos(self.threshold)

    def similar(self, contents: pa.StructArray) -> np.ndarray:
        groups, vectors = contents.flatten()
        groups = arrays.factorize(groups)[0]
        sizes = _vector_sizes(vectors)
        is_similar = np.zeros((len(contents),) * 2, bool)
        for dim in np.unique(sizes):
            indices, unit_vecs = _unit_vectors(vectors, np.flatnonzero(sizes == dim))
            is_similar[np.ix_(indices, indices)] = (
                unit_vecs @ unit_vecs.T >= self.threshold
            )
        return is_similar & (groups[:, None] == groups)

    def centre(self, contents: pa.StructArray) -> tuple[str, np.ndarray]:
        group, vector = contents[0].as_py().values()
        indices = _comparable_indices(contents, group, len(vector))
        _, unit_vecs = _unit_vectors(contents.field("vector"), indices)
        # Exclude vectors pointing away from the first one, as they could cancel out the sum.
        vector_sum = unit_vecs[unit_vecs @ unit_vecs[0] > 0].sum(axis=0)
        return group, vector_sum / np.linalg.norm(vector_sum)

    def distances(
        self, centre: tuple[str, np.ndarray], contents: pa.StructArray
    ) -> np.ndarray:
        (group, direction), angles = centre, np.full(len(contents), np.inf)
        if len(indices := _comparable_indices(contents, group, len(direction))):
            indices, unit_vecs = _unit_vectors(contents.field("vector"), indices)
            angles[indices] = np.arccos(np.clip(unit_vecs @ direction, -1, 1))
        return angles


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    recall: float = 0.999,
    n_probes: int = 3,
    seed: int = 0,
    count_links: bool = True,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) whose float64 cosine similarity is at least `threshold`.

    Rows are compared only if their vectors have the same dimension and, when `within` is set, they
    share a non-null value in that column. Vectors that are null, empty or zero, or contain a null
    or non-finite component, are never linked.

    There are no false positives. A pair exactly at the threshold is found with probability
    `recall`, and more similar pairs with higher probability. Bucket granularity increases with
    table size to keep random collisions rare.

    Counting links in a near-duplicate cluster takes linear time for vectors close to the centroid
    and quadratic time among outliers. With `count_links=False`, outliers also take linear time if
    they are densely linked; the connected components are unchanged and `n_links` is omitted.

    Returns one row per vector with `vec_id`, `n_links` (links to other rows), `component_id` (the
    smallest id in its connected component) and `kept` (true for the row with that id). Null and
    duplicate ids are handled according to the package conventions.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    group = F.col(within).cast("string") if within else F.lit("")
    vector = F.when(group.isNotNull(), F.col("embedding"))
    content = F.struct(group.alias("group"), vector.alias("vector"))
    items_df = (
        deduplicate_by_id(vectors, "vec_id")
        .select("vec_id", content)
        .toDF("id", "content")
    )

    size = F.array_size("content.vector")
    scope_counts_df = (
        items_df.filter(size > 0).groupBy("content.group", size.alias("length")).count()
    )
    hashers = {
        dim: CrossPolytopeHash.for_recall(
            dim, max_group_size, threshold, recall, n_probes, seed
        )
        for dim, max_group_size in scope_counts_df.groupBy("length")
        .max("count")
        .collect()
    }

    @F.arrow_udf("array<long>")
    def lsh_buckets_udf(embeddings: pa.Array, scope_hashes: pa.Array) -> pa.Array:
        return _lsh_buckets(hashers, embeddings, scope_hashes.to_numpy())

    linked_df = link_similar(
        items_df,
        fingerprint=F.unhex(F.sha2(F.to_json("content"), 256)),
        n_bytes=8 * size,
        buckets=lsh_buckets_udf("content.vector", F.xxhash64("content.group", size)),
        metric=AngularDistance(threshold),
        count_links=count_links,
    ).withColumnRenamed("id", "vec_id")
    return linked_df.withColumn("kept", F.col("vec_id") == F.col("component_id"))
