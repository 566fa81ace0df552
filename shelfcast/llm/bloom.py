"""Duplicate hash detection with a pair of Bloom filters.

Each hash sets a few bits of one 64-bit word in the *seen* filter. A bit that is set again is also
set in the *duplicate* filter. The same rule merges filters, so tasks build partial filters that
Spark combines word by word. Partial filters are sparse, so only nonzero words are stored.

During the build, the filters are distributed across the cluster and scale with the input. Only the
duplicate filter is then folded to a broadcastable size by OR-ing its segments together. Its fill
ratio depends on the number of duplicate hashes rather than the total number of hashes.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import run_offsets, splitmix64
from shelfcast.llm.packed import PACKED_SCHEMA, RECORDS_PER_BUCKET, Buckets

# This many bits per duplicate hash gives a false positive rate of about 1 in 200.
BITS_PER_HASH = 16
BITS_SET = 4

# Size before folding. Only about 1 in 500 unique hashes sets a duplicate bit through a collision.
WORDS_PER_HASH = 64


def _locate(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each hash."""
    mixed = splitmix64(hashes)
    bits = (np.int64(1) << (mixed >> 6 * n & 63) for n in range(BITS_SET))
    return hashes % n_words, reduce(np.bitwise_or, bits)


def _merge_filters(filters: np.ndarray) -> np.ndarray:
    """Merge (word index, seen bits, duplicate bits) columns pairwise by word index."""
    indices, seen, duplicate = filters[:, np.argsort(filters[0])]
    while len(offsets := run_offsets(indices)) <= len(indices):
        is_right = (
            np.arange(len(indices)) - np.repeat(offsets[:-1], np.diff(offsets))
        ) & 1 == 1
        is_left = np.roll(is_right, -1)
        duplicate[is_left] |= duplicate[is_right] | (seen[is_left] & seen[is_right])
        seen[is_left] |= seen[is_right]
        indices = indices[~is_right]
        seen = seen[~is_right]
        duplicate = duplicate[~is_right]
    return np.stack([indices, seen, duplicate])


def _build_partial_filters(
    n_words: int, buckets: Buckets, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch.column(0).flatten().to_numpy()
        for start in range(0, len(hashes), RECORDS_PER_BUCKET):
            indices, masks = _locate(
                hashes[start : start + RECORDS_PER_BUCKET], n_words
            )
            yield buckets.pack(
                _merge_filters(np.stack([indices, masks, np.zeros_like(masks)]))
            )


def _extract_duplicate_bits(filters: np.ndarray) -> pa.RecordBatch:
    indices, _, duplicate = _merge_filters(filters)
    return pa.record_batch({"place": indices, "bits": duplicate}).filter(duplicate != 0)


def build_duplicate_filter(
    hash_lists: DataFrame, n_hashes: int, max_bytes: int
) -> np.ndarray:
    """Build the duplicate filter from a single array column with about `n_hashes` hashes in total.

    There are no false negatives. A low `max_bytes` only raises the false positive rate.
    """
    n_words = max(1, min(math.ceil(n_hashes * BITS_PER_HASH / 64), max_bytes // 8))
    buckets = Buckets.for_records(n_hashes)
    n_folds = max(1, math.ceil(n_hashes * WORDS_PER_HASH / n_words))
    partials = hash_lists.mapInArrow(
        partial(_build_partial_filters, n_folds * n_words, buckets), PACKED_SCHEMA
    )
    words = (
        buckets.apply(partials, _extract_duplicate_bits, "place long, bits long")
        .groupBy((F.col("place") % n_words).cast("int").alias("place"))
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    duplicate_filter = np.zeros(n_words, np.int64)
    for batch in words.to_batches():
        duplicate_filter[batch["place"].to_numpy()] = batch["bits"].to_numpy()
    return duplicate_filter


def might_be_duplicate(duplicate_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    indices, masks = _locate(hashes, len(duplicate_filter))
    return duplicate_filter[indices] & masks == masks
