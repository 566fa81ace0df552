"""Substring deduplication: remove passages that already occur in an earlier document.

Each sliding window of words gets a Rabin-Karp hash. One shuffle groups by hash to find duplicate
windows, and a second groups the duplicates by document, where they are merged into maximal
intervals. Neither shuffle includes the document text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.frames import join_side_table, deduplicate_by_id, sanitised_text
from shelfcast.llm.packed import PACKED_SCHEMA, RECORDS_PER_BUCKET, Buckets
from shelfcast.llm.text import (
    iter_chunks,
    apply_in_chunks,
    map_chunks,
    rolling_hashes,
    split_words,
)

# Only used to size buckets. A word plus space is at least 2 bytes, so buckets reach at most 3x.
TYPICAL_WORD_BYTES = 6

INTERVALS_SCHEMA = "array<struct<start: long, end: long>>"


def _seen_in_earlier_doc(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that also occur in a document with a smaller id."""
    codes, uniques = arrays.factorize(hashes)
    min_doc_ids = np.full(len(uniques), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _hash_windows(width: int, docs: pa.RecordBatch) -> np.ndarray:
    words = split_words(docs["text"])
    hashes, offsets = rolling_hashes(words.hashes(), words.offsets, width)
    counts = np.diff(offsets)
    doc_ids = np.repeat(docs["doc_id"].to_numpy(), counts)
    return np.stack([hashes, doc_ids, arrays.concat_ranges(0, counts)])


def _partition_windows(
    buckets: Buckets, width: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Partition windows into buckets by hash.

    Windows already identified as duplicates within the chunk are partitioned by document id
    instead. This avoids skew when a passage occurs in a large fraction of the corpus.
    """
    hashes, doc_ids, positions = np.hstack(
        [_hash_windows(width, chunk) for chunk in iter_chunks([docs])]
    )
    is_local_dup = _seen_in_earlier_doc(hashes, doc_ids)
    return buckets.pack(
        np.stack(
            [np.where(is_local_dup, doc_ids, hashes), doc_ids, positions, is_local_dup]
        )
    )


def _partition_duplicates(buckets: Buckets, windows: np.ndarray) -> pa.RecordBatch:
    hashes, doc_ids, positions, is_local_dup = windows
    is_dup = is_local_dup == 1
    unresolved = is_local_dup == 0
    is_dup[unresolved] = _seen_in_earlier_doc(hashes[unresolved], doc_ids[unresolved])
    return buckets.pack(np.stack([doc_ids[is_dup], positions[is_dup]]))


def _merge_windows(width: int, repeats: np.ndarray) -> pa.RecordBatch:
    """Merge overlapping or adjacent duplicate windows into word intervals for each document."""
    doc_ids, positions = repeats[:, np.lexsort(repeats[::-1])]
    breaks = np.flatnonzero(
        (doc_ids[1:] != doc_ids[:-1]) | (np.diff(positions) > width)
    )
    first = np.append(0, breaks + 1)
    last = np.append(breaks, -1)
    intervals = pa.StructArray.from_arrays(
        [positions[first], positions[last] + width], ["start", "end"]
    )
    offsets = arrays.run_offsets(doc_ids[first])
    return pa.record_batch(
        {
            "doc_id": doc_ids[first[offsets[:-1]]],
            "removed": arrays.to_list_array(offsets, intervals),
        }
    )


def find_duplicate_intervals(texts: DataFrame, window: int) -> DataFrame:
    """Return `doc_id` and the `removed` word intervals for documents with duplicate passages."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = Buckets.for_records(n_bytes / TYPICAL_WORD_BYTES)
    partition_fn = partial(_partition_windows, buckets, window)
    # A window's bucket depends on its chunk, so chunking must be deterministic across task retries.
    texts = texts.sortWithinPartitions("doc_id")
    windows = map_chunks(
        texts, partition_fn, PACKED_SCHEMA, RECORDS_PER_BUCKET * TYPICAL_WORD_BYTES
    )
    duplicates = buckets.apply(
        windows, partial(_partition_duplicates, buckets), PACKED_SCHEMA
    )
    merge_fn = partial(_merge_windows, window)
    return buckets.apply(
        duplicates, merge_fn, f"doc_id long, removed {INTERVALS_SCHEMA}"
    )


def _remove_intervals(texts: pa.Array, removed: pa.ListArray) -> pa.StructArray:
    """Remove the words in the given intervals, along with their trailing whitespace."""
    words = split_words(texts)
    intervals = removed.flatten()
    text_idx = arrays.group_indices(removed.offsets.to_numpy())
    start_word, end_word = (
        words.offsets[text_idx] + bound.to_numpy() for bound in intervals.flatten()
    )
    word_starts = np.append(words.starts, len(words.data))
    line_feeds = words.text_starts[1:] - 1
    starts = word_starts[start_word]
    ends = np.minimum(word_starts[end_word], line_feeds[text_idx])

    keep_mask = ~arrays.interval_mask(starts, ends, len(words.data))
    keep_mask[line_feeds] = False
    sizes = np.diff(words.text_starts) - 1
    np.subtract.at(sizes, text_idx, ends - starts)
    remaining = arrays.to_binary_array(
        arrays.sizes_to_offsets(sizes), np.frombuffer(words.data, np.uint8)[keep_mask]
    )
    return pa.StructArray.from_arrays(
        [remaining.view(pa.string()), words.counts()], ["text", "n_words"]
    )


def remove_repeated_substrings(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected
    on the original input, so the first document containing a passage keeps every occurrence of it.
    Texts with fewer than `window` words are unchanged, and null texts become empty strings.

    Windows are compared by 64-bit hash. With n windows, the false positive probability per window
    is n / 2**64, about one in a million at 100 TB.

    Returns the documents with the remaining `text`, the original `n_words`, `n_removed`, and the
    `removed` half-open intervals of word indices. Irregular rows are handled according to the
    package conventions.
    """
    if window < 1:
        raise ValueError("window must be at least 1")

    @F.arrow_udf("text string, n_words long")
    def remove_intervals_udf(texts: pa.Array, removed: pa.Array) -> pa.Array:
        return apply_in_chunks(_remove_intervals, texts, removed)

    docs = deduplicate_by_id(docs)
    intervals = find_duplicate_intervals(
        docs.select("doc_id", sanitised_text()), window
    )
    n_removed = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
    )
    return (
        join_side_table(docs, intervals)
        .withColumn("removed", F.coalesce("removed", F.array().cast(INTERVALS_SCHEMA)))
        .withColumn("text", remove_intervals_udf(sanitised_text(), "removed"))
        .withColumns(
            {
                "text": F.col("text.text"),
                "n_words": F.col("text.n_words"),
                "n_removed": n_removed,
            }
        )
    )
