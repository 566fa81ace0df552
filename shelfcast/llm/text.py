"""Vectorised splitting and hashing of words and lines over the UTF-8 bytes of Arrow strings.

No decoding is needed: all separators are ASCII, and multi-byte characters contain no ASCII bytes.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import (
    to_binary_array,
    interval_mask,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19

# Must be odd to be invertible modulo 2**64.
ROLLING_BASE = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64).view(
    np.int64
)


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps matching bytes to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def byte_class_mask(data: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(table), bool)


class Spans(NamedTuple):
    """Byte ranges in `data`, a buffer of concatenated, newline-terminated texts.

    Text i begins at `text_starts[i]` and contains the spans from `offsets[i]` to `offsets[i + 1]`.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def strings(self) -> pa.StringArray:
        span_bytes = np.frombuffer(self.data, np.uint8)[
            interval_mask(self.starts, self.ends, len(self.data))
        ]
        return to_binary_array(
            sizes_to_offsets(self.ends - self.starts), span_bytes
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) + 1, "<i8", self.data + bytes(8), strides=1)
        lengths = self.ends - self.starts
        hashes = (
            splitmix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths
        )

        long_spans = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_tail_blocks)
        byte_offsets = 8 * concat_ranges(1, n_tail_blocks)
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - byte_offsets, 8)]
        tail_hashes = splitmix64(
            (blocks[self.starts[span_idx] + byte_offsets] & masks)
            ^ splitmix64(byte_offsets)
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(n_tail_blocks)[:-1]
        )
        return splitmix64(hashes)


def _concat_texts(texts: pa.Array, lower: bool) -> tuple[bytes, np.ndarray]:
    encoded = texts.cast(pa.binary()).to_pylist()
    data = b"\n".join([*encoded, b""])
    return data.lower() if lower else data, sizes_to_offsets(
        [len(text) + 1 for text in encoded]
    )


def split_words(
    texts: pa.Array, word_bytes: bytes = NON_SPACE, lower: bool = False
) -> Spans:
    """Split texts into maximal runs of `word_bytes`, lowercasing A-Z if `lower` is set."""
    data, text_starts = _concat_texts(texts, lower)
    boundaries = np.flatnonzero(
        np.diff(byte_class_mask(data, word_bytes), prepend=False)
    )
    starts, ends = boundaries[0::2], boundaries[1::2]
    return Spans(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def rolling_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Rabin-Karp hash of each sliding window of `width` words, and per-text offsets.

    Each hash is the difference of two prefix sums, so its cost is independent of the width. Shorter
    texts produce no windows, or a single window of all their words if `keep_short` is set.
    """

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), base, np.uint64)).view(np.int64)

    n_words = np.diff(offsets)
    n_windows = np.maximum(n_words - width + 1, (n_words > 0) & keep_short)
    starts = concat_ranges(offsets[:-1], n_windows)
    ends = starts + np.repeat(np.minimum(n_words, width), n_windows)
    prefix = sizes_to_offsets(hashes * powers(ROLLING_BASE))
    window_hashes = (prefix[ends] - prefix[starts]) * powers(
        pow(ROLLING_BASE, -1, 1 << 64)
    )[starts]
    return window_hashes, sizes_to_offsets(n_windows)


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of whole texts, about `max_bytes` each. An empty text counts as one byte."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(byte_offsets // max_bytes).tolist())
    ]


def _release_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def apply_in_chunks(
    func: Callable[..., pa.Array], texts: pa.Array, *other_cols: pa.Array
) -> pa.Array:
    """Apply a function that returns one value per text, in chunks to bound memory usage."""
    _release_memory()
    chunks = (
        [col[row_slice] for col in (texts, *other_cols)]
        for row_slice in chunk_slices(texts)
    )
    return pa.concat_arrays([func(*chunk) for chunk in chunks])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks of about `max_bytes` of text, regardless of input batch size."""
    remainder = []
    for batch in batches:
        docs = pa.concat_batches([*remainder, batch])
        *full_chunks, last_chunk = (
            docs[row_slice] for row_slice in chunk_slices(docs["text"], max_bytes)
        )
        yield from full_chunks
        remainder = [last_chunk]
        _release_memory()
    yield from remainder


def map_chunks(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of documents and return the resulting rows."""
    return docs.mapInArrow(
        lambda batches: map(func, iter_chunks(batches, max_bytes)), schema
    )
