"""Encode a corpus as token ids using a vocabulary file from the `tokenizers` library."""

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfcast.llm import arrays
from shelfcast.llm.text import Spans, byte_class, byte_class_mask, split_words

# A full cache takes about 60 MB.
CACHE_SLOTS = 1 << 21
CACHE_IDS = 1 << 23

_LETTERS = byte_class(rb"[A-Za-z]")
# Excludes characters used in contractions and special tokens.
_PUNCTUATION = byte_class(rb'[!"#$%&()*+,./:;=?@]')

# Synthetic text to detect tokenizers that encode whitespace or merge letters with punctuation.
_PROBE = "It's one,  two.\nThree: x-ray (3.5%)\t naïve!! a/b e.g. foo_bar\n\n  end "


def _split_fragments(texts: pa.Array) -> Spans:
    """Split texts on ASCII whitespace and wherever punctuation follows a letter."""
    words = split_words(texts)
    is_boundary = (
        byte_class_mask(words.data, _LETTERS)[:-1]
        & byte_class_mask(words.data, _PUNCTUATION)[1:]
    )
    splits = np.flatnonzero(is_boundary) + 1
    word_idx = np.searchsorted(words.ends, splits)
    starts = np.insert(words.starts, word_idx + 1, splits)
    ends = np.insert(words.ends, word_idx, splits)
    offsets = np.searchsorted(starts, words.text_starts)
    return words._replace(starts=starts, ends=ends, offsets=offsets)


class Encoder:
    """Encode texts to the same ids as the underlying tokenizer, without adding special tokens.

    If the tokenizer discards whitespace, a word's encoding is independent of its context. Each word
    is then encoded once and cached by hash, which is several times faster. Other tokenizers fall
    back to encoding the full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._forget()
        word_encoding = self._encode_words(pa.array([_PROBE]))
        full_encoding = self._encode_whole([_PROBE])
        self.caches_words = np.array_equal(word_encoding[0], full_encoding[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        if self.caches_words:
            return self._encode_words(texts)
        return self._encode_whole(texts.to_pylist())

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain(*ids), "<u4"), arrays.sizes_to_offsets(
            [len(seq) for seq in ids]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._n_ids > CACHE_IDS:
            self._forget()
        words = _split_fragments(texts)
        hashes = words.hashes()
        # A cache entry holds a word's hash and the location of its ids as (start << 32 | count).
        entries = self._slots.take(hashes & CACHE_SLOTS - 1, axis=0)
        misses = np.flatnonzero(entries[:, 0] != hashes)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        spans = np.column_stack(
            [words.starts[misses[first_idx]], words.ends[misses[first_idx]]]
        )
        locations = self._store(
            [words.data[start:end].decode() for start, end in spans.tolist()]
        )
        self._slots[new_hashes & CACHE_SLOTS - 1] = np.column_stack(
            [new_hashes, locations]
        )
        entries[misses, 1] = locations[inverse]

        starts = entries[:, 1] >> 32
        sizes = entries[:, 1] & 0xFFFFFFFF
        ids = self._ids[arrays.concat_ranges(starts, sizes)].astype("<u4")
        return ids, arrays.sizes_to_offsets(sizes)[words.offsets]

    def _store(self, words: list[str]) -> np.ndarray:
        ids, offsets = self._encode_whole(words)
        start, self._n_ids = self._n_ids, self._n_ids + len(ids)
        if self._n_ids > len(self._ids):
            self._ids = np.resize(self._ids, self._n_ids * 3 // 2)
        self._ids[start : self._n_ids] = ids
        return (start + offsets[:-1]) << 32 | np.diff(offsets)

    def _forget(self) -> None:
        self._slots = np.zeros((CACHE_SLOTS, 2), np.int64)
        self._ids, self._n_ids = np.zeros(0, self._id_type), 0
