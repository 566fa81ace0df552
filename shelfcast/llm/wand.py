"""Inverted index shards with exact top-k retrieval using block-max WAND.

WAND uses short (leading) posting lists to drive the search and defers long (trailing) lists. A
document is a *pivot* if its score from the leading lists, plus its block's upper bound from the
trailing lists, reaches the current k-th best score. Trailing lists are read only for pivots
(Broder et al., 2003; Ding and Suel, 2011).

This implementation scans a shard's leading lists in one vectorized operation and evaluates pivots
in descending order of upper bound to raise the threshold early. Documents are sorted by length, so
scores within a block are similar and block maxima are tight. Small blocks allow more trailing
lists. A bound is much cheaper than a leading posting, because a single matrix multiplication
computes the bounds for many queries.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.llm import arrays
from shelfcast.llm.text import ALPHANUMERIC, split_words

BLOCK_DOCS = 2

# Minimum fraction of documents in a trailing list. Shorter lists gain little from skipping.
MIN_TRAILING_SHARE = 1 / 16

# Maximum entries in the trailing score matrix. Lists that do not fit become leading lists.
MAX_TRAILING_SCORES = 1 << 22

# Number of postings read at a time from a leading list.
PAGE_POSTINGS = 8

# Query batch size for computing block upper bounds.
QUERIES_PER_STEP = 256

# Term scores are quantized to multiples of this value, making sums exact in any order. Bounds
# therefore need no tolerance, and ties do not depend on how documents are sharded.
SCORE_STEP = 2.0**-32


class Bm25(NamedTuple):
    """BM25 scorer using the corpus-wide mean document length."""

    mean_length: float
    k1: float
    b: float

    def scores(
        self, idf: np.ndarray, term_freqs: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length)
        return (
            np.ceil(
                idf
                * term_freqs
                * (self.k1 + 1)
                / (term_freqs + length_norm)
                / SCORE_STEP
            )
            * SCORE_STEP
        )


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term hash and count of each (text, term) pair, ordered by text."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    codes, terms = arrays.factorize(words.hashes())
    pairs = np.sort(arrays.group_indices(words.offsets) << 32 | codes)
    offsets = arrays.run_offsets(pairs)
    pairs = pairs[offsets[:-1]]
    return pairs >> 32, terms.to_numpy()[pairs & 0xFFFFFFFF], np.diff(offsets)


class Shard(NamedTuple):
    """Posting lists sorted by ascending term hash. `docs` indexes into `doc_ids` and `lengths`."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    list_sizes: np.ndarray
    docs: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, chunks: list[pa.RecordBatch]) -> "Shard":
        lengths, n_terms, terms, counts = [], [], [], []
        for chunk in chunks:
            text_idx, term_hashes, term_freqs = term_counts(chunk["text"])
            lengths.append(np.bincount(text_idx, term_freqs, len(chunk)))
            n_terms.append(np.bincount(text_idx, minlength=len(chunk)))
            terms.append(term_hashes)
            counts.append(term_freqs.astype(np.uint32))
        lengths, n_terms, terms, counts = map(
            np.concatenate, (lengths, n_terms, terms, counts)
        )
        doc_ids = np.concatenate([chunk["doc_id"] for chunk in chunks])

        length_order = np.argsort(lengths, kind="stable")
        codes, terms = arrays.factorize(terms)
        hash_order = np.argsort(terms)
        sort_keys = np.argsort(hash_order)[codes] << 32 | np.repeat(
            np.argsort(length_order), n_terms
        )
        posting_order = np.argsort(sort_keys)
        return cls(
            doc_ids[length_order],
            lengths[length_order],
            terms.to_numpy()[hash_order],
            np.bincount(codes)[hash_order],
            sort_keys.astype(np.uint32)[posting_order],
            counts[posting_order],
        )


class Searcher:
    """Top-k search over one shard for a sorted query vocabulary, using corpus-wide weights."""

    def __init__(
        self, shard: Shard, vocabulary: np.ndarray, idf: np.ndarray, bm25: Bm25
    ):
        self.n_scored = 0
        offsets = arrays.sizes_to_offsets(shard.list_sizes)
        starts = offsets[np.searchsorted(shard.terms, vocabulary, "left")]
        sizes = offsets[np.searchsorted(shard.terms, vocabulary, "right")] - starts

        def score_postings(terms: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
            indices = arrays.concat_ranges(starts[terms], sizes[terms])
            docs = shard.docs[indices]
            weights = np.repeat(idf[terms], sizes[terms])
            return docs, bm25.scores(
                weights, shard.counts[indices], shard.lengths[docs]
            )

        # Lay out documents with one column per block so a row of block bounds broadcasts directly.
        n_blocks = -(-len(shard.doc_ids) // BLOCK_DOCS)
        pos_to_doc = (
            np.arange(n_blocks * BLOCK_DOCS).reshape(n_blocks, BLOCK_DOCS).T.ravel()
        )
        doc_to_pos = np.argsort(pos_to_doc).astype(np.min_scalar_type(len(pos_to_doc)))
        self._doc_ids = shard.doc_ids.take(pos_to_doc, mode="clip").astype(np.int64)

        # Store trailing lists densely by document for constant-time pivot lookups.
        trailing_terms = np.argsort(-sizes, kind="stable")[
            : MAX_TRAILING_SCORES // len(pos_to_doc)
        ]
        trailing_terms = trailing_terms[
            sizes[trailing_terms] >= MIN_TRAILING_SHARE * len(pos_to_doc)
        ]
        self._trailing = np.zeros((len(pos_to_doc), len(trailing_terms)))
        for column, term in enumerate(trailing_terms):
            docs, scores = score_postings(slice(term, term + 1))
            self._trailing[doc_to_pos[docs], column] = scores
        blocks = self._trailing.reshape(BLOCK_DOCS, n_blocks, len(trailing_terms))
        # The margin covers the worst-case float32 rounding error when summing over these lists.
        margin = 1 + (len(trailing_terms) + 1) * 2.0**-23
        self._block_maxima = np.ascontiguousarray(
            blocks.max(axis=0).T * margin, np.float32
        )
        self._columns = np.full(len(vocabulary), -1)
        self._columns[trailing_terms] = np.arange(len(trailing_terms))

        # Split leading lists into pages, padding the last page of each with zero scores.
        sizes[trailing_terms] = 0
        docs, scores = score_postings(slice(None))
        self._n_pages = -(-sizes // PAGE_POSTINGS)
        self._first_pages = arrays.sizes_to_offsets(self._n_pages)
        self._scores = np.zeros((self._first_pages[-1], PAGE_POSTINGS))
        self._places = np.zeros(self._scores.shape, doc_to_pos.dtype)
        slots = arrays.concat_ranges(self._first_pages[:-1] * PAGE_POSTINGS, sizes)
        self._scores.put(slots, scores)
        self._places.put(slots, doc_to_pos[docs])

    def top(
        self, terms: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k documents scoring at least `threshold` (> 0).

        `terms` are distinct vocabulary indices. Ties are broken by ascending document id.
        """
        return next(self.top_of_each([terms], k, [threshold]))

    def top_of_each(
        self, queries: Sequence[np.ndarray], k: int, thresholds: Sequence[float]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `top` for each query, computing block bounds with one matrix product per batch."""
        for start in range(0, len(queries), QUERIES_PER_STEP):
            batch = slice(start, start + QUERIES_PER_STEP)
            for cursors, threshold in zip(
                self._cursors(queries[batch]), thresholds[batch], strict=True
            ):
                yield self._top(*cursors, k, threshold)

    def _cursors(
        self, queries: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Return each query's leading pages, trailing columns and per-block trailing bounds."""
        terms = np.concatenate(queries)
        offsets = arrays.sizes_to_offsets(list(map(len, queries)))
        n_pages = self._n_pages.take(terms)
        columns = self._columns.take(terms)
        pages = arrays.concat_ranges(self._first_pages.take(terms), n_pages)
        is_trailing = columns >= 0
        columns = columns[is_trailing]
        query_term_mask = np.zeros((len(queries), len(self._block_maxima)), np.float32)
        query_term_mask[arrays.group_indices(offsets)[is_trailing], columns] = 1
        return zip(
            np.split(pages, arrays.sizes_to_offsets(n_pages)[offsets[1:-1]]),
            np.split(columns, arrays.sizes_to_offsets(is_trailing)[offsets[1:-1]]),
            query_term_mask @ self._block_maxima,
            strict=True,
        )

    def _top(
        self,
        pages: np.ndarray,
        columns: np.ndarray,
        block_bounds: np.ndarray,
        k: int,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        leading_scores = np.zeros(len(self._trailing))
        np.add.at(
            leading_scores,
            self._places.take(pages, 0).ravel(),
            self._scores.take(pages, 0).ravel(),
        )
        upper_bounds = (
            leading_scores.reshape(BLOCK_DOCS, -1) + block_bounds.astype(float)
        ).ravel()

        ids, scores = np.empty(0, np.int64), np.empty(0)
        (pivots,), batch_size = (upper_bounds >= threshold).nonzero(), 4 * k
        while len(pivots):
            if len(pivots) > batch_size:
                pivots = pivots[np.argpartition(-upper_bounds[pivots], batch_size)]
            batch = pivots[:batch_size]
            pivots = pivots[batch_size:]
            batch_size = 4 * batch_size
            self.n_scored += len(batch)
            flat_indices = (batch * self._trailing.shape[1])[:, None] + columns
            exact_scores = leading_scores[batch] + self._trailing.take(
                flat_indices
            ).sum(axis=1)
            (hits,) = (exact_scores >= threshold).nonzero()
            if not len(hits):
                continue
            ids = np.concatenate([ids, self._doc_ids[batch[hits]]])
            scores = np.concatenate([scores, exact_scores[hits]])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == k:
                threshold = scores[-1]
                pivots = pivots[upper_bounds[pivots] >= threshold]
        return ids, scores
