"""Jaccard similarity self-join of documents over word n-grams, using MinHash LSH.

The probability that two texts share a MinHash value equals their Jaccard similarity. Each *band*
hashes several MinHash values together. Texts that collide in any band become candidate pairs and
are verified against their full n-gram sets.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.frames import select_id_and_text
from shelfcast.llm.linking import link_similar
from shelfcast.llm.text import apply_in_chunks, rolling_hashes, split_words

# Maximum number of document-by-n-gram matrix cells that a task holds in memory at once.
MAX_MATRIX_CELLS = 4_000_000


class Banding(NamedTuple):
    n_bands: int
    n_rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the most rows per band that still meet `recall`, to minimise false candidates."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        for n_rows in range(max_hashes, 0, -1):
            for n_bands in range(1, max_hashes // n_rows + 1):
                if cls(n_bands, n_rows).recall(threshold) >= recall:
                    return cls(n_bands, n_rows)
        required_hashes = math.ceil(math.log1p(-recall) / math.log1p(-threshold))
        raise ValueError(f"this recall takes max_hashes of at least {required_hashes}")

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.n_rows) ** self.n_bands


def _hash_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, lower=True)
    return rolling_hashes(words.hashes(), words.offsets, n, keep_short=True)


def band_hashes(banding: Banding, n: int, seed: int, texts: pa.Array) -> pa.ListArray:
    """Compute one hash per band for each text. Texts without words get an empty list."""
    ngrams, offsets = _hash_ngrams(texts, n)
    ngrams = arrays.splitmix64(ngrams).astype(np.uint32)
    has_words = np.diff(offsets) > 0
    starts = offsets[:-1][has_words]
    permuted = np.empty_like(ngrams)
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=banding, dtype=np.uint32) | 1
    )

    signatures = np.empty((*banding, len(starts)), np.int64)
    for index, multiplier in np.ndenumerate(multipliers):
        signatures[index] = np.minimum.reduceat(
            np.multiply(ngrams, multiplier, out=permuted), starts
        )
    bands = arrays.splitmix64(np.arange(banding.n_bands))[:, None]
    for row in range(banding.n_rows):
        bands = arrays.splitmix64(bands ^ signatures[:, row])
    return arrays.to_list_array(
        arrays.sizes_to_offsets(has_words * banding.n_bands), bands.T.ravel()
    )


def _ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes and the unique (n-gram index, text index) pairs.

    The pairs are sorted and returned as two parallel arrays.
    """
    ngrams, offsets = _hash_ngrams(texts, n)
    codes, vocabulary = arrays.factorize(ngrams)
    pairs = np.sort(codes * len(texts) + arrays.group_indices(offsets))
    return vocabulary.to_numpy(), *np.divmod(
        pairs[arrays.run_offsets(pairs)[:-1]], len(texts)
    )


def jaccard_matrix(texts: pa.Array, n: int) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities. Every text must contain at least one word."""
    _, ngram_ids, text_ids = _ngram_sets(texts, n)
    n_texts = len(texts)
    set_sizes = np.bincount(text_ids)
    doc_freq = np.bincount(ngram_ids)

    # Only n-grams shared by several texts, but not all, need a column in the matrix product.
    intersections = np.full(
        (n_texts, n_texts), np.count_nonzero(doc_freq == n_texts), float
    )
    mask = (doc_freq > 1) & (doc_freq < n_texts)
    text_ids = text_ids[mask[ngram_ids]]
    column_ids = (np.cumsum(mask) - 1)[ngram_ids[mask[ngram_ids]]]
    n_columns = np.count_nonzero(mask)
    chunk_size = MAX_MATRIX_CELLS // n_texts
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(column_ids, [start, start + chunk_size]))
        matrix = np.zeros((n_texts, min(chunk_size, n_columns - start)), np.float32)
        matrix[text_ids[chunk], column_ids[chunk] - start] = 1
        intersections += matrix @ matrix.T
    np.fill_diagonal(intersections, set_sizes)
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


class JaccardDistance(NamedTuple):
    """Compares n-gram sets. A cluster's centre is the set of n-grams in a majority of its texts."""

    n: int
    threshold: float

    @property
    def reach(self) -> float:
        return 1 - self.threshold

    def similar(self, texts: pa.Array) -> np.ndarray:
        return jaccard_matrix(texts, self.n) >= self.threshold

    def centre(self, texts: pa.Array) -> np.ndarray:
        vocabulary, ngram_ids, _ = _ngram_sets(texts, self.n)
        return vocabulary[2 * np.bincount(ngram_ids) > len(texts)]

    def distances(self, centre: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Return (missing n-grams + `threshold` * extra n-grams) / centre size for each text.

        In the worst case, the intersection of two texts is the centre minus the n-grams missing
        from each, and their union is the centre plus the extra n-grams of each. This lower bound on
        similarity meets the threshold if and only if their distances sum to at most `reach`.
        """
        if not len(centre):
            return np.full(len(texts), np.inf)
        vocabulary, ngram_ids, text_ids = _ngram_sets(texts, self.n)
        n_shared = np.bincount(
            text_ids, np.isin(vocabulary, centre, assume_unique=True)[ngram_ids]
        )
        n_missing = len(centre) - n_shared
        n_extra = np.bincount(text_ids) - n_shared
        return (n_missing + self.threshold * n_extra) / len(centre)


def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 192,
    seed: int = 0,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose word n-gram sets have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `n` words
    yields a single n-gram of all its words. Null texts and texts without words are never linked.

    There are no false positives. A pair exactly at the threshold is found with probability
    `recall`, and more similar pairs with higher probability. The banding is chosen to meet this
    target using at most `max_hashes` MinHash values.

    Counting links in a near-duplicate cluster takes linear time for texts close to the centre and
    quadratic time among outliers. With `count_links=False`, outliers also take linear time if they
    are densely linked; the connected components are unchanged and `n_links` is omitted.

    Returns one row per document with `doc_id`, `n_links` (links to other documents), `class_id`
    (the smallest id in its connected component) and `kept` (true for the document with that id).
    Invalid rows and duplicate ids are handled according to the package conventions.
    """
    hash_bands = partial(
        band_hashes, Banding.for_recall(threshold, recall, max_hashes), n, seed
    )

    @F.arrow_udf("array<long>")
    def band_hashes_udf(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(hash_bands, texts)

    linked_df = link_similar(
        select_id_and_text(docs).toDF("id", "content"),
        fingerprint=F.unhex(F.sha2("content", 256)),
        n_bytes=F.octet_length("content"),
        buckets=band_hashes_udf("content"),
        metric=JaccardDistance(n, threshold),
        count_links=count_links,
    ).withColumnsRenamed({"id": "doc_id", "component_id": "class_id"})
    return linked_df.withColumn("kept", F.col("doc_id") == F.col("class_id"))
