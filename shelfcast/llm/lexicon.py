"""Log-odds of words in toxic versus clean documents, smoothed with Dirichlet priors.

The priors form a two-level hierarchy: each *stem* (a short word prefix) is shrunk towards the corpus
base rate, and each word towards its stem. An inflection unseen in the labelled data therefore
inherits its stem's score, while a harmless word that shares a prefix with a toxic one overrides
that score with its own counts.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.calibration import sigmoid
from shelfcast.llm.frames import prepare_join_side
from shelfcast.llm.text import ALPHANUMERIC, iter_chunks, split_words
from shelfcast.storage.scratch import materialize

STEM_LENGTHS = [4, 5, 6, 7, 8]

# Non-ASCII punctuation, which the tokenizer leaves attached to words.
TYPOGRAPHIC_MARKS = "“”„‘’«»‹›¡¿…–—·。、，！？"

# Words only slightly more frequent in toxic documents indicate topic or language, not toxicity.
MIN_LOG_ODDS = 1.5

N_FOLDS = 5
COUNTING_CHUNK_BYTES = 2 << 20

_FOLD_LABEL_COLUMNS = [
    f"fold_{fold}_label_{label}" for fold in range(N_FOLDS) for label in (0, 1)
]


class Words(NamedTuple):
    """Tokenized texts, stored as vocabulary indices with per-text offsets."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words = split_words(texts, ALPHANUMERIC, lower=True)
        codes, raw_vocabulary = arrays.factorize(words.strings())
        return cls(
            codes,
            pc.utf8_trim(pc.utf8_lower(raw_vocabulary), TYPOGRAPHIC_MARKS),
            words.offsets,
        )


class ScoredTerms(NamedTuple):
    """Words or stems with their log-odds."""

    terms: pa.Array
    log_odds: np.ndarray

    def of(self, terms: pa.Array) -> np.ndarray:
        indices = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        return np.append(self.log_odds, np.nan)[indices]

    def of_stems(self, words: pa.Array) -> np.ndarray:
        """Return the highest log-odds among each word's stems, or 0 if none has a positive score."""
        stem_scores = [
            self.of(pc.utf8_slice_codeunits(words, 0, n)) for n in STEM_LENGTHS
        ]
        return np.fmax.reduce(stem_scores, initial=0)


class Lexicon(NamedTuple):
    """Toxicity scores for words and stems, with negative background log-odds for all other words."""

    words: ScoredTerms
    stems: ScoredTerms
    background: float

    def scores(self, words: Words) -> np.ndarray:
        word_scores = self.words.of(words.vocabulary)
        scores = np.where(
            np.isnan(word_scores), self.stems.of_stems(words.vocabulary), word_scores
        )
        return np.where(scores >= MIN_LOG_ODDS, scores, self.background)[words.codes]


class TermCounts(NamedTuple):
    """Counts by fold and label for candidate words and stems, plus totals over all words."""

    words: pa.Table
    stems: pa.Table
    totals: np.ndarray
    min_evidence: float

    def lexicon(self, prior: float, holdout_fold: int | None = None) -> Lexicon:
        """Fit a lexicon. `prior` is the pseudo-count that shrinks a term towards its parent level."""
        fold_mask = np.arange(N_FOLDS) != holdout_fold
        totals = self.totals[fold_mask].sum(axis=0) + 1
        base_logit = math.log(totals[1] / totals[0])

        def score_terms(
            table: pa.Table, parent_scores: np.ndarray | float
        ) -> tuple[ScoredTerms, np.ndarray]:
            """Return terms with an inherited or significant score, and their total counts by label."""
            counts = np.column_stack(
                [table[name].to_numpy() for name in _FOLD_LABEL_COLUMNS]
            )
            counts = counts.reshape(-1, N_FOLDS, 2)[:, fold_mask].sum(axis=1)
            expected = counts.sum(axis=1, keepdims=True) * totals / totals.sum()
            ratios = np.divide(
                counts, expected, out=np.ones_like(expected), where=counts > 0
            )
            is_significant = (counts * np.log(ratios)).sum(axis=1) >= self.min_evidence

            toxic_prior = prior * sigmoid(base_logit + parent_scores)
            log_odds = (
                np.log(
                    (counts[:, 1] + toxic_prior) / (counts[:, 0] + prior - toxic_prior)
                )
                - base_logit
            )
            keep_mask = (parent_scores > 0) | (
                is_significant & (log_odds >= MIN_LOG_ODDS)
            )
            terms = table["term"].combine_chunks().filter(keep_mask)
            return ScoredTerms(terms, log_odds[keep_mask]), counts[keep_mask].sum(
                axis=0
            )

        stems, _ = score_terms(self.stems, 0.0)
        words, lexicon_counts = score_terms(
            self.words, stems.of_stems(self.words["term"].combine_chunks())
        )
        other_share = 1 - lexicon_counts / totals
        return Lexicon(
            words, stems, min(math.log(other_share[1] / other_share[0]), -1 / totals[1])
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency by fold and label, one batch per chunk."""
    for docs in iter_chunks(batches, COUNTING_CHUNK_BYTES):
        words = Words.of(docs["text"])
        pairs = np.sort(words.codes * len(docs) + arrays.group_indices(words.offsets))
        word_ids, doc_indices = np.divmod(
            pairs[arrays.run_offsets(pairs)[:-1]], len(docs)
        )
        col_ids = (2 * docs["fold"].to_numpy() + docs["label"].to_numpy()).astype(
            np.int64
        )
        n_terms = len(words.vocabulary)
        counts = np.bincount(
            col_ids[doc_indices] * n_terms + word_ids,
            minlength=len(_FOLD_LABEL_COLUMNS) * n_terms,
        )
        columns = counts.reshape(len(_FOLD_LABEL_COLUMNS), n_terms).astype(np.int32)
        yield pa.record_batch(
            [words.vocabulary, *columns], ["term", *_FOLD_LABEL_COLUMNS]
        )


def count_terms(train_df: DataFrame, max_terms: int) -> TermCounts:
    """Count words in `train_df` (`text`, `fold`, `label`) and collect the candidate terms.

    Each word counts once per document, so a single long toxic document cannot dominate the scores.
    """
    schema = ", ".join(
        ["term string", *(f"{name} int" for name in _FOLD_LABEL_COLUMNS)]
    )
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _FOLD_LABEL_COLUMNS
    ]
    words_df = materialize(
        train_df.mapInArrow(_count_words, schema).groupBy("term").agg(*sum_exprs)
    )
    n_words, *totals = words_df.agg(F.count("*"), *sum_exprs).first()
    totals = np.reshape(totals, (N_FOLDS, 2))
    # Multiple-testing correction: about one word reaches this log-likelihood ratio by chance.
    min_evidence = math.log(n_words + 1)

    # Prefilter at half the final thresholds to retain the terms needed when a fold is held out.
    n_clean, n_toxic = (
        sum(map(F.col, _FOLD_LABEL_COLUMNS[label::2])) for label in (0, 1)
    )
    base_odds = (totals[:, 1].sum() + 1) / (totals[:, 0].sum() + 1)
    evidence = n_toxic * F.log(
        F.try_divide(n_toxic * (1 + 1 / base_odds), n_clean + n_toxic)
    )
    is_overrepresented = n_toxic > n_clean * base_odds * math.exp(MIN_LOG_ODDS / 2)
    is_candidate = is_overrepresented & (evidence > min_evidence / 2)

    # A stem must generalise to unseen word forms, so exclude its most toxic word from its counts.
    term_stems = F.array(*(F.left("term", F.lit(n)) for n in STEM_LENGTHS))
    sort_key = n_toxic + F.hash("term") / 2.0**33
    stems_df = (
        words_df.filter(F.length("term") >= min(STEM_LENGTHS))
        .withColumn("stem", F.explode(F.array_distinct(term_stems)))
        .groupBy("stem")
        .agg(
            *(
                (F.sum(name) - F.max_by(name, sort_key)).alias(name)
                for name in _FOLD_LABEL_COLUMNS
            )
        )
    )
    stems_df = prepare_join_side(
        stems_df.filter(is_candidate).orderBy(evidence.desc(), "stem").limit(max_terms)
    )
    stem_matches_df = words_df.withColumn("stem", F.explode(term_stems)).join(
        stems_df, "stem", "left_semi"
    )
    candidates_df = (
        words_df.filter(is_candidate)
        .union(stem_matches_df.select(words_df.columns))
        .distinct()
    )
    top_words_df = candidates_df.orderBy((n_clean + n_toxic).desc(), "term").limit(
        max_terms
    )
    stems_df = stems_df.withColumnRenamed("stem", "term")
    return TermCounts(top_words_df.toArrow(), stems_df.toArrow(), totals, min_evidence)
