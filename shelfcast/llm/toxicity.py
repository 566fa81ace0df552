"""Toxicity scoring using maximal-scoring segment search.

Each word is scored by its log-odds of occurring in toxic text. A linear scan finds all
maximal-scoring passages, so a few abusive sentences are detected regardless of how much clean text
surrounds them. Longer texts reach higher scores by chance, which is corrected for with an extreme
value distribution fitted on clean documents. Significant passages are aggregated into a document
evidence score, and Platt scaling converts it to a probability. Both the distribution and the
calibration are fitted on out-of-fold scores.
"""

import math
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.calibration import PlattScaling
from shelfcast.llm.frames import (
    join_side_table,
    hash_sample,
    select_id_and_text,
    deduplicate_by_id,
    sanitised_text,
)
from shelfcast.llm.jaccard import Banding, band_hashes
from shelfcast.llm.lexicon import N_FOLDS, Lexicon, Words, count_terms
from shelfcast.llm.segments import ExtremeValueLaw, Segment, maximal_segments
from shelfcast.llm.text import chunk_slices, apply_in_chunks, map_chunks

# Significance threshold. A passage's E-value is the expected number of passages scoring at least
# as high in a clean text of the same length.
MAX_E_VALUE = 0.1

# Repeats of a word within this many words of its last counted occurrence add no evidence.
REPEAT_WINDOW_WORDS = 30

# Detects nearly all pairs of texts that share 80% of their word trigrams.
DEDUP_BANDING = Banding(n_bands=8, n_rows=3)

SCORING_CHUNK_BYTES = 2 << 20

PASSAGES_SCHEMA = (
    "array<struct<start: long, end: long, score: double, e_value: double>>"
)


class Passages(NamedTuple):
    """Maximal-scoring passages for a batch of texts, with the word count of each text."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    score: np.ndarray
    n_words: np.ndarray


def _find_hit_positions(words: Words, scores: np.ndarray) -> np.ndarray:
    """Return the positions of positive-scoring words, excluding repeats within the window."""
    hits = np.flatnonzero(scores > 0)
    hits = hits[np.argsort(words.codes[hits], kind="stable")]
    text_idx = np.searchsorted(words.offsets, hits, "right")
    is_repeat = (np.diff(words.codes[hits]) == 0) & (np.diff(text_idx) == 0)
    nearby_repeats = (
        np.flatnonzero(is_repeat & (np.diff(hits) <= REPEAT_WINDOW_WORDS)) + 1
    )
    last_counted = hits.copy()
    for i in nearby_repeats.tolist():
        if hits[i] - last_counted[i - 1] <= REPEAT_WINDOW_WORDS:
            last_counted[i] = last_counted[i - 1]
    return np.sort(hits[last_counted == hits])


def find_passages(lexicon: Lexicon, texts: pa.Array) -> Passages:
    words = Words.of(texts)
    scores = lexicon.scores(words)
    hits = _find_hit_positions(words, scores)
    passages = []
    for text_idx, (start, end) in enumerate(
        pairwise(np.searchsorted(hits, words.offsets).tolist())
    ):
        if start < end:
            positions, hit_scores = (
                hits[start:end] - words.offsets[text_idx],
                scores[hits[start:end]],
            )
            cumulative = (
                np.cumsum(hit_scores)
                + (positions - np.arange(len(positions))) * lexicon.background
            )
            segments = map(
                Segment,
                *(
                    x.tolist()
                    for x in (
                        positions,
                        positions + 1,
                        cumulative - hit_scores,
                        cumulative,
                    )
                ),
            )
            passages += [
                (text_idx, x.start, x.end, x.score) for x in maximal_segments(segments)
            ]
    columns = np.reshape(passages, (-1, 4)).T
    return Passages(*columns[:3].astype(np.int64), columns[3], np.diff(words.offsets))


def _evidence_scores(
    surprise: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Sum the passages' excess over the significance threshold per text, then apply `log1p`."""
    return np.log1p(
        np.bincount(text_idx, np.maximum(surprise + math.log(MAX_E_VALUE), 0), n_texts)
    )


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    law: ExtremeValueLaw
    calibration: PlattScaling

    def assess(self, texts: pa.Array) -> pa.StructArray:
        candidates = find_passages(self.lexicon, texts)
        surprise = self.law.surprise(
            candidates.score, candidates.n_words[candidates.text]
        )
        is_significant = surprise > -math.log(MAX_E_VALUE)
        passages = pa.StructArray.from_arrays(
            [
                x[is_significant]
                for x in (
                    candidates.start,
                    candidates.end,
                    candidates.score,
                    np.exp(-surprise),
                )
            ],
            ["start", "end", "score", "e_value"],
        )
        offsets = np.searchsorted(
            candidates.text[is_significant], np.arange(len(texts) + 1)
        )
        toxicity = self.calibration(
            _evidence_scores(surprise, candidates.text, len(texts))
        )
        return pa.StructArray.from_arrays(
            [toxicity, arrays.to_list_array(offsets, passages)],
            ["toxicity", "toxic_passages"],
        )


def _score_held_out(lexicons: list[Lexicon], docs: pa.RecordBatch) -> pa.RecordBatch:
    scored_batches = []
    for fold, lexicon in enumerate(lexicons):
        fold_docs = docs.filter(docs["fold"].to_numpy() == fold)
        passages = find_passages(lexicon, fold_docs["text"])
        scores = arrays.to_list_array(
            np.searchsorted(passages.text, np.arange(len(fold_docs) + 1)),
            passages.score,
        )
        columns = [fold_docs["doc_id"], fold_docs["label"], passages.n_words, scores]
        scored_batches.append(
            pa.record_batch(columns, ["doc_id", "label", "n_words", "scores"])
        )
    return pa.concat_batches(scored_batches)


def _calibrate(held_out: pa.Table) -> tuple[ExtremeValueLaw, PlattScaling]:
    is_toxic = held_out["label"].to_numpy() == 1
    n_words = held_out["n_words"].to_numpy()
    score_lists = held_out["scores"].combine_chunks()
    scores = score_lists.flatten().to_numpy()
    text_idx = score_lists.value_parent_indices().to_numpy()
    distribution = ExtremeValueLaw.fit(
        scores[~is_toxic[text_idx]], int(n_words[~is_toxic].sum())
    )
    if not is_toxic.any():
        return distribution, PlattScaling(0.0, -math.log(len(is_toxic) + 2))
    evidence = _evidence_scores(
        distribution.surprise(scores, n_words[text_idx]), text_idx, len(is_toxic)
    )
    return distribution, PlattScaling.fit(evidence, is_toxic)


def _deduplicate_examples(labelled_docs: DataFrame) -> DataFrame:
    """Remove near-duplicates within each label using MinHash, returning `doc_id` and `label`.

    A document is kept only if it has the lowest id in all of its band buckets. Otherwise a heavily
    duplicated toxic text would inflate the scores of all its rare words.
    """

    @F.arrow_udf("array<long>")
    def hash_bands(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(partial(band_hashes, DEDUP_BANDING, 3, 0), texts)

    return (
        labelled_docs.select(
            "doc_id", "label", F.explode(hash_bands("text")).alias("band")
        )
        .groupBy("label", "band")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id", "label")
        .count()
        .filter(F.col("count") == DEDUP_BANDING.n_bands)
        .drop("count")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 500_000,
    max_terms: int = 100_000,
    prior: float = 5.0,
) -> ToxicityModel:
    """Fit a model on the full text of up to `max_labels` documents, sampled by id hash.

    `labels` has the columns `doc_id` and `toxic` (0 or 1). Null labels are ignored, and conflicting
    labels resolve to toxic. Near-duplicates count once and texts with no words are excluded. With
    no toxic examples, the model classifies nothing as toxic. The lexicon is limited to `max_terms`
    words and `max_terms` stems. `prior` is the Dirichlet prior weight, in pseudo-counts per term.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(F.col("toxic").cast("boolean")).cast("int").alias("label")
    )
    texts = select_id_and_text(docs)
    examples = _deduplicate_examples(
        join_side_table(texts, hash_sample(doc_labels, max_labels), how="inner")
    )
    fold = F.pmod(F.hash("doc_id"), F.lit(N_FOLDS))
    train_df = join_side_table(texts, examples, how="inner").withColumn("fold", fold)

    counts = count_terms(train_df, max_terms)
    score_batch = partial(
        _score_held_out, [counts.lexicon(prior, fold) for fold in range(N_FOLDS)]
    )
    schema = "doc_id long, label int, n_words long, scores array<double>"
    held_out = map_chunks(train_df, score_batch, schema, 2 * SCORING_CHUNK_BYTES)
    return ToxicityModel(
        counts.lexicon(prior), *_calibrate(held_out.toArrow().sort_by("doc_id"))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 and the significant `toxic_passages` to each document.

    Passages are end-exclusive ranges of word positions. Scores depend only on the text, so
    identical texts score the same. Null or empty text scores like any text with no passages.
    Irregular rows, such as duplicate ids, are handled according to the package's conventions.
    """

    @F.arrow_udf(f"toxicity double, toxic_passages {PASSAGES_SCHEMA}")
    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = chunk_slices(texts, SCORING_CHUNK_BYTES)
        return pa.concat_arrays([model.assess(texts[chunk]) for chunk in chunks])

    # Prevent filters on the score from being pushed down, which would evaluate the UDF twice.
    score_udf = score_texts.asNondeterministic()
    scored_df = deduplicate_by_id(docs).withColumn(
        "toxicity", score_udf(sanitised_text())
    )
    return scored_df.withColumns(
        {field: F.col("toxicity")[field] for field in ("toxicity", "toxic_passages")}
    )
