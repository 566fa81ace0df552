"""Train the PII span classifier and apply it to a corpus in a single pass without a shuffle."""

from collections.abc import Iterable
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.llm.calibration import PlattScaling
from shelfcast.llm.frames import deduplicate_by_id, sanitised_text
from shelfcast.llm.pii.candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_rule_spans,
)
from shelfcast.llm.pii.examples import Example
from shelfcast.llm.pii.features import extract_span_features
from shelfcast.llm.pii.trees import BoostedTrees
from shelfcast.llm.text import apply_in_chunks

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "by_rule": pa.bool_(),
    "probability": pa.float64(),
}
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))

SPANS_PER_BATCH = 10_000


def _build_feature_matrix(candidates: Iterable[tuple[str, Span]]) -> np.ndarray:
    return np.array(
        [extract_span_features(text, span) for text, span in candidates], np.uint8
    )


class PiiModel(NamedTuple):
    trees: BoostedTrees
    calibration: PlattScaling
    thresholds: list[float]

    def probabilities(self, text: str, spans: list[Span]) -> list[float]:
        scores = []
        for start in range(0, len(spans), SPANS_PER_BATCH):
            features = _build_feature_matrix(
                (text, span) for span in spans[start : start + SPANS_PER_BATCH]
            )
            scores += self.calibration(self.trees.margins(features)).tolist()
        return scores

    def find(self, text: str) -> list[tuple]:
        """Return all rule matches plus the top non-overlapping candidates that meet their threshold."""
        covered = bytearray(len(text))

        def is_uncovered(span: Span) -> bool:
            return covered.find(1, span.start, span.end) < 0

        def mark_covered(span: Span) -> Span:
            covered[span.start : span.end] = b"\x01" * (span.end - span.start)
            return span

        selected = [(mark_covered(span), True, 1.0) for span in find_rule_spans(text)]
        candidates = list(filter(is_uncovered, find_candidate_spans(text)))
        scored = zip(self.probabilities(text, candidates), candidates, strict=True)
        for probability, span in sorted(scored, reverse=True):
            if probability >= self.thresholds[span.kind] and is_uncovered(span):
                selected.append((mark_covered(span), False, probability))
        return [
            (KINDS[span.kind], span.start, span.end, *rest)
            for span, *rest in sorted(selected)
        ]


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves `precision`, or 1 if none does."""
    order = np.argsort(-probabilities, kind="stable")[
        : np.count_nonzero(probabilities >= 0.5)
    ]
    meets_precision = np.cumsum(labels[order]) >= precision * np.arange(
        1, len(order) + 1
    )
    return (
        0.5
        if meets_precision[-1:].all()
        else float(probabilities[order[meets_precision]].min(initial=1))
    )


def fit_pii_model(
    examples: Iterable[Example],
    max_examples: int = 8000,
    precision: float = 0.98,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> PiiModel:
    """Fit the model on the candidate spans in the first `max_examples` annotated texts.

    Every fourth text is held out from tree training. The holdout set is used to calibrate the
    probabilities and to choose each kind's threshold for the target `precision`.
    """
    sample = enumerate(islice(examples, max_examples))
    candidates = [
        (n, example, span)
        for n, example in sample
        for span in find_candidate_spans(example.text)
    ]
    held_out = np.array([n % 4 == 0 for n, _, _ in candidates], bool)
    if held_out.all() or not held_out.any():
        raise ValueError("the examples hold too few candidate spans")
    features = _build_feature_matrix(
        (example.text, span) for _, example, span in candidates
    )
    labels = np.array([span in example.spans for _, example, span in candidates])
    kinds = np.array([span.kind for _, _, span in candidates])

    trees = BoostedTrees.fit(
        features[~held_out], labels[~held_out], n_trees, depth, learning_rate
    )
    margins, labels, kinds = (
        trees.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    calibration = PlattScaling.fit(margins, labels)
    thresholds = [
        _threshold_for_precision(
            calibration(margins[kinds == kind]), labels[kinds == kind], precision
        )
        for kind in range(len(KINDS))
    ]
    return PiiModel(trees, calibration, thresholds)


def _redact_spans(text: str, spans: list[dict]) -> str:
    """Replace spans with placeholders, merging overlapping rule matches into a single placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a `pii_spans` column of spans with code point offsets, ordered by kind and start.

    Null or empty text has no spans. Overlapping candidates are resolved by highest probability,
    with ties broken by highest kind index and then latest position. Invalid and duplicate rows
    follow the package-level conventions.
    """

    def detect_chunk(texts: pa.Array) -> pa.Array:
        prefiltered = pc.if_else(
            pc.match_substring_regex(texts, PREFILTER_PATTERN), texts, ""
        ).to_pylist()
        spans = [model.find(text) if text else [] for text in prefiltered]
        return pa.array(spans, _SPANS_TYPE)

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(detect_chunk, texts)

    return deduplicate_by_id(docs).withColumn("pii_spans", detect(sanitised_text()))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Run `find_pii` and replace each span in `text` with its kind's placeholder, e.g. `<EMAIL>`."""

    def redact_chunk(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return apply_in_chunks(redact_chunk, texts, spans)

    return find_pii(docs, model).withColumn(
        "text", redact(sanitised_text(), "pii_spans")
    )
