"""Licence detection using k-gram matching and diagonal voting.

Every word k-gram in the corpus is joined to an index of template k-grams. Each hit votes for a
*diagonal*: its position in the document minus its position in the template. An exact copy puts all
its votes on one diagonal. Insertions and deletions shift later votes to nearby diagonals, which are
merged into a band. The few spans with enough votes are then verified by word-level alignment.
"""

import math
from collections.abc import Sequence
from difflib import SequenceMatcher
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.llm import arrays
from shelfcast.llm.frames import (
    join_side_table,
    prepare_join_side,
    deduplicate_by_id,
    sanitised_text,
)
from shelfcast.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from shelfcast.llm.text import (
    ALPHANUMERIC,
    apply_in_chunks,
    map_chunks,
    rolling_hashes,
    split_words,
)
from shelfcast.storage.scratch import create_small_dataframe

_MATCH_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "template": pa.int64(),
    "label": pa.string(),
    "similarity": pa.float64(),
}
_VERIFICATION_TYPE = pa.struct(
    {"licenses": pa.list_(pa.struct(_MATCH_FIELDS)), "n_words": pa.int64()}
)


class _Pattern(NamedTuple):
    """A licence template preprocessed for voting and verification."""

    label: str
    exact: bool
    words: list[bytes]
    k: int
    grams: list[int]
    min_words: int
    min_votes: int
    max_shift: int

    @classmethod
    def of(cls, template: LicenseTemplate, k: int, min_similarity: float) -> "_Pattern":
        tokens = split_words(pa.array([template.text]), ALPHANUMERIC, lower=True)
        words = tokens.strings().cast(pa.binary()).to_pylist()
        if not words:
            raise ValueError(f"the template for {template.label} has no words")
        k = min(k, len(words))
        ngrams = rolling_hashes(tokens.hashes(), tokens.offsets, k)[0].tolist()
        min_words = (
            len(words) if template.exact else math.ceil(min_similarity * len(words))
        )
        # Each edit removes at most k votes and shifts the diagonal by at most one.
        max_edits = len(words) - min_words
        min_votes = max(1, len(ngrams) - k * max_edits)
        return cls(
            template.label,
            template.exact,
            words,
            k,
            ngrams,
            min_words,
            min_votes,
            max_edits,
        )


def _extract_ngrams(sizes: set[int], docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(docs["text"], ALPHANUMERIC, lower=True)
    word_hashes, batches = words.hashes(), []
    for k in sizes:
        ngrams, offsets = rolling_hashes(word_hashes, words.offsets, k)
        columns = [
            docs["doc_id"],
            np.full(len(docs), k),
            arrays.to_list_array(offsets, ngrams),
        ]
        batches.append(pa.record_batch(columns, ["doc_id", "k", "grams"]))
    return pa.concat_batches(batches)


def _find_candidate_spans(texts: DataFrame, patterns: list[_Pattern]) -> DataFrame:
    """Return the span (`doc_id`, `template`, `start`, `end`) of each band with enough votes."""
    template_index_df = create_small_dataframe(
        texts.sparkSession,
        [
            (ngram, template_id, position, pattern.min_votes, pattern.max_shift)
            for template_id, pattern in enumerate(patterns)
            for position, ngram in enumerate(pattern.grams)
        ],
        "gram long, template long, place long, min_votes long, max_shift long",
    )
    hash_ngrams = partial(_extract_ngrams, {pattern.k for pattern in patterns})
    span_bounds = F.min("start").alias("start"), F.max("end").alias("end")
    diagonals_df = (
        map_chunks(texts, hash_ngrams, "doc_id long, k long, grams array<long>")
        .select("doc_id", "k", F.posexplode("grams").alias("start", "gram"))
        .join(prepare_join_side(template_index_df), "gram")
        .withColumn("diagonal", F.col("start") - F.col("place"))
        .withColumn("end", F.col("start") + F.col("k"))
        .groupBy("doc_id", "template", "diagonal", "min_votes", "max_shift")
        .agg(F.count("*").alias("votes"), *span_bounds)
    )
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    is_band_start = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "max_shift"
    )
    return (
        diagonals_df.withColumn("band", F.count_if(is_band_start).over(window))
        .groupBy("doc_id", "template", "band", "min_votes")
        .agg(F.sum("votes").alias("votes"), *span_bounds)
        .where("votes >= min_votes")
    )


def _verify_spans(
    patterns: list[_Pattern], spans: list[tuple[int, int, list[bytes]]]
) -> list[tuple]:
    """Return the verified matches among one document's (template index, start, words) spans.

    Licences share a lot of wording, so only the best of any overlapping fuzzy matches is kept.
    """
    exact_matches = []
    fuzzy_candidates = []
    fuzzy_matches = []
    for template_id, start, words in spans:
        pattern = patterns[template_id]
        *blocks, _ = SequenceMatcher(
            None, words, pattern.words, False
        ).get_matching_blocks()
        n_matched = sum(block.size for block in blocks)
        if n_matched >= pattern.min_words:
            match_start = start + blocks[0].a
            match_end = start + blocks[-1].a + blocks[-1].size
            match = (
                match_start,
                match_end,
                template_id,
                pattern.label,
                n_matched / len(pattern.words),
            )
            if pattern.exact:
                exact_matches.append(match)
            else:
                fuzzy_candidates.append((len(pattern.words) - 2 * n_matched, match))
    for _, match in sorted(fuzzy_candidates):
        if all(match[1] <= other[0] or other[1] <= match[0] for other in fuzzy_matches):
            fuzzy_matches.append(match)
    return sorted(exact_matches + fuzzy_matches)


def _verify_batch(
    patterns: list[_Pattern], texts: pa.Array, voted: pa.ListArray
) -> pa.StructArray:
    words = split_words(texts, ALPHANUMERIC, lower=True)

    def extract_span(offset: int, template: int, start: int, end: int) -> tuple:
        word_slice = slice(offset + start, offset + end)
        byte_ranges = zip(
            words.starts[word_slice].tolist(),
            words.ends[word_slice].tolist(),
            strict=True,
        )
        return (
            template,
            start,
            [words.data[byte_start:byte_end] for byte_start, byte_end in byte_ranges],
        )

    matches = [
        (
            _verify_spans(patterns, [extract_span(offset, **span) for span in spans])
            if spans
            else []
        )
        for offset, spans in zip(
            words.offsets[:-1].tolist(), voted.to_pylist(), strict=True
        )
    ]
    return pa.array(
        zip(matches, words.counts().tolist(), strict=True), _VERIFICATION_TYPE
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    k: int = 3,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Match templates against each document's full text, ignoring punctuation, layout and ASCII case.

    Words are runs of ASCII letters, digits and non-ASCII characters. A match's `similarity` is the
    fraction of the template's words it contains in order. Every occurrence of an exact template is
    reported. Among overlapping fuzzy matches, the one with the highest score (matched minus missing
    words) is kept, with ties going to the earliest. Null and empty texts have no words or matches.

    Returns the documents with `n_words` and `licenses`, an array of matches sorted by `start`. Each
    match has `start` and `end` word offsets, a `template` index, a `label` and a `similarity`.
    Invalid rows and duplicate ids are handled according to the package conventions.
    """
    if not templates or k < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "need a template, k of at least 1 and min_similarity in (0, 1]"
        )
    patterns = [_Pattern.of(template, k, min_similarity) for template in templates]

    @F.arrow_udf(from_arrow_type(_VERIFICATION_TYPE))
    def verify_udf(texts: pa.Array, voted: pa.Array) -> pa.Array:
        return apply_in_chunks(partial(_verify_batch, patterns), texts, voted)

    docs = deduplicate_by_id(docs)
    spans_df = _find_candidate_spans(
        docs.select("doc_id", sanitised_text()), patterns
    ).groupBy("doc_id")
    spans_df = spans_df.agg(
        F.collect_list(F.struct("template", "start", "end")).alias("licenses")
    )
    verified_df = join_side_table(docs, spans_df).withColumn(
        "licenses", verify_udf(sanitised_text(), "licenses")
    )
    return verified_df.withColumns(
        {name: F.col("licenses")[name] for name in ("licenses", "n_words")}
    )
