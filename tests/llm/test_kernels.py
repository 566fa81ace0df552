"""The algorithms that run inside tasks, against plain versions of themselves."""

import os
import re
from collections import Counter
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import bloom, tokens
from shelfcast.llm.arrays import splitmix64
from shelfcast.llm.best_fit import best_fit_decreasing
from shelfcast.llm.calibration import PlattScaling, sigmoid
from shelfcast.llm.cross_polytope import CrossPolytopeHash, hadamard
from shelfcast.llm.jaccard import Banding, band_hashes
from shelfcast.llm.segments import ExtremeValueLaw, Segment, maximal_segments
from shelfcast.llm.text import rolling_hashes, split_words
from shelfcast.llm.wand import SCORE_STEP, Bm25, Searcher, Shard, term_counts
from tests.llm.corpora import generate_words

TEXT_FRAGMENTS = [
    *"abAÉé'.,!|_-1 \t\n\r\x0b\x00\x1c\x85 ́ Σİ漢😀",
    *["'s", "<|endoftext|>", "longerthaneightbytes", "  "],
]
text_strategy = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
texts = st.lists(text_strategy, min_size=1, max_size=5)


@given(texts, st.integers(1, 4))
@settings(deadline=None)
def test_window_hashes_are_equal_exactly_for_equal_words(texts, width):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    words = split_words(pa.array(texts))
    assert words.strings().to_pylist() == sum(expected, [])

    hashes, offsets = rolling_hashes(words.hashes(), words.offsets, width)
    windows = [
        [tuple(x[i : i + width]) for i in range(len(x) - width + 1)] for x in expected
    ]
    assert np.diff(offsets).tolist() == [len(each) for each in windows]
    pairs = set(zip(hashes.tolist(), sum(windows, []), strict=True))
    assert len(pairs) == len(set(hashes.tolist())) == len(set(sum(windows, [])))


def test_words_that_differ_only_in_the_order_of_their_parts_hash_differently():
    parts = ["aaaaaaaa", "bbbbbbbb", "cccccccc", "\x00"]
    words = {a + b + c for a in parts for b in parts for c in [*parts, ""]}
    assert len(set(split_words(pa.array([" ".join(words)])).hashes())) == len(words)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    definition = Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    encoder = tokens.Encoder(definition)
    assert encoder.caches_words == request.param.startswith("word")
    return encoder, Tokenizer.from_str(definition)


def assert_matches_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(texts)
@settings(deadline=None, max_examples=300)
def test_encoder_gives_the_ids_of_the_tokenizer(encoders, texts):
    assert_matches_tokenizer(*encoders, texts)


def test_encoder_stays_right_when_its_cache_overflows(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_SLOTS", 16)
    monkeypatch.setattr(tokens, "CACHE_IDS", 500)
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    encoders = tokens.Encoder(definition), Tokenizer.from_str(definition)
    for seed in range(20):
        assert_matches_tokenizer(*encoders, [" ".join(generate_words(seed, 80))])


@given(
    st.integers(1, 70).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_segment_tree_finds_the_bins_of_a_linear_search(case):
    capacity, sizes = case
    rooms = []
    for size in sorted(sizes, reverse=True):
        room = min((room for room in rooms if room >= size), default=None)
        rooms.append(
            (capacity if room is None else rooms.pop(rooms.index(room))) - size
        )

    bins, offsets = best_fit_decreasing(np.array(sizes, int), capacity)
    assert sorted(capacity - np.bincount(bins, sizes)) == sorted(rooms)
    filled = Counter()
    for number, offset, size in sorted(zip(bins, offsets, sizes, strict=True)):
        assert offset == filled[number]
        filled[number] += size


@given(st.lists(st.sampled_from([-5, -3, -1, 1, 2, 4]), max_size=25))
def test_linear_scan_finds_the_maximal_segments_of_the_definition(scores):
    totals = [0, *accumulate(scores)]
    better_than_parts = [
        (start, end)
        for start, end in combinations(range(len(totals)), 2)
        if totals[start] < totals[end]
        and all(
            totals[start] < inner < totals[end] for inner in totals[start + 1 : end]
        )
    ]
    expected = [
        (start, end)
        for start, end in better_than_parts
        if sum(a <= start and end <= b for a, b in better_than_parts) == 1
    ]
    rises = [
        Segment(n, n + 1, totals[n], totals[n + 1])
        for n, x in enumerate(scores)
        if x > 0
    ]
    assert [segment[:2] for segment in maximal_segments(rises)] == expected


def test_extreme_value_law_predicts_the_number_of_high_scores():
    scores = np.random.default_rng(0).exponential(2, 20_000)
    law = ExtremeValueLaw.fit(scores, 1_000_000)
    assert np.exp(-law.surprise(8, 1_000_000)) == pytest.approx(
        (scores >= 8).sum(), rel=0.15
    )


def test_platt_scaling_recovers_a_logistic_curve():
    random = np.random.default_rng(0)
    scores = random.normal(size=20_000)
    fitted = PlattScaling.fit(scores, random.random(20_000) < sigmoid(2 * scores - 1))
    assert fitted == pytest.approx((2, -1), abs=0.1)


def test_twice_filter_misses_no_repeat_and_suspects_few_others():
    hashes = splitmix64(np.arange(40_000))
    places, bits = bloom._locate(
        np.concatenate([hashes, hashes[:500], hashes[:9]]), 10_000
    )
    parts = np.array_split(np.stack([places, bits, np.zeros_like(bits)]), 7, axis=1)
    places, _, words = bloom._merge_filters(
        np.hstack([bloom._merge_filters(part) for part in parts])
    )
    twice = np.zeros(10_000, np.int64)
    twice[places] = words
    assert bloom.might_be_duplicate(twice, hashes[:500]).all()
    assert bloom.might_be_duplicate(twice, hashes[500:]).mean() < 0.01


@pytest.mark.parametrize("recall", [0.7, 0.99])
def test_bands_reach_their_recall_at_the_threshold(recall):
    banding = Banding.for_recall(0.8, recall, 128)
    # Each pair shares 80 of 100 five-word shingles.
    texts = [
        " ".join(f"p{n}w{w}" for w in range(s, s + 94))
        for n in range(2000)
        for s in (0, 10)
    ]
    bands = (
        band_hashes(banding, 5, 0, pa.array(texts))
        .flatten()
        .to_numpy()
        .reshape(2000, 2, -1)
    )
    assert banding.recall(0.8) >= recall
    found = (bands[:, 0] == bands[:, 1]).any(axis=1).mean()
    deviation = (recall * (1 - recall) / 2000) ** 0.5
    assert found == pytest.approx(banding.recall(0.8), abs=3 * deviation)


def test_hadamard_transform_is_orthonormal_and_flat():
    matrix = hadamard(np.eye(16))
    np.testing.assert_allclose(matrix @ matrix.T, np.eye(16))
    np.testing.assert_allclose(np.abs(matrix), 0.25)


@pytest.mark.parametrize("dimension", [3, 64, 100])
def test_cross_polytope_buckets_reach_their_recall_at_the_threshold(dimension):
    hashing = CrossPolytopeHash.for_recall(dimension, 1000, 0.93, 0.99, 3, seed=1)
    trials = np.random.default_rng(7).normal(size=(1000, dimension, 2))
    first, across = np.linalg.qr(trials).Q.transpose(2, 0, 1)

    def share_that_meets(second):
        pairs = zip(hashing.buckets(first), hashing.buckets(second), strict=True)
        return np.mean([not set(a).isdisjoint(b) for a, b in pairs])

    assert share_that_meets(0.93 * first + (1 - 0.93**2) ** 0.5 * across) >= 0.975
    assert share_that_meets(across) <= 0.01


def test_block_maxima_spare_most_documents_and_change_no_result():
    texts = pa.array(
        [" ".join(generate_words(n, 20 + n % 200, 200_000)) for n in range(4000)]
    )
    shard = Shard.build([pa.record_batch({"doc_id": range(4000), "text": texts})])
    idf = np.log1p((4000 - shard.list_sizes + 0.5) / (shard.list_sizes + 0.5))
    pruning, exhaustive = (
        Searcher(shard, shard.terms, idf, Bm25(120, 1.2, 0.75)) for _ in "ab"
    )
    for n in range(0, 200, 10):
        terms = np.searchsorted(shard.terms, term_counts(texts[n : n + 1])[1])
        ids, scores = exhaustive.top(terms, 4000, SCORE_STEP)
        np.testing.assert_equal(
            pruning.top(terms, 5, SCORE_STEP), (ids[:5], scores[:5])
        )
    assert pruning.n_scored < exhaustive.n_scored / 2
