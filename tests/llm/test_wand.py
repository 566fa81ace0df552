"""Tests for batched WAND search on a single shard. All texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import arrays, wand
from shelfcast.llm.wand import SCORE_STEP, Bm25, Searcher, Shard, term_counts
from tests.llm.corpora import generate_words

N_DOCS, K = 301, 5


@pytest.mark.parametrize("trailing_scores", [0, 10 * N_DOCS, 1 << 22])
def test_batched_queries_with_shared_bounds_return_exact_top_k(
    monkeypatch, trailing_scores
):
    monkeypatch.setattr(wand, "MAX_TRAILING_SCORES", trailing_scores)
    monkeypatch.setattr(wand, "QUERIES_PER_STEP", 7)
    texts = pa.array(
        [" ".join(generate_words(n % 200, n % 100)) for n in range(N_DOCS)]
    )
    shard = Shard.build([pa.record_batch({"doc_id": range(N_DOCS), "text": texts})])
    idf = np.log1p(N_DOCS / shard.list_sizes)
    bm25 = Bm25(50, 1.2, 0.75)
    posting_terms = arrays.group_indices(arrays.sizes_to_offsets(shard.list_sizes))
    posting_scores = bm25.scores(
        idf[posting_terms], shard.counts, shard.lengths[shard.docs]
    )

    queries = [
        np.searchsorted(shard.terms, term_counts(texts[n : n + 1])[1])
        for n in range(60)
    ]
    expected = []
    for terms in queries:
        scores = np.bincount(
            shard.docs, posting_scores * np.isin(posting_terms, terms), N_DOCS
        )
        top_indices = np.lexsort((shard.doc_ids, -scores))[
            : min(K, np.count_nonzero(scores))
        ]
        expected.append((shard.doc_ids[top_indices], scores[top_indices]))

    searcher = Searcher(shard, shard.terms, idf, bm25)
    tightest_thresholds = [
        scores[-1] if len(scores) else SCORE_STEP for _, scores in expected
    ]
    for thresholds in ([SCORE_STEP] * len(queries), tightest_thresholds):
        np.testing.assert_equal(
            list(searcher.top_of_each(queries, K, thresholds)), expected
        )
