import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import search
from shelfcast.llm.best_fit import best_fit_decreasing, plan_packing
from shelfcast.llm.packing import (
    DEFAULT_VOCABULARY,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from tests.llm.corpora import by_id, documents, generate_words
from tests.support import collect_sorted_rows


def brute_force_ranking(corpus, query_terms, k):
    doc_freq = Counter(term for words in corpus for term in set(words))
    mean_length = sum(map(len, corpus)) / len(corpus)
    scores = {}
    for doc_id, words in enumerate(corpus):
        length_norm = 1.2 * (0.25 + 0.75 * len(words) / mean_length)
        scores[doc_id] = math.fsum(
            math.log1p((len(corpus) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * (2.2 * term_freq / (term_freq + length_norm))
            for term, term_freq in Counter(words).items()
            if term in query_terms
        )
    return sorted((-score, doc_id) for doc_id, score in scores.items() if score > 0)[:k]


def test_search_matches_brute_force_across_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_BYTES", 4000)
    corpus = [
        generate_words("copy", 40) if n % 3 == 0 else generate_words(n, n % 150)
        for n in range(600)
    ]
    queries = [*corpus[::41], ["w1"], ["w4000", "w2"], ["unknown"], []]
    index = search.build_index(documents(spark, [" ".join(words) for words in corpus]))
    assert index.shards.count() > 30

    queries_df = documents(spark, [", ".join(words).upper() for words in queries])
    hits_df = search.search(
        index, queries_df.toDF("query_id", "text"), k=7, block_terms=400
    )
    assert collect_sorted_rows(hits_df, "query_id", "rank", "doc_id", "score") == [
        (query_id, rank, doc_id, pytest.approx(-score, abs=1e-6))
        for query_id, query in enumerate(queries)
        for rank, (score, doc_id) in enumerate(
            brute_force_ranking(corpus, set(query), 7), start=1
        )
    ]


def test_sequence_packing_is_dense_and_lossless(spark):
    texts = [" ".join(generate_words(n, n * n % 53)) for n in range(500)] + [
        "a " * 127,
        "a " * 128,
        None,
    ]
    pieces_df = pack_documents(
        documents(spark, texts), max_tokens=128, shard_pieces=200
    )
    sequences = by_id(assemble_sequences(pieces_df), "sequence_id")

    restored_tokens = defaultdict(list)
    for piece in pieces_df.orderBy("doc_id", "piece").collect():
        token_bytes = sequences[piece.sequence_id].ids[
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
        assert (token_bytes, zlib.crc32(token_bytes)) == (piece.ids, piece.ids_crc32)
        assert piece.start == len(restored_tokens[piece.doc_id]) == 128 * piece.piece
        restored_tokens[piece.doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]
    assert restored_tokens == dict(enumerate(expected))

    lengths = [len(sequence.ids) // 4 for sequence in sequences.values()]
    assert max(lengths) == 128
    assert sum(lengths) == sum(map(len, expected)) > 0.96 * 128 * len(lengths)


def test_sharded_packing_matches_global_best_fit(spark):
    pieces_df = spark.range(600).selectExpr(
        "id DIV 2 AS doc_id",
        "INT(id % 2) AS piece",
        "1 + PMOD(XXHASH64(id), 64) AS length",
    )
    placements = place_pieces(pieces_df, 64, 50).orderBy("doc_id", "piece").toPandas()
    bins, offsets = best_fit_decreasing(placements["length"].to_numpy(), 64)
    assert len(placements) == 600
    assert np.array_equal(
        [placements["sequence_id"], placements["offset"]], [bins, offsets]
    )


def test_packing_plan_from_histogram_matches_best_fit_decreasing():
    rng = np.random.default_rng(0)
    for capacity in rng.integers(1, 100, 400).tolist():
        candidate_sizes = rng.integers(1, capacity + 1, rng.integers(1, 30))
        sizes = np.sort(rng.choice(candidate_sizes, rng.integers(300)))[::-1]
        placements = plan_packing(Counter(sizes.tolist()), capacity).place(
            np.arange(len(sizes))
        )
        assert np.array_equal(placements, best_fit_decreasing(sizes, capacity))
