from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import jaccard, linking, packed
from shelfcast.llm.components import connected_components
from shelfcast.llm.embeddings import near_duplicate_vectors
from shelfcast.llm.lines import drop_repeated_lines, find_candidate_lines
from shelfcast.llm.substrings import remove_repeated_substrings
from shelfcast.storage.scratch import create_small_dataframe
from tests.llm.corpora import (
    by_id,
    documents,
    compute_degrees_and_components,
    generate_words,
)
from tests.support import collect_sorted_rows, spark_settings


def test_records_are_bucketed_by_key_across_multiple_shuffles(spark):
    buckets = packed.Buckets(11, fan_out=3)

    def pack_batches(batches):
        return (
            buckets.pack(np.stack([x["id"].to_numpy() % 97, x["id"]])) for x in batches
        )

    def sum_by_key(records):
        keys, key_indices = np.unique(records[0], return_inverse=True)
        return pa.record_batch(
            {"key": keys, "total": np.bincount(key_indices, records[1])}
        )

    packed_df = spark.range(-5000, 5000, numPartitions=4).mapInArrow(
        pack_batches, packed.PACKED_SCHEMA
    )
    expected = [
        (key, sum(n for n in range(-5000, 5000) if n % 97 == key)) for key in range(97)
    ]
    assert (
        collect_sorted_rows(
            buckets.apply(packed_df, sum_by_key, "key long, total double")
        )
        == expected
    )


LINES = {
    4: "Menu\nfour\n\nÉ",
    1: "one\n  MENU\t\r\nmenu\n\nÉ",
    2: "twice\ntwice\ntwice\n\né",
    3: "menu",
    5: "twice\n",
}


def test_drops_lines_whose_key_meets_min_document_count(spark):
    result_df = drop_repeated_lines(documents(spark, LINES), min_documents=3)
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_lines", "dropped_lines"
    ) == [
        (1, "one\n\nÉ", 5, [1, 2]),
        (2, LINES[2], 5, []),
        (3, "", 1, [0]),
        (4, "four\n\nÉ", 4, [0]),
        (5, "twice\n", 2, []),
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_keeps_first_occurrence_with_saturated_bloom_filter(spark):
    unique_texts = {
        n: "\n".join(f"line {n} {m}" for m in range(50)) for n in range(6, 12)
    }
    result_df = drop_repeated_lines(
        documents(spark, LINES | unique_texts), 2, True, max_filter_bytes=8
    )
    expected = {1: "one\n  MENU\t\r\n\nÉ", 2: "twice\n\né", 3: "", 4: "four\n", 5: ""}
    assert (
        dict(collect_sorted_rows(result_df, "doc_id", "text"))
        == expected | unique_texts
    )


def test_line_deduplication_takes_linear_time_with_downstream_filter(spark):
    long_text = "\n".join(f"footer\nline {n}" for n in range(200_000))
    cleaned_df = drop_repeated_lines(
        documents(spark, [long_text, "footer"]), min_documents=2
    )
    assert collect_sorted_rows(cleaned_df.filter("text <> ''"), "text") == [
        (long_text.replace("footer\n", ""),)
    ]


def test_only_candidate_lines_are_shuffled(spark):
    texts = [
        "\n".join(["footer", *(f"line {n} {m}" for m in range(100))])
        for n in range(100)
    ]
    keys = [
        key
        for (key,) in collect_sorted_rows(
            find_candidate_lines(documents(spark, texts), 1 << 20), "key"
        )
    ]
    assert keys.count(b"footer") == 100
    assert len(keys) < 200


def test_unique_lines_do_not_saturate_broadcast_filter(spark):
    texts = [
        "\n".join([f"pair {n // 2}", *(f"{n} {m}" for m in range(2000))])
        for n in range(100)
    ]
    candidates_df = find_candidate_lines(documents(spark, texts), max_filter_bytes=2048)
    keys = [key for (key,) in collect_sorted_rows(candidates_df, "key")]
    assert sum(key.startswith(b"pair") for key in keys) == 100
    assert len(keys) < 300


def test_repeated_windows_merge_into_maximal_intervals(spark):
    texts = {
        7: "x  a b c\td e f\ny B c d b c d",
        2: "a b c d e f a b c",
        9: " a b c ",
        8: "a b",
        10: "f y B",
    }
    actual = by_id(remove_repeated_substrings(documents(spark, texts), window=3))
    assert {
        n: (x.text, x.n_words, x.n_removed, x.removed) for n, x in actual.items()
    } == {
        2: (texts[2], 9, 0, []),
        7: ("x  y B c d ", 14, 9, [(1, 7), (11, 14)]),
        8: ("a b", 2, 0, []),
        9: (" ", 3, 3, [(0, 3)]),
        10: ("", 3, 3, [(0, 3)]),
    }


@pytest.mark.usefixtures("no_broadcasts")
def test_substring_removal_matches_brute_force_over_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(packed, "RECORDS_PER_BUCKET", 300)
    corpus = {
        (n - 60) * 2**40: generate_words(n % 100, n % 70, vocabulary=9)
        for n in range(120)
    }
    seen, expected = set(), {}
    for doc_id, words in corpus.items():
        windows = [tuple(words[n : n + 4]) for n in range(len(words) - 3)]
        removed = {
            n + m
            for n, window in enumerate(windows)
            if window in seen
            for m in range(4)
        }
        expected[doc_id] = [word for n, word in enumerate(words) if n not in removed]
        seen.update(windows)
    docs = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in reversed(corpus.items())}
    )
    actual = by_id(remove_repeated_substrings(docs, window=4))
    assert {doc_id: row.text.split() for doc_id, row in actual.items()} == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(500, n) for n in range(100, 160)]
        + [(70, 70)]
    )
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]
    expected = compute_degrees_and_components(set(sum(edges, ())), edges)
    result_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    assert collect_sorted_rows(result_df) == sorted(
        (n, root) for n, (_, root) in expected.items() if root != n
    )


def brute_force_similarity_join(corpus):
    lowercased = [[word.lower() for word in words] for words in corpus]
    shingles = [
        {tuple(x[n : n + 5]) for n in range(max(1, len(x) - 4))} for x in lowercased
    ]
    pairs = combinations(range(len(shingles)), 2)
    links = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    return compute_degrees_and_components(range(len(shingles)), links)


@pytest.mark.usefixtures("no_broadcasts")
def test_jaccard_join_matches_brute_force_when_groups_span_many_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 16)
    monkeypatch.setattr(jaccard, "MAX_MATRIX_CELLS", 1000)
    rng, corpus = Random(0), [generate_words(n, 60) for n in range(40)]
    for n in range(150):
        edited = generate_words("hot", 100)
        for _ in range(n % 4):
            edited[rng.randrange(100)] = f"edit{rng.randrange(3)}"
        corpus.append(edited)
    chain = [f"c{n}" for n in range(300)]
    corpus += [chain[start : start + 94] for start in range(0, 100, 10)] + [
        chain[101:195]
    ]
    corpus += [["Too", "short"], ["too", "SHORT"], ["too"], ["la"] * 9, ["la"] * 30]
    rng.shuffle(corpus)

    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        actual = by_id(
            jaccard.jaccard_join(documents(spark, [" ".join(x) for x in corpus]))
        )
    assert {
        n: (row.n_links, row.class_id) for n, row in actual.items()
    } == brute_force_similarity_join(corpus)
    assert all(row.kept == (n == row.class_id) for n, row in actual.items())


def get_class_ids_without_counts(spark, corpus):
    docs = documents(spark, [" ".join(words) for words in corpus])
    result_df = jaccard.jaccard_join(docs, count_links=False)
    assert result_df.columns == ["doc_id", "class_id", "kept"]
    return dict(collect_sorted_rows(result_df, "doc_id", "class_id"))


@pytest.mark.usefixtures("no_broadcasts")
def test_clustering_without_link_counts_preserves_bridge_edges(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 4)
    # Excerpts offset by ten words barely meet the similarity threshold, so each is the only
    # bridge between its neighbours.
    words = [f"c{n}" for n in range(300)]
    corpus = [words[start : start + 104] for start in (*range(0, 70, 10), 75, 85, 100)]
    corpus += [
        [*words[start : start + 104], f"own{n}"]
        for start in (0, 30, 75)
        for n in range(40)
    ]
    corpus += corpus[:3] + [generate_words(n, 60) for n in range(10)]
    Random(0).shuffle(corpus)

    expected = {
        n: class_id for n, (_, class_id) in brute_force_similarity_join(corpus).items()
    }
    assert len(set(expected.values())) == 13
    assert get_class_ids_without_counts(spark, corpus) == expected


def test_clustering_without_link_counts_limits_row_replication_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 16)
    original_tiles, row_counts = linking._tiles, []

    def tiles_spy(*args):
        row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(linking, "_tiles", tiles_spy)
    # The document with the smallest ID shares buckets with the cluster but falls below the
    # similarity threshold.
    base_words = [f"c{n}" for n in range(100)]
    corpus = [base_words[:75], *([*base_words, f"own{n}"] for n in range(2000))]
    assert get_class_ids_without_counts(spark, corpus) == {
        n: min(n, 1) for n in range(len(corpus))
    }
    assert sum(row_counts) < 4 * len(corpus)


def cluster_vectors(spark, rows):
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    vectors_df = create_small_dataframe(
        spark, indexed_rows, "vec_id long, embedding array<double>, label int"
    )
    rows_by_id = by_id(near_duplicate_vectors(vectors_df, within="label"), "vec_id")
    return {n: (row.n_links, row.component_id) for n, row in rows_by_id.items()}


def test_vector_links_have_perfect_precision_and_high_recall(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(200, 48))[np.append(np.arange(600) % 200, [0] * 300)]
    vectors = centres + 0.26 * rng.normal(size=(900, 48))
    labels = rng.integers(2, size=900)
    normed = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = np.argwhere(
        np.triu((normed @ normed.T >= 0.93) & (labels[:, None] == labels), 1)
    )
    expected = compute_degrees_and_components(range(900), links.tolist())

    actual = cluster_vectors(spark, zip(vectors.tolist(), labels.tolist(), strict=True))
    assert all(actual[n][0] <= expected[n][0] for n in expected)
    assert (
        sum(n_links for n_links, _ in actual.values()) >= 0.995 * 2 * len(links) > 1000
    )
    assert np.mean([actual[n] == expected[n] for n in expected]) >= 0.99


def test_vector_components_are_the_same_without_link_counts(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2, 48))[np.arange(400) % 2] + 0.32 * rng.normal(
        size=(400, 48)
    )
    vectors_df = create_small_dataframe(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    expected = collect_sorted_rows(near_duplicate_vectors(vectors_df).drop("n_links"))
    assert 2 < sum(kept for *_, kept in expected) < 300
    assert (
        collect_sorted_rows(near_duplicate_vectors(vectors_df, count_links=False))
        == expected
    )


def test_invalid_or_unlabelled_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        ([1.0, 2.0], 1),
        ([1.0, 2.0], 1),
        ([1e300, 2e300], 1),
        ([1e-300, 2e-300], 1),
    ]
    rows += [([1.0, 2.0], 2), ([1.0, 2.0], None), ([1.0, 2.0], None), ([-1.0, -2.0], 1)]
    rows += [([1.0, 2.0, 0.0], 1)] + [(vector, 1) for vector in invalid_vectors * 2]
    assert cluster_vectors(spark, rows) == {
        n: (3, 0) if n < 4 else (0, n) for n in range(len(rows))
    }
