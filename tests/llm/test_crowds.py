"""Tests for exact link counts and comparison cost in large near-duplicate clusters."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import crowds, linking
from shelfcast.llm.embeddings import AngularDistance
from shelfcast.llm.jaccard import JaccardDistance, jaccard_join
from tests.llm.corpora import (
    by_id,
    documents,
    compute_degrees_and_components,
    generate_words,
)
from tests.llm.test_deduplication import brute_force_similarity_join, cluster_vectors


@pytest.fixture
def tile_rows(monkeypatch):
    """Reduce the block size and record the input row count of each tiled comparison."""
    monkeypatch.setattr(linking, "BLOCK_ROWS", 16)
    original_tiles, row_counts = linking._tiles, []

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(linking, "_tiles", tiles_spy)
    return row_counts


def cluster_texts(spark, corpus):
    rows_by_id = by_id(
        jaccard_join(documents(spark, [" ".join(words) for words in corpus]))
    )
    return {n: (row.n_links, row.class_id) for n, row in rows_by_id.items()}


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    omissions=st.lists(
        st.sets(st.integers(1, 23), max_size=8), min_size=2, max_size=12
    ),
    threshold=st.sampled_from([0.25, 0.5, 0.75, 0.8, 1.0]),
)
def test_guaranteed_matches_meet_similarity_threshold(omissions, threshold):
    texts = pa.array(
        [" ".join(str(n) for n in range(24) if n not in omit) for omit in omissions]
    )
    metric = JaccardDistance(1, threshold)
    shells = crowds.shell_numbers(
        metric.distances(metric.centre(texts), texts), metric.reach
    )
    assert metric.similar(texts)[
        crowds.is_guaranteed_match(shells[:, None], shells)
    ].all()


def test_disjoint_texts_are_assigned_to_outer_shell():
    metric = JaccardDistance(5, 0.8)
    texts = pa.array(["a", "b", "c"])
    shells = crowds.shell_numbers(
        metric.distances(metric.centre(texts), texts), metric.reach
    )
    assert shells.tolist() == [crowds.OUTER_SHELL] * 3


def test_distance_to_centre_is_infinite_on_group_or_dimension_mismatch():
    rows = [
        ("a", [3.0, 0.0]),
        ("a", [-1.0, 0.0]),
        ("b", [1.0, 0.0]),
        ("a", [1.0, 0.0, 0.0]),
    ]
    contents = pa.array([{"group": group, "vector": vector} for group, vector in rows])
    metric = AngularDistance(0.93)
    centre = metric.centre(contents)
    assert metric.distances(centre, contents).tolist() == [0, np.pi, np.inf, np.inf]
    assert metric.distances(centre, contents[2:]).tolist() == [np.inf, np.inf]


def test_dense_text_cluster_links_are_counted_without_pairwise_comparisons(
    spark, tile_rows
):
    rng, corpus = Random(0), []
    for n in range(2000):
        corpus.append([f"c{position}" for position in range(150)])
        corpus[-1][rng.randrange(150)] = f"own{n}"
    corpus += corpus[:50]
    assert cluster_texts(spark, corpus) == dict.fromkeys(range(2050), (2049, 0))
    assert tile_rows == [0]


@pytest.mark.usefixtures("no_broadcasts")
def test_clusters_with_outliers_and_duplicates_match_brute_force(spark, tile_rows):
    rng = Random(1)
    corpus = [generate_words(n, 60) for n in range(10)]
    for n in range(400):
        edited = [f"c{position + 20 * (n % 2)}" for position in range(300)]
        for _ in range(rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 7])):
            edited[rng.randrange(300)] = f"own{n}"
        corpus += [edited] * (1 + 2 * (n % 25 == 0))
    rng.shuffle(corpus)
    assert cluster_texts(spark, corpus) == brute_force_similarity_join(corpus)
    assert sum(tile_rows) > 0


def test_dense_vector_cluster_is_compared_only_with_outliers(spark, tile_rows):
    rng = np.random.default_rng(0)
    noise_scale = np.where(np.arange(1500) % 250 == 249, 0.36, 0.08)[:, None]
    vectors = np.ones(48) + noise_scale * rng.normal(size=(1500, 48))
    normed = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = np.argwhere(np.triu(normed @ normed.T >= 0.93, 1))

    actual = cluster_vectors(spark, [(vector, 1) for vector in vectors.tolist()])
    assert actual == compute_degrees_and_components(range(1500), links.tolist())
    assert 0 < sum(tile_rows) < 5 * len(vectors)
