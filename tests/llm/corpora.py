"""Small corpora for the tests. All texts are synthetic."""

from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession

from shelfcast.storage.scratch import create_small_dataframe


def generate_words(seed: object, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate words with a Zipf-like distribution: a few are very frequent and most are rare."""
    rng = Random(str(seed))
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(n_words)]


def documents(spark: SparkSession, texts: Mapping[int, str | None] | list) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(3)


def by_id(frame: DataFrame, key: str = "doc_id") -> dict:
    rows = frame.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows), "an id has several rows"
    return rows_by_id


def compute_degrees_and_components(
    ids: Iterable[int], pairs: Iterable[tuple[int, int]]
) -> dict[int, tuple]:
    """Map each node to its degree and the minimum ID in its connected component, using DFS."""
    neighbours = {node: set() for node in ids}
    for src, dst in pairs:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    result = {}
    for component_id in sorted(neighbours):
        stack = [component_id]
        while stack:
            if (node := stack.pop()) not in result:
                result[node] = len(neighbours[node]), component_id
                stack += neighbours[node]
    return result
