"""Connected components of a graph of ids, in a logarithmic number of Spark jobs.

Each iteration sets every node's parent to its smallest neighbour, shortcuts the node to its
grandparent, and redirects all other edges to their endpoints' parents (Liu and Tarjan, 2019).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import prepare_join_side
from shelfcast.storage.scratch import materialize


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract the (`high`, `low`) edges once, shortening paths while preserving connectivity."""
    parents = prepare_join_side(
        edges.groupBy("high").agg(F.min("low").alias("high_parent"))
    )
    joined = edges.join(parents, "high").join(
        parents.toDF("low", "low_parent"), "low", "left"
    )
    is_parent_edge = F.col("low") == F.col("high_parent")
    endpoints = (
        F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent")),
        F.coalesce("low_parent", "low"),
    )
    return (
        joined.groupBy(
            F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
        )
        .agg(
            F.bool_or(~is_parent_edge | F.col("low_parent").isNotNull()).alias("moved")
        )
        .filter("high != low")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `id` and `component_id` (the smallest reachable id) for a two-column edge list.

    The smallest node of each component is omitted from the result.
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = materialize(_contract_edges(edges.filter("high != low")))
    while not edges.filter("moved").isEmpty():
        edges = materialize(_contract_edges(edges))
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
