"""Count links within a cluster of near-duplicates (a `crowd`) without pairwise comparisons.

Each member's exact distance to the cluster centre is computed once and bucketed into a distance
band (a `shell`). By the triangle inequality, two members match if their distances sum to at most
`Metric.reach`. Entire pairs of shells are therefore guaranteed to match, and their link counts can
be derived from the shell sizes.
"""

import pickle
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import join_side_table, prepare_join_side
from shelfcast.storage.scratch import materialize

# Shell n ends at reach * n / OUTER_SHELL. The outer shell is unbounded and guarantees no matches.
# Finer shells would skip a few more comparisons, but each adds a partly filled block to the tiles.
OUTER_SHELL = 4

# Well above floating-point error in the distances, so rounding cannot cause a false match.
DISTANCE_MARGIN = 1e-6


class Metric(Protocol):
    """An exact similarity test with a triangle-inequality bound through any reference point."""

    @property
    def reach(self) -> float:
        """The maximum sum of two items' distances to a common point that guarantees a match."""

    def similar(self, contents: pa.Array) -> np.ndarray:
        """Return the symmetric Boolean matrix of pairwise matches."""

    def centre(self, contents: pa.Array) -> Any:
        """Return a point near most items. The choice affects performance, not correctness."""

    def distances(self, centre: Any, contents: pa.Array) -> np.ndarray:
        """Return each item's distance to `centre`."""


def is_guaranteed_match(shell: Column, other_shell: Column) -> Column:
    """Check whether all pairs across two shells of the same cluster are guaranteed to match."""
    return shell + other_shell <= OUTER_SHELL


def shell_numbers(distances: np.ndarray, max_distance: float) -> np.ndarray:
    upper_bounds = max_distance * np.arange(1, OUTER_SHELL) / OUTER_SHELL
    return 1 + np.searchsorted(upper_bounds, distances + DISTANCE_MARGIN)


def assign_shells(items: DataFrame, members: DataFrame, metric: Metric) -> DataFrame:
    """Return the `id` and `shell` of each cluster member.

    Each member belongs to one `block` of the `n_blocks` in its `crowd`. Blocks are random subsets
    of bounded size, so the first block is enough to estimate the centre.
    """

    def find_centre(block: pa.Table) -> pa.Table:
        centre = metric.centre(block.sort_by("id")["content"].combine_chunks())
        cluster = block.select(["crowd", "n_blocks"])[:1]
        return cluster.append_column("centre", pa.array([pickle.dumps(centre)]))

    def compute_shells(block: pa.Table, centres: pa.Table) -> pa.Table:
        distances = np.full(len(block), np.inf)
        if len(block) and len(centres):
            centre = pickle.loads(centres["centre"][0].as_py())
            distances = metric.distances(centre, block["content"].combine_chunks())
        return pa.table(
            {"id": block["id"], "shell": shell_numbers(distances, metric.reach)}
        )

    blocks = join_side_table(items, members, "id", "inner")
    first_blocks = blocks.filter("block = 0").groupBy("crowd")
    centres = first_blocks.applyInArrow(
        find_centre, "crowd long, n_blocks long, centre binary"
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    centres = materialize(centres).withColumn("block", block_ids)
    cogrouped = blocks.groupBy("crowd", "block").cogroup(
        centres.groupBy("crowd", "block")
    )
    return cogrouped.applyInArrow(compute_shells, "id long, shell long")


def build_guaranteed_links(members: DataFrame) -> DataFrame:
    """Return `id`, `n_links` and one edge target (`lowest`) for members with guaranteed matches.

    Expects columns `id`, `n_copies`, `crowd` and `shell`. Any member with a guaranteed match also
    matches the smallest id in the innermost shell, which is used as the edge target.
    """
    members = members.filter(F.col("shell") < OUTER_SHELL)
    shells = members.groupBy("crowd", "shell").agg(F.sum("n_copies"), F.min("id"))
    other_shells = shells.toDF("crowd", "other", "size", "first")
    shell_matches = (
        shells.select("crowd", "shell")
        .join(other_shells, "crowd")
        .filter(is_guaranteed_match(F.col("shell"), F.col("other")))
        .groupBy("crowd", "shell")
        .agg(F.sum("size").alias("size"), F.min_by("first", "other").alias("lowest"))
    )
    n_self_links = F.when(
        is_guaranteed_match(F.col("shell"), F.col("shell")), F.col("n_copies")
    ).otherwise(0)
    linked = members.join(prepare_join_side(shell_matches), ["crowd", "shell"])
    return linked.select(
        "id", (F.col("size") - n_self_links).alias("n_links"), "lowest"
    )
