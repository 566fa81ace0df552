"""Build verified similarity links and connected components from the buckets of any LSH scheme.

Candidate pairs are never materialized as rows: a group of near-duplicates has a quadratic number of
pairs, and each pair appears in many buckets. Instead:

1. Exact duplicates are collapsed into one *representative* with a copy count.
2. Each representative that shares a bucket is assigned to a *group*, keyed by the minimum id across
   its buckets. Near-duplicates mostly share a group. Large groups are split into bounded *blocks*.
3. A *tile* is a pair of blocks. Each representative is replicated to the tiles that pair its block
   with the blocks of its candidate groups (those it shares a bucket with), so every candidate pair
   falls in exactly one tile, however many buckets it shares.
4. A task runs the exact comparison within each tile. It emits a link count and one edge per member,
   which is enough to preserve the tile's connected components.

A group with many blocks (a *crowd*) would need a quadratic number of tiles. When counting links, we
compare only the pairs that cannot be decided from their distances to its centre (see `crowds`).
Computing only the components is cheaper still. A first pass compares each block with just the first
block of each group, which connects almost all near-duplicates in linear time. A second pass covers
the remaining pairs, skipping those already in the same large component.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays, crowds
from shelfcast.llm.components import connected_components
from shelfcast.llm.frames import join_side_table, prepare_join_side
from shelfcast.storage.scratch import materialize

BLOCK_ROWS = 256
BLOCK_BYTES = 3 << 19
SHEET_BYTES = BLOCK_BYTES // 4

# Up to this many blocks, comparing all of a group's tiles is cheaper than distance-based pruning.
MAX_TILED_BLOCKS = 3


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the members of each non-singleton `bucket`, with its minimum id as `lowest`."""
    exploded = representatives.select(
        "id", "n_copies", "load", F.explode("buckets").alias("bucket")
    )
    id_ranges = exploded.groupBy("bucket").agg(
        F.min("id").alias("lowest"), F.max("id").alias("highest")
    )
    shared_buckets = id_ranges.filter("lowest < highest").drop("highest")
    return materialize(join_side_table(exploded, shared_buckets, "bucket", "inner"))


def _assign_blocks(members: DataFrame, grouped: DataFrame) -> DataFrame:
    """Assign each representative a block (`home`) and collect its candidate groups (`met`).

    `grouped` must have a `group` column and should already be materialized.
    """
    block_counts = prepare_join_side(
        grouped.groupBy("group").agg(F.ceil(F.sum("load") / BLOCK_BYTES).alias("n"))
    )
    grouped = grouped.join(block_counts, "group")

    members = members.select("id", "bucket")
    bucket_groups = (
        members.join(grouped, "id").select("bucket", "group", "n").distinct()
    )
    candidate_groups = join_side_table(
        members, bucket_groups, "bucket", "inner"
    ).groupBy("id")
    candidate_groups = candidate_groups.agg(
        F.collect_set(F.struct("group", "n")).alias("met")
    )
    block = F.struct("group", F.pmod(F.xxhash64("id"), "n").alias("number"))
    return grouped.join(candidate_groups, "id").select(
        "id", "n_copies", "load", block.alias("home"), "met"
    )


def _tiles(contents: DataFrame, itineraries: DataFrame) -> DataFrame:
    other_block = F.struct("group", "number")
    tile_key = F.array(
        F.least("home", other_block), F.greatest("home", other_block)
    ).cast("string")
    side = (
        F.when(F.col("home") < other_block, -1)
        .when(F.col("home") > other_block, 1)
        .otherwise(0)
    )
    return (
        join_side_table(contents, itineraries, "id", "inner")
        .select("*", F.inline("met"))
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .select(
            tile_key.alias("tile"),
            side.alias("side"),
            "id",
            "n_copies",
            "load",
            "content",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "id")
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch tile-sorted rows at tile boundaries. Most tiles are one pair, so they share a batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile_starts = arrays.run_offsets(arrays.factorize(rows["tile"])[0])[:-1]
        batch_ids = (
            arrays.sizes_to_offsets(rows["load"].to_numpy())[tile_starts] // SHEET_BYTES
        )
        boundaries = tile_starts[arrays.run_offsets(batch_ids)[:-1]].tolist()
        yield from (rows[start:end] for start, end in pairwise(boundaries))
        pending = [rows[boundaries[-1] :]]
    yield from pending


def _compare_tiles(
    metric: crowds.Metric, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        ids, n_copies, sides = (
            batch[name].to_numpy() for name in ("id", "n_copies", "side")
        )
        tile_ids, _ = arrays.factorize(batch["tile"])
        # Members of the same block are compared only in its diagonal tile, where `side` is 0.
        pair_mask = (tile_ids[:, None] == tile_ids) & (sides[:, None] == -sides)
        adjacency = metric.similar(batch["content"]) & pair_mask
        np.fill_diagonal(adjacency, False)
        links = {
            "id": ids,
            "n_links": adjacency @ n_copies,
            "lowest": ids[_component_roots(adjacency)],
        }
        yield pa.record_batch(links).filter(adjacency.any(axis=1))


def _verify_candidates(
    items: DataFrame, metric: crowds.Metric, itineraries: DataFrame
) -> DataFrame:
    tiles = _tiles(items, itineraries)
    compare = partial(_compare_tiles, metric)
    return materialize(tiles.mapInArrow(compare, "id long, n_links long, lowest long"))


def _count_links(
    items: DataFrame, metric: crowds.Metric, members: DataFrame, grouped: DataFrame
) -> DataFrame:
    """Return partial `n_links` counts per representative, with edges that preserve connectivity."""
    grouped = materialize(grouped)
    group_sizes = grouped.groupBy("group").agg(
        F.ceil(F.sum("load") / BLOCK_BYTES).alias("n_blocks")
    )
    large_groups = group_sizes.filter(F.col("n_blocks") > MAX_TILED_BLOCKS)
    if large_groups.isEmpty():
        return _verify_candidates(items, metric, _assign_blocks(members, grouped))

    crowd_id = F.col("group").alias("crowd")
    block_id = F.pmod(F.xxhash64("id"), "n_blocks")
    crowd_members = join_side_table(grouped, large_groups, "group", "inner")
    crowd_members = crowd_members.select(
        "id", crowd_id, "n_blocks", block_id.alias("block")
    )
    with_shells = grouped.join(
        crowds.assign_shells(items, crowd_members, metric), "id", "left"
    )
    shell = F.coalesce("shell", F.lit(crowds.OUTER_SHELL)).alias("shell")
    with_shells = materialize(
        with_shells.withColumn("group", F.struct(crowd_id, shell)).drop("shell")
    )

    def needs_comparison(candidate: Column) -> Column:
        group = F.col("home.group")
        return (candidate.group.crowd != group.crowd) | ~crowds.is_guaranteed_match(
            candidate.group.shell, group.shell
        )

    remaining = _assign_blocks(members, with_shells).withColumn(
        "met", F.filter("met", needs_comparison)
    )
    verified_links = _verify_candidates(
        items, metric, remaining.filter(F.size("met") > 0)
    )
    return verified_links.union(
        crowds.build_guaranteed_links(with_shells.select("id", "n_copies", "group.*"))
    )


def _find_spanning_links(
    items: DataFrame, metric: crowds.Metric, members: DataFrame, grouped: DataFrame
) -> DataFrame:
    """Return a subset of the links between representatives with the same connected components."""
    verify = partial(_verify_candidates, items, metric)
    is_first_block = F.col("home.number") == 0
    assignments = materialize(_assign_blocks(members, materialize(grouped)))
    first_blocks = F.transform("met", lambda x: x.withField("n", F.lit(1).cast("long")))
    rest = assignments.filter(~is_first_block)
    links = verify(
        assignments.filter(is_first_block).union(rest.withColumn("met", first_blocks))
    )
    if rest.isEmpty():
        return links

    # Give each large component its own group. Doing so for small ones would underfill blocks.
    rest = rest.join(connected_components(links.select("id", "lowest")), "id", "left")
    rest = rest.withColumn("component_id", F.coalesce("component_id", "id"))
    component_flags = rest.groupBy("component_id").agg(
        (F.sum("load") > BLOCK_BYTES).alias("connected")
    )
    group_id = F.when(F.col("connected"), F.col("component_id")).otherwise(
        F.col("home.group")
    )
    group = F.struct(group_id.alias("name"), "connected").alias("group")
    regrouped = join_side_table(rest, component_flags, "component_id").select(
        "id", "n_copies", "load", group
    )

    unresolved_groups = F.filter(
        "met", lambda x: ~x.group.connected | (x.group != F.col("home.group"))
    )
    remaining = _assign_blocks(members, materialize(regrouped)).withColumn(
        "met", unresolved_groups
    )
    return links.union(verify(remaining.filter(F.size("met") > 0)))


def link_similar(
    items: DataFrame,
    fingerprint: Column,
    n_bytes: Column,
    buckets: Column,
    metric: crowds.Metric,
    count_links: bool = True,
) -> DataFrame:
    """Link the items (`id`, `content`) that share a bucket and pass the exact comparison.

    The column arguments are derived from the content: a digest that identifies exact duplicates,
    the content size, and an array of bucket hashes. An item with no buckets is never linked, even
    to its exact duplicates.

    Returns each item's `id`, its `n_links` to other items (only if `count_links` is set), and
    `component_id`, the minimum id in its connected component.
    """
    # A minimum size per row bounds a block's row count as well as its size in bytes.
    clamped_bytes = F.least(
        F.greatest(n_bytes, F.lit(BLOCK_BYTES // BLOCK_ROWS)), F.lit(BLOCK_BYTES)
    )
    representatives = materialize(
        items.withColumns(
            {"fingerprint": fingerprint, "load": clamped_bytes, "buckets": buckets}
        )
        .groupBy("fingerprint", "load", "buckets")
        .agg(F.min("id").alias("id"), F.count("*").alias("n_copies"))
    ).filter(F.size("buckets") > 0)

    members = _bucket_members(representatives)
    grouped = members.groupBy("id", "n_copies", "load").agg(
        F.min("lowest").alias("group")
    )
    links = (_count_links if count_links else _find_spanning_links)(
        items, metric, members, grouped
    )
    links_by_fingerprint = (
        representatives.join(
            links.groupBy("id").agg(F.sum("n_links").alias("n_others")), "id", "left"
        )
        .withColumn("n_links", F.col("n_copies") - 1 + F.coalesce("n_others", F.lit(0)))
        .filter("n_links > 0")
        .join(connected_components(links.select("id", "lowest")), "id", "left")
        .select(
            "fingerprint",
            "n_links",
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    item_fingerprints = items.select("id", fingerprint.alias("fingerprint"))
    linked = join_side_table(
        item_fingerprints, links_by_fingerprint, "fingerprint"
    ).select(
        "id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    return linked if count_links else linked.drop("n_links")
