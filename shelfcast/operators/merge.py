"""Idempotent merges of new rows into stored tables.

Each merge atomically commits its rows with an idempotency key, so an interrupted merge leaves the
table unchanged and replayed input is detected and skipped.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.storage import files
from shelfcast.storage.table import IdempotencyKey, Table, get_partition_name

# A ledger partition is compacted when it exceeds this number of parts.
MAX_PARTS = 16

_REVISION = "revision"


def get_affected_partitions(table: Table, rows: DataFrame) -> list | None:
    """Return the distinct partition values in `rows`, or None if the table is unpartitioned."""
    if table.partition_by is None:
        return None
    return sorted(
        row[0] for row in rows.select(table.partition_by).distinct().collect()
    )


def merge_aggregates(
    table: Table,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    idempotency_key: IdempotencyKey,
) -> bool:
    """Merge aggregates by rewriting the affected partitions. Return False if already applied.

    `combine` reduces the union of existing and new rows to one row per key.
    """
    if table.has(idempotency_key):
        return False
    parts = table.parts(get_affected_partitions(table, rows))
    existing_df = table.read_parts(parts)
    table.append(
        combine(existing_df.unionByName(rows.select(existing_df.columns))),
        idempotency_key,
        parts,
    )
    return True


def upsert(
    table: Table, rows: DataFrame, keys: list[str], idempotency_key: IdempotencyKey
) -> bool:
    """Upsert rows into a small table by key. Return False if already applied.

    `rows` is evaluated several times, so it should be cheap to read.
    """
    if table.has(idempotency_key):
        return False
    if table.exists():
        existing_df = table.read(get_affected_partitions(table, rows))
        rows = existing_df.join(rows, keys, "left_anti").unionByName(
            rows.select(existing_df.columns)
        )
    table.replace_partitions(rows, idempotency_key)
    return True


@dataclass(frozen=True)
class Ledger:
    """A merge-on-read table for large datasets with frequent small updates.

    Each appended batch has one row per key. `combine` reduces multiple batches to one row per key.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_latest(cls, table: Table, keys: list[str]) -> "Ledger":
        """Create a ledger that keeps only the latest row for each key."""

        def get_latest_rows(rows: DataFrame) -> DataFrame:
            value_cols = [name for name in rows.columns if name not in keys]
            return rows.groupBy(keys).agg(
                *(F.max_by(c, _REVISION).alias(c) for c in value_cols)
            )

        return cls(
            replace(table, schema=f"{table.schema}, {_REVISION} bigint"),
            get_latest_rows,
        )

    @property
    def root(self) -> str:
        return self.table.root

    def read(
        self, partitions: Iterable | None = None, missing_ok: bool = False
    ) -> DataFrame:
        """Read the current snapshot. Only partitions with multiple parts are shuffled."""
        groups = self._parts_by_partition(partitions)
        uncompacted_parts = [
            part for group in groups if len(group) > 1 for part in group
        ]
        if not uncompacted_parts:
            return self.table.read(partitions, missing_ok).drop(_REVISION)
        compacted_df = self.table.read_parts(
            [group[0] for group in groups if len(group) == 1]
        )
        return compacted_df.unionByName(
            self.combine(self.table.read_parts(uncompacted_parts))
        ).drop(_REVISION)

    def add(self, rows: DataFrame, idempotency_key: IdempotencyKey) -> bool:
        """Append a batch of updates. Return False if already applied."""
        if self.table.has(idempotency_key):
            return False
        self.table.append(
            rows.withColumn(_REVISION, F.lit(self.table.version())), idempotency_key
        )
        groups_to_compact = [
            group for group in self._parts_by_partition() if len(group) > MAX_PARTS
        ]
        self._rewrite(map(self._newest_of_like_size, groups_to_compact))
        return True

    def compact(self) -> Table:
        """Compact all partitions so the returned table's directories can be read directly."""
        self._rewrite(group for group in self._parts_by_partition() if len(group) > 1)
        return self.table

    def _parts_by_partition(
        self, partitions: Iterable | None = None
    ) -> list[list[str]]:
        groups = defaultdict(list)
        for part in self.table.parts(partitions):
            groups[get_partition_name(part)].append(part)
        return list(groups.values())

    def _newest_of_like_size(self, parts: list[str]) -> list[str]:
        """Select the newest parts for size-tiered compaction.

        To limit write amplification, start at the first part that is at most twice the total size
        of all newer parts. If none qualifies, select the last two.
        """
        sizes = [files.size(self.table.spark, f"{self.root}/{part}") for part in parts]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
        )
        return parts[next(eligible_indices, -2) :]

    def _rewrite(self, groups: Iterable[list[str]]) -> None:
        if parts := [part for group in groups for part in group]:
            self.table.append(
                self.combine(self.table.read_parts(parts)), instead_of=parts
            )
