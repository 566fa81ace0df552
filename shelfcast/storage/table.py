"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old files first, so an interrupted write loses data, and a table
cannot be overwritten while it is being read. Here every write goes to a new folder and is committed
only once a small commit file references it:

    <root>/v000002-5f3a9c1e/date_block_num=33/part-....parquet
    <root>/_commits/000002.json

Spark does not treat these version folders as partitions, so reading the root directly never merges
versions. Exports are meant to be read directly: their single current folder is named like
`version=000002-5f3a9c1e`, and all others have an underscore prefix, which readers skip.

Nothing is ever deleted; `Table.unused_folders` lists what a retention job may remove. A table
supports only one writer at a time.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfcast.storage import files
from shelfcast.storage.formats import PARQUET, FileFormat
from shelfcast.storage.scratch import create_small_dataframe

# A task that reaches this many partitions sorts its remaining rows instead of opening more files.
MAX_OPEN_FILES = 64

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_ANY_FOLDER = re.compile(r"(v|version=|_version-)\d+-[0-9a-f]{8}")
_EXPORT_FOLDER = re.compile(r"version=\d+-[0-9a-f]{8}")


class IdempotencyKey(NamedTuple):
    """Identifies a unit of input, such as a delivery or a micro-batch.

    The key is committed atomically with the resulting rows, so a job can check whether it has
    already applied that input. Sequence numbers must be strictly increasing per source.
    """

    source: str
    sequence: int = 0


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    folders: list[str] = field(default_factory=list)
    receipts: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A dataset with a declared schema, optionally partitioned by an integer or a simple string.

    Set `rebalance` when every task would otherwise write a small file to every partition. It costs
    a shuffle, and large partitions are still split across several tasks.
    """

    spark: SparkSession
    root: str
    schema: str
    partition_by: str | None = None
    file_format: FileFormat = PARQUET
    rebalance: bool = False

    def version(self) -> int:
        """Return the number of commits, using binary search because streams produce many."""

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_uncommitted
        )

    def exists(self) -> bool:
        return self.version() > 0

    def progress(self, source: str) -> int | None:
        """Return the last sequence number applied from a source, if any."""
        return self._commit().receipts.get(source)

    def has(self, idempotency_key: IdempotencyKey) -> bool:
        last_sequence = self.progress(idempotency_key.source)
        return last_sequence is not None and last_sequence >= idempotency_key.sequence

    def folders(self) -> list[str]:
        """Return the paths of the current data folders, for external readers."""
        return self._locate(self._commit().folders)

    def parts(
        self, partitions: Iterable | None = None, version: int | None = None
    ) -> list[str]:
        """Return a version's folder names, oldest first, optionally filtered by partition."""
        folders = self._commit(version).folders
        if partitions is None:
            return folders
        partition_names = {f"{self.partition_by}={value}" for value in partitions}
        return [
            folder
            for folder in folders
            if get_partition_name(folder) in partition_names
        ]

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders. Call only while no job is using the table."""
        used = {folder.split("/")[0] for folder in self._commit().folders}
        names = (
            set(files.list_names(self.spark, self.root))
            - used
            - set(map(_to_hidden_name, used))
        )
        return sorted(
            f"{self.root}/{name}" for name in names if _ANY_FOLDER.fullmatch(name)
        )

    def read(
        self, partitions: Iterable | None = None, missing_ok: bool = False
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits.

        Exports are the exception: replacing one hides its files, so consume the DataFrame first. A
        table with no commits raises an error, or reads as empty if `missing_ok` is set.
        """
        version = self.version()
        if version == 0 and not missing_ok:
            raise FileNotFoundError(f"{self.root} holds no finished output")
        return self.read_parts(self.parts(partitions, version))

    def read_parts(self, parts: Collection[str]) -> DataFrame:
        if not parts:
            return create_small_dataframe(self.spark, [], self.schema)
        table_schema = StructType.fromDDL(self.schema)
        file_schema = StructType(
            [
                StructField(self.file_format.stored_name(c.name), c.dataType)
                for c in table_schema
            ]
        )
        reader = self.spark.read.format(self.file_format.name).options(
            **self.file_format.options
        )
        rows = reader.load(
            self._locate(parts),
            schema=file_schema,
            basePath=self.root,
            ignoreInvalidPartitionPaths=True,
        )
        return rows.select(file_schema.names).toDF(*table_schema.names)

    def read_since(self, version: int) -> DataFrame:
        """Read the current rows that were written after the given version."""
        return self.read_parts(self._folders_since(version))

    def read_removed_since(self, version: int) -> DataFrame:
        """Read the rows of the given version whose folders have since been replaced."""
        return self.read_parts(set(self.parts(version=version)) - set(self.parts()))

    def partitions_since(self, version: int) -> set[str]:
        """Return the partition values written after the given version, as strings."""
        return {
            get_partition_name(folder).partition("=")[2]
            for folder in self._folders_since(version)
        }

    def replace(
        self, rows: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Overwrite the whole table, discarding earlier idempotency keys along with their rows."""
        version = self.version() + 1
        self._publish(_Commit(version, self._write(rows, version)), idempotency_key)

    def append(
        self,
        rows: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
        instead_of: Collection[str] = (),
    ) -> None:
        """Append rows and drop the superseded parts in `instead_of` in a single commit."""
        previous = self._commit_to_extend()
        retained = [folder for folder in previous.folders if folder not in instead_of]
        written = self._write(rows, previous.version + 1)
        self._publish(
            _Commit(previous.version + 1, retained + written, previous.receipts),
            idempotency_key,
        )

    def replace_partitions(
        self, rows: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Overwrite the partitions present in `rows`, or the whole table if it is unpartitioned."""
        previous = self._commit_to_extend()
        written = self._write(rows, previous.version + 1)
        replaced = {get_partition_name(folder) for folder in written}
        retained = [
            folder
            for folder in previous.folders
            if get_partition_name(folder) not in replaced
        ]
        self._publish(
            _Commit(previous.version + 1, retained + written, previous.receipts),
            idempotency_key,
        )

    def _commit_to_extend(self) -> _Commit:
        if self.file_format.is_export:
            raise ValueError("an export can only be replaced as a whole")
        return self._commit()

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:06d}.json"

    def _commit(self, version: int | None = None) -> _Commit:
        version = self.version() if version is None else version
        if version == 0:
            return _Commit()
        return _Commit(
            **json.loads(files.read_text(self.spark, self._commit_path(version)))
        )

    def _folders_since(self, version: int) -> list[str]:
        base_folders = set(self._commit(version).folders)
        return [
            folder for folder in self._commit().folders if folder not in base_folders
        ]

    def _publish(self, commit: _Commit, idempotency_key: IdempotencyKey | None) -> None:
        record = asdict(commit)
        if idempotency_key is not None:
            record["receipts"][idempotency_key.source] = idempotency_key.sequence
        files.publish_text(
            self.spark, self._commit_path(commit.version), json.dumps(record)
        )

    def _write(self, rows: DataFrame, version: int) -> list[str]:
        """Write rows to a new folder; return its path or partition paths, relative to the root."""
        output_df = rows.select(
            [
                F.col(c.name)
                .cast(c.dataType)
                .alias(self.file_format.stored_name(c.name))
                for c in StructType.fromDDL(self.schema)
            ]
        )
        if self.rebalance:
            output_df = output_df.hint("rebalance", self.partition_by)
        is_export = self.file_format.is_export
        folder = f"{'version=' if is_export else 'v'}{version:06d}-{uuid4().hex[:8]}"
        path = f"{self.root}/{folder}"
        writer = output_df.write.format(self.file_format.name).options(
            **self.file_format.options
        )
        target = f"{self.root}/{_to_hidden_name(folder)}" if is_export else path
        skip_sort = self.partition_by and not (self.rebalance or is_export)
        with (
            _concurrent_partition_writers(output_df.sparkSession)
            if skip_sort
            else nullcontext()
        ):
            writer.save(target, partitionBy=self.partition_by)
        if is_export:
            self._show_only(folder)
        if not self.partition_by:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in files.list_names(self.spark, path)
            if "=" in name
        ]

    def _show_only(self, folder: str) -> None:
        for name in files.list_names(self.spark, self.root):
            if _EXPORT_FOLDER.fullmatch(name):
                files.rename(
                    self.spark,
                    f"{self.root}/{name}",
                    f"{self.root}/{_to_hidden_name(name)}",
                )
        files.rename(
            self.spark,
            f"{self.root}/{_to_hidden_name(folder)}",
            f"{self.root}/{folder}",
        )

    def _locate(self, parts: Collection[str]) -> list[str]:
        """Resolve parts to full paths.

        An export's committed folder is hidden if a rerun was interrupted just before committing.
        """
        paths = [f"{self.root}/{part}" for part in parts]
        if (
            self.file_format.is_export
            and paths
            and not files.exists(self.spark, paths[0])
        ):
            return [f"{self.root}/{_to_hidden_name(part)}" for part in parts]
        return paths


@contextmanager
def _concurrent_partition_writers(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep one file open per partition, avoiding the default full sort and spill."""
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, int(previous_limit) or MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def _to_hidden_name(part: str) -> str:
    """Return the hidden name of an export folder.

    Readers skip underscore-prefixed names unless they contain an equals sign.
    """
    return part.replace("version=", "_version-", 1)


def get_partition_name(part: str) -> str:
    return part.partition("/")[2]
