"""Scratch storage for intermediate results in the cluster's shared checkpoint folder.

Results survive executor loss. Each is written to its own new folder, which is deleted when the
application exits, or earlier if it was created within a `scratch_scope`.
"""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    It may only be unset in local mode, which falls back to a temporary folder deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shelfcast-")
        file_system, path = files.resolve_path(spark, folder)
        file_system.deleteOnExit(path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit. Required for streaming jobs."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the current scope ends, or else on application exit."""
    folder = f"{get_checkpoint_folder(spark).rstrip('/')}/shelfcast-{uuid4().hex}"
    file_system, path = files.resolve_path(spark, folder)
    file_system.mkdirs(path)
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(file_system.delete, path, True)
    else:
        file_system.deleteOnExit(path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Unlike a checkpoint, the Parquet copy supports column pruning and predicate pushdown.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def checkpointed(blocks: RDD) -> Iterator[None]:
    """Mark the RDD for checkpointing by its next job, and delete the checkpoint on exit."""
    blocks.checkpoint()
    try:
        yield
    finally:
        if checkpoint_path := blocks.getCheckpointFile():
            file_system, path = files.resolve_path(
                SparkSession.active(), checkpoint_path
            )
            file_system.delete(path, True)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as model weights, with size statistics for the optimiser."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
