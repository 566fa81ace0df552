"""Helpers for processing Arrow batches with NumPy on executors and aggregating task results."""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import MONTH

# Approximate maximum number of partial results merged by one task in a tree reduce.
REDUCE_FAN_IN = 16

# GC freeze threshold. Library imports leave more objects than this on a worker; training tasks do not.
MAX_SCANNED_OBJECTS = 10_000

Sums = TypeVar("Sums")


def as_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack numeric columns into a matrix with one row per input column."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def from_upper_triangle(values: Sequence[float]) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order."""
    upper = np.zeros((math.isqrt(2 * len(values)),) * 2)
    upper[np.triu_indices_from(upper)] = values
    return upper + np.triu(upper, 1).T


def to_block_rdd(
    df: DataFrame, build_blocks: Callable[[Iterator[pa.RecordBatch]], Iterable[Any]]
) -> RDD:
    """Create an RDD of array blocks by applying `build_blocks` to each partition's batches.

    Iterative training reads the same rows many times. Cached blocks are converted only once,
    whereas a cached DataFrame would be converted row by row on every pass.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"block": [pickle.dumps(block)]})
            for block in build_blocks(batches)
        )

    return df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _freeze_worker_gc() -> None:
    """Exclude imported objects from the garbage collection a worker runs after each task.

    Scanning them takes longer than a short training pass. Reference counting can still free them.
    """
    if len(gc.get_objects()) > MAX_SCANNED_OBJECTS:
        gc.collect()
        gc.freeze()


def pickle_once(func: Callable[..., Sums]) -> Callable[..., Sums]:
    """Serialize a task function once so Spark does not re-pickle its code on every pass."""
    pickled_func = cloudpickle.dumps(func)

    def run(*args: Any) -> Sums:
        _freeze_worker_gc()
        return pickle.loads(pickled_func)(*args)

    return run


def tree_reduce(partial_sums: RDD, combine: Callable[[Sums, Sums], Sums]) -> Sums:
    """Merge per-task results with `treeReduce`, deriving the depth from the partition count."""
    depth = math.ceil(math.log(partial_sums.getNumPartitions(), REDUCE_FAN_IN))
    return partial_sums.treeReduce(combine, max(1, depth))


def predict_by_month(
    df: DataFrame,
    feature_cols: list[str],
    models: Mapping[int, Callable[[np.ndarray], np.ndarray]],
    output_col: str,
) -> DataFrame:
    """Score each row with the model for its month and add the prediction as `output_col`."""

    @F.arrow_udf("double")
    def predict(month_array: pa.Array, *columns: pa.Array) -> pa.Array:
        months = month_array.to_numpy()
        matrix = as_matrix(columns)
        predictions = np.empty(len(months))
        for month in np.unique(months):
            predictions[months == month] = models[month](matrix[:, months == month])
        return pa.array(predictions)

    # Sort by month so that most batches need only one model.
    sorted_df = df.sortWithinPartitions(MONTH) if len(models) > 1 else df
    return sorted_df.withColumn(output_col, predict(MONTH, *feature_cols))
