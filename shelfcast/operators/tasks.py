"""Shuffle partition sizing by row count, so that memory per task does not grow with the input."""

import math

from pyspark.sql import DataFrame

# A hash table of this many narrow rows takes about 150 MB.
ROWS_PER_TASK = 1_000_000


def estimate_num_tasks(rows: DataFrame) -> int:
    """Estimate the number of tasks needed. Triggers a count, so `rows` should be cheap to scan."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(rows.count() / ROWS_PER_TASK))
