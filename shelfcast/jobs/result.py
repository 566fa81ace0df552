"""Job results: the output DataFrame and metrics for monitoring the health of a run."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfcast.operators.joins import union_all

log = logging.getLogger(__name__)

_report_listener: ContextVar[dict | None] = ContextVar("report_listener", default=None)


class JobResult(NamedTuple):
    rows: DataFrame
    report: dict[str, Any]


@contextmanager
def collected_reports() -> Iterator[dict[str, dict]]:
    """Collect the reports of all jobs that finish within this context, keyed by job name."""
    reports = {}
    token = _report_listener.set(reports)
    try:
        yield reports
    finally:
        _report_listener.reset(token)


def finish_job(job_name: str, rows: DataFrame, **report: Any) -> JobResult:
    """Log a job's report and return it with the job's rows."""
    log.info("%s: %s", job_name, json.dumps(report))
    if (reports := _report_listener.get()) is not None:
        reports[job_name] = report
    return JobResult(rows, report)


def collect_summaries(**summaries: DataFrame) -> dict[str, list[dict]]:
    """Collect several small summary DataFrames in a single action so they can share scans."""
    as_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record")
    tagged_dfs = (
        df.select(F.lit(name).alias("name"), as_json) for name, df in summaries.items()
    )
    records_by_name = {name: [] for name in summaries}
    for name, record in sorted(union_all(*tagged_dfs).collect()):
        records_by_name[name].append(json.loads(record))
    return records_by_name


class ObservedMetrics:
    """Collects metrics with `DataFrame.observe` during a write, avoiding an extra pass."""

    def __init__(self) -> None:
        self._observations: list[Observation] = []

    def watch(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        observation = Observation()
        self._observations.append(observation)
        return rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )

    def readings(self) -> dict[str, int]:
        """Return the metrics, blocking until the observed DataFrames have been written."""
        metrics = {}
        for observation in self._observations:
            # Spark reports no metrics for a plan node that was pruned because it was empty.
            with suppress(Py4JJavaError):
                metrics |= observation.get
        return metrics
