"""Check that high-cardinality aggregations (nearly one group per sale) keep task sizes bounded."""

import re

import pytest

from shelfcast.operators import tasks
from shelfcast.plans import audits, sales_reports
from shelfcast.sources.retail import RetailTables
from tests.test_physical_plans import get_operator_names


@pytest.mark.parametrize(
    "query", [audits.repeated_sales_audit, sales_reports.sales_subtotals]
)
def test_sales_are_repartitioned_by_row_count_before_aggregation(
    spark, awkward_dir, capsys, monkeypatch, query
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 1)
    query(spark, awkward_dir).explain("formatted")
    plan = capsys.readouterr().out
    n_sales = RetailTables(spark, awkward_dir).sales.count()
    operators = get_operator_names(plan)
    operators_from_scan = operators[operators.index("Scan") :: -1]
    assert operators_from_scan.index("Exchange") < operators_from_scan.index(
        "HashAggregate"
    )
    assert re.search(rf"hashpartitioning\(.*, {n_sales}\)", plan)
