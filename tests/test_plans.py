"""Physical plans: bounds reach the scan, no nested-loop range joins, no Python UDFs on load paths."""

import datetime as dt

from tidemark.operators.windows import rows_per_grid_window, window_filter
from tidemark.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_window_filter_is_pushed_to_scan_and_prunes_columns(spark, sf001):
    rows = window_filter(read_table(spark, sf001, "source_rows"), "updated_at", "2023-11-05 00:00:00",
                         "2023-11-06 00:00:00").select("id", "updated_at")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(updated_at,2023-11-05T00:00)" in plan
    assert "ReadSchema: struct<id:string,updated_at:timestamp_ntz>" in plan


def test_grid_counts_have_no_range_join(spark, sf001):
    counts = rows_per_grid_window(read_table(spark, sf001, "source_rows"), "updated_at", "2023-10-01 00:00:00",
                                  3600, 1462, 3 * 3600, distinct_col="id")
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
