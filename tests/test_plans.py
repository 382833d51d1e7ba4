"""Physical plans: pruning and pushdown reach the scan; relational paths stay in the JVM."""

import contextlib
import io

import pytest

from ledgerloom.operators.incremental import cursor_range
from ledgerloom.plans import checks, cursors, regression, reports
from ledgerloom.sources import read_table
from tests.builders import ts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    reports.clean_trades, reports.daily_stock_summary, reports.top_sold_stocks, reports.product_account_counts,
    regression.regression_features, checks.trade_line_validation, checks.orphan_buckets,
])
def test_relational_jobs_have_no_python(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(reports.top_sold_stocks(spark, sf001))
    scan = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scan and all("exported_at" not in s and "bucket_start_date" not in s for s in scan)
    assert all("price" not in s and "total" not in s for s in scan)


def test_cursor_bound_is_pushed_to_the_scan(spark, sf001):
    docs = read_table(spark, sf001, "comment_docs")
    text = plan(cursor_range(docs, "date", True, ts(2005, 1, 1), ts(2005, 6, 1)))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(date" in pushed[0] and "LessThan(date" in pushed[0]


def test_only_bounded_sides_are_broadcast(spark, sf001):
    text = plan(regression.regression_holdout_predictions(spark, sf001))
    assert "BroadcastHashJoin" in text and "BroadcastNestedLoopJoin" not in text
    text = plan(cursors.filtered_projection_scan(spark, sf001))
    assert "PushedFilters" in text


def test_partial_aggregation_before_shuffle(spark, sf001):
    text = plan(reports.daily_stock_summary(spark, sf001))
    assert "partial_sum" in text and "partial_count" in text
