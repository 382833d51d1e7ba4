"""The monthly run reads the loaded tables and gives the same reports as the snapshot jobs."""

import datetime as dt

import pytest

from ledgerloom.operators.store import TableStore
from ledgerloom.plans import monthly, regression, reports
from ledgerloom.plans.loads import load_documents_into
from ledgerloom.session import run_dir
from ledgerloom.sources import read_table
from tests.builders import account, bucket, trade, ts


def test_month_refresh_leaves_other_months(spark, sf001):
    import datetime as dt
    import os
    from pyspark.sql import functions as F
    path = os.path.join(run_dir(spark, "test_refresh"), "summary")
    buckets = read_table(spark, sf001, "trade_buckets")
    monthly.refresh_months(buckets, path, dt.date(2010, 1, 1), dt.date(2017, 2, 1))
    before = spark.read.parquet(path).where(F.col("month") < F.lit(dt.date(2012, 1, 1))).count()
    monthly.refresh_months(buckets, path, dt.date(2012, 1, 1), dt.date(2012, 3, 1))
    table = spark.read.parquet(path)
    assert table.where(F.col("month") < F.lit(dt.date(2012, 1, 1))).count() == before
    months = {r[0] for r in table.select("month").distinct().collect()}
    assert dt.date(2012, 1, 1) in months and dt.date(2016, 12, 1) in months


def test_month_without_trades_left_is_emptied(spark, tables):
    import datetime as dt
    import os
    from tests.builders import bucket, trade, ts
    january, february = trade(ts(2012, 1, 5), 10, "buy", "abc"), trade(ts(2012, 2, 5), 20, "buy", "abc")
    path = os.path.join(run_dir(spark, "test_retracted"), "summary")
    span = dt.date(2012, 1, 1), dt.date(2012, 4, 1)
    for trades, months in (([january, february], {1, 2}), ([january], {1}), ([], set()), ([february], {2})):
        data = tables(trade_buckets=[bucket(1, 1, trades)])
        monthly.refresh_months(read_table(spark, data, "trade_buckets"), path, *span)
        assert {r["month"].month for r in monthly.read_months(spark, path, *span).collect()} == months


def test_monthly_outputs_equal_the_single_jobs(spark, tables):
    folder = tables(
        account_docs=[account(1, 7, 100, ["A", "B"]), account(2, 8, 50, ["A"])],
        trade_buckets=[bucket(1, 7, [trade(ts(2016, 1, 5), 10, "buy", "abc"), trade(ts(2016, 1, 6), 0, "sell", "abc")])],
    )
    store = TableStore(spark, folder + "/loaded")
    load_documents_into(store, read_table(spark, folder, "account_docs"), read_table(spark, folder, "trade_buckets"))
    outputs = monthly.monthly_outputs(*monthly.loaded_rows(store))
    for name, job in {
        "clean_trades": reports.clean_trades, "product_limit_stats": reports.product_limit_stats,
        "top_products": reports.top_products, "regression_features": regression.regression_features,
    }.items():
        assert sorted(map(str, outputs[name].collect())) == sorted(map(str, job(spark, folder).collect())) != []


def test_monthly_outputs_build_on_the_kept_ones(spark, tables):
    """A kept summary without rows, made up for the test, shows in all that is built on it."""
    folder = tables(
        account_docs=[account(1, 7, 100, ["A"])], trade_buckets=[bucket(1, 7, [trade(ts(2016, 1, 5), 10, "sell", "abc")])]
    )
    store = TableStore(spark, folder + "/loaded")
    load_documents_into(store, read_table(spark, folder, "account_docs"), read_table(spark, folder, "trade_buckets"))
    outputs = monthly.monthly_outputs(
        *monthly.loaded_rows(store), lambda name, rows: rows.limit(0) if name == "daily_stock_summary" else rows
    )
    assert outputs["clean_trades"].count() == 1
    assert outputs["top_sold_stocks"].isEmpty() and outputs["stock_volume_by_side"].isEmpty()


def test_refresh_takes_whole_months_only(spark, tables, tmp_path):
    buckets = read_table(spark, tables(trade_buckets=[]), "trade_buckets")
    for start, end in ((dt.date(2015, 1, 10), dt.date(2015, 3, 1)), (dt.date(2015, 1, 1), dt.date(2015, 2, 10))):
        with pytest.raises(ValueError, match="whole months"):
            monthly.refresh_months(buckets, str(tmp_path / "summary"), start, end)
