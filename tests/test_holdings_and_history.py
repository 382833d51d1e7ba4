"""Holdings, document histories, nested projections, short forecasts and newest-first loads on small made-up rows."""

import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import types as T

from ledgerloom.operators.forecast import fit_predict
from ledgerloom.plans import forecasting, history, holdings, newest_first
from ledgerloom.sources.projection import projected_schema
from tests.builders import account, bucket, oid, trade, ts


def test_positions_and_statements(spark, tables):
    folder = tables(trade_buckets=[
        bucket(1, 7, [trade(ts(2016, 1, 5), 10, "buy", "abc", "2.0"), trade(ts(2016, 3, 5), 4, "sell", "abc", "3.0")]),
        bucket(2, 8, [trade(ts(2016, 2, 1), 5, "BUY", "xyz", None)]),
    ])
    held = {r["account_id"]: r for r in holdings.account_positions(spark, folder).collect()}
    assert (held[7]["net_volume"], held[7]["last_price"], held[7]["market_value"]) == (6, 3.0, 18.0)
    assert held[8]["net_volume"] == 5 and held[8]["market_value"] is None
    rows = {(r["account_id"], r["month"].month): (r["trades"], r["net_cost"], r["value"])
            for r in holdings.portfolio_history(spark, folder).collect()}
    assert rows == {
        (7, 1): (1, 20.0, 20.0), (7, 2): (0, 20.0, 20.0), (7, 3): (1, 8.0, 18.0), (8, 2): (1, 0.0, 0.0), (8, 3): (0, 0.0, 0.0),
    }


def test_jobs_accept_empty_tables(spark, tables):
    folder = tables(trade_buckets=[], comment_docs=[])
    for job in (holdings.account_positions, holdings.portfolio_history, holdings.account_churn,
                holdings.symbol_price_drift, forecasting.forecast_backtest, newest_first.newest_first_load):
        assert job(spark, folder).count() == 0


def test_account_versions_join_without_gaps(spark, tables):
    line = '{"_id": {"$oid": "%s"}, "account_id": 7, "limit": %s}'
    folder = tables(
        account_docs=[account(1, 7, 100, None)],
        doc_exports=[
            (1, "accounts", ts(2017, 1, 12), line % (oid(1), 300)),
            (2, "accounts", ts(2017, 1, 11), line % (oid(1), 100)),  # late, and no change
            (2, "accounts", ts(2017, 1, 12), line % (oid(1), 200)),  # same moment, smaller text
            (3, "accounts", ts(2017, 1, 13), "{"),
        ],
    )
    exports = spark.read.parquet(folder + "/doc_exports.parquet")
    got = history.account_versions(spark.read.parquet(folder + "/account_docs.parquet"), exports).orderBy("valid_from").collect()
    assert [r["limit"] for r in got] == [100, 300]
    assert got[0]["valid_to"] == got[1]["valid_from"] and got[1]["valid_to"] is None


def test_projection_paths():
    schema = T._parse_datatype_string(
        "_id string, name string, address struct<country: string, city: string>, reviews array<struct<a: int, b: int>>"
    )
    kept = projected_schema(schema, include=["address.city", "reviews.a"])
    assert kept.simpleString() == "struct<_id:string,address:struct<city:string>,reviews:array<struct<a:int>>>"
    assert projected_schema(schema, exclude=["_id", "name", "address.country", "reviews.b"]) == kept
    for wrong in ({"include": ["address.zip"]}, {"exclude": ["nme"]}, {"include": ["name"], "exclude": ["reviews"]}):
        with pytest.raises(ValueError):
            projected_schema(schema, **wrong)


@pytest.mark.parametrize("days", [4, 5, 6, 7, 12, 13, 40])
def test_forecast_band_of_short_series(days):
    for seed in range(20):
        rng = np.random.default_rng(seed)
        ds = pd.Series(pd.date_range("2015-01-01", periods=days * 3, freq="D")).sample(days, random_state=seed).sort_values()
        y = pd.Series(rng.integers(1, 9, days).astype(float))
        if y.nunique() == 1:
            continue
        fit = fit_predict(ds.reset_index(drop=True), y)[:days]
        inside = ((y >= fit["yhat_lower"]) & (y <= fit["yhat_upper"])).mean()
        assert 0.7 <= inside <= 0.9 and ((y - fit["yhat"]) ** 2).mean() < y.var(ddof=0)


def test_newest_first_run_repeats_after_a_stop(spark, tmp_path):
    rows = [(oid(i), "m", ts(2005, 1, 1) + dt.timedelta(days=i // 4)) for i in range(10)]
    docs = spark.createDataFrame(rows, "_id string, movie_id string, date timestamp")
    root = str(tmp_path / "run")
    # The first run's rows are there, but it stopped before it saved its position.
    docs.limit(2).write.parquet(root + "/table/run=1")
    while newest_first.load_next(docs, root, 3):
        pass
    got = spark.read.parquet(root + "/table").groupBy("run").count().orderBy("run").collect()
    assert [r["count"] for r in got] == [3, 3, 3, 1]
    assert spark.read.parquet(root + "/table").select("_id").distinct().count() == 10


def test_forecast_band_holds_unseen_days(spark, sf001):
    rows = forecasting.forecast_backtest(spark, sf001).collect()
    inside = sum(r.yhat_lower <= r.y <= r.yhat_upper for r in rows) / len(rows)
    assert len(rows) > 200 and 0.7 <= inside <= 0.9


def test_shares_are_matched_first_in_first_out(spark, tables):
    folder = tables(trade_buckets=[
        bucket(1, 7, [trade(ts(2014, 1, 1), 10, "buy", "abc", "1"), trade(ts(2014, 2, 1), 10, "buy", "abc", "2"), trade(ts(2015, 1, 1), 15, "sell", "abc", "3")]),
        bucket(2, 8, [trade(ts(2014, 1, 1), 4, "sell", "abc", "5"), trade(ts(2016, 1, 1), 3, "buy", "abc", "2"), trade(ts(2016, 1, 2), 9, "buy", "xyz", "2")]),
    ])
    rows = {tuple(r) for r in holdings.realised_gains(spark, folder).collect()}
    assert rows == {(7, "abc", 2015, 15, 20.0, 45.0, 25.0), (8, "abc", 2016, 3, 6.0, 15.0, 9.0)}


def test_months_of_an_account_are_added_up_where_they_are_spread(spark, tables):
    folder = tables(trade_buckets=[bucket(1, 7, [trade(ts(2016, 1, 5), 10, "buy", "abc")])])
    plan = holdings.portfolio_history(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(account_id#\d+L?, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(account_id#\d+L?, month#\d+, \d+\)", plan)
