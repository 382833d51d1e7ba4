"""Scaling, k-means, least squares and the forecast on planted data."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerloom.operators.forecast import forecast_series
from ledgerloom.operators.least_squares import fit_groups
from ledgerloom.plans import forecasting, regression


def test_exact_plane_and_cutoff_row_trains(spark):
    cutoff = dt.date(2015, 12, 31)
    rng = np.random.default_rng(1)
    rows = []
    for i in range(200):
        x1, x2 = float(rng.uniform(1, 100)), float(rng.uniform(1, 50))
        day = cutoff if i == 0 else cutoff + dt.timedelta(days=int(rng.integers(-300, 300)))
        rows.append((f"{i:024x}", i, 1, day, "buy" if i % 2 else "sell", x1, x2, 2 * x1 + 3 * x2 + 5))
    df = spark.createDataFrame(rows, "_id string, _list_idx long, account_id long, transaction_date date, type string, "
                                     "volume double, unit_price double, total_value double")
    out = {r["type"]: r for r in regression.fit_and_score(df.withColumn("is_test", F.col("transaction_date") > F.lit(cutoff))).collect()}
    for side in ("buy", "sell"):
        r = out[side]
        assert abs(r["coef_volume"] - 2) < 1e-9 and abs(r["coef_unit_price"] - 3) < 1e-9 and abs(r["intercept"] - 5) < 1e-7
        assert abs(r["r2"] - 1) < 1e-9 and r["mse"] < 1e-12
    assert sum(out[s]["n_train"] for s in out) == df.where(F.col("transaction_date") <= F.lit(cutoff)).count()


def test_singular_and_tiny_groups_have_no_coefficients(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 2.0, 3.0), ("a", 2.0, 4.0, 6.0), ("a", 3.0, 6.0, 9.0), ("b", 1.0, 1.0, 1.0), ("b", 2.0, 3.0, 4.0)],
        "g string, x1 double, x2 double, y double")
    got = {r["g"]: r for r in fit_groups(df, ["g"], "y", "x1", "x2").collect()}
    assert got["a"]["b1"] is None and got["b"]["b1"] is None


def test_least_squares_matches_numpy(spark, sf001):
    rows = regression.regression_features(spark, sf001).toPandas()
    out = {r["type"]: r for r in regression.regression_time_holdout(spark, sf001).collect()}
    for side in ("buy", "sell"):
        d = rows[(rows.type == side) & (rows.transaction_date <= dt.date(2015, 12, 31))]
        x = np.c_[np.ones(len(d)), d.volume, d.unit_price]
        b = np.linalg.lstsq(x, d.total_value, rcond=None)[0]
        assert np.allclose([out[side]["intercept"], out[side]["coef_volume"], out[side]["coef_unit_price"]], b, rtol=1e-6)


def test_random_holdout_ignores_partitioning(spark, sf001):
    a = regression.holdout_assignment(spark, sf001)
    b = a.repartition(13, "_list_idx")
    assert a.exceptAll(b).count() == 0
    share = a.groupBy("type").agg(F.avg(F.col("is_test").cast("double")).alias("s")).collect()
    assert all(0.17 < r["s"] < 0.23 for r in share)


def test_forecast_recovers_trend_and_week(spark):
    days = pd.date_range("2012-01-01", "2014-12-31", freq="D")
    rng = np.random.default_rng(0)
    y = 50 + 0.02 * np.arange(len(days)) + 8 * (days.dayofweek < 5) + rng.normal(0, 2, len(days))
    keep = rng.uniform(size=len(days)) > 0.1
    series = spark.createDataFrame(pd.DataFrame({"ds": days[keep].date, "y": y[keep]}))
    fc = forecast_series(series, keys=[]).toPandas()
    assert len(fc) == keep.sum() + 30
    assert (fc.yhat_lower <= fc.yhat).all() and (fc.yhat <= fc.yhat_upper).all()
    hist = fc[~fc.is_future].reset_index(drop=True)
    inside = ((y[keep] >= hist.yhat_lower) & (y[keep] <= hist.yhat_upper)).mean()
    assert 0.7 <= inside <= 0.9
    assert np.abs(y[keep] - hist.yhat).mean() < np.abs(y[keep] - y[keep].mean()).mean()
    future = fc[fc.is_future]
    assert future.ds.min() == (days[keep][-1] + pd.Timedelta(days=1)).date()
    weekday_gap = future[pd.to_datetime(future.ds).dt.dayofweek < 5].yhat.mean() - future[pd.to_datetime(future.ds).dt.dayofweek >= 5].yhat.mean()
    assert 6 < weekday_gap < 10


def test_forecast_parts_add_up(spark, sf001):
    parts = forecasting.forecast_components(spark, sf001).toPandas()
    assert np.allclose(parts.trend + parts.yearly + parts.weekly, parts.yhat) and parts.is_future.sum() == 30
    whole = forecasting.daily_trade_forecast(spark, sf001).toPandas()
    assert np.allclose(whole.yhat, parts.yhat)
    one = forecasting.symbol_daily_forecasts(spark, sf001).toPandas()
    assert (one.yhat_lower <= one.yhat).all() and (one.yhat <= one.yhat_upper).all() and one.symbol.nunique() > 10


def test_random_holdout_fits_about_a_fifth(spark, sf001):
    rows = {r["type"]: r for r in regression.regression_random_holdout(spark, sf001).collect()}
    flags = regression.holdout_assignment(spark, sf001).groupBy("type", "is_test").count().collect()
    assert {(r["type"], r["is_test"]): r["count"] for r in flags} == {
        (side, test): rows[side]["n_test" if test else "n_train"] for side in ("buy", "sell") for test in (False, True)
    }
    assert all(0.15 < r["n_test"] / (r["n_test"] + r["n_train"]) < 0.25 and r["r2"] <= 1 for r in rows.values())
