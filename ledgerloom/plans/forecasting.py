"""Daily trade-count forecasts: the whole book, per stock symbol, and per request."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import utc_date
from ledgerloom.operators.documents import trade_lines
from ledgerloom.operators.forecast import HORIZON, fit_predict, forecast_series
from ledgerloom.operators.store import write_table
from ledgerloom.plans.reports import daily_trade_counts_from
from ledgerloom.sources import read_table

BAND = ["ds", "yhat", "yhat_lower", "yhat_upper"]


def daily_forecast_from(buckets: DataFrame) -> DataFrame:
    return forecast_series(daily_trade_counts_from(buckets), keys=[])


def daily_forecast_from_counts(counts: DataFrame) -> DataFrame:
    return forecast_series(counts, keys=[])


def daily_trade_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trade counts forecast 30 days ahead, as written to the forecast table."""
    forecast = daily_forecast_from(read_table(spark, data_dir, "trade_buckets")).select(*BAND)
    return write_table(spark, "daily_trade_forecast", forecast).orderBy("ds")


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, yearly and weekly parts of the daily forecast; they add up to ``yhat``."""
    fc = daily_forecast_from(read_table(spark, data_dir, "trade_buckets"))
    return fc.select("ds", "is_future", "trend", "yearly", "weekly", "yhat").orderBy("ds")


def forecast_calendar(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Observed days plus the ``horizon`` days after the last one; gaps stay gaps."""
    counts = daily_trade_counts_from(read_table(spark, data_dir, "trade_buckets"))
    observed = counts.select("ds", F.lit(False).alias("is_future"))
    last = counts.agg(F.max("ds").alias("last")).where(F.col("last").isNotNull())
    future = last.select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("ds"),
        F.lit(True).alias("is_future"),
    )
    return observed.unionByName(future)


FORECAST_CALENDAR_SQL = """
WITH b AS (SELECT _id, any_value(transactions) AS transactions FROM trade_buckets GROUP BY _id),
d AS (SELECT DISTINCT CAST(timezone('UTC', e.date) AS DATE) AS ds
      FROM (SELECT UNNEST(transactions) AS e FROM b) WHERE e.date IS NOT NULL)
SELECT ds, false AS is_future FROM d
UNION ALL
SELECT CAST((SELECT max(ds) FROM d) + INTERVAL (i) DAY AS DATE), true FROM range(1, 31) r(i)
WHERE (SELECT max(ds) FROM d) IS NOT NULL
"""


def symbol_daily_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One forecast per stock symbol with at least two observed days."""
    lines = trade_lines(read_table(spark, data_dir, "trade_buckets"), ["date", "symbol"]).where(
        F.col("date").isNotNull() & F.col("symbol").isNotNull()
    )
    series = lines.groupBy("symbol", utc_date("date").alias("ds")).agg(F.count(F.lit(1)).alias("y"))
    fc = forecast_series(series, keys=["symbol"], min_days=2)
    return fc.select("symbol", *BAND)


BACKTEST_MONTHS = 12


def backtest_cutoffs(last: dt.date, months: int = BACKTEST_MONTHS) -> list[dt.date]:
    """First days of the latest ``months`` calendar months that end on or before ``last``."""
    after = pd.Timestamp(last) + pd.Timedelta(days=1)
    newest = after.to_period("M") - 1
    return [(newest - i).start_time.date() for i in reversed(range(months))]


def backtest_from_counts(counts: DataFrame) -> DataFrame:
    """Forecast 30 days from each cutoff, fitted on earlier days only, next to what was observed.

    Every cutoff is a series of its own with at most one row per calendar day,
    so the fits run side by side.
    """
    last = counts.agg(F.max("ds")).first()[0]
    cutoffs = [] if last is None else backtest_cutoffs(last)
    tagged = counts.select("*", F.explode(F.array(*[F.lit(c) for c in cutoffs]).cast("array<date>")).alias("cutoff"))

    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        cutoff = pdf["cutoff"].iloc[0]
        if len(pdf) < 2:
            return pd.DataFrame(columns=["cutoff", *BAND])
        out = fit_predict(pdf["ds"], pdf["y"], HORIZON, start=cutoff)
        return out[out["is_future"]].assign(cutoff=cutoff)[["cutoff", *BAND]]

    schema = "cutoff date, ds date, yhat double, yhat_lower double, yhat_upper double"
    forecasts = tagged.where(F.col("ds") < F.col("cutoff")).groupBy("cutoff").applyInPandas(forecast, schema)
    return forecasts.join(counts, "ds").select("cutoff", "ds", "y", "yhat", "yhat_lower", "yhat_upper")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily forecast tested on the last twelve full months."""
    return backtest_from_counts(daily_trade_counts_from(read_table(spark, data_dir, "trade_buckets")))
