"""Trade value regressions: value ~ volume + unit price, per side (and per stock).

The models and their errors on held-out rows follow from grouped moments (see
:mod:`ledgerloom.operators.least_squares`), which take one pass over the rows.
Only single predictions join the coefficients back to the rows: a table of one
row per side (``buy`` and ``sell``), which is collected once and broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import parse_decimal, utc_date
from ledgerloom.operators.documents import trade_lines
from ledgerloom.operators.least_squares import fit_groups, moments, predict, squared_error, with_fit
from ledgerloom.plans.sql_common import TRADE_LINES_CTE, decimal_sql, utc_date_sql
from ledgerloom.sources import read_table

SIDES = ["buy", "sell"]
CUTOFF = dt.date(2015, 12, 31)
TEST_SHARE = 0.2
SPLIT_SEED = 42
COLUMNS = ["_id", "_list_idx", "account_id", "transaction_date", "type", "volume", "unit_price", "total_value"]


def regression_rows(buckets: DataFrame, with_symbol: bool = False) -> DataFrame:
    """Typed buy/sell trade lines with no NULL among the model's inputs; volumes of any sign kept."""
    fields = ["date", "amount", "transaction_code", "price", "total"] + (["symbol"] if with_symbol else [])
    return rows_from_lines(trade_lines(buckets, fields), with_symbol)


def rows_from_lines(lines: DataFrame, with_symbol: bool = False) -> DataFrame:
    rows = lines.select(
        "_id", "_list_idx", "account_id",
        utc_date("date").alias("transaction_date"),
        F.lower("transaction_code").alias("type"),
        F.col("amount").cast("double").alias("volume"),
        parse_decimal("price").alias("unit_price"),
        parse_decimal("total").alias("total_value"),
        *([F.col("symbol").alias("stock")] if with_symbol else []),
    ).where(F.col("type").isin(*SIDES))
    return rows.na.drop("any", subset=["account_id", "transaction_date", "volume", "unit_price", "total_value"])


def regression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_rows(read_table(spark, data_dir, "trade_buckets")).select(*COLUMNS)


REGRESSION_FEATURES_SQL = "WITH " + TRADE_LINES_CTE + f""",
r AS (SELECT _id, _list_idx, account_id, {utc_date_sql('date')} AS transaction_date, lower(transaction_code) AS type,
             CAST(amount AS DOUBLE) AS volume, {decimal_sql('price')} AS unit_price, {decimal_sql('total')} AS total_value
      FROM lines)
SELECT * FROM r WHERE type IN ('buy', 'sell') AND account_id IS NOT NULL AND transaction_date IS NOT NULL
  AND volume IS NOT NULL AND unit_price IS NOT NULL AND total_value IS NOT NULL
"""


def test_flag(seed: int = SPLIT_SEED, share: float = TEST_SHARE):
    """True for about ``share`` of rows, from a seeded hash of the trade line's key only."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("_id"), F.col("_list_idx")), F.lit(1_000_000))
    return bucket < F.lit(int(round(share * 1_000_000)))


def holdout_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = regression_rows(read_table(spark, data_dir, "trade_buckets"))
    return rows.select("_id", "_list_idx", "type", test_flag().alias("is_test"))


COEF_SCHEMA = "type string, coef_volume double, coef_unit_price double, intercept double, n_train bigint"


def side_coefficients(train: DataFrame) -> DataFrame:
    """Per-side least-squares coefficients, computed once and held as a small table.

    The table has one row per side, so it is collected and re-created rather
    than recomputed wherever it is used.
    """
    spark = train.sparkSession
    fit = fit_groups(train, ["type"], "total_value", "volume", "unit_price").select(
        "type", F.col("b1").alias("coef_volume"), F.col("b2").alias("coef_unit_price"),
        F.col("b0").alias("intercept"), F.col("n").alias("n_train"),
    )
    rows = [tuple(r) for r in fit.collect()]
    return F.broadcast(spark.createDataFrame(rows, COEF_SCHEMA))  # one row for each side


def fit_and_score(rows: DataFrame) -> DataFrame:
    """Fit per side on ``is_test = false`` rows and score the ``is_test = true`` rows, in one aggregation.

    Both the model and its error on held-out rows follow from moments of the
    two sets, so no row is read twice. A side without rows has counts of 0.
    """
    sides = rows.sparkSession.createDataFrame([(s,) for s in SIDES], "type string")
    sets = rows.select("type", "volume", "unit_price", "total_value", "is_test").unionByName(sides, allowMissingColumns=True)
    inputs = ("total_value", "volume", "unit_price")
    found = sets.groupBy("type").agg(
        moments(*inputs, ~F.col("is_test")).alias("train"), moments(*inputs, F.col("is_test")).alias("test")
    )
    mse, spread = squared_error("test"), F.col("test.syy")
    return with_fit(found, "train").select(
        "type", F.col("b1").alias("coef_volume"), F.col("b2").alias("coef_unit_price"), F.col("b0").alias("intercept"),
        mse.alias("mse"), F.when(spread > 0, 1 - mse / spread).alias("r2"),
        F.col("train.n").alias("n_train"), F.col("test.n").alias("n_test"),
    )


def regression_time_holdout(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    rows = regression_rows(read_table(spark, data_dir, "trade_buckets"))
    return fit_and_score(rows.withColumn("is_test", F.col("transaction_date") > F.lit(cutoff)))


def regression_random_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = regression_rows(read_table(spark, data_dir, "trade_buckets"))
    return fit_and_score(rows.withColumn("is_test", test_flag()))


def regression_holdout_predictions(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    rows = regression_rows(read_table(spark, data_dir, "trade_buckets"))
    train = rows.where(F.col("transaction_date") <= F.lit(cutoff))
    test = rows.where(F.col("transaction_date") > F.lit(cutoff))
    coef = side_coefficients(train)
    scored = test.join(coef, "type", "left")
    return scored.select(
        "_id", "_list_idx", "type", "transaction_date", F.col("total_value").alias("actual"),
        predict(F.col("intercept"), F.col("coef_volume"), F.col("coef_unit_price"), F.col("volume"), F.col("unit_price"))
        .alias("predicted"),
    )


def regression_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """One in-sample model per (stock, side), all groups fitted in one aggregation."""
    rows = regression_rows(read_table(spark, data_dir, "trade_buckets"), with_symbol=True).where(F.col("stock").isNotNull())
    fit = fit_groups(rows, ["stock", "type"], "total_value", "volume", "unit_price")
    return fit.select(
        "stock", "type", F.col("b1").alias("coef_volume"), F.col("b2").alias("coef_unit_price"),
        F.col("b0").alias("intercept"), F.when(F.col("b1").isNotNull(), F.col("r2")).alias("r2"), "n",
    )


def _ols_sql(groups: str, source: str, singular: float = 1e-12) -> str:
    """Closed-form two-regressor least squares per group from population moments (DuckDB dialect)."""
    return f"""
  SELECT {groups}, count(*) AS n, avg(volume) AS m1, avg(unit_price) AS m2, avg(total_value) AS my,
         var_pop(volume) AS s11, var_pop(unit_price) AS s22, covar_pop(volume, unit_price) AS s12,
         covar_pop(volume, total_value) AS s1y, covar_pop(unit_price, total_value) AS s2y,
         var_pop(total_value) AS syy
  FROM {source} GROUP BY {groups}), fit AS (
  SELECT *, s11 * s22 - s12 * s12 AS det,
         n >= 3 AND s11 * s22 - s12 * s12 > {singular} * s11 * s22 AND s11 * s22 - s12 * s12 > 0 AS ok
  FROM mom), coef AS (
  SELECT *, CASE WHEN ok THEN (s1y * s22 - s2y * s12) / det END AS b1,
            CASE WHEN ok THEN (s2y * s11 - s1y * s12) / det END AS b2
  FROM fit), model AS (
  SELECT *, my - b1 * m1 - b2 * m2 AS b0 FROM coef)"""


REGRESSION_BY_SYMBOL_SQL = "WITH " + TRADE_LINES_CTE + f""",
r AS (SELECT symbol AS stock, lower(transaction_code) AS type, CAST(amount AS DOUBLE) AS volume,
             {decimal_sql('price')} AS unit_price, {decimal_sql('total')} AS total_value,
             {utc_date_sql('date')} AS transaction_date, account_id FROM lines),
rows AS (SELECT * FROM r WHERE type IN ('buy', 'sell') AND stock IS NOT NULL AND account_id IS NOT NULL
         AND transaction_date IS NOT NULL AND volume IS NOT NULL AND unit_price IS NOT NULL
         AND total_value IS NOT NULL),
mom AS ({_ols_sql("stock, type", "rows")}
SELECT stock, type, b1 AS coef_volume, b2 AS coef_unit_price, b0 AS intercept,
       CASE WHEN b1 IS NOT NULL AND syy > 0 THEN (b1 * s1y + b2 * s2y) / syy END AS r2, n
FROM model
"""

_TIME_ROWS_SQL = "WITH " + TRADE_LINES_CTE + f""",
r AS (SELECT _id, _list_idx, account_id, {utc_date_sql('date')} AS transaction_date, lower(transaction_code) AS type,
             CAST(amount AS DOUBLE) AS volume, {decimal_sql('price')} AS unit_price,
             {decimal_sql('total')} AS total_value FROM lines),
rows AS (SELECT * FROM r WHERE type IN ('buy', 'sell') AND account_id IS NOT NULL AND transaction_date IS NOT NULL
         AND volume IS NOT NULL AND unit_price IS NOT NULL AND total_value IS NOT NULL),
train AS (SELECT * FROM rows WHERE transaction_date <= DATE '2015-12-31'),
test AS (SELECT * FROM rows WHERE transaction_date > DATE '2015-12-31'),
mom AS ({_ols_sql("type", "train")}"""

REGRESSION_TIME_HOLDOUT_SQL = _TIME_ROWS_SQL + """,
scored AS (SELECT t.type, t.total_value AS y, m.b0 + m.b1 * t.volume + m.b2 * t.unit_price AS p
           FROM test t LEFT JOIN model m ON t.type = m.type),
metrics AS (SELECT type, count(*) AS n_test, avg((y - p) * (y - p)) AS mse, var_pop(y) AS var_y
            FROM scored GROUP BY type),
sides AS (SELECT * FROM (VALUES ('buy'), ('sell')) v(type))
SELECT s.type, m.b1 AS coef_volume, m.b2 AS coef_unit_price, m.b0 AS intercept, x.mse,
       CASE WHEN x.var_y > 0 THEN 1 - x.mse / x.var_y END AS r2,
       coalesce(m.n, 0) AS n_train, coalesce(x.n_test, 0) AS n_test
FROM sides s LEFT JOIN model m ON s.type = m.type LEFT JOIN metrics x ON s.type = x.type
"""

REGRESSION_HOLDOUT_PREDICTIONS_SQL = _TIME_ROWS_SQL + """
SELECT t._id, t._list_idx, t.type, t.transaction_date, t.total_value AS actual,
       m.b0 + m.b1 * t.volume + m.b2 * t.unit_price AS predicted
FROM test t LEFT JOIN model m ON t.type = m.type
"""
