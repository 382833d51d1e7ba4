"""Month-partitioned refresh, the CSV report export and the scheduled monthly run."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.store import TableStore, path_exists
from ledgerloom.plans import features, forecasting, regression, reports, segments
from ledgerloom.plans.loads import TRADE_FIELDS, load_documents_into
from ledgerloom.session import run_dir
from ledgerloom.sources import read_table

REFRESH_START = dt.date(2010, 1, 1)
REFRESH_END = dt.date(2016, 1, 1)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType()),
        T.StructField("stock", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("total_volume", T.LongType()),
        T.StructField("total_value", T.DoubleType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("transactions", T.LongType()),
    ]
)


# --------------------------------------------------------------------------- month refresh


def refresh_months(summary_source: DataFrame, table_path: str, start: dt.date, end: dt.date) -> None:
    """Recompute the daily summary of ``[start, end)`` and overwrite only those month partitions.

    With dynamic partition overwrite a write replaces exactly the ``month``
    partitions present in the new rows; every other month is left as it is.
    Months of the range that are in the table already get a row without a date,
    so that they are rewritten too when none of their trades is left;
    :func:`read_months` leaves such rows out. Both ends must be the first of a
    month: half a month would replace the whole one.
    """
    if start.day != 1 or end.day != 1:
        raise ValueError(f"{start} to {end} does not consist of whole months")
    spark = summary_source.sparkSession
    clean = reports.clean_trades_from(summary_source).where(
        (F.col("transaction_date") >= F.lit(start)) & (F.col("transaction_date") < F.lit(end))
    )
    summary = reports.summarise_trades(clean).withColumn("month", F.trunc("transaction_date", "month"))
    if path_exists(spark, table_path):
        held = spark.read.parquet(table_path).where((F.col("month") >= F.lit(start)) & (F.col("month") < F.lit(end)))
        months = [(r["month"],) for r in held.select("month").distinct().collect()]
        summary = summary.unionByName(spark.createDataFrame(months, "month date"), allowMissingColumns=True)
    (
        summary.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(table_path)
    )


def read_months(spark: SparkSession, table_path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of the month-partitioned summary in ``[start, end)``; the month filter prunes partitions."""
    schema = T.StructType(SUMMARY_SCHEMA.fields + [T.StructField("month", T.DateType())])
    table = spark.read.schema(schema).parquet(table_path)
    in_range = (F.col("month") >= F.lit(start)) & (F.col("month") < F.lit(end))
    return table.where(in_range & F.col("transaction_date").isNotNull()).select("month", *SUMMARY_SCHEMA.fieldNames())


def refresh_summary_months(
    spark: SparkSession, data_dir: str, start: dt.date = REFRESH_START, end: dt.date = REFRESH_END
) -> DataFrame:
    path = os.path.join(run_dir(spark, "refresh_summary_months"), "daily_stock_summary")
    refresh_months(read_table(spark, data_dir, "trade_buckets"), path, start, end)
    return read_months(spark, path, start, end).where(
        (F.col("transaction_date") >= F.lit(start)) & (F.col("transaction_date") < F.lit(end))
    )


REFRESH_SUMMARY_MONTHS_SQL = "WITH " + reports.SUMMARY_CTE + """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, * FROM summary
WHERE transaction_date >= DATE '2010-01-01' AND transaction_date < DATE '2016-01-01'
"""


# --------------------------------------------------------------------------- CSV export

# CSV options that keep text exactly: no trimming, empty text written as "" and
# read back as "", while NULL is an empty unquoted field. The read-side NULL
# marker is text that a quoted or written value cannot take.
CSV_WRITE = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_READ = dict(CSV_WRITE, nullValue="\u0000null\u0000", emptyValue="", multiLine=True)


def write_csv_report(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_WRITE).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ).csv(path)


def summary_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(run_dir(spark, "summary_csv_export"), "daily_stock_summary_csv")
    write_csv_report(reports.daily_stock_summary(spark, data_dir), path)
    return read_csv_report(spark, path, SUMMARY_SCHEMA)


# --------------------------------------------------------------------------- monthly run


def loaded_rows(store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Trade lines and account-product rows straight from the loaded tables.

    Each child table is joined to its root table on the root row key (one
    document per key, so never skewed); nothing is re-nested and documents
    are not collapsed again, since the load already keeps one row per key.
    """
    trades = store.read("transactions").select(F.col("_row_id").alias("_root_id"), "_id", "account_id")
    lines = store.read("transactions__transactions").join(trades, "_root_id").select(
        "_id", "_list_idx", "account_id", *TRADE_FIELDS
    )
    accounts = store.read("accounts").select(F.col("_row_id").alias("_root_id"), "_id", "account_id", "limit")
    products = store.read("accounts__products").join(accounts, "_root_id").select(
        "_id", "_list_idx", "account_id", "limit", F.col("value").alias("_element")
    )
    return lines, products


def monthly_outputs(
    lines: DataFrame, products: DataFrame, keep: Callable[[str, DataFrame], DataFrame] = lambda name, rows: rows
) -> dict[str, DataFrame]:
    """Every report and model output of the monthly run, from loaded trade lines and product rows.

    Each output goes through ``keep`` with its name, and those built on it start
    from what that returns: a written table, for instance, instead of the work again.
    """
    outputs: dict[str, DataFrame] = {}

    def add(name: str, rows: DataFrame) -> DataFrame:
        outputs[name] = keep(name, rows)
        return outputs[name]

    clean = add("clean_trades", reports.clean_lines(lines))
    summary = add("daily_stock_summary", reports.summarise_trades(clean))
    add("top_sold_stocks", reports.top_stocks_from_summary(summary, "sell"))
    add("top_bought_stocks", reports.top_stocks_from_summary(summary, "buy"))
    add("stock_volume_by_side", reports.volume_by_side_from_summary(summary))
    held = add("account_products", reports.products_from_rows(products))
    counts = add("product_account_counts", reports.counts_from_products(held))
    add("product_limit_stats", reports.limit_stats_from_products(held))
    add("top_products", reports.top_products_from_counts(counts))
    feats = add("account_features", features.features_from_parts(products, features.totals_from_lines(lines)))
    add("scaled_account_features", features.scaled_account_features_from(feats))
    add("account_segments", segments.segment_rows_from(feats))
    add("elbow_curve", segments.elbow_from(feats))
    rows = add("regression_features", regression.rows_from_lines(lines).select(*regression.COLUMNS))
    late = F.col("transaction_date") > F.lit(regression.CUTOFF)
    add("regression_time_holdout", regression.fit_and_score(rows.withColumn("is_test", late)))
    add("regression_random_holdout", regression.fit_and_score(rows.withColumn("is_test", regression.test_flag())))
    forecast = forecasting.daily_forecast_from_counts(reports.daily_counts_from_lines(lines))
    add("daily_trade_forecast", forecast.select(*forecasting.BAND))
    return outputs


def run_monthly(store: TableStore, out_dir: str) -> DataFrame:
    """Rebuild every output from the loaded tables (no ingestion) and write each one.

    Returns one row per output with its row count.
    """
    spark = store.spark

    def write(name: str, rows: DataFrame) -> DataFrame:
        path = os.path.join(out_dir, name)
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    lines, products = loaded_rows(store)
    # Several outputs start from the loaded rows: read and join them once for the run.
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    products = products.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = [(name, rows.count()) for name, rows in monthly_outputs(lines, products, write).items()]
    finally:
        lines.unpersist()
        products.unpersist()
    return spark.createDataFrame(counts, "output string, row_count bigint")


def monthly_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "monthly_report_run")
    store = TableStore(spark, os.path.join(root, "tables"))
    load_documents_into(store, read_table(spark, data_dir, "account_docs"), read_table(spark, data_dir, "trade_buckets"))
    return run_monthly(store, os.path.join(root, "outputs"))

