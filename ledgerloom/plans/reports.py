"""Trading and product reports over the accounts and transactions collections.

The trade reports start from the trade lines of distinct bucket documents.
``clean_trades`` keeps positive volumes and types the fields; the daily stock
summary aggregates them, and the rankings and labels re-aggregate the summary.
The product reports flatten the accounts' product arrays.

All aggregations are hash aggregates with a map-side partial step, so a hot
stock or account (one symbol holds about a tenth of all trades) is combined
inside each task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import compact_label, parse_decimal, strip_unicode_space, utc_date
from ledgerloom.operators.documents import distinct_documents, trade_lines, unnest
from ledgerloom.plans.sql_common import CLEAN_TRADES_CTE, SUMMARY_CTE, TRADE_LINES_CTE, label_sql
from ledgerloom.sources import read_table

TOP_N = 10


# --------------------------------------------------------------------------- trades


# Trade fields each report needs; trades are cut down to these before the shuffle.
CLEAN_FIELDS = ["date", "amount", "transaction_code", "symbol", "price", "total"]
VOLUME_FIELDS = ["date", "amount", "transaction_code", "symbol"]


def clean_trades_from(buckets: DataFrame, fields: list[str] = CLEAN_FIELDS) -> DataFrame:
    """Typed trade lines with a positive volume and a lower-cased side."""
    return clean_lines(trade_lines(buckets, fields))


# What trade lines say as typed values, beside the fields as sent.
TYPED_VALUES = ["_day", "_side", "_price", "_value"]


def with_typed_values(lines: DataFrame) -> DataFrame:
    """Trade lines with :data:`TYPED_VALUES`; kept in a table, they spare later reports the parsing.

    A price sent as a JSON number (``price__v_double``) counts by its value, and
    fields the lines do not carry come out NULL.
    """
    def text(name: str):
        return F.col(name) if name in lines.columns else F.lit(None).cast("string")

    price = parse_decimal(text("price"))
    if "price__v_double" in lines.columns:
        price = F.coalesce(price, F.col("price__v_double"))
    values = [utc_date("date"), F.lower("transaction_code"), price, parse_decimal(text("total"))]
    return lines.withColumns(dict(zip(TYPED_VALUES, values)))


def clean_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean trade lines, which may have their typed values already. ``keep`` names columns to pass on as they are."""
    typed = lines if set(TYPED_VALUES) <= set(lines.columns) else with_typed_values(lines)
    return typed.where(F.col("amount") > 0).select(
        "_id",
        "_list_idx",
        "account_id",
        F.col("_day").alias("transaction_date"),
        F.col("_side").alias("type"),
        F.col("symbol").alias("stock"),
        F.col("amount").alias("volume"),
        F.col("_price").alias("unit_price"),
        F.col("_value").alias("total_value"),
        *(keep or []),
    )


def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trades_from(read_table(spark, data_dir, "trade_buckets"))


CLEAN_TRADES_SQL = "WITH " + CLEAN_TRADES_CTE + " SELECT * FROM clean"


def summarise_trades(clean: DataFrame, period: str = "transaction_date") -> DataFrame:
    """Per period, stock and side: volume, value, mean unit price and trade count.

    Rows with a NULL key are dropped; the value sum of a group whose values are
    all NULL is 0, and the price mean skips NULLs.
    """
    return (
        clean.where(F.col(period).isNotNull() & F.col("stock").isNotNull() & F.col("type").isNotNull())
        .groupBy(period, "stock", "type")
        .agg(
            F.sum("volume").cast("bigint").alias("total_volume"),
            F.coalesce(F.sum("total_value"), F.lit(0.0)).alias("total_value"),
            F.avg("unit_price").alias("avg_price"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )


def daily_stock_summary_from(buckets: DataFrame, fields: list[str] = CLEAN_FIELDS) -> DataFrame:
    return summary_from_lines(trade_lines(buckets, fields))


def summary_from_lines(lines: DataFrame) -> DataFrame:
    """Daily stock summary of trade lines (for example the loaded trade-line table)."""
    return summarise_trades(clean_lines(lines))


def daily_stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_stock_summary_from(read_table(spark, data_dir, "trade_buckets"))


DAILY_STOCK_SUMMARY_SQL = "WITH " + SUMMARY_CTE + " SELECT * FROM summary"


def monthly_stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_trades_from(read_table(spark, data_dir, "trade_buckets"))
    clean = clean.withColumn("month", F.trunc("transaction_date", "month"))
    return summarise_trades(clean, "month")


MONTHLY_STOCK_SUMMARY_SQL = "WITH " + CLEAN_TRADES_CTE + """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, stock, type,
       CAST(sum(volume) AS BIGINT) AS total_volume, coalesce(sum(total_value), 0) AS total_value,
       avg(unit_price) AS avg_price, count(*) AS transactions
FROM clean WHERE transaction_date IS NOT NULL AND stock IS NOT NULL AND type IS NOT NULL
GROUP BY ALL
"""


def volume_by_stock(summary: DataFrame, side: str) -> DataFrame:
    return (
        summary.where(F.col("type") == side)
        .groupBy("stock")
        .agg(F.sum("total_volume").cast("bigint").alias("total_volume"))
    )


def top_n(df: DataFrame, measure: str, key: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` largest rows by ``measure``, ties by ``key`` ascending, with a rank.

    The limit is planned as a per-task top-n followed by a merge of at most
    ``n`` rows per task, so the ranking never gathers the whole input.
    """
    order = [F.col(measure).desc(), F.col(key).asc()]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).orderBy("rank")


def top_stocks_from(buckets: DataFrame, side: str, n: int = TOP_N) -> DataFrame:
    return top_stocks_from_summary(daily_stock_summary_from(buckets, VOLUME_FIELDS), side, n)


def top_stocks_from_summary(summary: DataFrame, side: str, n: int = TOP_N) -> DataFrame:
    ranked = top_n(volume_by_stock(summary, side), "total_volume", "stock", n)
    return ranked.select("rank", "stock", "total_volume", compact_label("total_volume").alias("label"))


def top_sold_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_stocks_from(read_table(spark, data_dir, "trade_buckets"), "sell")


def top_bought_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_stocks_from(read_table(spark, data_dir, "trade_buckets"), "buy")


def _top_stocks_sql(side: str) -> str:
    return "WITH " + SUMMARY_CTE + f""",
per_stock AS (SELECT stock, CAST(sum(total_volume) AS BIGINT) AS total_volume FROM summary
              WHERE type = '{side}' GROUP BY stock)
SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, stock) AS INTEGER) AS rank, stock, total_volume,
       {label_sql('total_volume')} AS label
FROM per_stock ORDER BY total_volume DESC, stock LIMIT {TOP_N}
"""


TOP_SOLD_STOCKS_SQL = _top_stocks_sql("sell")
TOP_BOUGHT_STOCKS_SQL = _top_stocks_sql("buy")


def stock_volume_by_side_from(buckets: DataFrame) -> DataFrame:
    return volume_by_side_from_summary(daily_stock_summary_from(buckets, VOLUME_FIELDS))


def volume_by_side_from_summary(summary: DataFrame) -> DataFrame:
    return (
        summary
        .groupBy("stock", "type")
        .agg(
            F.sum("total_volume").cast("bigint").alias("total_volume"),
            F.sum("transactions").cast("bigint").alias("transactions"),
        )
    )


def stock_volume_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_volume_by_side_from(read_table(spark, data_dir, "trade_buckets"))


STOCK_VOLUME_BY_SIDE_SQL = "WITH " + SUMMARY_CTE + """
SELECT stock, type, CAST(sum(total_volume) AS BIGINT) AS total_volume,
       CAST(sum(transactions) AS BIGINT) AS transactions
FROM summary GROUP BY stock, type
"""


def volume_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    by_side = stock_volume_by_side_from(read_table(spark, data_dir, "trade_buckets"))
    return by_side.select("stock", "type", "total_volume", compact_label("total_volume").alias("label"))


VOLUME_LABELS_SQL = "WITH " + SUMMARY_CTE + f""",
by_side AS (SELECT stock, type, CAST(sum(total_volume) AS BIGINT) AS total_volume FROM summary GROUP BY stock, type)
SELECT stock, type, total_volume, {label_sql('total_volume')} AS label FROM by_side
"""


def daily_trade_counts_from(buckets: DataFrame) -> DataFrame:
    """Trades per UTC day, every line counted; days without trades are absent."""
    return daily_counts_from_lines(trade_lines(buckets, ["date"]))


def daily_counts_from_lines(lines: DataFrame) -> DataFrame:
    dated = lines.where(F.col("date").isNotNull())
    return dated.groupBy(utc_date("date").alias("ds")).agg(F.count(F.lit(1)).alias("y"))


def daily_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_trade_counts_from(read_table(spark, data_dir, "trade_buckets")).orderBy("ds")


DAILY_TRADE_COUNTS_SQL = "WITH " + TRADE_LINES_CTE + """
SELECT CAST(timezone('UTC', date) AS DATE) AS ds, count(*) AS y
FROM lines WHERE date IS NOT NULL GROUP BY ds ORDER BY ds
"""


# --------------------------------------------------------------------------- products


def account_products_from(accounts: DataFrame) -> DataFrame:
    """One row per product element of each distinct account document."""
    docs = distinct_documents(accounts.select("_id", "account_id", "limit", "products"))
    return products_from_rows(unnest(docs, "products", ["_id", "account_id", "limit"]))


def products_from_rows(rows: DataFrame) -> DataFrame:
    """Account-product rows from product elements (``_element``) with their account's fields."""
    return rows.select(
        "_id",
        "_list_idx",
        "account_id",
        F.col("limit").alias("credit_limit"),
        strip_unicode_space("_element").alias("product"),
    )


def account_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_products_from(read_table(spark, data_dir, "account_docs"))


ACCOUNT_PRODUCTS_CTE = """
docs AS (SELECT _id, any_value(account_id) AS account_id, any_value("limit") AS "limit",
                any_value(products) AS products FROM account_docs GROUP BY _id),
ap AS (
  SELECT _id, _list_idx, account_id, "limit" AS credit_limit,
         regexp_replace(p, '^[\\s\\x{00A0}\\x{FEFF}\\x{2000}-\\x{200A}\\x{3000}]+|[\\s\\x{00A0}\\x{FEFF}\\x{2000}-\\x{200A}\\x{3000}]+$', '', 'g') AS product
  FROM (SELECT _id, account_id, "limit", UNNEST(products) AS p,
               CAST(generate_subscripts(products, 1) - 1 AS BIGINT) AS _list_idx FROM docs))
"""

ACCOUNT_PRODUCTS_SQL = "WITH " + ACCOUNT_PRODUCTS_CTE + " SELECT * FROM ap"


def product_account_counts_from(accounts: DataFrame) -> DataFrame:
    return counts_from_products(account_products_from(accounts))


def counts_from_products(products: DataFrame) -> DataFrame:
    return (
        products
        .where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count_distinct("account_id").alias("num_accounts"))
    )


def product_account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = product_account_counts_from(read_table(spark, data_dir, "account_docs"))
    return counts.orderBy(F.col("num_accounts").desc(), F.col("product").asc())


PRODUCT_ACCOUNT_COUNTS_SQL = "WITH " + ACCOUNT_PRODUCTS_CTE + """
SELECT product, count(DISTINCT account_id) AS num_accounts FROM ap
WHERE product IS NOT NULL GROUP BY product ORDER BY num_accounts DESC, product
"""


def product_limit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return limit_stats_from_products(account_products_from(read_table(spark, data_dir, "account_docs")))


def limit_stats_from_products(products: DataFrame) -> DataFrame:
    return (
        products.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(
            F.avg("credit_limit").alias("avg_credit_limit"),
            F.min("credit_limit").alias("min_limit"),
            F.max("credit_limit").alias("max_limit"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )


PRODUCT_LIMIT_STATS_SQL = "WITH " + ACCOUNT_PRODUCTS_CTE + """
SELECT product, avg(credit_limit) AS avg_credit_limit, min(credit_limit) AS min_limit,
       max(credit_limit) AS max_limit, count(DISTINCT account_id) AS accounts
FROM ap WHERE product IS NOT NULL GROUP BY product
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_from_counts(product_account_counts_from(read_table(spark, data_dir, "account_docs")))


def top_products_from_counts(counts: DataFrame) -> DataFrame:
    return top_n(counts, "num_accounts", "product").select("rank", "product", "num_accounts")


TOP_PRODUCTS_SQL = "WITH " + ACCOUNT_PRODUCTS_CTE + f""",
counts AS (SELECT product, count(DISTINCT account_id) AS num_accounts FROM ap
           WHERE product IS NOT NULL GROUP BY product)
SELECT CAST(row_number() OVER (ORDER BY num_accounts DESC, product) AS INTEGER) AS rank, product, num_accounts
FROM counts ORDER BY num_accounts DESC, product LIMIT {TOP_N}
"""
