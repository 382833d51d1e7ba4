"""Approximate dashboards over the whole trade history.

Distinct-account counts use mergeable HyperLogLog sketches (one fixed-size
sketch per group, combined map-side), and price quantiles use the
Greenwald-Khanna summaries of ``percentile_approx``; both keep per-group
memory bounded however many trades a symbol or day holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import utc_date
from ledgerloom.operators.documents import trade_lines
from ledgerloom.plans.reports import clean_trades_from, top_n
from ledgerloom.plans.sql_common import CLEAN_TRADES_CTE, TRADE_LINES_CTE
from ledgerloom.sources import read_table

# log2 of the HLL register count: about 0.8% relative standard error, and the
# sketch keeps exact coupon lists while a group is small.
HLL_LG_K = 14
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))


def approx_symbol_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = trade_lines(read_table(spark, data_dir, "trade_buckets"), ["symbol"]).where(F.col("symbol").isNotNull())
    return lines.groupBy("symbol").agg(distinct_estimate("account_id").alias("accounts_estimate"))


# Exact counts; the sketch must stay within 5% of these.
SYMBOL_ACCOUNTS_EXACT_SQL = "WITH " + TRADE_LINES_CTE + """
SELECT symbol, count(DISTINCT account_id) AS accounts FROM lines WHERE symbol IS NOT NULL GROUP BY symbol
"""


def approx_daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = trade_lines(read_table(spark, data_dir, "trade_buckets"), ["date"]).where(F.col("date").isNotNull())
    return lines.groupBy(utc_date("date").alias("ds")).agg(distinct_estimate("account_id").alias("accounts_estimate"))


DAILY_ACTIVE_ACCOUNTS_EXACT_SQL = "WITH " + TRADE_LINES_CTE + """
SELECT CAST(timezone('UTC', date) AS DATE) AS ds, count(DISTINCT account_id) AS accounts
FROM lines WHERE date IS NOT NULL GROUP BY ds
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ["date", "amount", "transaction_code", "symbol", "price"]
    clean = clean_trades_from(read_table(spark, data_dir, "trade_buckets"), fields).where(
        F.col("stock").isNotNull() & F.col("type").isNotNull() & F.col("unit_price").isNotNull()
    )
    q = F.percentile_approx("unit_price", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        clean.groupBy("stock", "type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("stock", "type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


# Every unit price of each group with its ascending rank, for checking quantile ranks.
PRICE_RANKS_SQL = "WITH " + CLEAN_TRADES_CTE + """
SELECT stock, type, unit_price, row_number() OVER (PARTITION BY stock, type ORDER BY unit_price) AS rnk,
       count(*) OVER (PARTITION BY stock, type) AS n
FROM clean WHERE stock IS NOT NULL AND type IS NOT NULL AND unit_price IS NOT NULL
"""


def approx_top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most traded symbols from one aggregation pass.

    With one counter per symbol the hash aggregate is already a single pass
    with map-side combining, and its counts carry no error at all.
    """
    lines = trade_lines(read_table(spark, data_dir, "trade_buckets"), ["symbol"]).where(F.col("symbol").isNotNull())
    counts = lines.groupBy("symbol").agg(F.count(F.lit(1)).alias("count_estimate"))
    return top_n(counts, "count_estimate", "symbol").select("rank", "symbol", "count_estimate")


APPROX_TOP_SYMBOLS_SQL = "WITH " + TRADE_LINES_CTE + """,
c AS (SELECT symbol, count(*) AS count_estimate FROM lines WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT CAST(row_number() OVER (ORDER BY count_estimate DESC, symbol) AS INTEGER) AS rank, symbol, count_estimate
FROM c ORDER BY count_estimate DESC, symbol LIMIT 10
"""
