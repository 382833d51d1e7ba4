"""Data-quality checks run before and beside the loads.

They find what the reports must treat with care: account ids shared by
several documents, buckets that name no known account, accounts with no
trades, buckets whose declared count or dates disagree with their trades,
snapshot pages read twice and trade lines whose fields cannot be used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import parse_decimal
from ledgerloom.operators.documents import distinct_documents, trade_lines
from ledgerloom.operators.store import write_table
from ledgerloom.plans.sql_common import TRADE_LINES_CTE, decimal_sql
from ledgerloom.sources import COLLECTION_TABLES, read_table


def array_length(arr: Column) -> Column:
    """Element count with NULL arrays counted as empty."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("bigint")


def shared_account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account ids held by two or more distinct account documents."""
    docs = distinct_documents(read_table(spark, data_dir, "account_docs").select("_id", "account_id", "limit"))
    return (
        docs.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct("limit").alias("distinct_limits"),
            F.sort_array(F.collect_list("_id")).alias("ids"),
        )
        .where(F.col("documents") >= 2)
    )


SHARED_ACCOUNT_IDS_SQL = """
WITH docs AS (SELECT DISTINCT _id, account_id, "limit" FROM account_docs)
SELECT account_id, count(*) AS documents, count(DISTINCT "limit") AS distinct_limits, list_sort(list(_id)) AS ids
FROM docs WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) >= 2
"""


def orphan_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets whose account id is NULL or matches no account document.

    The bucket table is never joined on ``account_id`` directly (one account
    may own a third of all buckets). Orphan account ids are found between the
    two distinct id sets, both of them small aggregates; the buckets are then
    filtered by a semi join against those ids, broadcast when their count is
    within the broadcast bound, so the big side is not shuffled on the hot key.
    """
    raw = read_table(spark, data_dir, "trade_buckets")
    known = read_table(spark, data_dir, "account_docs").select("account_id").where(F.col("account_id").isNotNull()).distinct()
    used = raw.select("account_id").distinct()
    orphan_ids = used.join(known, "account_id", "left_anti")
    orphan_ids = orphan_ids.select(F.col("account_id").alias("orphan_id"))
    buckets = distinct_documents(raw.select("_id", "account_id", "transactions"))
    orphans = buckets.join(orphan_ids, buckets["account_id"].eqNullSafe(orphan_ids["orphan_id"]), "left_semi")
    return orphans.select("_id", "account_id", array_length(F.col("transactions")).alias("trade_lines"))


ORPHAN_BUCKETS_SQL = """
WITH b AS (SELECT _id, any_value(account_id) AS account_id, any_value(transactions) AS transactions
           FROM trade_buckets GROUP BY _id)
SELECT _id, account_id, CAST(coalesce(len(transactions), 0) AS BIGINT) AS trade_lines FROM b
WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM account_docs WHERE account_id IS NOT NULL)
"""


def accounts_without_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account documents whose account id has no trade line at all."""
    accounts = distinct_documents(read_table(spark, data_dir, "account_docs").select("_id", "account_id", "products"))
    traders = (
        read_table(spark, data_dir, "trade_buckets")
        .where(F.size("transactions") > 0)
        .select("account_id")
        .where(F.col("account_id").isNotNull())
        .distinct()
    )
    return accounts.join(traders, "account_id", "left_anti").select(
        "_id", "account_id", (array_length(F.col("products")) > 0).alias("has_products")
    )


ACCOUNTS_WITHOUT_TRADES_SQL = """
WITH a AS (SELECT _id, any_value(account_id) AS account_id, any_value(products) AS products
           FROM account_docs GROUP BY _id)
SELECT _id, account_id, coalesce(len(products), 0) > 0 AS has_products FROM a
WHERE account_id IS NULL OR account_id NOT IN (
  SELECT account_id FROM trade_buckets WHERE len(transactions) > 0 AND account_id IS NOT NULL)
"""


def bucket_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets whose declared count differs from the array or whose trades fall outside their dates.

    Computed per bucket with array functions: no unnesting and no shuffle
    beyond keeping one row per document.
    """
    buckets = distinct_documents(
        read_table(spark, data_dir, "trade_buckets").select(
            "_id", "transaction_count", "bucket_start_date", "bucket_end_date", "transactions"
        )
    )
    start, end = F.col("bucket_start_date"), F.col("bucket_end_date") + F.expr("INTERVAL 1 DAY")
    outside = F.filter(
        "transactions", lambda t: t["date"].isNotNull() & ((t["date"] < start) | (t["date"] >= end))
    )
    length = array_length(F.col("transactions"))
    checked = buckets.select(
        "_id",
        "transaction_count",
        length.alias("array_length"),
        (F.col("transaction_count").isNull() | (F.col("transaction_count") != length)).alias("count_mismatch"),
        array_length(outside).alias("out_of_range"),
    )
    return checked.where(F.col("count_mismatch") | (F.col("out_of_range") > 0))


BUCKET_COUNT_CHECK_SQL = """
WITH b AS (SELECT _id, any_value(transaction_count) AS transaction_count, any_value(bucket_start_date) AS s,
                  any_value(bucket_end_date) AS e, any_value(transactions) AS transactions
           FROM trade_buckets GROUP BY _id),
c AS (
  SELECT _id, transaction_count, CAST(coalesce(len(transactions), 0) AS BIGINT) AS array_length,
         (SELECT count(*) FROM (SELECT UNNEST(transactions) AS t) WHERE t.date IS NOT NULL
            AND (t.date < s OR t.date >= e + INTERVAL 1 DAY)) AS out_of_range
  FROM b)
SELECT _id, transaction_count, array_length,
       transaction_count IS NULL OR transaction_count <> array_length AS count_mismatch,
       CAST(out_of_range AS BIGINT) AS out_of_range
FROM c WHERE transaction_count IS NULL OR transaction_count <> array_length OR out_of_range > 0
"""


def snapshot_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection, document keys delivered in more than one row.

    The repeated keys are found from the key column alone (a cheap partial
    aggregation); only rows of those keys are then compared in full.
    """
    parts = []
    for collection, table in COLLECTION_TABLES.items():
        df = read_table(spark, data_dir, table)
        repeated = df.groupBy("_id").count().where(F.col("count") > 1).select("_id")
        rows = df.join(repeated, "_id", "left_semi")
        whole = F.struct(*[F.col(c) for c in df.columns])
        parts.append(
            rows.groupBy("_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(whole).alias("versions"))
            .select(F.lit(collection).alias("collection"), "_id", "copies", (F.col("versions") == 1).alias("identical"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dup_sql(collection: str, table: str) -> str:
    return (f"SELECT '{collection}' AS collection, _id, count(*) AS copies, count(DISTINCT t) = 1 AS identical "
            f"FROM (SELECT _id, {table} AS t FROM {table}) GROUP BY _id HAVING count(*) > 1")


SNAPSHOT_DUPLICATES_SQL = " UNION ALL ".join(_dup_sql(c, t) for c, t in COLLECTION_TABLES.items())


# Check names of trade-line validation, in the order reasons are listed.
TRADE_LINE_CHECKS = ["date_null", "amount_null", "code_unknown", "symbol_null", "price_bad", "total_bad"]


def trade_line_failures(lines: DataFrame) -> DataFrame:
    code = F.lower("transaction_code")
    failed = {
        "date_null": F.col("date").isNull(),
        "amount_null": F.col("amount").isNull(),
        "code_unknown": code.isNull() | ~code.isin("buy", "sell"),
        "symbol_null": F.col("symbol").isNull(),
        "price_bad": parse_decimal("price").isNull(),
        "total_bad": parse_decimal("total").isNull(),
    }
    reasons = F.filter(
        F.array(*[F.when(failed[name], F.lit(name)) for name in TRADE_LINE_CHECKS]), lambda r: r.isNotNull()
    )
    return lines.select("_id", "_list_idx", reasons.alias("reasons")).where(F.size("reasons") > 0)


def trade_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade lines failing at least one check, with every failed check named, as written to a quarantine table."""
    failures = trade_line_failures(trade_lines(read_table(spark, data_dir, "trade_buckets")))
    return write_table(spark, "trade_line_quarantine", failures)


TRADE_LINE_VALIDATION_SQL = "WITH " + TRADE_LINES_CTE + f""",
flagged AS (
  SELECT _id, _list_idx, list_filter([
      CASE WHEN date IS NULL THEN 'date_null' END,
      CASE WHEN amount IS NULL THEN 'amount_null' END,
      CASE WHEN lower(transaction_code) IS NULL OR lower(transaction_code) NOT IN ('buy', 'sell') THEN 'code_unknown' END,
      CASE WHEN symbol IS NULL THEN 'symbol_null' END,
      CASE WHEN ({decimal_sql('price')}) IS NULL THEN 'price_bad' END,
      CASE WHEN ({decimal_sql('total')}) IS NULL THEN 'total_bad' END], lambda x: x IS NOT NULL) AS reasons
  FROM lines)
SELECT * FROM flagged WHERE len(reasons) > 0
"""
