"""Hand-built collection tables for small tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc

ACCOUNT_DOCS = "_id string, account_id bigint, `limit` bigint, products array<string>, exported_at timestamp"
TRADE = "struct<date: timestamp, amount: bigint, transaction_code: string, symbol: string, price: string, total: string>"
TRADE_BUCKETS = (
    "_id string, account_id bigint, transaction_count bigint, bucket_start_date timestamp, "
    f"bucket_end_date timestamp, transactions array<{TRADE}>, exported_at timestamp"
)
DOC_EXPORTS = "batch_id bigint, collection string, exported_at timestamp, line string"
INBOX_LISTINGS = (
    "poll_id bigint, inbox string, polled_at timestamp, path string, modified_at timestamp, "
    "size_bytes bigint, content string"
)
COMMENT_DOCS = "_id string, name string, email string, movie_id string, text string, date timestamp"
SCHEMAS = {
    "account_docs": ACCOUNT_DOCS,
    "trade_buckets": TRADE_BUCKETS,
    "doc_exports": DOC_EXPORTS,
    "inbox_listings": INBOX_LISTINGS,
    "comment_docs": COMMENT_DOCS,
}

EXPORTED = dt.datetime(2017, 1, 10, tzinfo=UTC)


def ts(*parts) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=UTC)


def oid(n: int) -> str:
    return f"{n:024x}"


def trade(day: dt.datetime, amount, code, symbol, price="10.0", total=None):
    if total is None and amount is not None and price is not None:
        total = str(amount * float(price))
    return (day, amount, code, symbol, price, total)


AUTO = object()


def bucket(n: int, account_id, trades, count=AUTO, start=None, end=None):
    """A bucket row; its declared count is the array length unless given (``None`` for NULL)."""
    return (oid(n), account_id, len(trades or []) if count is AUTO else count, start, end, trades, EXPORTED)


def account(n: int, account_id, limit, products):
    return (oid(n), account_id, limit, products, EXPORTED)


def write_tables(spark: SparkSession, folder: str, **rows) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, data in rows.items():
        df: DataFrame = spark.createDataFrame(data, SCHEMAS[name])
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
