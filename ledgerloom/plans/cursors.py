"""Incremental loads and source scans of the example collections.

Comments load on their ``date`` cursor, movies on ``lastupdated`` (text with
nanoseconds, read as UTC) and listings on ``last_scraped``. The jobs cover a
rising merge load, a falling (newest-first) load, a bounded backfill, the
high-water mark after a load, the pending-document count, filtered and
projected scans, a cursor-ordered limited scan, a whole-store scan and a
schema-enforced scan.
"""

from __future__ import annotations

import datetime as dt
import functools
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import parse_nano_text_timestamp
from ledgerloom.operators.documents import distinct_documents, number_rows
from ledgerloom.operators.incremental import CursorState, cursor_range, limit_value
from ledgerloom.operators.normalize import normalize
from ledgerloom.operators.store import TableStore, new_load_id
from ledgerloom.plans.loads import merge_load
from ledgerloom.plans.sql_common import decimal_sql
from ledgerloom.session import run_dir
from ledgerloom.sources import COLLECTION_TABLES, read_table
from ledgerloom.sources.collections import KEY, cursor_order, scan, scan_collection, scan_database

UTC = dt.timezone.utc
COMMENT_FIELDS = ["_id", "name", "email", "movie_id", "text", "date"]

# Example windows and starting points of the incremental loads.
BACKFILL_START = dt.datetime(2005, 1, 1, tzinfo=UTC)
BACKFILL_END = dt.datetime(2005, 6, 1, tzinfo=UTC)
FALLING_START = dt.datetime(2005, 6, 1, tzinfo=UTC)
MOVIES_SINCE = dt.datetime(2016, 1, 1, tzinfo=UTC)
SCAN_FILTER_BEFORE = dt.datetime(2010, 1, 1, tzinfo=UTC)


def movies_with_cursor(movies: DataFrame) -> DataFrame:
    return movies.withColumn("lastupdated", parse_nano_text_timestamp("lastupdated"))


def cursor_sources(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, str]]:
    """Each example collection with its parsed cursor column."""
    return {
        "comments": (read_table(spark, data_dir, "comment_docs"), "date"),
        "movies": (movies_with_cursor(read_table(spark, data_dir, "movie_docs")), "lastupdated"),
        "listings": (read_table(spark, data_dir, "listing_docs"), "last_scraped"),
    }


# --------------------------------------------------------------------------- comments


def incremental_merge(store: TableStore, state: CursorState, docs: DataFrame, table: str) -> None:
    """One incremental run: load what is new, merge it on ``_id``, then save the cursor."""
    batch = state.select_new(docs)
    load_id = new_load_id()
    merge_load(store, normalize(batch, table, load_id=load_id), table, load_id)
    state.advance(store.loaded(table, load_id))


def incremental_comments_into(root: str, spark: SparkSession, comments: DataFrame, initial_value: Any = None) -> TableStore:
    store = TableStore(spark, root + "/tables")
    state = CursorState(spark, root + "/state", "comments", "date", initial_value=initial_value)
    incremental_merge(store, state, comments.select(*COMMENT_FIELDS), "comments")
    return store


def incremental_comments_load(spark: SparkSession, data_dir: str, initial_value: Any = None) -> DataFrame:
    root = run_dir(spark, "incremental_comments_load")
    store = incremental_comments_into(root, spark, read_table(spark, data_dir, "comment_docs"), initial_value)
    return store.read("comments").select(*COMMENT_FIELDS)


INCREMENTAL_COMMENTS_LOAD_SQL = """
SELECT DISTINCT ON (_id) _id, name, email, movie_id, text, date FROM comment_docs WHERE date IS NOT NULL
"""


def falling_cursor_comments(spark: SparkSession, data_dir: str, initial_value: Any = FALLING_START) -> DataFrame:
    """Newest-first history: documents at or before the saved value; saves the smallest loaded."""
    root = run_dir(spark, "falling_cursor_comments")
    store = TableStore(spark, root + "/tables")
    state = CursorState(spark, root + "/state", "comments_desc", "date", rising=False, initial_value=initial_value)
    docs = read_table(spark, data_dir, "comment_docs").select("_id", "movie_id", "date")
    incremental_merge(store, state, docs, "comments")
    return store.read("comments").select("_id", "movie_id", "date")


FALLING_CURSOR_COMMENTS_SQL = """
SELECT DISTINCT ON (_id) _id, movie_id, date FROM comment_docs WHERE date <= TIMESTAMPTZ '2005-06-01 00:00:00+00'
"""


def backfill(state: CursorState, docs: DataFrame, initial_value: Any, end_value: Any) -> DataFrame:
    """Documents in ``[initial_value, end_value)``; reads no state and saves none."""
    return distinct_documents(cursor_range(docs, state.cursor, state.rising, initial_value, end_value))


def backfill_comments_window(
    spark: SparkSession, data_dir: str, initial_value: Any = BACKFILL_START, end_value: Any = BACKFILL_END
) -> DataFrame:
    root = run_dir(spark, "backfill_comments_window")
    state = CursorState(spark, root + "/state", "comments", "date")
    return backfill(state, read_table(spark, data_dir, "comment_docs").select(*COMMENT_FIELDS), initial_value, end_value)


BACKFILL_COMMENTS_WINDOW_SQL = """
SELECT DISTINCT ON (_id) _id, name, email, movie_id, text, date FROM comment_docs
WHERE date >= TIMESTAMPTZ '2005-01-01 00:00:00+00' AND date < TIMESTAMPTZ '2005-06-01 00:00:00+00'
"""


def cursor_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next cursor value of each example collection after a full load, and the keys on it."""
    marks = []
    for collection, (docs, cursor) in cursor_sources(spark, data_dir).items():
        batch = cursor_range(docs.select("_id", F.col(cursor).cast("timestamp").alias("value")), "value")
        last = batch.agg(F.max("value")).first()[0]
        marks.append(batch.where(F.col("value") == F.lit(last)).agg(
            F.lit(collection).alias("collection"), F.lit(last).cast("timestamp").alias("last_value"),
            F.sort_array(F.collect_set("_id")).alias("boundary_ids"),
        ))
    return functools.reduce(DataFrame.unionByName, marks)


# Movies' text cursor read in SQL: the first 26 characters hold microseconds.
_MOVIE_CURSOR_SQL = "try_strptime(substr(lastupdated, 1, 26), '%Y-%m-%d %H:%M:%S.%f')"

CURSOR_HIGH_WATER_MARK_SQL = f"""
WITH c AS (SELECT DISTINCT _id, timezone('UTC', date) AS cur FROM comment_docs WHERE date IS NOT NULL),
m AS (SELECT DISTINCT _id, {_MOVIE_CURSOR_SQL} AS cur FROM movie_docs WHERE {_MOVIE_CURSOR_SQL} IS NOT NULL),
l AS (SELECT DISTINCT _id, timezone('UTC', last_scraped) AS cur FROM listing_docs WHERE last_scraped IS NOT NULL),
a AS (SELECT 'comments' AS collection, * FROM c UNION ALL SELECT 'movies', * FROM m
      UNION ALL SELECT 'listings', * FROM l),
top AS (SELECT collection, max(cur) AS last_value FROM a GROUP BY collection)
SELECT t.collection, t.last_value, list_sort(list(DISTINCT a._id)) AS boundary_ids
FROM top t JOIN a ON a.collection = t.collection AND a.cur = t.last_value
GROUP BY t.collection, t.last_value
"""

PENDING_DOCUMENT_COUNT_SQL = f"""
SELECT 'comments' AS collection, count(DISTINCT _id) AS pending FROM comment_docs
WHERE date >= TIMESTAMPTZ '2005-01-01 00:00:00+00' AND date < TIMESTAMPTZ '2005-06-01 00:00:00+00'
UNION ALL
SELECT 'movies', count(DISTINCT _id) FROM movie_docs WHERE {_MOVIE_CURSOR_SQL} >= TIMESTAMP '2016-01-01 00:00:00'
UNION ALL
SELECT 'listings', count(DISTINCT _id) FROM listing_docs WHERE last_scraped IS NOT NULL
"""


def pending_document_count(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Distinct documents inside each collection's cursor range, capped by ``limit``."""
    ranges = {
        "comments": (BACKFILL_START, BACKFILL_END),
        "movies": (MOVIES_SINCE, None),
        "listings": (None, None),
    }
    cap = limit_value(limit)
    parts = []
    for collection, (docs, cursor) in cursor_sources(spark, data_dir).items():
        start, end = ranges[collection]
        inside = cursor_range(docs.select("_id", cursor), cursor, True, start, end)
        n = F.count_distinct("_id")
        parts.append(inside.agg((F.least(n, F.lit(cap)) if cap else n).alias("pending"))
                     .select(F.lit(collection).alias("collection"), "pending"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- movies


def movies_merge_since(spark: SparkSession, data_dir: str, initial_value: Any = MOVIES_SINCE) -> DataFrame:
    """Merge-load movies changed since ``initial_value``; genres go to a child table."""
    root = run_dir(spark, "movies_merge_since")
    store = TableStore(spark, root + "/tables")
    state = CursorState(spark, root + "/state", "movies", "lastupdated", initial_value=initial_value)
    movies = movies_with_cursor(read_table(spark, data_dir, "movie_docs"))
    incremental_merge(store, state, movies, "movies")
    return store.read("movies").select(
        "_id", "title", "year", "runtime", "lastupdated", "catalog__id", "catalog__rating", "catalog__votes"
    )


MOVIES_MERGE_SINCE_SQL = f"""
SELECT DISTINCT ON (_id) _id, title, year, runtime, {_MOVIE_CURSOR_SQL} AS lastupdated,
       catalog.id AS catalog__id, catalog.rating AS catalog__rating, catalog.votes AS catalog__votes
FROM movie_docs WHERE {_MOVIE_CURSOR_SQL} >= TIMESTAMP '2016-01-01 00:00:00'
"""


# --------------------------------------------------------------------------- scans


def most_commented_movie(comments: DataFrame) -> str | None:
    counts = distinct_documents(comments.select("_id", "movie_id")).where(F.col("movie_id").isNotNull())
    top = counts.groupBy("movie_id").count().orderBy(F.col("count").desc(), F.col("movie_id")).first()
    return None if top is None else top["movie_id"]


def filtered_projection_scan(spark: SparkSession, data_dir: str, movie_id: str | None = None) -> DataFrame:
    """Cursor bound AND caller filter, then a projection that always keeps key and cursor."""
    if movie_id is None:
        movie_id = most_commented_movie(read_table(spark, data_dir, "comment_docs"))
    caller_filter = (F.col("movie_id") == F.lit(movie_id)) & (F.col("date") < F.lit(SCAN_FILTER_BEFORE))
    return scan_collection(
        spark, data_dir, "comments", cursor="date", start=BACKFILL_START, where=caller_filter, include=["name"]
    )


FILTERED_PROJECTION_SCAN_SQL = """
WITH d AS (SELECT DISTINCT ON (_id) * FROM comment_docs),
m AS (SELECT movie_id FROM d WHERE movie_id IS NOT NULL GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 1)
SELECT _id, date, name FROM d WHERE date >= TIMESTAMPTZ '2005-01-01 00:00:00+00'
  AND movie_id = (SELECT movie_id FROM m) AND date < TIMESTAMPTZ '2010-01-01 00:00:00+00'
"""


def cursor_ordered_limited_scan(
    spark: SparkSession, data_dir: str, last_value: Any = BACKFILL_START, n: int | None = 1000
) -> DataFrame:
    """The first ``n`` documents in (cursor, key) order from ``last_value``.

    Ordering by the key as well makes the cut deterministic, so a limited run
    can resume from the last row it returned. The limit is the feature here,
    planned as a per-task top-n merge; without one, positions are numbered in
    parallel.
    """
    order = [F.col("date").asc(), F.col("_id").asc()]
    if limit_value(n):
        first = scan_collection(spark, data_dir, "comments", cursor="date", start=last_value, include=["date"],
                                ordered=True, limit=n)
        return first.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("pos"), "_id", "date")
    docs = scan_collection(spark, data_dir, "comments", cursor="date", start=last_value, include=["date"])
    return number_rows(docs, ["date", "_id"], "pos").select("pos", "_id", "date")


CURSOR_ORDERED_LIMITED_SCAN_SQL = """
WITH d AS (SELECT DISTINCT _id, date FROM comment_docs WHERE date >= TIMESTAMPTZ '2005-01-01 00:00:00+00')
SELECT row_number() OVER (ORDER BY date, _id) AS pos, _id, date FROM d ORDER BY date, _id LIMIT 1000
"""


def database_scan(
    spark: SparkSession, data_dir: str, collection_names: list[str] | None = None, limit: int | None = None
) -> DataFrame:
    """Scan every (or each named) collection with the same options applied to each separately."""
    scans = scan_database(spark, data_dir, collection_names, include=["_id"], distinct=False, limit=limit)
    parts = [
        docs.agg(F.count(F.lit(1)).alias("documents"), F.count_distinct("_id").alias("distinct_ids"))
        .select(F.lit(name).alias("collection"), "documents", "distinct_ids")
        for name, docs in scans.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DATABASE_SCAN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS collection, count(*) AS documents, count(DISTINCT _id) AS distinct_ids FROM {t}"
    for c, t in COLLECTION_TABLES.items()
)

# Declared schema of the schema-enforced bucket scan.
ENFORCED_BUCKET_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField(
            "transactions",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("date", T.TimestampType()),
                        T.StructField("amount", T.LongType()),
                        T.StructField("symbol", T.StringType()),
                        T.StructField("price", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)


SCHEMA_ENFORCED_SCAN_SQL = f"""
SELECT _id, account_id,
       list_transform(transactions, lambda t: CASE WHEN t IS NULL THEN NULL ELSE struct_pack(
           date := t.date, amount := t.amount, symbol := t.symbol, price := {decimal_sql('t.price')}) END)
       AS transactions
FROM trade_buckets
"""


def schema_enforced_scan(spark: SparkSession, data_dir: str, projection: list[str] | None = None) -> DataFrame:
    """Buckets as the declared schema has them; the schema wins over any projection, repeats kept."""
    return scan_collection(spark, data_dir, "transactions", schema=ENFORCED_BUCKET_SCHEMA, include=projection,
                           distinct=False)


def cursor_row_orders(spark: SparkSession, data_dir: str, last_value: Any = BACKFILL_START) -> DataFrame:
    """Comments from the saved cursor value on, for both cursor directions in both row orders, with their places."""
    comments = read_table(spark, data_dir, "comment_docs").select(KEY, "date")
    parts = []
    for last_value_func, rising in (("max", True), ("min", False)):
        docs = scan(comments, cursor="date", rising=rising, start=last_value)
        for row_order in ("asc", "desc"):
            placed = number_rows(docs, cursor_order("date", rising, row_order), "pos")
            parts.append(placed.select(
                F.lit(last_value_func).alias("last_value_func"), F.lit(row_order).alias("row_order"), "pos", KEY, "date"
            ))
    return functools.reduce(DataFrame.unionByName, parts)


CURSOR_ROW_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT ON (_id) _id, date FROM comment_docs WHERE date IS NOT NULL),
rising AS (SELECT * FROM d WHERE date >= TIMESTAMPTZ '2005-01-01 00:00:00+00'),
falling AS (SELECT * FROM d WHERE date <= TIMESTAMPTZ '2005-01-01 00:00:00+00')
SELECT 'max' AS last_value_func, 'asc' AS row_order, row_number() OVER (ORDER BY date, _id) AS pos, _id, date FROM rising
UNION ALL SELECT 'max', 'desc', row_number() OVER (ORDER BY date DESC, _id), _id, date FROM rising
UNION ALL SELECT 'min', 'asc', row_number() OVER (ORDER BY date DESC, _id), _id, date FROM falling
UNION ALL SELECT 'min', 'desc', row_number() OVER (ORDER BY date, _id), _id, date FROM falling
"""
