"""Version history of account documents, and how late change exports arrive."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.store import TableStore, new_load_id
from ledgerloom.session import run_dir
from ledgerloom.sources import read_table
from ledgerloom.sources.extended_json import quarantine, typed_documents

FEEDS = ["doc_exports", "store_exports"]
ACCOUNT_STATE = ["account_id", "limit", "limit__v_text", "products", "tier"]
LATE_AFTER = dt.timedelta(hours=6)


def account_versions(accounts: DataFrame, exports: DataFrame) -> DataFrame:
    """Every state an account document was in, with the period it was valid.

    A document is valid from its ``exported_at``, whichever batch brought it. If
    several share that moment, an export line goes before the snapshot, and the
    largest line text before others. States equal to the one before are merged
    into it, so per document the periods join without gap or overlap.
    """
    sent = typed_documents(exports, extra=["line"]).select("_id", "exported_at", "line", *ACCOUNT_STATE)
    held = accounts.select("_id", "exported_at", "account_id", "limit", "products")
    versions = sent.unionByName(held, allowMissingColumns=True).groupBy("_id", F.col("exported_at").alias("valid_from")).agg(
        F.max_by(F.struct(*ACCOUNT_STATE), F.struct(F.col("line").isNotNull(), F.col("line"))).alias("state")
    )
    in_time = Window.partitionBy("_id").orderBy("valid_from")
    changed = versions.withColumn("before", F.lag("state").over(in_time)).where(
        ~F.col("before").eqNullSafe(F.col("state"))
    )
    return changed.select("_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "state.*")


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account history and the export lines that cannot be used; return the history."""
    exports = functools.reduce(
        DataFrame.unionByName,
        [read_table(spark, data_dir, feed).select("batch_id", "collection", "exported_at", "line") for feed in FEEDS],
    ).where(F.col("collection") == "accounts")
    store = TableStore(spark, run_dir(spark, "account_history"))
    history = account_versions(read_table(spark, data_dir, "account_docs"), exports)
    store.commit({"account_history": history, "quarantine": quarantine(exports)}, new_load_id())
    return store.read("account_history")


def seconds_between(earlier: str, later: str):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def batch_lags(exports: DataFrame, late_after: dt.timedelta = LATE_AFTER) -> DataFrame:
    """Late lines and time spans of every ``(feed, batch_id)``; exact repeats of a line count once.

    ``needed_delay_seconds`` is the watermark delay that loses no line of the
    batch when the feed's batches arrive in order.
    """
    rows = exports.select("feed", "batch_id", "exported_at", "collection", F.sha2("line", 256).alias("digest")).distinct()
    moments = rows.groupBy("feed", "batch_id", "exported_at").agg(F.count(F.lit(1)).alias("n"))
    spans = moments.groupBy("feed", "batch_id").agg(F.min("exported_at").alias("oldest"), F.max("exported_at").alias("newest"))
    late = seconds_between("exported_at", "newest") > late_after.total_seconds()
    batches = moments.join(spans, ["feed", "batch_id"]).groupBy("feed", "batch_id", "oldest", "newest").agg(
        F.sum("n").alias("lines"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_lines")
    )
    earlier = Window.partitionBy("feed").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return batches.withColumn("seen", F.max("newest").over(earlier)).select(
        "feed", "batch_id", "lines", "late_lines",
        seconds_between("oldest", "newest").alias("max_lag_seconds"),
        F.greatest(F.coalesce(seconds_between("oldest", "seen"), F.lit(0.0)), F.lit(0.0)).alias("needed_delay_seconds"),
    )


def export_batch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = [read_table(spark, data_dir, feed).withColumn("feed", F.lit(feed)) for feed in FEEDS]
    return batch_lags(functools.reduce(DataFrame.unionByName, feeds))


EXPORT_BATCH_LAG_SQL = """
WITH l AS (SELECT DISTINCT 'doc_exports' AS feed, batch_id, collection, exported_at, line FROM doc_exports
           UNION ALL SELECT DISTINCT 'store_exports', batch_id, collection, exported_at, line FROM store_exports),
b AS (SELECT feed, batch_id, min(exported_at) AS oldest, max(exported_at) AS newest FROM l GROUP BY ALL),
n AS (SELECT l.feed, l.batch_id, count(*) AS lines,
             count(*) FILTER (WHERE l.exported_at < b.newest - INTERVAL 6 HOUR) AS late_lines
      FROM l JOIN b ON l.feed = b.feed AND l.batch_id = b.batch_id GROUP BY ALL)
SELECT n.*, (epoch_us(newest) - epoch_us(oldest)) / 1e6 AS max_lag_seconds,
       greatest(coalesce((SELECT max(epoch_us(p.newest)) FROM b p WHERE p.feed = b.feed AND p.batch_id < b.batch_id)
                         - epoch_us(oldest), 0), 0) / 1e6 AS needed_delay_seconds
FROM n JOIN b ON n.feed = b.feed AND n.batch_id = b.batch_id
"""
