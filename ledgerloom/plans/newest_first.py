"""Load a collection newest first in resumable runs, so recent documents are usable early."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.documents import distinct_documents, number_rows
from ledgerloom.operators.store import TableStore, new_load_id
from ledgerloom.session import run_dir
from ledgerloom.sources import read_table

POSITION = "position"


def load_next(docs: DataFrame, root: str, n: int) -> bool:
    """Load the next ``n`` documents by ``date`` descending, then ``_id``; False when none are left.

    The run's rows are written to a folder of their own before the position is
    saved. A run that stops in between is repeated with the same rows into the
    same folder, so nothing is lost or loaded twice.
    """
    spark = docs.sparkSession
    state = TableStore(spark, os.path.join(root, "state"))
    saved = state.read(POSITION)
    run, rest = 1, docs
    if saved is not None:
        last = saved.first()
        run = last["run"] + 1
        day = F.lit(last["date"])
        rest = docs.where((F.col("date") < day) | ((F.col("date") == day) & (F.col("_id") > last["_id"])))
    keys = number_rows(rest.select("date", "_id"), [F.col("date").desc(), F.col("_id").asc()], "place")
    end = keys.where(F.col("place") <= n).agg(F.max_by(F.struct("date", "_id"), "place").alias("end")).first()["end"]
    if end is None:
        return False
    day = F.lit(end["date"])
    batch = rest.where((F.col("date") > day) | ((F.col("date") == day) & (F.col("_id") <= end["_id"])))
    batch.write.mode("overwrite").parquet(os.path.join(root, "table", f"run={run}"))
    position = spark.createDataFrame([(run, end["date"], end["_id"])], "run int, date timestamp, _id string")
    state.commit({POSITION: position}, new_load_id())
    return True


def newest_first_load(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Load all dated comments newest first, ``n`` a run (by default a tenth of them)."""
    root = run_dir(spark, "newest_first_load")
    comments = read_table(spark, data_dir, "comment_docs").select("_id", "movie_id", "date")
    docs = distinct_documents(comments.where(F.col("date").isNotNull()))
    n = n or max(1, -(-docs.count() // 10))
    schema = "_id string, movie_id string, date timestamp, run int"
    if not load_next(docs, root, n):
        return spark.createDataFrame([], schema)
    while load_next(docs, root, n):
        pass
    return spark.read.schema(schema).parquet(os.path.join(root, "table"))


NEWEST_FIRST_LOAD_SQL = """
WITH d AS (SELECT DISTINCT ON (_id) _id, movie_id, date FROM comment_docs WHERE date IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY date DESC, _id) - 1 AS place, count(*) OVER () AS total FROM d)
SELECT _id, movie_id, date, CAST(place // CAST(ceil(total / 10) AS BIGINT) + 1 AS INTEGER) AS run FROM r
"""
