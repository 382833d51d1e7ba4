"""Current documents of a collection, kept in tables that change batches are merged into.

Batches of Extended JSON export lines are validated (unusable lines go to a
quarantine table), typed, and merged by keeping the newest version of every
``_id`` by (stage, batch, export time). That rule gives the same tables however
the lines were cut into loads, late lines included, and applying a batch twice
changes nothing.

A load appends the document versions that win, with the elements of their arrays,
and notes in table ``replaced`` which load holds each of these documents now. Rows
of the same documents from other loads no longer count, so a merge writes as much as
its batch brings, and an array that shrank leaves no elements behind. After
``FOLD_AFTER`` loads the hash buckets of the documents that changed are written anew,
without what no longer counts.

For the trading reports each load also works out the daily stock summary (volume,
value, mean price and trade count per day, stock and side) from the trades that count.
Their dates and decimal texts are parsed once, when a trade is written.
Nothing is ever subtracted, so a replaced document's old trades leave no trace, not
even a rounding error.

Everything that a load writes becomes visible in one commit under the load's
name. A run that stops before it has changed nothing; a load that is already
committed is skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.documents import unnest
from ledgerloom.operators.store import Added, Derived, Revised, TableStore, new_load_id
from ledgerloom.plans.exports import (
    ACCOUNT_COLUMNS,
    BUCKET_COLUMNS,
    ORDER_COLUMNS,
    as_documents,
    change_versions,
    merged_trade_lines,
    newest,
    snapshot_buckets_typed,
    snapshot_versions,
)
from ledgerloom.plans.reports import TYPED_VALUES, summary_from_lines, with_typed_values
from ledgerloom.session import run_dir, shared_dir
from ledgerloom.sources import read_table
from ledgerloom.sources.extended_json import quarantine, typed_documents
from ledgerloom.sources.tables import COLLECTION_TABLES

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("collection", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

COLLECTION_COLUMNS = {"accounts": ACCOUNT_COLUMNS, "transactions": BUCKET_COLUMNS}
ARRAYS = {"accounts": "products", "transactions": "transactions"}
ELEMENTS = {
    "products": lambda docs: unnest(docs, "products", ["_id"]).withColumnRenamed("_element", "value"),
    "transactions": merged_trade_lines,
}
FOLD_AFTER = 16
FEW_DOCUMENTS = 100_000  # keys that every task can hold
LOAD = "_load"


def still_counting(rows: DataFrame, replaced: DataFrame | None) -> DataFrame:
    """``rows`` of a table without those whose document a later load has replaced."""
    if replaced is None:
        return rows
    held = rows.join(replaced.withColumnRenamed(LOAD, "_held_by"), "_id", "left")
    return held.where(F.col("_held_by").isNull() | (F.col("_held_by") == F.col(LOAD))).drop("_held_by")


class MergedCollection:
    """Current documents of one collection; ``buckets`` is the number of hash buckets of ``_id``."""

    def __init__(self, spark: SparkSession, root: str, collection: str, buckets: int = 64, summary: bool = False):
        self.spark = spark
        self.collection = collection
        self.columns = COLLECTION_COLUMNS[collection]
        self.summary = summary
        self.store = TableStore(spark, root, buckets)
        shared_dir(spark)

    @property
    def _elements(self) -> str:
        return f"{self.collection}__{ARRAYS[self.collection]}"

    def _current(self, table: str) -> DataFrame:
        return still_counting(self.store.read(table), self.store.read("replaced"))

    def documents(self) -> DataFrame:
        return as_documents(self._current(self.collection), self.columns)

    def elements(self) -> DataFrame:
        """The elements of all documents' arrays: products of accounts, trades of transactions."""
        return self._current(self._elements).drop(LOAD, *TYPED_VALUES)

    def start_from_snapshot(self, snapshot: DataFrame, exports: DataFrame | None = None) -> None:
        """Seed the tables with the snapshot documents, once, and with all ``exports`` that are there already."""
        if self.collection in self.store.tables():
            return
        if self.collection == "transactions":
            docs = snapshot_buckets_typed(snapshot)
        else:
            docs = snapshot.select("_id", "account_id", "limit", "products").withColumn(
                "limit__v_text", F.lit(None).cast("string")).withColumn("tier", F.lit(None).cast("string"))
        versions = snapshot_versions(docs, self.columns)
        if exports is None:
            exports = self.spark.createDataFrame([], EXPORT_SCHEMA)
        else:
            versions = newest(versions.unionByName(self._changes(exports)), self.columns)
        tables = {
            self.collection: versions.withColumn(LOAD, F.lit("snapshot")),
            self._elements: Derived(self.collection, lambda documents: self._elements_of(documents, "snapshot")),
            **self._notes(exports),
        }
        if self.summary:
            tables["summary"] = Derived(self._elements, summary_from_lines)
        self.store.commit(tables, "snapshot")

    def _changes(self, exports: DataFrame) -> DataFrame:
        return change_versions(typed_documents(exports).where(F.col("collection") == self.collection), self.columns)

    def _elements_of(self, documents: DataFrame, load_id: str) -> DataFrame:
        elements = ELEMENTS[ARRAYS[self.collection]](documents).withColumn(LOAD, F.lit(load_id))
        return with_typed_values(elements) if self._typed() else elements

    def _typed(self) -> bool:
        """Whether the elements table has typed values; that is settled when it is made."""
        if self._elements in self.store.tables():
            return set(TYPED_VALUES) <= set(self.store.schema(self._elements).names)
        return self.summary

    def _notes(self, batch: DataFrame) -> dict[str, DataFrame | Added]:
        """The lines of ``batch`` that cannot be used, and the last batch applied."""
        applied, before = batch.select("batch_id"), self.store.read("applied")
        applied = applied if before is None else applied.unionByName(before)
        return {"quarantine": Added(quarantine(batch)), "applied": applied.agg(F.max("batch_id").alias("batch_id"))}

    def _winners(self, batch: DataFrame, load_id: str) -> DataFrame:
        """The newest version of each document in ``batch``, where it is newer than the one held."""
        order = F.struct(*ORDER_COLUMNS)
        new = newest(self._changes(batch), self.columns)
        held = self._current(self.collection).select("_id", order.alias("_held"))
        won = new.join(held, "_id", "left").where(F.col("_held").isNull() | (order > F.col("_held"))).drop("_held")
        return won.withColumn(LOAD, F.lit(load_id)).checkpoint()

    def _folded(self, table: str, won: DataFrame, replaced: DataFrame, touched: set[str]) -> Revised:
        """The touched buckets of ``table`` with the rows that count, ``won`` among them."""
        return self.store.revise(table, "_id", touched, lambda old: still_counting(old, replaced).unionByName(won))

    def last_applied(self) -> int | None:
        applied = self.store.read("applied")
        return None if applied is None else applied.first()["batch_id"]

    def apply_batches(self, exports: DataFrame) -> None:
        """Merge whole batches, those after the last applied one; with none left nothing changes."""
        last = self.last_applied()
        new = exports if last is None else exports.where(F.col("batch_id") > last)
        if not new.isEmpty():
            self.merge_batch(new, new_load_id())

    def merge_batch(self, batch: DataFrame, load_id: str) -> None:
        """Merge one micro-batch, named ``load_id``; see the module notes for the replay rules."""
        if self.store.has_load(load_id):
            return
        won = self._winners(batch, load_id)
        replaced = won.select("_id", LOAD)
        before = self.store.read("replaced")
        if before is not None:
            replaced = before.join(replaced, "_id", "left_anti").unionByName(replaced).checkpoint()
        elements = self._elements_of(won, load_id)
        tables = {"replaced": replaced, **self._notes(batch)}
        if self.store.added_parts(self.collection) < FOLD_AFTER:
            tables |= {self.collection: Added(won), self._elements: Added(elements)}
        else:
            touched = self.store.touched(replaced, "_id")
            tables |= {self.collection: self._folded(self.collection, won, replaced, touched),
                       self._elements: self._folded(self._elements, elements, replaced, touched),
                       "replaced": replaced.limit(0)}
        if self.summary:
            few = replaced.count() <= FEW_DOCUMENTS
            kept = still_counting(self.store.read(self._elements), F.broadcast(replaced) if few else replaced)
            tables = {"summary": summary_from_lines(kept.unionByName(elements)), **tables}  # the longest starts first
        self.store.commit(tables, load_id)

    def daily_summary(self) -> DataFrame:
        return self.store.read("summary")


def merged_collection(spark: SparkSession, data_dir: str, collection: str, job: str) -> MergedCollection:
    """A collection's snapshot with all change batches applied, written to tables of its own."""
    target = MergedCollection(spark, os.path.join(run_dir(spark, job), "tables"), collection)
    snapshot = read_table(spark, data_dir, COLLECTION_TABLES[collection])
    target.start_from_snapshot(snapshot, read_table(spark, data_dir, "doc_exports"))
    return target


def merge_export_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All account documents after the change batches."""
    return merged_collection(spark, data_dir, "accounts", "merge_export_batches").documents()


def merge_trade_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trade lines after the change batches."""
    return merged_collection(spark, data_dir, "transactions", "merge_trade_batches").elements()
