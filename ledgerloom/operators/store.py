"""Loaded tables kept as versioned Parquet folders, with merge, append and replace.

Plain Parquet has no ``MERGE``, and a job must not overwrite the folder it is
reading. A load therefore writes what it changes to new folders
``<root>/<table>/v=<n>`` and only then adds its rows to the commit log
``<root>/_commits``. Readers take what the log names, so a load that dies half
way leaves the previous state readable and can simply be run again.

A table consists of parts. A replace load makes one new part of the whole table;
an append adds a part. A merge keeps rows in hash buckets of a key: it writes
the buckets that hold changed keys anew and leaves the files of all others as
they are.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.session import run_dir

# ``part`` is empty for a whole table; ``path`` is NULL for a part that no longer has rows.
LOG_COLUMNS = ["table_name", "version", "load_id", "committed_at", "part", "path", "columns"]
COMMIT_SCHEMA = (
    "table_name string, version bigint, load_id string, committed_at timestamp, part string, path string, columns string"
)
WHOLE, BUCKET = "", "_bucket"
WRITERS = 4  # tables of one commit that are written at the same time


@dataclass(frozen=True)
class Added:
    """Rows to append to a table."""

    rows: DataFrame


@dataclass(frozen=True)
class Revised:
    """New content of some buckets of a table, instead of its parts in ``replaced``.

    ``columns`` describes new columns, whose metadata a union of old and new rows would lose.
    """

    rows: DataFrame
    columns: T.StructType
    key: str
    replaced: list[str]


@dataclass(frozen=True)
class Derived:
    """A whole table worked out from the rows that the same commit writes to table ``source``."""

    source: str
    rows: Callable[[DataFrame], DataFrame]


def new_load_id() -> str:
    """A load id that sorts by time and is unique per load."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _place(spark: SparkSession, path: str) -> tuple:
    """A path and its file system, of any kind that Spark can read."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    place, system = _place(spark, path)
    return system.exists(place)


@contextmanager
def staging_folder(spark: SparkSession, root: str) -> Iterator[str]:
    """The name of a new folder below ``root`` for intermediate rows, which are removed at the end."""
    path = os.path.join(root, f"_staged-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        place, system = _place(spark, path)
        system.delete(place, True)


def joined_schema(old: T.StructType, new: T.StructType) -> T.StructType:
    """The columns of ``old``, then those that only ``new`` has."""
    return T.StructType([*old.fields, *[f for f in new.fields if f.name not in old.names]])


class TableStore:
    """Tables below one folder. ``buckets`` says into how many a merged table is cut; it may not change later."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root
        self.buckets = buckets
        self._parts: dict[str, dict[str, T.Row]] | None = None

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def has_load(self, load_id: str) -> bool:
        return not self.commits().where(F.col("load_id") == load_id).isEmpty()

    def commits(self) -> DataFrame:
        path = self._path("_commits")
        if path_exists(self.spark, path):
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(path)
        return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _live(self) -> dict[str, dict[str, T.Row]]:
        """The newest log row of every part of every table (read once, then kept up to date by commits)."""
        if self._parts is None:
            newest = F.max_by(F.struct(*LOG_COLUMNS), "version").alias("row")
            rows = self.commits().groupBy("table_name", "part").agg(newest).select("row.*").collect()
            self._parts = {}
            self._note(rows)
        return self._parts

    def _note(self, rows: list) -> None:
        for row in sorted(rows, key=lambda r: (r["version"], r["part"])):
            parts = self._parts.setdefault(row["table_name"], {})
            if row["part"] == WHOLE:
                parts.clear()
            parts[row["part"]] = row

    def tables(self) -> list[str]:
        return sorted(self._live())

    def schema(self, table: str) -> T.StructType:
        newest = max(self._live()[table].values(), key=lambda r: r["version"])
        return T.StructType.fromJson(json.loads(newest["columns"]))

    def read(self, table: str, parts: list[str] | None = None) -> DataFrame | None:
        """The table, or the named parts of it; NULL in columns that a part was written without."""
        live = self._live().get(table)
        if live is None:
            return None
        paths = [r["path"] for p, r in live.items() if r["path"] and (parts is None or p in parts)]
        if not paths:
            return self.spark.createDataFrame([], self.schema(table))
        return self.spark.read.schema(self.schema(table)).parquet(*[self._path(p) for p in paths])

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, keys: DataFrame, key: str) -> set[str]:
        """The buckets that hold ``keys``."""
        return {str(r[0]) for r in keys.select(self.bucket(key)).distinct().collect()}

    def added_parts(self, table: str) -> int:
        """How many appends the table holds that are not in buckets yet."""
        return sum(1 for p, r in self._live()[table].items() if r["path"] and p.startswith("added-"))

    def parts_with(self, table: str, touched: set[str]) -> list[str]:
        """The parts that may hold keys of these buckets: the buckets, and parts that are none."""
        return sorted(touched | {p for p, r in self._live()[table].items() if r["path"] and not p.isdigit()})

    def revise(
        self, table: str, key: str, touched: set[str], change: Callable[[DataFrame | None], DataFrame],
        columns: T.StructType | None = None,
    ) -> Revised:
        """What ``change`` makes of the rows in the ``touched`` buckets (``None`` if there is no table yet).

        Parts that are no buckets, as a first load or an append leaves them, are
        always among them and are put into buckets.
        """
        known = table in self._live()
        parts = self.parts_with(table, touched) if known else []
        rows = change(self.read(table, parts) if known else None)
        return Revised(rows, columns or rows.schema, key, parts)

    def merge(self, table: str, new: DataFrame, key: str, replaced: DataFrame, touched: set[str]) -> Revised:
        """Put ``new`` rows in place of all rows whose ``key`` is in ``replaced``, which lie in ``touched`` buckets."""

        def change(old: DataFrame | None) -> DataFrame:
            return new if old is None else old.join(replaced, key, "left_anti").unionByName(new, allowMissingColumns=True)

        return self.revise(table, key, touched, change, new.schema)

    def loaded(self, table: str, load_id: str) -> DataFrame:
        """The rows that a load has written; only parts that it wrote are read."""
        parts = [p for p, r in self._live()[table].items() if r["load_id"] == load_id]
        return self.read(table, parts).where(F.col("_load_id") == load_id)

    def commit(self, tables: dict[str, DataFrame | Added | Revised | Derived], load_id: str) -> None:
        """Write every change to new folders, then record all of them at once. A plain frame replaces its table.

        Derived tables are written last, in their order, so one may follow from another.
        """
        now = dt.datetime.now(dt.timezone.utc)
        self._live()
        given = {name: change for name, change in tables.items() if not isinstance(change, Derived)}
        with ThreadPoolExecutor(WRITERS) as pool:
            written = dict(zip(given, pool.map(self._write, given, given.values())))
        for name in [n for n in tables if n not in given]:
            source = self._written(written[tables[name].source][1])
            written[name] = self._write(name, tables[name].rows(source))
        self._record([(name, version, load_id, now, *part) for name, (version, parts) in written.items() for part in parts])

    def _written(self, parts: list[tuple]) -> DataFrame:
        """The rows of parts that are written but not recorded yet."""
        columns = T.StructType.fromJson(json.loads(parts[0][2]))
        return self.spark.read.schema(columns).parquet(*[self._path(path) for _, path, _ in parts if path])

    def _write(self, name: str, change: DataFrame | Added | Revised) -> tuple[int, list[tuple]]:
        """Write one table's change; its version, and part, path and columns for the log."""
        live = self._live().get(name, {})
        version = max((r["version"] for r in live.values()), default=0) + 1
        folder = f"{name}/v={version}-{uuid.uuid4().hex[:8]}"
        whole = isinstance(change, DataFrame) or not live
        rows = change if isinstance(change, DataFrame) else change.rows
        new = change.columns if isinstance(change, Revised) else rows.schema
        columns = new if whole else joined_schema(self.schema(name), new)
        if isinstance(change, Revised) and not whole:
            bucketed = rows.withColumn(BUCKET, self.bucket(change.key)).hint("rebalance", BUCKET)
            bucketed.write.partitionBy(BUCKET).parquet(self._path(folder))
            written = self.spark.read.schema(f"{BUCKET} int").parquet(self._path(folder)).distinct().collect()
            held = {str(r[0]): f"{folder}/{BUCKET}={r[0]}" for r in written}
            parts = dict.fromkeys(change.replaced) | held
        else:
            rows.write.parquet(self._path(folder))
            parts = {WHOLE if whole else f"added-{version}": folder}
        return version, [(part, path, columns.json()) for part, path in parts.items()]

    def _record(self, log: list[tuple]) -> None:
        """Make what was written visible, all of it at once."""
        rows = self.spark.sparkContext.parallelize(log, 1)
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).write.mode("append").parquet(self._path("_commits"))
        self._note([T.Row(**dict(zip(LOG_COLUMNS, row))) for row in log])

    def register_views(self, prefix: str = "") -> list[str]:
        """Register the latest version of every committed table as a temporary view."""
        for name in self.tables():
            self.read(name).createOrReplaceTempView(prefix + name)
        return [prefix + n for n in self.tables()]

    def row_counts(self, tables: list[str]) -> DataFrame:
        counts = []
        for name in tables:
            df = self.read(name)
            counts.append((name, 0 if df is None else df.count()))
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")


def write_table(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as table ``name`` of a new store in the shared folder, and read it back."""
    store = TableStore(spark, run_dir(spark, name))
    store.commit({name: rows}, new_load_id())
    return store.read(name)
