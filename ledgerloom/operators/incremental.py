"""Incremental scans on a cursor field, with saved state.

A rising cursor loads documents with ``cursor >= last_value`` (a falling one
``cursor <= last_value``), starting from ``initial_value`` on the first run.
The bound is inclusive, so the keys already loaded at exactly ``last_value``
are saved with it and skipped next time; there may be many such keys, so
they are kept as a table and removed with an anti join, not a broadcast list.
An ``end_value`` bounds a backfill on the other side (exclusive) and such a
run never touches the saved state. A value of 0 or the epoch is a bound like
any other: only ``None`` means "no bound".

State is written only after the caller has written the loaded data, so a run
that stops in between simply loads the same documents again, and the merge
on ``_id`` absorbs them.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.documents import distinct_documents
from ledgerloom.operators.store import TableStore, new_load_id


def cursor_range(docs: DataFrame, cursor: str, rising: bool = True, start: Any = None, end: Any = None) -> DataFrame:
    """Documents with a non-NULL cursor inside the range; plain predicates that reach the scan."""
    c = F.col(cursor)
    out = docs.where(c.isNotNull())
    if start is not None:
        out = out.where(c >= F.lit(start) if rising else c <= F.lit(start))
    if end is not None:
        out = out.where(c < F.lit(end) if rising else c > F.lit(end))
    return out


def next_state(batch: DataFrame, cursor: str, rising: bool = True, key: str = "_id") -> tuple[Any, DataFrame | None]:
    """The cursor value after loading ``batch`` and the keys sitting exactly on it."""
    agg = F.max(cursor) if rising else F.min(cursor)
    value = batch.agg(agg).first()[0]
    if value is None:
        return None, None
    return value, batch.where(F.col(cursor) == F.lit(value)).select(key).distinct()


def limit_value(limit: int | None) -> int | None:
    """``None`` and 0 mean no limit; a negative limit means its absolute value."""
    if not limit:
        return None
    return abs(int(limit))


class CursorState:
    """Saved cursor position of one resource: last value plus the keys loaded at it."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        resource: str,
        cursor: str,
        rising: bool = True,
        initial_value: Any = None,
        boundary: bool = True,
        key: str = "_id",
    ):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.resource = resource
        self.cursor = cursor
        self.rising = rising
        self.initial_value = initial_value
        self.boundary = boundary
        self.key = key

    def last_value(self) -> Any:
        df = self.store.read(f"{self.resource}__cursor")
        if df is None:
            return None
        row = df.first()
        return None if row is None else row["last_value"]

    def boundary_keys(self) -> DataFrame | None:
        return self.store.read(f"{self.resource}__boundary")

    def snapshot(self) -> tuple[Any, list]:
        """Last value and sorted boundary keys, for comparing states."""
        keys = self.boundary_keys()
        return self.last_value(), ([] if keys is None else sorted(r[0] for r in keys.collect()))

    def select_new(self, docs: DataFrame, dedupe: bool = True, end_value: Any = None) -> DataFrame:
        """Documents past the saved position (or the initial value on a first run).

        The cursor predicate is applied before repeated rows are collapsed, so
        it reaches the Parquet scan; copies of a document share its cursor, so
        the order does not change the result.
        """
        last = self.last_value()
        start = self.initial_value if last is None else last
        batch = cursor_range(docs, self.cursor, self.rising, start, end_value)
        if dedupe:
            batch = distinct_documents(batch)
        keys = self.boundary_keys() if (last is not None and self.boundary) else None
        if keys is not None:
            on_boundary = (batch[self.key] == keys[self.key]) & (batch[self.cursor] == F.lit(last))
            batch = batch.join(keys, on_boundary, "left_anti")
        return batch

    def advance(self, batch: DataFrame) -> None:
        """Save the position after a load; an empty batch changes nothing.

        ``batch`` should be the rows as written, not the scan that gave them: the
        source may have changed since, and documents that the load never saw
        must not count as loaded.
        """
        value, keys = next_state(batch, self.cursor, self.rising, self.key)
        if value is None:
            return
        last = self.last_value()
        old = self.boundary_keys()
        if last is not None and value == last and old is not None:
            keys = keys.unionByName(old).distinct()
        cursor_row = self.spark.createDataFrame(
            [(self.resource, self.cursor, value)], f"resource string, cursor string, last_value {batch.schema[self.cursor].dataType.simpleString()}"
        )
        tables = {f"{self.resource}__cursor": cursor_row}
        if self.boundary:
            tables[f"{self.resource}__boundary"] = keys
        self.store.commit(tables, new_load_id())
