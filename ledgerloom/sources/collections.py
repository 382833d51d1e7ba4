"""Scanning collections with loader options: cursor range, filter, projection, schema, order, limit.

:func:`scan` applies the options a collection load takes, in an order that
keeps the plan cheap: predicates first (so they reach the Parquet scan),
then the projection, then collapsing repeated documents, then cursor order
and the limit.

* **Cursor range.** Rising cursors keep ``start <= c < end``, falling ones
  ``end < c <= start``; ``None`` means no bound (0 or the epoch are bounds).
  Documents without a cursor value are not loaded incrementally.
* **Caller filter.** A Spark ``Column`` or SQL text, AND-ed with the cursor
  range: a filter on the cursor field narrows the range, never replaces it.
* **Projection.** Either fields to keep or fields to drop, as paths that may
  reach into sub-documents and arrays; the key and the cursor always stay.
  Unknown fields, or both lists at once, are errors.
* **Declared schema.** Selects and types the listed fields; it takes
  precedence over any projection.
* **Order and limit.** Sorting by the cursor (then the key) makes a limited
  scan resumable. ``row_order`` says whether rows follow the cursor's own
  direction (``asc``) or run against it (``desc``), as a caller does who wants
  the end of the range first; ``None`` or 0 means no limit, a negative limit its absolute
  value. Without a cursor a limit takes an arbitrary subset.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import parse_decimal
from ledgerloom.operators.documents import distinct_documents
from ledgerloom.operators.incremental import cursor_range, limit_value
from ledgerloom.sources.projection import projected_schema
from ledgerloom.sources.tables import COLLECTION_TABLES, read_collection

KEY = "_id"


def enforce_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and type the declared fields, at any depth.

    Decimal text declared DOUBLE is parsed (NULL when it does not parse);
    NULL sub-documents and arrays stay NULL, arrays keep order and length.
    """

    def conform(col: Column, source: T.DataType, target: T.DataType) -> Column:
        if source == target:
            return col
        if isinstance(target, T.StructType):
            fields = {f.name: f.dataType for f in source.fields}
            return F.when(col.isNotNull(), F.struct(*[
                conform(col.getField(f.name), fields[f.name], f.dataType).alias(f.name) for f in target.fields
            ]))
        if isinstance(target, T.ArrayType):
            return F.transform(col, lambda x: conform(x, source.elementType, target.elementType))
        if isinstance(source, T.StringType) and isinstance(target, (T.DoubleType, T.FloatType)):
            return parse_decimal(col).cast(target)
        return col.cast(target)

    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[conform(F.col(f.name), types[f.name], f.dataType).alias(f.name) for f in schema.fields])


def cursor_order(cursor: str, rising: bool = True, row_order: str = "asc") -> list[Column]:
    """Sort columns of a cursor scan; documents with equal cursor values always follow by key."""
    if row_order not in ("asc", "desc"):
        raise ValueError(f"row order must be asc or desc, not {row_order!r}")
    return [F.asc(cursor) if rising == (row_order == "asc") else F.desc(cursor), F.asc(KEY)]


def scan(
    docs: DataFrame,
    *,
    cursor: str | None = None,
    rising: bool = True,
    start: Any = None,
    end: Any = None,
    where: Column | str | None = None,
    include: list[str] | None = None,
    exclude: list[str] | None = None,
    schema: T.StructType | None = None,
    ordered: bool = False,
    row_order: str = "asc",
    limit: int | None = None,
    distinct: bool = True,
) -> DataFrame:
    """One collection scan with loader options (see the module notes)."""
    out = docs
    if cursor is not None:
        out = cursor_range(out, cursor, rising, start, end)
    if where is not None:
        out = out.where(F.expr(where) if isinstance(where, str) else where)
    always = list(dict.fromkeys([KEY] + ([cursor] if cursor else [])))
    if schema is not None:
        out = enforce_schema(out, schema)
    elif include or exclude:
        out = enforce_schema(out, projected_schema(out.schema, include, exclude, always))
    if distinct and KEY in out.columns:
        out = distinct_documents(out)
    cap = limit_value(limit)
    if ordered and cursor is not None:
        out = out.orderBy(*cursor_order(cursor, rising, row_order))
    if cap:
        out = out.limit(cap)
    return out


def scan_collection(spark: SparkSession, data_dir: str, collection: str, **options) -> DataFrame:
    """:func:`scan` of one collection of a data folder."""
    return scan(read_collection(spark, data_dir, collection), **options)


def scan_database(
    spark: SparkSession, data_dir: str, collection_names: list[str] | None = None, **options
) -> dict[str, DataFrame]:
    """Every (or each named) collection, each scanned with the same options on its own."""
    return {name: scan_collection(spark, data_dir, name, **options) for name in collection_names or list(COLLECTION_TABLES)}
