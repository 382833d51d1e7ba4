"""Normalise nested documents into linked relational tables.

A collection becomes a root table (one row per document, sub-document fields
flattened to ``a__b`` columns) and one child table per array path at any depth,
named ``<root>__<path>``. Child rows carry lineage keys: ``_row_id`` (unique and
stable), ``_parent_id`` (the row that holds the array), ``_root_id`` (the
document's root row) and ``_list_idx`` (0-based position). Arrays of scalars
land in a ``value`` column. All of it is narrow per-document work: no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.lineage import child_row_id, root_row_id

SEP = "__"


def snake(name: str) -> str:
    """Lower snake case of a field name (``reviewScores`` -> ``review_scores``)."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"[^0-9a-zA-Z_$]+", "_", s)
    return s.lower()


def flat_columns(schema: T.StructType, prefix: list[str] | None = None) -> list[tuple[list[str], T.DataType]]:
    """Leaf paths of a struct schema, arrays excluded (they become child tables)."""
    out = []
    for f in schema.fields:
        path = (prefix or []) + [f.name]
        if isinstance(f.dataType, T.StructType):
            out.extend(flat_columns(f.dataType, path))
        elif not isinstance(f.dataType, T.ArrayType):
            out.append((path, f.dataType))
    return out


def array_paths(schema: T.StructType, prefix: list[str] | None = None) -> list[tuple[list[str], T.ArrayType]]:
    """Array-valued paths reachable through structs (not through other arrays)."""
    out = []
    for f in schema.fields:
        path = (prefix or []) + [f.name]
        if isinstance(f.dataType, T.StructType):
            out.extend(array_paths(f.dataType, path))
        elif isinstance(f.dataType, T.ArrayType):
            out.append((path, f.dataType))
    return out


def _ref(base: str | None, path: list[str]) -> Column:
    col = F.col(f"`{base}`") if base else F.col(f"`{path[0]}`")
    for p in path if base else path[1:]:
        col = col.getField(p)
    return col


def flat_name(path: list[str]) -> str:
    return SEP.join(snake(p) for p in path)


def flatten(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Scalar fields at every struct depth as ``a__b`` columns; arrays dropped.

    A NULL sub-document makes all its columns NULL. Two paths mapping to one
    column name raise an error instead of silently overwriting.
    """
    keep = keep or []
    cols, seen = [F.col(k) for k in keep], set(keep)
    for path, _ in flat_columns(T.StructType([f for f in df.schema.fields if f.name not in keep])):
        name = flat_name(path)
        if name in seen:
            raise ValueError(f"two fields map to column {name!r}")
        seen.add(name)
        cols.append(_ref(None, path).alias(name))
    return df.select(*cols)


def root_table(docs: DataFrame, table: str, key: str = "_id", load_id: str | None = None) -> DataFrame:
    """Root rows: flattened scalars plus ``_row_id`` (and ``_load_id`` when given)."""
    flat = flatten(docs)
    out = flat.withColumn("_row_id", root_row_id(table, F.col(key)))
    if load_id is not None:
        out = out.withColumn("_load_id", F.lit(load_id))
    return out


def _elements(rows: DataFrame, parent: Column, root: Column, array: Column, path: list[str]) -> DataFrame:
    """One row per array element, linked to the row that holds the array and to its document."""
    return rows.select(
        parent.alias("_parent_id"), root.alias("_root_id"), F.posexplode(array).alias("_list_idx", "_element")
    ).select(
        "_element", child_row_id("_parent_id", flat_name(path), "_list_idx").alias("_row_id"), "_parent_id", "_root_id",
        F.col("_list_idx").cast("bigint").alias("_list_idx"),
    )


def _element_tables(elements: DataFrame, table: str) -> dict[str, DataFrame]:
    """The child table of array elements, and those of the arrays that the elements hold in turn."""
    kind = elements.schema["_element"].dataType
    links = ["_row_id", "_parent_id", "_root_id", "_list_idx"]
    if isinstance(kind, T.StructType):
        fields = [_ref("_element", p).alias(flat_name(p)) for p, _ in flat_columns(kind)]
        arrays = [(p, _ref("_element", p)) for p, _ in array_paths(kind)]
    else:
        nested = isinstance(kind, T.ArrayType)
        fields = [] if nested else [F.col("_element").alias("value")]
        arrays = [(["value"], F.col("_element"))] if nested else []
    tables = {table: elements.select(*fields, *links)}
    for path, array in arrays:
        inner = _elements(elements, F.col("_row_id"), F.col("_root_id"), array, path)
        tables |= _element_tables(inner, f"{table}{SEP}{flat_name(path)}")
    return tables


def child_tables(docs: DataFrame, table: str, path: list[str], key: str = "_id") -> dict[str, DataFrame]:
    """Rows of one array path and of all arrays inside its elements, linked to their parent and the root row.

    Elements that are structs are flattened into columns; scalar elements go
    to ``value``. NULL or empty arrays give no rows, NULL elements still do.
    """
    root = root_row_id(table, F.col(key))
    return _element_tables(_elements(docs, root, root, _ref(None, path), path), f"{table}{SEP}{flat_name(path)}")


def normalize(docs: DataFrame, table: str, key: str = "_id", load_id: str | None = None) -> dict[str, DataFrame]:
    """Root and child tables of distinct documents, by table name."""
    tables = {table: root_table(docs, table, key, load_id)}
    for path, _ in array_paths(docs.schema):
        tables |= child_tables(docs, table, path, key)
    return tables


def rebuild_array(children: DataFrame, fields: list[str], parent: str = "_parent_id") -> DataFrame:
    """Re-nest child rows into one array per parent, ordered by ``_list_idx``.

    One array per document: the group is bounded by the document's own size.
    """
    element = F.struct(F.col("_list_idx"), F.struct(*[F.col(f) for f in fields]).alias("e"))
    return children.groupBy(parent).agg(
        F.transform(F.array_sort(F.collect_list(element)), lambda x: x["e"]).alias("_array")
    )
