"""Projections of nested documents by field paths such as ``address.location.coordinates``.

A projection is turned into a schema. Reading Parquet with that schema leaves
unneeded nested fields on disk, and keeps NULL sub-documents, NULL elements and
the length and order of arrays.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _tree(paths: list[str]) -> dict:
    """Paths as nested dictionaries; an empty one stands for the whole field."""
    root: dict = {}
    for path in sorted(paths, key=lambda p: p.count(".")):
        node, parts = root, path.split(".")
        for i, part in enumerate(parts):
            if part in node and not node[part]:
                break  # a shorter path already names all of it
            node = node.setdefault(part, {})
    return root


def _project(dtype: T.DataType, tree: dict, keep: bool, at: str) -> T.DataType | None:
    """``dtype`` with only (``keep``) or without the named fields; None when nothing is left."""
    if isinstance(dtype, T.ArrayType):
        element = _project(dtype.elementType, tree, keep, at)
        return None if element is None else T.ArrayType(element, dtype.containsNull)
    known = dtype.fieldNames() if isinstance(dtype, T.StructType) else []
    for name in tree:
        if name not in known:
            raise ValueError(f"the documents have no field {at + name!r}")
    fields = []
    for f in dtype.fields:
        if f.name not in tree:
            kept = None if keep else f.dataType
        elif not tree[f.name]:
            kept = f.dataType if keep else None
        else:
            kept = _project(f.dataType, tree[f.name], keep, f"{at}{f.name}.")
        if kept is not None:
            fields.append(T.StructField(f.name, kept, f.nullable))
    return T.StructType(fields) if fields else None


def projected_schema(
    schema: T.StructType, include: list[str] | None = None, exclude: list[str] | None = None, always: list[str] = ("_id",)
) -> T.StructType:
    """The schema with only the ``include`` paths or all but the ``exclude`` paths.

    Fields named in ``always`` stay whole and come first. Both lists at once, or
    a path that the schema lacks, raise ``ValueError``.
    """
    if include and exclude:
        raise ValueError("name fields to include or to exclude, not both")
    if include:
        kept = _project(schema, _tree([*always, *include]), True, "")
    else:
        kept = _project(schema, _tree([p for p in exclude or [] if p.split(".")[0] not in always]), False, "")
    first = [schema[name] for name in always]
    return T.StructType(first + [f for f in kept.fields if f.name not in always])
