"""Deterministic lineage keys linking root and child rows.

Keys are hashes of the document key and the element path, so a re-run over
the same documents gives the same keys on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def root_row_id(table: str, key: Column | str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat_ws("\u0001", F.lit(table), k))


def child_row_id(parent_row_id: Column | str, path: str, list_idx: Column | str) -> Column:
    p = F.col(parent_row_id) if isinstance(parent_row_id, str) else parent_row_id
    i = F.col(list_idx) if isinstance(list_idx, str) else list_idx
    return F.md5(F.concat_ws("\u0001", p, F.lit(path), i.cast("string")))
