"""Parquet tables of a data folder, addressed by name.

A data folder holds one ``<name>.parquet`` per table: the two collection
snapshots ``account_docs`` and ``trade_buckets``, the change export lines
``doc_exports``, the inbox listings ``inbox_listings`` and the example
collections ``movie_docs``, ``comment_docs`` and ``listing_docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.session import ensure_utc

# Collection name in the document store -> table name in a data folder.
COLLECTION_TABLES = {
    "accounts": "account_docs",
    "transactions": "trade_buckets",
    "movies": "movie_docs",
    "comments": "comment_docs",
    "listings": "listing_docs",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """A table of the folder; a ``schema`` reads only the (nested) fields it names."""
    ensure_utc(spark)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_collection(spark: SparkSession, data_dir: str, collection: str) -> DataFrame:
    return read_table(spark, data_dir, COLLECTION_TABLES[collection])


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register tables of a data folder as temporary views, so they can be queried with ``spark.sql``.

    By default every ``<name>.parquet`` in the folder is registered under ``name``.
    """
    if names is None:
        names = sorted(f[: -len(".parquet")] for f in os.listdir(data_dir) if f.endswith(".parquet"))
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names
