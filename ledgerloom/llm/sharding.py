"""Shards that all have the mixture of the whole, by proportional interleaving.

Rows are shuffled by a seeded hash and ranked within their source. A row's
rank as a fraction of its source's size says where in the whole it belongs;
sorted by that fraction, any stretch of rows holds every source in proportion.
Each source starts at an offset of its own, drawn by a seeded hash, so that
many small sources spread over the whole instead of meeting at the same places.
Cutting the order into equal stretches gives shards whose row counts differ by
one at most. All steps are DataFrame operations on the rows as given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.positions import even_hash, running_totals
from ledgerloom.llm.rows import never_null
from ledgerloom.sources import read_table

SHARDS = 8


def interleave(
    rows: DataFrame, shards: int = SHARDS, source: str = "source", order: list[str] | None = None, seed: int = 7
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in its shard, from 0) to every row.

    ``order`` names the columns that tell rows apart (by default all but
    nested ones): equal data and seed give equal shards, however the data are
    partitioned. Rows with a null source form a source of their own.
    """
    order = order or [f.name for f in rows.schema if f.dataType.typeName() not in ("array", "map", "struct", "variant")]
    clash = {"shard", "slot"} & set(rows.columns)
    if clash:
        raise ValueError(f"columns {sorted(clash)} would be overwritten")
    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    keys = F.struct(*[F.col(f"`{c}`") for c in order])
    mixed = rows.select(
        own.alias("row"), keys.alias("key"), never_null(f"`{source}`").alias("source"), F.lit(1).alias("one"),
        even_hash(*[F.col(f"`{c}`") for c in order], seed=seed).alias("draw"),
    ).checkpoint()
    sizes = mixed.groupBy("source").agg(F.count("one").alias("size"))
    ranked = running_totals(mixed, "source", "draw", ["key"], "one", "rank").join(sizes, "source")
    offset = even_hash("source", seed=seed)
    placed = ranked.select(
        "row", "key", "source", "one", F.lit("all").alias("whole"), ((F.col("rank") + offset) / F.col("size")).alias("place")
    )
    total = max(mixed.count(), 1)
    ordered = running_totals(placed, "whole", "place", ["source", "key"], "one", "at")
    shard = F.expr(f"CAST(at * {shards} DIV {total} AS INT)")
    first = F.expr(f"(shard * {total}L + {shards - 1}) DIV {shards}")  # place in the whole of a shard's first row
    return ordered.select("row.*", "at", shard.alias("shard")).select(
        *[F.col(f"`{c}`") for c in rows.columns], "shard", (F.col("at") - first).alias("slot")
    )


def write_shards(rows: DataFrame, path: str, **settings) -> None:
    """Write interleaved rows as Parquet, a folder for each shard, in the order of their slots.

    Tasks take stretches of slots, so a shard may be larger than any one task can hold.
    """
    shards = interleave(rows, **settings).checkpoint()  # a range partitioning reads its input twice
    shards.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size in bytes and a checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleave(slim).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
