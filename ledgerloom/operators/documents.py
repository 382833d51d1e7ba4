"""Document-level operators: one row per document, array unnesting and rebuild."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "_id"


def distinct_documents(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per document key.

    A snapshot may deliver a page twice, so exact repeats share a key. Keeping
    one row per key is a single hash shuffle on the key, which is unique per
    document and therefore never skewed.
    """
    return df.dropDuplicates([key])


def unnest(df: DataFrame, array_col: str, keep: list[str | Column], idx: str = "_list_idx") -> DataFrame:
    """One row per element of ``array_col`` with its 0-based position.

    NULL or empty arrays give no row; NULL elements still give a row. This is a
    narrow (per-row) operation: no shuffle.
    """
    return df.select(
        *keep, F.posexplode(array_col).alias(idx, "_element")
    ).withColumn(idx, F.col(idx).cast("bigint"))


TRADE_FIELDS = ["date", "amount", "transaction_code", "symbol", "price", "total"]


def trade_lines(buckets: DataFrame, fields: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """Trade lines of distinct bucket documents.

    Columns: ``_id``, ``_list_idx``, ``account_id`` (the bucket's), the trade
    ``fields`` as sent (all six by default), plus any ``extra`` bucket columns.
    The trades are cut down to ``fields`` before documents are de-duplicated,
    so the shuffle on ``_id`` carries only what the caller uses; the cut is
    built from ``transactions.<field>`` projections, which the optimizer
    prunes down to the Parquet scan. (A NULL element then reads as a trade
    whose fields are all NULL, which is how a trade line reports it anyway.)
    """
    fields = list(fields or TRADE_FIELDS)
    keep = [KEY, "account_id"] + list(extra or [])
    if fields == TRADE_FIELDS:
        trades = F.col("transactions")
    else:
        trades = F.arrays_zip(*[F.col(f"transactions.{f}").alias(f) for f in fields])
    docs = distinct_documents(buckets.select(*keep, trades.alias("transactions")))
    lines = unnest(docs, "transactions", keep)
    return lines.select(*keep, "_list_idx", *[F.col(f"_element.{f}").alias(f) for f in fields])


def number_rows(df: DataFrame, order: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """1-based position of every row in ``order``, computed in parallel without Python.

    A window without partitioning would pull every row into one task. Instead
    the rows are range-partitioned on the order, checkpointed so partition
    membership is fixed, and counted per partition (one small row each); a
    row's position is its rank inside its partition plus the sizes of the
    partitions before it.
    """
    spark = df.sparkSession
    parts = partitions or max(1, spark.sparkContext.defaultParallelism)
    ranged = (
        df.repartitionByRange(parts, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = sorted((r["_part"], r["n"]) for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for part, n in sizes:
        offsets += [F.lit(part), F.lit(total)]
        total += n
    offset = F.create_map(*offsets)[F.col("_part")] if offsets else F.lit(0)
    rank = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return ranged.select("*", (offset + rank).cast("bigint").alias(name)).drop("_part")
