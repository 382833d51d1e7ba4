"""Naming document rows, and keeping those that an operator has chosen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import run_dir


def never_null(column: Column | str) -> Column:
    """A text for any value that is never null and differs for null and every other value."""
    column = F.col(column) if isinstance(column, str) else column
    return F.when(column.isNull(), F.lit("n")).otherwise(F.concat(F.lit("s"), column.cast("string")))


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A name for a document row, made from its id and its text; a null text counts as empty."""
    return F.concat(never_null(doc_id), F.lit(":"), F.hex(F.xxhash64(F.coalesce(F.col(text), F.lit("")))))


def repeat_number() -> Column:
    """Counts rows of equal ``row_key`` from 1, so that rows which repeat id and text can be told apart."""
    return F.row_number().over(Window.partitionBy("row_key").orderBy(F.lit(1)))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Whole document rows as a struct ``row``, clear of any other column names, with their ``row_key``."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), row_key().alias("row_key"))


def keep_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose :func:`row_key` is in ``chosen``, one row for each key.

    Rows that repeat both id and text have one key, so one of them stays.
    Texts are shuffled once, for the join and the choice among repeats alike.
    """
    chosen_rows = keyed_rows(docs).join(chosen.select("row_key"), "row_key", "left_semi")
    return chosen_rows.withColumn("repeat", repeat_number()).where("repeat = 1").select("row.*")


def written(rows: DataFrame) -> DataFrame:
    """``rows``, written to the shared folder and read back.

    Unlike a checkpoint, this forgets the estimated size of the plan before it.
    In a loop of joins that estimate is a number whose length multiplies in
    each round, until planning takes longer than the work.
    """
    path = f"{run_dir(rows.sparkSession, 'rows')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
