"""Exact duplicates among documents, found by counting quotient filters and byte comparison.

Every partition builds filters of its texts' fingerprints; filters of the same
block are merged, which leaves the fingerprints that occur more than once
anywhere. Only texts with such a fingerprint are compared, whole and byte for
byte, by grouping on the text itself. Copies are combined inside each task
before they are shuffled, so one text may make up any share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.quotient_filter import KEY_BITS, SCHEMA, merge, pack, unpack
from ledgerloom.llm.rows import keep_rows, repeat_number, row_key
from ledgerloom.operators.shipping import ship_by_value
from ledgerloom.sources import read_table

KEYS_A_BLOCK = 1 << 16


def repeated_fingerprints(fingerprints: DataFrame, block_bits: int) -> DataFrame:
    """``fingerprint`` values that occur more than once, and their ``count``.

    Fingerprints are non-negative numbers of ``block_bits + KEY_BITS`` bits.
    """
    column = fingerprints.columns[0]

    def build(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts = np.array([], np.uint64), np.array([], np.int64)
        for batch in batches:
            new = batch[column].to_numpy().astype(np.uint64)
            keys, counts = merge(np.append(keys, new), np.append(counts, np.ones(len(new), np.int64)))
        blocks = keys >> np.uint64(KEY_BITS)
        cuts = np.flatnonzero(np.diff(blocks)) + 1
        inner = keys & np.uint64((1 << KEY_BITS) - 1)
        if len(keys):
            rows = [
                pack(int(b[0]), k, n)
                for b, k, n in zip(np.split(blocks, cuts), np.split(inner, cuts), np.split(counts, cuts))
            ]
            yield pd.DataFrame(rows, columns=["block", "runs", "remainders", "repeated", "counters"])

    def merged(filters: pd.DataFrame) -> pd.DataFrame:
        held = [unpack(*x) for x in filters[["runs", "remainders", "repeated", "counters"]].itertuples(index=False)]
        keys, counts = merge(np.concatenate([k for k, _ in held]), np.concatenate([n for _, n in held]))
        keys = keys[counts > 1] | np.uint64(int(filters["block"].iloc[0]) << KEY_BITS)
        return pd.DataFrame({"fingerprint": keys.astype(np.int64), "count": counts[counts > 1]})

    filters = fingerprints.mapInPandas(build, SCHEMA)
    return filters.groupBy("block").applyInPandas(merged, "fingerprint bigint, count bigint")


def _whole(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def mark_copies(docs: DataFrame) -> DataFrame:
    """For every document, the group of equal texts it is in and whether it stays.

    Texts are equal when all their bytes are; null counts as empty. Of equal
    texts the row with the largest ``doc_id`` stays, and one row of those that
    repeat both id and text. Columns: ``row_key``, ``doc_id``, ``keep_id`` (of
    the row that stays), ``group_size``, ``kept`` and ``text_sha256``.
    """
    block_bits = min(max(docs.count() // KEYS_A_BLOCK, 1).bit_length(), 63 - KEY_BITS)
    fingerprint = F.shiftrightunsigned(F.xxhash64(_whole("text")), 64 - block_bits - KEY_BITS)
    repeated = repeated_fingerprints(docs.select(fingerprint.alias("fingerprint")), block_bits)
    groups = (
        docs.select("doc_id", _whole("text").alias("text"), fingerprint.alias("fingerprint"))
        .join(repeated.hint("shuffle_hash"), "fingerprint", "left_semi")
        .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = docs.select("doc_id", F.sha2(_whole("text"), 256).alias("text_sha256"), row_key().alias("row_key"))
    in_group = F.col("group_size").isNotNull()
    return (
        rows.join(groups, "text_sha256", "left")
        .withColumn("repeat", repeat_number())
        .select(
            "row_key", "doc_id", F.when(in_group, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (~in_group | (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1))).alias("kept"),
            "text_sha256",
        )
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies: one row of each distinct text."""
    return keep_rows(docs, mark_copies(docs).where("kept"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies of which, and which of them stay."""
    return mark_copies(read_table(spark, data_dir, "documents")).drop("row_key")


ship_by_value(__name__)
