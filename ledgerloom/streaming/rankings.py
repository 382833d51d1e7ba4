"""Top sold and bought stocks kept current while bucket documents stream in.

The rankings are recomputed after each micro-batch from the daily summary
state, which is small (one row per day, stock and side) whatever the number
of trades behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import compact_label
from ledgerloom.plans.exports import merged_trade_lines
from ledgerloom.plans.reports import clean_lines, summarise_trades, top_n, volume_by_stock

SIDES = ["sell", "buy"]


def summary_of_buckets(buckets: DataFrame) -> DataFrame:
    """Daily stock summary of whole bucket documents (price numbers count by value)."""
    clean = clean_lines(merged_trade_lines(buckets))
    return summarise_trades(clean.where(F.col("transaction_date").isNotNull()))


def rankings_of_summary(summary: DataFrame) -> DataFrame:
    parts = []
    for side in SIDES:
        ranked = top_n(volume_by_stock(summary, side), "total_volume", "stock")
        parts.append(ranked.select(
            F.lit(side).alias("side"), "rank", "stock", "total_volume", compact_label("total_volume").alias("label")
        ))
    return parts[0].unionByName(parts[1])
