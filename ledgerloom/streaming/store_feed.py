"""Keep a whole loaded document store current from a stream of its change feed.

A micro-batch may hold any part of any export batches. Every document's newest
version is known by its batch, time and line, so the tables end up the same
however the feed was cut, and collections and fields may appear at any time.
A micro-batch becomes visible in one commit under its own name: if a run stops
before that, nothing has changed, and one that is delivered again is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.store import TableStore
from ledgerloom.plans.document_store import apply_lines
from ledgerloom.streaming.batch_names import batch_name
from ledgerloom.streaming.merges import EXPORT_SCHEMA


def run_store_stream(
    spark: SparkSession, source_dir: str, store: TableStore, checkpoint_dir: str, files_per_batch: int = 1
) -> None:
    """Apply every export file available now, then stop; call again to resume."""

    def apply(batch: DataFrame, epoch: int) -> None:
        load_id = batch_name(spark, checkpoint_dir, epoch)
        if not store.has_load(load_id):
            apply_lines(store, batch, load_id)

    lines = spark.readStream.schema(EXPORT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        lines.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
