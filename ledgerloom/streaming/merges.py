"""Keep a collection's documents current from a stream of Extended JSON export lines.

``foreachBatch`` delivers a micro-batch at least once; each is merged under the
name ``<stream>-<epoch>``, and one that is already committed is skipped. Every
stream counts its epochs from 0, so the stream's own id is part of the name.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerloom.plans.merged_collection import EXPORT_SCHEMA, MergedCollection
from ledgerloom.streaming.batch_names import batch_name


def run_merge_stream(
    spark: SparkSession,
    source_dir: str,
    target: MergedCollection,
    checkpoint_dir: str,
    files_per_batch: int = 1000,
) -> None:
    """Merge every export file available now, then stop; call again to resume.

    A merge writes whole buckets anew, however small the file that touched them, so
    the files that have gathered are merged together, up to ``files_per_batch`` at once.
    """
    lines = spark.readStream.schema(EXPORT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        lines.writeStream.foreachBatch(lambda df, epoch: target.merge_batch(df, batch_name(spark, checkpoint_dir, epoch)))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
