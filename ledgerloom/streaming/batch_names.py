"""Names of micro-batches for commit logs that several streams write to."""

from __future__ import annotations

import json
import os

from pyspark.sql import SparkSession


def batch_name(spark: SparkSession, checkpoint_dir: str, epoch_id: int) -> str:
    """``<stream id>-<epoch>``, the same whenever this micro-batch is delivered.

    Spark writes the id to the checkpoint folder when a stream first starts, and
    a restarted stream keeps it.
    """
    written = spark.read.text(os.path.join(checkpoint_dir, "metadata")).first()[0]
    return f"{json.loads(written)['id']}-{epoch_id}"
