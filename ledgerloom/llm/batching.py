"""Cutting columns of texts into batches of about the same size."""

from __future__ import annotations

import ctypes
import gc
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from ledgerloom.operators.shipping import ship_by_value


ROWS_A_BATCH = 1000
BYTES_A_BATCH = 4 << 20
LIBRARY_THREADS = 2


def use_small_batches(spark: SparkSession) -> None:
    """Have Spark hand documents to Python in batches of at most :data:`ROWS_A_BATCH` rows.

    Its default of 10,000 rows suits short rows; of whole texts, that many fill
    tens of megabytes several times over in every task. A batch also ends at
    :data:`BYTES_A_BATCH`, which matters where long texts follow each other.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_A_BATCH))
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name, "0")) <= ROWS_A_BATCH:
        spark.conf.set(name, str(ROWS_A_BATCH))


def use_few_threads() -> None:
    """Have the tokenizers library use :data:`LIBRARY_THREADS` threads in this task's process.

    By default it starts one for each core of the machine, in every task, and
    each thread keeps memory of its own. A setting that is there stays.
    """
    os.environ.setdefault("RAYON_NUM_THREADS", str(LIBRARY_THREADS))


def release_memory() -> None:
    """Give what a finished task has freed back to the system.

    Spark keeps its Python processes for later tasks, and a process keeps freed
    memory unless it is told to return it.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def by_bytes(texts: pa.Array, most: int = 1 << 18) -> Iterator[tuple[int, list[str]]]:
    """``(first row, texts)`` for consecutive rows of about ``most`` bytes together.

    A text that is longer than ``most`` is a batch of its own; no text is cut.
    """
    if not len(texts):
        return
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start, done = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield start, texts.slice(start, stop - start).to_pylist()
        start, done = stop, int(ends[stop - 1])


def slices_by_length(texts: list[str], most: int = 1 << 18) -> Iterator[slice]:
    """Slices of consecutive texts with about ``most`` characters together."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield slice(start, stop)
        start = stop


ship_by_value(__name__)
