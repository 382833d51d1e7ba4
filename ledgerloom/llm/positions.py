"""Running totals over huge ordered groups, without a task that sees a whole group.

Rows carry a number from 0 to 1 that rises with the wanted order and is spread
evenly, such as a scaled hash. Its range is cut into as many slices as the
square root of the number of rows: a row's total is that of the slices before
its own, plus that of the rows before it in its slice. Both are small, however
large one group is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def even_hash(*columns: Column | str, seed: int) -> Column:
    """A repeatable pseudorandom number from 0 up to, but not, 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def running_totals(rows: DataFrame, group: str, spread: str, ties: list[str], value: str, into: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row of its ``group``, in order of ``spread``.

    ``group`` must not be null; ``ties`` order rows of equal spread.
    """
    slices = math.isqrt(rows.count()) + 1
    cut = rows.withColumn("_slice", F.least(F.floor(F.col(spread) * slices), F.lit(slices - 1)))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        cut.groupBy(group, "_slice").agg(F.sum(value).alias("_held"))
        .select(group, "_slice", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy(group, "_slice").orderBy(spread, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.join(offsets, [group, "_slice"])
        .withColumn(into, F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_slice", "_offset")
    )
