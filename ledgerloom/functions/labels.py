"""Compact volume labels for charts: 1.2K, 3.4M, 2.5B."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compact_label(col: Column | str) -> Column:
    """Label an integer volume.

    From 1e9 the value in billions with one decimal and ``B``, from 1e6 in
    millions with ``M``, from 1e3 in thousands with ``K``, else the integer
    itself. Rounding is half to even on the exact decimal value, so 999,999 gives
    ``1000.0K``; negative values are never shortened.
    """
    x = F.col(col) if isinstance(col, str) else col

    def scaled(unit: int, suffix: str) -> Column:
        part = unit // 10  # labels count tenths of their unit; whole numbers keep the rounding exact
        rest = x % part
        tenths = ((x - rest) / part).cast("bigint")
        up = (rest * 2 > part) | ((rest * 2 == part) & (tenths % 2 == 1))
        rounded = tenths + up.cast("bigint")
        whole = ((rounded - rounded % 10) / 10).cast("bigint").cast("string")
        return F.concat(whole, F.lit("."), (rounded % 10).cast("string"), F.lit(suffix))

    return (
        F.when(x >= 1_000_000_000, scaled(1_000_000_000, "B"))
        .when(x >= 1_000_000, scaled(1_000_000, "M"))
        .when(x >= 1_000, scaled(1_000, "K"))
        .otherwise(x.cast("string"))
    )
