"""Ordinary least squares with two regressors, per group, in closed form.

``y ~ b0 + b1 x1 + b2 x2`` is solved from centred second moments, which Spark
computes per group in one hash aggregation (``covar_pop`` merges partial
moments stably, which matters when squared errors are large). Any number of
groups is fitted in the same pass; no rows leave their task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A design whose determinant is this small relative to the variances is singular.
SINGULAR = 1e-12
MIN_ROWS = 3


MOMENTS = ["n", "m1", "m2", "my", "s11", "s22", "s12", "s1y", "s2y", "syy"]


def moments(y: str, x1: str, x2: str, part: Column | None = None) -> Column:
    """Number, means and centred second moments of the rows in ``part`` (by default all), as one aggregate struct."""
    part = F.lit(True) if part is None else part
    a, b, c = (F.when(part, F.col(name)) for name in (x1, x2, y))
    found = [
        F.count_if(part), F.avg(a), F.avg(b), F.avg(c), F.var_pop(a), F.var_pop(b), F.covar_pop(a, b),
        F.covar_pop(a, c), F.covar_pop(b, c), F.var_pop(c),
    ]
    return F.struct(*[value.alias(name) for name, value in zip(MOMENTS, found)])


def with_fit(df: DataFrame, m: str) -> DataFrame:
    """Add ``b1``, ``b2`` and ``b0`` from the moments in column ``m``; NULL where not identifiable."""
    m = F.col(m)
    det = m["s11"] * m["s22"] - m["s12"] * m["s12"]
    ok = (m["n"] >= MIN_ROWS) & (det > F.lit(SINGULAR) * m["s11"] * m["s22"]) & (det > 0)
    fitted = df.withColumns({
        "b1": F.when(ok, (m["s1y"] * m["s22"] - m["s2y"] * m["s12"]) / det),
        "b2": F.when(ok, (m["s2y"] * m["s11"] - m["s1y"] * m["s12"]) / det),
    })
    return fitted.withColumn("b0", m["my"] - F.col("b1") * m["m1"] - F.col("b2") * m["m2"])


def fit_groups(df: DataFrame, groups: list[str], y: str, x1: str, x2: str) -> DataFrame:
    """Per group: ``b1``, ``b2``, ``b0``, in-sample ``r2`` and ``n``; NULL where not identifiable."""
    fitted = with_fit(df.groupBy(*groups).agg(moments(y, x1, x2).alias("m")), "m")
    r2 = F.when(F.col("m.syy") > 0, (F.col("b1") * F.col("m.s1y") + F.col("b2") * F.col("m.s2y")) / F.col("m.syy"))
    return fitted.select(*groups, "b1", "b2", "b0", r2.alias("r2"), "m.n")


def predict(b0: Column, b1: Column, b2: Column, x1: Column, x2: Column) -> Column:
    return b0 + b1 * x1 + b2 * x2


def squared_error(m: str) -> Column:
    """Mean squared error of the fitted model on the rows whose moments are in ``m``, without reading them again.

    The errors are ``y - b0 - b1 x1 - b2 x2``; the mean of their squares is
    their variance plus their squared mean, and both follow from the moments.
    """
    m, b0, b1, b2 = F.col(m), F.col("b0"), F.col("b1"), F.col("b2")
    variance = (
        m["syy"] + b1 * b1 * m["s11"] + b2 * b2 * m["s22"] + 2 * (b1 * b2 * m["s12"] - b1 * m["s1y"] - b2 * m["s2y"])
    )
    return F.greatest(variance, F.lit(0.0)) + (m["my"] - predict(b0, b1, b2, m["m1"], m["m2"])) ** 2
