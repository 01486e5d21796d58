"""Grouped ordinary least squares with Spark's ``regr_*`` aggregates.

One pass per group: ``regr_slope``, ``regr_intercept`` and ``regr_r2`` are
declarative aggregates with partial (map-side) states, so a fit over any number
of points is a single shuffle of tiny partial rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linear_fit(points: DataFrame, groups: Sequence[str], x: str = "x", y: str = "y",
               null_line_if_y_constant: bool = True) -> DataFrame:
    """Least-squares line ``y = slope * x + intercept`` and R² per group.

    Only points with both ``x`` and ``y`` non-null count (``n``).  slope,
    intercept and r2 are NULL when ``n < 2`` or ``x`` is constant; r2 is NULL when
    ``y`` is constant, and so are slope and intercept if ``null_line_if_y_constant``.
    Constancy is tested exactly with ``min == max``.
    """
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = pts.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("_slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("_intercept"),
        F.regr_r2(F.col(y), F.col(x)).alias("_r2"),
        (F.min(x) == F.max(x)).alias("_x_const"),
        (F.min(y) == F.max(y)).alias("_y_const"),
    )
    bad_x = (F.col("n") < 2) | F.col("_x_const")
    bad_line = (bad_x | F.col("_y_const")) if null_line_if_y_constant else bad_x
    return agg.select(
        *groups, "n",
        F.when(~bad_line, F.col("_slope")).alias("slope"),
        F.when(~bad_line, F.col("_intercept")).alias("intercept"),
        F.when(~(bad_x | F.col("_y_const")), F.col("_r2")).alias("r2"),
    )


def pearson(points: DataFrame, groups: Sequence[str], x: str, y: str, min_points: int = 3) -> DataFrame:
    """Pearson correlation per group over points with both values; NULL below ``min_points`` or if either is constant.

    Returns the groups, ``n_years`` (points used) and ``corr``.
    """
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = pts.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_r2(F.col(y), F.col(x)).alias("_r2"),
        F.regr_slope(F.col(y), F.col(x)).alias("_slope"),
        (F.min(x) == F.max(x)).alias("_x_const"),
        (F.min(y) == F.max(y)).alias("_y_const"),
    )
    ok = (F.col("n_years") >= min_points) & ~F.col("_x_const") & ~F.col("_y_const")
    # r = sign(slope) * sqrt(R²); avoids corr(), which divides by zero on constant input.
    r = F.when(F.col("_slope") < 0, -F.sqrt("_r2")).otherwise(F.sqrt("_r2"))
    return agg.select(*groups, "n_years", F.when(ok, r).alias("corr"))
