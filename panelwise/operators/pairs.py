"""Pair each entity's row with its row of the previous period.

A self-join on ``year = year + 1`` costs two scans and a join; a ``lag`` over a
window partitioned by the entity costs one shuffle and a sort.  A bare ``lag``
would bridge gaps (2005 -> 2007), so the pair is kept only when the previous
row's period is exactly one step back.  Rows with a NULL entity never pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, entity: str | Sequence[str], year: str,
                  values: Sequence[str], prev_year: str | None = None,
                  prefix: str = "prev_", null_entity_ok: bool = False) -> DataFrame:
    """Rows of ``df`` that have a row of the same entity in ``year - 1``, with its values.

    Adds ``prev_year`` (default ``prev_<year>``) and ``<prefix><value>`` for each of
    ``values``.  ``null_entity_ok`` lets a NULL entity key form its own group
    (for example a national group coded as a NULL region).
    """
    keys = [entity] if isinstance(entity, str) else list(entity)
    prev_year = prev_year or f"prev_{year}"
    rows = df
    if not null_entity_ok:
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    w = Window.partitionBy(*keys).orderBy(year)
    lagged = rows.select("*", F.lag(year).over(w).alias(prev_year),
                         *[F.lag(v).over(w).alias(prefix + v) for v in values])
    return lagged.where(F.col(prev_year) == F.col(year) - 1)


def previous_step(year: Column, period: Column, periods_per_year: int) -> tuple[Column, Column]:
    """(year, period) of the step before ``(year, period)`` when a year has ``periods_per_year`` periods."""
    first = period == 1
    return (F.when(first, year - 1).otherwise(year),
            F.when(first, F.lit(periods_per_year)).otherwise(period - 1))
