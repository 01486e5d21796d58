"""Year-over-year growth on annual panels: ratios, labels, indices and gaps.

Inputs are the annual price rows ``P`` (food_category, year_id, avg_price ...)
and wage rows ``W`` (industry, year_id, avg_wages) of a primary panel.  These
are entity-by-year sized, so every operator here is a window or a small
aggregate; none touches raw facts.

Index (100 = no change) and change (0 = no change) columns say which they are
in their names.  Ratios are computed on the already rounded annual means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.functions.numeric import (
    fine_ratio,
    half_up_div,
    mean_fine_ratio_pct,
    ratio_units,
    to_double,
)
from panelwise.operators.pairs import with_previous

# Year-over-year trend labels of the study, in Czech: decline, flat, growth.
TREND_LABELS = ("meziroční pokles", "meziroční stagnace", "meziroční růst")

PRICE_SCALE = 2
WAGE_SCALE = 0


def _ratio_below_one(cur: Column, prev: Column) -> Column:
    """Exact test ``cur / prev < 1``; NULL mean or zero divisor never qualifies."""
    return F.coalesce((F.when(prev > 0, cur < prev).when(prev < 0, cur > prev)), F.lit(False))


def _ratio_above_one(cur: Column, prev: Column) -> Column:
    return F.coalesce((F.when(prev > 0, cur > prev).when(prev < 0, cur < prev)), F.lit(False))


def wage_pairs(wages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Wage rows with the same industry's row of the previous year."""
    return with_previous(wages, [*by, "industry"], "year_id", ["avg_wages"])


def price_pairs(prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Price rows with the same category's row of the previous year."""
    return with_previous(prices, [*by, "food_category"], "year_id", ["avg_price"])


# ---------------------------------------------------------------- question 1

def wage_trend(wages: DataFrame, labels: tuple[str, str, str] = TREND_LABELS) -> DataFrame:
    """Wage over the previous year's, 3 places, labelled decline / flat / growth.

    The label compares the wages themselves, so a ratio shown as 1.000 can be a
    decline.  A NULL mean falls through to the growth label, as in the study.
    Sorted by ratio ascending.
    """
    decline, flat, growth = labels
    p = wage_pairs(wages)
    return (p.select(
        "industry", "year_id", "avg_wages", "prev_year_id", "prev_avg_wages",
        to_double(ratio_units("avg_wages", "prev_avg_wages", 3, WAGE_SCALE), 3).alias("ratio"),
        F.when(F.col("avg_wages") < F.col("prev_avg_wages"), F.lit(decline))
         .when(F.col("avg_wages") == F.col("prev_avg_wages"), F.lit(flat))
         .otherwise(F.lit(growth)).alias("trend"))
        .orderBy("ratio", "industry", "year_id"))


def declining_industries(wages: DataFrame) -> DataFrame:
    """Industries with at least one year whose wage fell below the previous year's, by name."""
    p = wage_pairs(wages)
    return (p.where(_ratio_below_one(F.col("avg_wages"), F.col("prev_avg_wages")))
            .select("industry").distinct().orderBy("industry"))


# ---------------------------------------------------------------- question 3

def yearly_price_index(prices: DataFrame) -> DataFrame:
    """Price over the previous year's, rounded to 4 places, times 100; lowest first."""
    p = price_pairs(prices)
    return (p.select("food_category", "prev_year_id", "prev_avg_price", "year_id", "avg_price",
                     to_double(ratio_units("avg_price", "prev_avg_price", 4, PRICE_SCALE), 2)
                     .alias("index_pct"))
            .orderBy("index_pct", "food_category", "year_id"))


def mean_price_index(prices: DataFrame) -> DataFrame:
    """Per category, mean of (ratio rounded to 2 places) * 100, rounded to 0 places; lowest first."""
    p = price_pairs(prices).select(
        "food_category", ratio_units("avg_price", "prev_avg_price", 2, PRICE_SCALE).alias("r"))
    agg = p.groupBy("food_category").agg(F.sum("r").alias("r_sum"), F.count("r").alias("r_n"))
    return (agg.select("food_category",
                       to_double(half_up_div(F.col("r_sum").cast("decimal(38,0)"), F.col("r_n")), 0)
                       .alias("mean_index_pct"))
            .orderBy("mean_index_pct", "food_category"))


def change_pct(last: Column | str, first: Column | str, in_scale: int) -> Column:
    """``last / first * 100 - 100`` rounded half away from zero to 2 places, as ``double``.

    Computed as ``(last - first) / first`` so the rounding applies to the change
    itself (a fall rounds away from zero too).
    """
    last = F.col(last) if isinstance(last, str) else last
    first = F.col(first) if isinstance(first, str) else first
    return to_double(ratio_units(last - first, first, 4, in_scale), 2)


def boundary_rows(rows: DataFrame, entity: str, value: str, first_year: Column, last_year: Column,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Entities with a row in both ``first_year`` and ``last_year``.

    The bounds are scalar expressions (typically scalar subqueries over the whole
    panel, see :func:`panelwise.operators.panel.first_year`), so they are global,
    not per entity.  Returns entity, first_year, first_value, last_year,
    last_value and the ``carry`` columns of the first-year row.
    """
    first = (rows.where(F.col("year_id") == first_year)
             .select(entity, F.col("year_id").alias("first_year"),
                     F.col(value).alias("first_value"), *carry))
    last = (rows.where(F.col("year_id") == last_year)
            .select(entity, F.col("year_id").alias("last_year"), F.col(value).alias("last_value")))
    return first.join(last, entity)


def cumulative_price_change(prices: DataFrame, first_year: Column, last_year: Column) -> DataFrame:
    """Per category, percent change of the mean price from the panel's first to its last year."""
    r = boundary_rows(prices, "food_category", "avg_price", first_year, last_year, carry=("price_unit",))
    return (r.select("food_category", "price_unit", "first_year",
                     F.col("first_value").alias("first_price"), "last_year",
                     F.col("last_value").alias("last_price"),
                     change_pct("last_value", "first_value", PRICE_SCALE).alias("change_pct"))
            .orderBy("change_pct", "food_category"))


def cumulative_wage_change(wages: DataFrame, first_year: Column, last_year: Column) -> DataFrame:
    """Per industry, percent change of the mean wage from the panel's first to its last year; highest first."""
    r = boundary_rows(wages, "industry", "avg_wages", first_year, last_year)
    return (r.select("industry", "first_year", F.col("first_value").alias("first_wage"),
                     "last_year", F.col("last_value").alias("last_wage"),
                     change_pct("last_value", "first_value", WAGE_SCALE).alias("change_pct"))
            .orderBy(F.col("change_pct").desc(), "industry"))


# ---------------------------------------------------------------- question 4

def growth_index(pairs: DataFrame, cur: str, prev: str, in_scale: int, rising_only: bool,
                 out: str, by: Sequence[str] = ()) -> DataFrame:
    """Per year, mean of the unrounded ratios ``cur / prev`` times 100, 1 place.

    Pairs with a NULL mean or zero divisor are skipped; ``rising_only`` keeps only
    ratios above 1, as the study does (this biases the figure upward and drops a
    year without risers).  Ratios are summed as exact 12-place integers.
    """
    c, p = F.col(cur), F.col(prev)
    kept = pairs.where(c.isNotNull() & p.isNotNull() & (p != 0))
    if rising_only:
        kept = kept.where(_ratio_above_one(c, p))
    agg = (kept.select(*by, "year_id", fine_ratio(cur, prev, in_scale).alias("r"))
           .groupBy(*by, "year_id").agg(F.sum("r").alias("r_sum"), F.count("r").alias("r_n")))
    return agg.select(*by, "year_id", mean_fine_ratio_pct("r_sum", "r_n", 1).alias(out))


def wage_growth_index(wages: DataFrame, rising_only: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Per year, mean wage ratio of the (rising) industries as a percent index."""
    return growth_index(wage_pairs(wages, by), "avg_wages", "prev_avg_wages", WAGE_SCALE,
                        rising_only, "wage_index_pct", by)


def price_growth_index(prices: DataFrame, rising_only: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Per year, mean price ratio of the (rising) food categories as a percent index."""
    return growth_index(price_pairs(prices, by), "avg_price", "prev_avg_price", PRICE_SCALE,
                        rising_only, "price_index_pct", by)


def index_difference(a: str, b: str) -> Column:
    """``a - b`` for two 1-place indices, as the nearest double to the exact difference."""
    return F.round(F.col(a) - F.col(b), 1)


def price_wage_gap(prices: DataFrame, wages: DataFrame, rising_only: bool = True,
                   sort: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Per year, price index minus wage index in percentage points; the largest gap last.

    ``by`` names columns that tell several panels apart.
    """
    w = wage_growth_index(wages, rising_only, by)
    p = price_growth_index(prices, rising_only, by)
    out = (w.join(p, [*by, "year_id"])
           .select(*by, "year_id", "wage_index_pct", "price_index_pct",
                   index_difference("price_index_pct", "wage_index_pct").alias("gap_pp")))
    return out.orderBy("gap_pp", "year_id") if sort else out


def gap_threshold(gaps: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Flag each year whose gap is strictly above ``threshold`` percentage points."""
    return gaps.select("year_id", "gap_pp", (F.col("gap_pp") > F.lit(threshold)).alias("exceeds"))
