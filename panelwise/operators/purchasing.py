"""Purchasing power: how many packages of a food the mean wage buys (question 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.functions.numeric import half_up_div, mean_decimal, to_double, unscaled
from panelwise.functions.text import folded_starts_with_any, starts_with_any
from panelwise.operators.panel import AVERAGE_WAGE, PHYSICAL_PERSONS

# Name prefixes of the study's two foods: milk and bread.
MILK_AND_BREAD = ("Mlék", "Chléb")


def mean_wage_by_year(wages: DataFrame) -> DataFrame:
    """Per year, the unweighted, unrounded mean of the industries' mean wages.

    Keeps the exact sum and count (``wage_sum``, ``wage_n``) next to the double
    ``mean_wage`` so quotients built on it round exactly.
    """
    return (wages.where(F.col("avg_wages").isNotNull())
            .groupBy("year_id")
            .agg(F.sum("avg_wages").alias("wage_sum"), F.count("avg_wages").alias("wage_n"))
            .select("year_id", "wage_sum", "wage_n",
                    (F.col("wage_sum").cast("double") / F.col("wage_n")).alias("mean_wage")))


def units_per_wage(price: Column | str = "avg_price") -> Column:
    """``mean_wage / price`` to 2 places, exact, from ``wage_sum`` / ``wage_n`` and a 2-place price."""
    price = F.col(price) if isinstance(price, str) else price
    num = unscaled("wage_sum", 0) * F.lit(10 ** 4)
    den = F.col("wage_n").cast("decimal(38,0)") * unscaled(price, 2)
    return to_double(half_up_div(num, den), 2)


def purchasing_power(prices: DataFrame, wages: DataFrame, first_year: Column, last_year: Column,
                     foods: Sequence[str] = MILK_AND_BREAD, loose: bool = False) -> DataFrame:
    """Packages of each matching food the mean wage buys in the panel's first and last year.

    The bounds are scalar expressions, global to the panel.  ``foods`` are name
    prefixes, matched byte for byte by default; ``loose`` folds
    case, accents and Unicode form on both sides first.  Package quantity is
    ignored, as in the study.
    """
    match = folded_starts_with_any("food_category", foods) if loose else starts_with_any("food_category", foods)
    in_bounds = (F.col("year_id") == first_year) | (F.col("year_id") == last_year)
    picked = (prices.where(match & in_bounds)
              .select("food_category", "avg_price", "price_unit", "year_id"))
    return (picked.join(mean_wage_by_year(wages), "year_id")
            .select("food_category", "avg_price", "price_unit", "year_id", "mean_wage",
                    units_per_wage().alias("units_per_wage")))


def purchasing_power_all_foods(prices: DataFrame, wages: DataFrame) -> DataFrame:
    """Packages of every food category the mean wage buys, in every year with a mean wage."""
    return (prices.join(mean_wage_by_year(wages), "year_id")
            .select("food_category", "year_id", "avg_price", "mean_wage",
                    F.when(F.col("avg_price") > 0, units_per_wage()).alias("units_per_wage")))


def regional_purchasing_power(regional_payroll: DataFrame, price_regions: DataFrame, regional_prices: DataFrame) -> DataFrame:
    """Packages of every food that a region's mean wage buys at its own prices, per year.

    A region needs both a wage and a price in a year; national figures fill no gaps.
    """
    wages = (regional_payroll.where((F.col("value_type_code") == AVERAGE_WAGE) & (F.col("calculation_code") == PHYSICAL_PERSONS))
             .groupBy("region_code", F.col("payroll_year").alias("year"))
             .agg(F.sum("value").alias("value_sum"), F.count("value").alias("value_n"))
             .where("value_n > 0")
             .select("region_code", "year", mean_decimal("value_sum", "value_n", 2, 0).alias("avg_wage")))
    regions = price_regions.select("region_code", F.col("name").alias("region_name"))
    units = to_double(half_up_div(unscaled("avg_wage", 0) * F.lit(10 ** 4), unscaled("avg_price", 2)), 2)
    return (regional_prices.where(F.col("avg_price").isNotNull()).join(wages, ["region_code", "year"]).join(regions, "region_code")
            .select("region_code", "region_name", "food_category", "year", "avg_wage", "avg_price",
                    F.when(F.col("avg_price") > 0, units).alias("units_per_wage")))
