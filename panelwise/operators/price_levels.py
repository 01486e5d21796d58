"""Lasting shifts of a food's price level, and price levels of regions that sell different foods.

Spark reduces the quotes to monthly or yearly means first.  What is left for one series
or one year is small, however many quotes there are: a series has one row per month, and
a year one row per region and food.  Each is then fitted as a whole, in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.operators.panel import price_cells

SHORTEST = 12
PENALTY = 0.05


def segment_starts(series: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where to cut ``series`` so that squared distances to segment means, plus ``penalty`` per cut, sum to the least.

    Segments have ``shortest`` values at least.  The best cuts up to each place are
    found from the best cuts up to all earlier ones.
    """
    centred = series - series.mean()
    total, square = (np.concatenate([[0], np.cumsum(x)]) for x in (centred, centred ** 2))
    best, cut = np.full(len(series) + 1, np.inf), np.zeros(len(series) + 1, int)
    best[0] = -penalty
    for end in range(min(shortest, len(series)), len(series) + 1):
        start = np.arange(max(end - shortest, 0) + 1)
        cost = best[start] + penalty + square[end] - square[start] - (total[end] - total[start]) ** 2 / (end - start)
        cut[end] = start[cost.argmin()]
        best[end] = cost.min()
    starts, end = [], len(series)
    while end := cut[end]:
        starts.append(int(end))
    return starts[::-1]


def _shifts(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values(["year", "month"], ignore_index=True)
    logs = np.log(months["price"].to_numpy())
    starts = segment_starts(logs)
    levels = [np.exp(part.mean()) for part in np.split(logs, starts)]
    found = months.loc[starts, ["category_code", "year", "month"]]
    before, after = np.array(levels[:-1], float), np.array(levels[1:], float)
    return found.assign(level_before=before, level_after=after, change_pct=(after / before - 1) * 100)


def price_change_points(quotes: DataFrame, food_categories: DataFrame) -> DataFrame:
    """Months in which the price level of a category code shifted for good, with the levels before and after.

    ``quotes`` hold valid prices.  Series are logarithms of monthly means, so a shift is as large for cheap foods as for dear ones.
    """
    months = price_cells(quotes, F.month("date_from").alias("month")).select(
        "category_code", "year", "month", (F.col("value_sum").cast("double") / F.col("value_n")).alias("price"))
    shifts = months.groupBy("category_code").applyInPandas(
        _shifts, "category_code long, year int, month int, level_before double, level_after double, change_pct double")
    names = food_categories.select(F.col("code").alias("category_code"), F.col("name").alias("food_category"))
    return shifts.join(names, "category_code").select("category_code", "food_category", "year", "month", "level_before",
                                                      "level_after", "change_pct")


def _levels(cells: pd.DataFrame) -> pd.DataFrame:
    """Region levels of one year by least squares: each cell is its region's level plus its category's, in logarithms."""
    regions, region = np.unique(cells["region_code"].to_numpy(), return_inverse=True)
    foods, food = np.unique(cells["category_code"].to_numpy(), return_inverse=True)
    sells = np.zeros((len(regions), len(foods)))
    sells[region, food] = 1
    # Regions that share a food, directly or through others.
    linked = sells @ sells.T > 0
    for _ in range(len(regions).bit_length()):
        linked = linked.astype(float) @ linked > 0
    group = linked.argmax(axis=1)
    design = np.hstack([np.eye(len(regions))[region], np.eye(len(foods))[food]])
    level = np.linalg.lstsq(design, np.log(cells["price"].to_numpy()), rcond=None)[0][:len(regions)]
    level -= np.array([level[group == g].mean() for g in group])
    return pd.DataFrame({"region_code": regions, "year": cells["year"].iloc[0], "price_level": 100 * np.exp(level),
                         "n_categories": sells.sum(axis=1).astype(int), "group_region": regions[group]})


def regional_price_levels(quotes: DataFrame, price_regions: DataFrame) -> DataFrame:
    """How dear each region is per year, 100 being the geometric mean of the regions that can be compared.

    A region that sells dear foods isn't dear for that: every food has a level of its own,
    fitted together with those of the regions.  Regions without a common food, not even
    through others, form groups of their own, named after their first region.
    """
    cells = (price_cells(quotes, "region_code").join(price_regions.select("region_code").distinct(), "region_code", "left_semi")
             .select("region_code", "category_code", "year", (F.col("value_sum").cast("double") / F.col("value_n")).alias("price")))
    return cells.groupBy("year").applyInPandas(
        _levels, "region_code string, year int, price_level double, n_categories long, group_region string")
