"""Level shifts and region levels against brute force and known answers; rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from panelwise.operators import price_levels
from panelwise.sources.tables import SCHEMAS


def quotes(spark, rows):
    """Quotes from (category code, region, year, month, value)."""
    full = [(k, Decimal(str(v)), c, dt.datetime(y, m, 7), None, region, dt.datetime(y, m, 9)) for k, (c, region, y, m, v) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["food_prices"])


def cost(series, cuts, penalty):
    return sum(((part - part.mean()) ** 2).sum() for part in np.split(series, cuts)) + penalty * len(cuts)


@pytest.mark.parametrize("seed", range(6))
def test_best_cuts_equal_every_way_to_cut(seed):
    pick = np.random.default_rng(seed)
    series = np.repeat(pick.normal(0, 1, 4), pick.integers(1, 6, 4)) + pick.normal(0, 0.1, 1)
    series = series + pick.normal(0, 0.2, len(series))
    ways = [list(c) for n in range(4) for c in itertools.combinations(range(1, len(series)), n)
            if all(b - a >= 3 for a, b in itertools.pairwise([0, *c, len(series)])) or not n]
    found = price_levels.segment_starts(series, shortest=3, penalty=0.3)
    assert cost(series, found, 0.3) == pytest.approx(min(cost(series, w, 0.3) for w in ways if len(w) < 4))
    assert found in ways or len(found) > 3


def test_a_lasting_shift_is_found_and_a_peak_is_not(spark):
    cats = spark.createDataFrame([(1, "Milk", 1.0, "l"), (2, "Bread", 1.0, "kg"), (3, "Wine", 1.0, "l")], SCHEMAS["food_categories"])
    months = [(2010 + k // 12, k % 12 + 1) for k in range(36)]
    rows = [(1, r, y, m, 10 if k < 15 else 20) for k, (y, m) in enumerate(months) for r in ("A", None)]
    rows += [(2, "A", y, m, 12 if k == 20 else 10) for k, (y, m) in enumerate(months)] + [(3, "A", 2010, 1, 5), (3, "A", 2010, 2, 50)]
    found = [tuple(r) for r in price_levels.price_change_points(quotes(spark, rows), cats).collect()]
    assert len(found) == 1 and found[0][:4] == (1, "Milk", 2011, 4)
    assert found[0][4:] == pytest.approx((10, 20, 100))


def test_region_levels_ignore_which_foods_are_sold(spark):
    regions = {"A": 0.8, "B": 1.0, "C": 1.25, "X": 3.0, "Y": 1.5, "Z": 9.0}
    foods = {1: 10, 2: 200, 3: 50, 8: 7, 9: 1000}
    sold = {"A": [1, 2], "B": [2, 3], "C": [3], "X": [8], "Y": [8], "Z": [9]}
    rows = [(f, r, 2010, random.Random(f).randrange(1, 13), round(regions[r] * foods[f], 2)) for r, fs in sold.items() for f in fs]
    rows += [(1, None, 2010, 1, 99), (1, "unknown", 2010, 1, 99), (1, "B", 2011, 1, 4)]
    known = spark.createDataFrame([(r, r) for r in regions], SCHEMAS["price_regions"])
    got = {(r.region_code, r.year): r for r in price_levels.regional_price_levels(quotes(spark, rows), known).collect()}
    pair = math.sqrt(3 * 1.5)
    want = {"A": 80, "B": 100, "C": 125, "X": 300 / pair, "Y": 150 / pair, "Z": 100}
    assert {r: got[r, 2010].price_level for r in want} == pytest.approx(want) and len(got) == 7
    assert {r: got[r, 2010].group_region for r in want} == {"A": "A", "B": "A", "C": "A", "X": "X", "Y": "X", "Z": "Z"}
    assert got["B", 2010].n_categories == 2 and got["B", 2011].price_level == pytest.approx(100)
