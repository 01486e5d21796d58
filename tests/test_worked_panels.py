"""Statistics on yearly panels and GDP, each on a few rows whose results were worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelwise.operators import gdp, growth, panel_stats, purchasing
from panelwise.sources.tables import SCHEMAS

D = Decimal
FALL, FLAT, RISE = growth.TREND_LABELS


def rows(df) -> set:
    """All rows as tuples; no row may repeat."""
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def foods(spark, **series):
    """Annual prices: Milk={2006: "10"} and so on."""
    return spark.createDataFrame([(name, y, v and D(v)) for name, years in series.items() for y, v in years.items()],
                                 "food_category string, year_id int, avg_price decimal(18,2)")


def industries(spark, **series):
    return spark.createDataFrame([(name, y, v and D(v)) for name, years in series.items() for y, v in years.items()],
                                 "industry string, year_id int, avg_wages decimal(18,0)")


@pytest.fixture(scope="module")
def prices(spark):
    """A fall, a gap, a missing price and a price of zero."""
    return foods(spark, Milk={2006: "10", 2007: "12", 2008: "9"}, Bread={2006: "20", 2007: "20", 2009: "25"},
                 Wine={2006: None, 2007: "0", 2008: "50", 2009: "60"})


def test_price_levels_start_at_the_first_positive_price(prices):
    assert rows(panel_stats.chained_index(prices)) == {
        ("Milk", 2006, 2006, 100.0), ("Milk", 2007, 2006, 120.0), ("Milk", 2008, 2006, 90.0),
        ("Bread", 2006, 2006, 100.0), ("Bread", 2007, 2006, 100.0), ("Bread", 2009, 2006, 125.0),
        ("Wine", 2008, 2008, 100.0), ("Wine", 2009, 2008, 120.0)}


def test_price_directions_per_year(prices):
    # 2007: ratios 1.2 and 1.0, Wine unknown; 2008: 0.75, and Wine rose from zero without a ratio; 2009: Wine alone.
    assert rows(panel_stats.price_trend_summary(prices)) == {
        (2007, 0, 1, 1, 1, 110.0), (2008, 1, 0, 1, 0, 75.0), (2009, 0, 0, 1, 0, 120.0)}


def test_missing_years_lie_inside_a_span(prices):
    assert rows(panel_stats.year_gaps(prices)) == {("Bread", 2008)}


def test_basket_holds_foods_priced_every_year(spark):
    prices = foods(spark, Milk={2006: "10", 2007: "12"}, Bread={2006: "20", 2007: "20"}, Wine={2006: None, 2007: "90"})
    years = spark.createDataFrame([(2006,), (2007,)], "year_id int")
    basket = panel_stats.basket_cost(prices, years)
    assert rows(basket) == {(2006, 2, D(30), 100.0), (2007, 2, D(32), 106.67)}
    wages = industries(spark, Mining={2006: "300", 2007: "320"}, Farming={2006: "330", 2007: None})
    assert rows(panel_stats.basket_affordability(basket, wages)) == {(2006, 315.0, D(30), 10.5), (2007, 320.0, D(32), 10.0)}
    assert {r[:3] + r[4:] for r in rows(purchasing.purchasing_power_all_foods(prices, wages))} == {
        ("Milk", 2006, D(10), 31.5), ("Milk", 2007, D(12), 26.67), ("Bread", 2006, D(20), 15.75), ("Bread", 2007, D(20), 16.0),
        ("Wine", 2006, None, None), ("Wine", 2007, D(90), 3.56)}

    # R1 sells the whole basket in 2006 only; R2 never sells bread; national quotes are no region.
    regional = spark.createDataFrame(
        [("R1", "Milk", 2006, D(12)), ("R1", "Bread", 2006, D(21)), ("R1", "Wine", 2006, D(70)), ("R1", "Milk", 2007, D(12)),
         ("R1", "Bread", 2007, None), ("R2", "Milk", 2006, D(9)), (None, "Milk", 2006, D(9)), (None, "Bread", 2006, D(9))],
        "region_code string, food_category string, year int, avg_price decimal(18,2)")
    names = spark.createDataFrame([("R1", "North")], SCHEMAS["price_regions"])
    assert rows(panel_stats.regional_basket_cost(regional, basket, prices, years, names)) == {
        ("R1", "North", 2006, 2, D(33), 110.0)}


def test_wage_ranks_and_spread(spark):
    wages = industries(spark, Mining={2006: "300", 2007: "310"}, Farming={2006: "200", 2007: "310"},
                       Schools={2006: "100", 2007: None, 2008: "120"})
    assert rows(panel_stats.wage_rank_per_year(wages)) == {
        ("Mining", 2006, D(300), 1, None), ("Farming", 2006, D(200), 2, None), ("Schools", 2006, D(100), 3, None),
        ("Mining", 2007, D(310), 1, 0), ("Farming", 2007, D(310), 1, 1), ("Schools", 2008, D(120), 1, None)}
    # 2006: deviation sqrt(20000 / 3) = 81.65 around a mean of 200.
    assert rows(panel_stats.wage_dispersion(wages)) == {
        (2006, 3, D(100), D(300), 3.0, 0.4082), (2007, 2, D(310), D(310), 1.0, 0.0), (2008, 1, D(120), D(120), 1.0, 0.0)}
    assert [tuple(r) for r in growth.cumulative_wage_change(wages, F.lit(2006), F.lit(2007)).collect()] == [
        ("Farming", 2006, D(200), 2007, D(310), 55.0), ("Mining", 2006, D(300), 2007, D(310), 3.33),
        ("Schools", 2006, D(100), 2007, None, None)]


def test_runs_of_declines(spark):
    falls = {"Mining": (2001, 2002, 2005, 2006, 2008), "Schools": (2003,)}
    trend = spark.createDataFrame([(i, y, FALL if y in falls.get(i, ()) else FLAT if y == 2004 else RISE)
                                   for i in ("Mining", "Schools", "Farming") for y in range(2001, 2009)],
                                  "industry string, year_id int, trend string")
    assert rows(panel_stats.decline_streaks(trend)) == {("Mining", 2, 2001, 2002, 5), ("Schools", 1, 2003, 2003, 1)}
    counts = {r[0]: r[1:] for r in rows(panel_stats.trend_counts(trend))}
    assert counts[2001] == (1, 0, 2) and counts[2003] == (1, 0, 2) and counts[2004] == (0, 3, 0) and counts[2007] == (0, 0, 3)


def test_growth_of_foods_against_wages(spark):
    prices = foods(spark, Milk={2006: "10", 2007: "12"}, Bread={2006: "20", 2007: "20"}, Wine={2006: "0", 2007: "5"})
    wages = industries(spark, Mining={2006: "300", 2007: "330"}, Farming={2006: "200", 2007: "200"}, Schools={2007: "900"})
    assert rows(panel_stats.gap_by_category(prices, wages)) == {
        ("Milk", 2007, 120.0, 105.0, 15.0), ("Bread", 2007, 100.0, 105.0, -5.0)}
    gaps = spark.createDataFrame([(2007, 105.0, 102.5), (2008, 105.0, None)],
                                 "year_id int, wage_index_pct double, price_index_pct double")
    assert rows(panel_stats.real_wage_index(gaps)) == {(2007, 105.0, 102.5, 102.4), (2008, 105.0, None, None)}


def test_largest_moves_and_volatility(spark):
    index = spark.createDataFrame(
        [("Milk", 2007, 90.0), ("Milk", 2008, 100.0), ("Milk", 2009, 110.0), ("Bread", 2007, 130.0), ("Wine", 2007, 130.0),
         ("Rice", 2007, None)], "food_category string, year_id int, index_pct double")
    assert rows(panel_stats.price_moves_top_k(index.where("year_id = 2007"), 2)) == {
        (2007, "rise", 1, "Bread", 130.0), (2007, "rise", 2, "Wine", 130.0),
        (2007, "fall", 1, "Milk", 90.0), (2007, "fall", 2, "Bread", 130.0)}
    assert [tuple(r) for r in panel_stats.price_volatility(index).collect()] == [
        ("Milk", 3, 100.0, 10.0, 90.0, 110.0), ("Bread", 1, 130.0, None, 130.0, 130.0), ("Wine", 1, 130.0, None, 130.0, 130.0)]


def economies(spark, *figures):
    return spark.createDataFrame([(c, y, g and D(g), p, None, None) for c, y, g, p in figures], SCHEMAS["economies"])


def test_gdp_growth_and_repeated_rows(spark):
    table = economies(spark, ("Peru", 2005, "1000", 3), ("Peru", 2006, "2000", 5), ("Peru", 2006, "1900", 5),
                      ("Peru", 2008, "4000", 5), ("Chad", 2005, "50", 1), ("Chad", 2005, "50", 1), ("Chad", 2006, None, 1))
    assert rows(gdp.gdp_growth_index(table, prefix=None)) == {("Peru", 2006, 200.0)}
    assert rows(gdp.gdp_per_capita_growth(table)) == {
        ("Peru", 2005, 333.33, None), ("Peru", 2006, 400.0, 120.0), ("Peru", 2008, 800.0, None), ("Chad", 2005, 50.0, None)}
    assert rows(panel_stats.duplicate_conflicts(table)) == {
        ("Peru", 2006, 2, 2, D(1900), D(2000), True), ("Chad", 2005, 2, 1, D(50), D(50), False)}


def test_countries_compared(spark):
    home = gdp.STUDY_COUNTRY
    index = {home: (101.0, 102.0, 103.0), "Peru": (104.0, 106.0, 108.0), "Chad": (109.0, 106.0, 103.0),
             "Fiji": (103.0, None, 99.0), "Cuba": (100.0, 100.0, 100.0)}
    table = spark.createDataFrame([(c, 2006 + k, v) for c, values in index.items() for k, v in enumerate(values)],
                                  "country string, year int, gdp_index_pct double")
    assert {(r.country, r.growth_rank, r.n_ranked) for r in gdp.gdp_growth_rank(table).where("year = 2008").collect()} == {
        ("Peru", 1, 5), (home, 2, 5), ("Chad", 2, 5), ("Cuba", 4, 5), ("Fiji", 5, 5)}
    found = {r.country: (r.n_years, r["corr"]) for r in gdp.country_growth_correlation(table).collect()}
    assert found == {"Peru": (3, pytest.approx(1)), "Chad": (3, pytest.approx(-1)), "Fiji": (2, None), "Cuba": (3, None)}


def test_fits_on_the_growth_of_the_year_before(spark):
    index = spark.createDataFrame([("X", 2006, 102.0), ("X", 2007, 105.0), ("X", 2008, 104.0), ("X", 2009, None)],
                                  "country string, year int, gdp_index_pct double")
    # Wages grow by 4 % and 10 % after GDP grew by 2 % and 5 %: twice as much.
    wages = industries(spark, Mining={2006: "1000", 2007: "1040", 2008: "1144"}, Schools={2006: "100", 2007: "110"})
    found = {r.industry: tuple(r)[1:] for r in gdp.entity_gdp_fit(
        growth.wage_pairs(wages), "industry", "avg_wages", "prev_avg_wages", growth.WAGE_SCALE, index).collect()}
    assert found == {"Mining": (2, pytest.approx(2), pytest.approx(0, abs=1e-9), pytest.approx(1)), "Schools": (1, None, None, None)}
    prices = foods(spark, Milk={2006: "10.00", 2007: "10.10", 2008: "10.10"})  # 1 % and 0 %
    (milk,) = gdp.entity_gdp_fit(growth.price_pairs(prices), "food_category", "avg_price", "prev_avg_price",
                                 growth.PRICE_SCALE, index).collect()
    assert tuple(milk) == ("Milk", 2, pytest.approx(-1 / 3), pytest.approx(5 / 3), pytest.approx(1))
    fit = spark.createDataFrame([(0.5, 2.0, 7)], "slope double, intercept double, n long")
    assert rows(panel_stats.forecast_next(fit, index)) == {(2009, 4.0, 4.0, 7)}


def test_every_lag_has_its_own_fit(spark):
    # Risers only: wages by 4, 10 and 6 %, prices by 2, 5 and 3 %; GDP by 2, 5 and 3 % one year earlier.
    wages = industries(spark, Mining={2006: "100000", 2007: "104000", 2008: "114400", 2009: "121264"})
    prices = foods(spark, Milk={2006: "1000", 2007: "1020", 2008: "1071", 2009: "1103.13"})
    index = spark.createDataFrame([("X", 2006, 102.0), ("X", 2007, 105.0), ("X", 2008, 103.0)],
                                  "country string, year int, gdp_index_pct double")
    found = {(r.lag, r.series): (r.n, r.slope) for r in gdp.gdp_growth_regression(prices, wages, index, lags=(0, 1, 3)).collect()}
    assert found == {(0, "wages"): (2, pytest.approx(-3)), (0, "prices"): (2, pytest.approx(-3 / 2)),
                     (1, "wages"): (3, pytest.approx(2)), (1, "prices"): (3, pytest.approx(1)),
                     (3, "wages"): (1, None), (3, "prices"): (1, None)}
