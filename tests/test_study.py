"""The five questions on the hand-sized fixture, with answers worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from panelwise.operators import gdp, growth, panel, panel_stats
from panelwise.operators.regression import linear_fit
from panelwise.plans.study import Study

from . import fixtures

D = Decimal
MILK, BREAD, SUGAR, WINE, EGGS = (c[1] for c in fixtures.CATEGORIES)


@pytest.fixture(scope="module")
def study(spark):
    return Study(fixtures.tables(spark))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_common_years_come_from_raw_facts(study):
    assert rows(study.years, "year_id") == [(2006,), (2007,), (2008,)]


def test_panel_shape_and_rounding(study):
    p = study.primary
    assert p.count() == 13 + 9
    prices = {(r.food_category, r.year_id): r.avg_price for r in study.prices.collect()}
    wages = {(r.industry, r.year_id): r.avg_wages for r in study.wages.collect()}
    assert prices[(MILK, 2006)] == D("14.50")
    assert prices[(BREAD, 2007)] == D("20.00")
    assert wages[("Farming", 2006)] == D("15001")  # 15000.5 rounds away from zero
    assert (WINE, 2007) not in prices
    assert all(y in (2006, 2007, 2008) for _, y in prices)


def test_wage_trend_labels_and_ratios(study):
    got = rows(study.wage_trend(), "industry", "year_id", "ratio", "trend")
    decline, flat, rise = growth.TREND_LABELS
    assert got == sorted([
        ("Schools", 2008, 0.9, decline), ("Farming", 2008, 1.0, flat), ("Mining", 2007, 1.0, decline),
        ("Schools", 2007, 1.05, rise), ("Farming", 2007, 1.1, rise), ("Mining", 2008, 1.1, rise)])
    ordered = [r.ratio for r in study.wage_trend().collect()]
    assert ordered == sorted(ordered)


def test_declining_industries(study):
    assert [r.industry for r in study.declining_industries().collect()] == ["Mining", "Schools"]


def test_purchasing_power(study):
    got = rows(study.purchasing_power(), "food_category", "year_id", "mean_wage", "units_per_wage")
    assert got == sorted([
        (MILK, 2006, pytest.approx(19667.0), 1356.34), (BREAD, 2006, pytest.approx(19667.0), 1229.19),
        (MILK, 2008, pytest.approx(20600.0), 1183.91), (BREAD, 2008, pytest.approx(20600.0), 824.0)])


def test_purchasing_power_loose_matches_case_and_accents(spark):
    cats = [(1, "MLEKO odtučněné", 1.0, "l"), (2, "Chléb", 1.0, "kg"), (3, "Mléko", 1.0, "l")]
    quotes = [(c, y, D("10.00")) for c in (1, 2, 3) for y in (2006, 2008)]
    s = Study(fixtures.tables(spark, quotes=quotes, categories=cats))
    strict = {r.food_category for r in s.purchasing_power().collect()}
    loose = {r.food_category for r in s.purchasing_power(loose=True).collect()}
    assert strict == {"Mléko"}
    assert loose == {"MLEKO odtučněné", "Chléb", "Mléko"}


def test_yearly_and_mean_price_index(study):
    got = rows(study.yearly_price_index(), "food_category", "year_id", "index_pct")
    assert got == sorted([(SUGAR, 2008, 80.0), (SUGAR, 2007, 90.0), (EGGS, 2008, 100.0), (MILK, 2008, 109.09),
                          (MILK, 2007, 110.0), (BREAD, 2007, 125.0), (BREAD, 2008, 125.0)])
    mean = rows(study.mean_price_index(), "food_category", "mean_index_pct")
    assert mean == sorted([(SUGAR, 85.0), (EGGS, 100.0), (MILK, 110.0), (BREAD, 125.0)])


def test_cumulative_price_change_uses_global_bounds(study):
    got = rows(study.cumulative_price_change(), "food_category", "change_pct")
    assert got == sorted([(SUGAR, -28.0), (WINE, 10.0), (MILK, 20.0), (BREAD, 56.25)])


def test_price_wage_gap_risers_only_and_all(study):
    assert rows(study.price_wage_gap(True), "year_id", "wage_index_pct", "price_index_pct", "gap_pp") == [
        (2007, 107.5, 117.5, 10.0), (2008, 110.0, 117.0, 7.0)]
    assert rows(study.price_wage_gap(False), "year_id", "wage_index_pct", "price_index_pct", "gap_pp") == [
        (2007, 105.0, 108.3, 3.3), (2008, 100.0, 103.5, 3.5)]
    flags = rows(growth.gap_threshold(study.price_wage_gap(True)), "year_id", "exceeds")
    assert flags == [(2007, False), (2008, False)]


def test_secondary_and_gdp(study):
    assert study.secondary.count() == 6
    assert study.czech_gdp_check().count() == 4
    assert rows(study.gdp_index(), "year", "gdp_index_pct") == [(2006, 106.0), (2007, 105.0), (2008, 102.0)]
    assert rows(study.growth_vs_gdp(0), "year_id", "wages_growth_pct", "price_growth_pct", "gdp_growth_pct") == [
        (2007, 7.5, 17.5, 5.0), (2008, 10.0, 17.0, 2.0)]
    assert rows(study.growth_vs_gdp(1), "year_id", "wages_growth_pct", "price_growth_pct",
                "prev_gdp_growth_pct") == [(2007, 7.5, 17.5, 6.0), (2008, 10.0, 17.0, 5.0)]


def test_slowest_price_growth_is_sugar(study):
    out = panel_stats.slowest_growth(study.yearly_price_index(), study.mean_price_index(),
                                     study.cumulative_price_change(), 1)
    assert {(r.measure, r.food_category) for r in out.collect()} == {
        ("yearly", SUGAR), ("mean", SUGAR), ("cumulative", SUGAR)}


def test_linear_fit_on_its_own_points(spark):
    pts = spark.createDataFrame([(1, 1.0, 2.0), (1, 2.0, 4.0), (1, 3.0, 7.0), (1, 1.0, None)],
                                "g int, x double, y double")
    r = linear_fit(pts, ["g"]).collect()[0]
    assert r.n == 3
    assert r.slope == pytest.approx(2.5)
    assert r.intercept == pytest.approx(-0.666667, abs=1e-6)
    assert r.r2 == pytest.approx(0.986842, abs=1e-6)


def test_regression_has_four_fits(study):
    reg = study.gdp_growth_regression()
    got = rows(reg, "lag", "series", "n")
    assert got == [(0, "prices", 2), (0, "wages", 2), (1, "prices", 2), (1, "wages", 2)]


# ------------------------------------------------------------ edge cases

def test_no_riser_year_disappears(spark):
    reports = [("A", y, 5958, 100, D(v)) for y, v in ((2006, "100"), (2007, "90"), (2008, "95"))]
    s = Study(fixtures.tables(spark, reports=reports))
    assert rows(growth.wage_growth_index(s.wages), "year_id") == [(2008,)]


def test_null_wage_year_gets_null_ratio_and_growth_label(spark):
    reports = [("A", 2006, 5958, 100, D("100")), ("A", 2007, 5958, 100, None), ("A", 2008, 5958, 100, D("110"))]
    s = Study(fixtures.tables(spark, reports=reports))
    got = rows(s.wage_trend(), "year_id", "ratio", "trend")
    assert got == [(2007, None, growth.TREND_LABELS[2]), (2008, None, growth.TREND_LABELS[2])]


def test_zero_previous_price_gives_null_ratio(spark):
    quotes = [(1, 2006, D("0.00")), (1, 2007, D("5.00")), (1, 2008, D("5.00"))]
    s = Study(fixtures.tables(spark, quotes=quotes))
    got = rows(s.yearly_price_index(), "year_id", "index_pct")
    assert got == [(2007, None), (2008, 100.0)]


def test_shared_name_takes_smallest_package(spark):
    cats = [(1, "Rajčata", 500.0, "g"), (2, "Rajčata", 1.0, "kg")]
    quotes = [(1, 2006, D("10.00")), (2, 2006, D("30.00"))]
    s = Study(fixtures.tables(spark, quotes=quotes, categories=cats))
    r = s.prices.collect()
    assert len(r) == 1 and (r[0].price_volume, r[0].price_unit, r[0].avg_price) == (1.0, "kg", D("20.00"))


def test_duplicate_country_year_kept_in_secondary_collapsed_in_index(spark):
    eco = [("Czechia", 2006, D("100.00")), ("Czechia", 2007, D("110.00")), ("Czechia", 2007, D("110.00"))]
    t = fixtures.tables(spark, economies=eco)
    assert panel.secondary_panel(t.economies).count() == 3
    assert gdp.gdp_growth_index(t.economies).count() == 1


def test_no_common_year_gives_empty_results(spark):
    reports = [("A", 1999, 5958, 100, D("100"))]
    s = Study(fixtures.tables(spark, reports=reports))
    assert s.primary.count() == 0
    assert s.price_wage_gap().count() == 0
    assert s.cumulative_price_change().columns[-1] == "change_pct"


def test_one_common_year(spark):
    reports = [("A", 2007, 5958, 100, D("100"))]
    s = Study(fixtures.tables(spark, reports=reports))
    assert s.wage_trend().count() == 0
    assert {r.change_pct for r in s.cumulative_price_change().collect()} == {0.0}
    assert rows(s.purchasing_power(), "food_category") == [(BREAD,), (MILK,)]


def test_half_away_from_zero_on_exact_decimals(spark):
    quotes = [(1, 2006, D("1.00")), (1, 2006, D("1.01")), (2, 2006, D("-1.00")), (2, 2006, D("-1.01"))]
    s = Study(fixtures.tables(spark, quotes=quotes))
    got = dict(rows(s.prices, "food_category", "avg_price"))
    assert got[MILK] == D("1.01") and got[BREAD] == D("-1.01")


def test_results_ignore_partitioning(spark, study):
    t = fixtures.tables(spark)
    spread = Study(type(t)(**{k: getattr(t, k).repartition(7) for k in t.__dataclass_fields__}))
    assert rows(spread.price_wage_gap(), "year_id", "gap_pp") == rows(study.price_wage_gap(), "year_id", "gap_pp")
