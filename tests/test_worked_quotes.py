"""Statistics on raw price quotes and payroll reports, each on a few rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from panelwise.operators import overlaps, payroll_stats, quality, quotes
from panelwise.sources.tables import SCHEMAS

D = Decimal
MILK, CREAM, BREAD, UNKNOWN = 1, 2, 3, 9


@pytest.fixture(scope="module")
def categories(spark):
    """Two codes share the name Milk."""
    return spark.createDataFrame([(MILK, "Milk", 1.0, "l"), (CREAM, "Milk", 0.5, "l"), (BREAD, "Bread", 1.0, "kg")],
                                 SCHEMAS["food_categories"])


@pytest.fixture(scope="module")
def branches(spark):
    return spark.createDataFrame([("A", "Farming"), ("B", "Mining"), ("C", "Schools")], SCHEMAS["industry_branches"])


def rows(df) -> set:
    """All rows as tuples; no row may repeat."""
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def quoted(spark, *found):
    """Quotes from (code, day, value, region, day of arrival); their ids count from 0."""
    return spark.createDataFrame(
        [(k, v and D(v), code, dt.datetime.fromisoformat(day), None, region, at and dt.datetime.fromisoformat(at))
         for k, (code, day, v, region, at) in enumerate(found)], SCHEMAS["food_prices"])


def reported(spark, *found):
    """Reports from (industry code, year, quarter, measure, basis, value)."""
    return spark.createDataFrame([(k, v and D(v), measure, None, basis, code, year, quarter, None)
                                  for k, (code, year, quarter, measure, basis, v) in enumerate(found)], SCHEMAS["payroll"])


def test_prices_by_region(spark, categories):
    table = quoted(spark, (MILK, "2006-01-02", "10", "R1", None), (CREAM, "2006-05-01", "13", "R1", None),
                   (MILK, "2007-01-01", "23", "R1", None), (MILK, "2006-01-02", "20", "R2", None), (MILK, "2006-01-02", None, "R3", None),
                   (MILK, "2006-01-02", "8", None, None), (MILK, "2007-01-01", "10", None, None), (UNKNOWN, "2006-01-02", "99", "R1", None))
    regional = quotes.regional_annual_prices(table, categories)
    assert rows(regional) == {("R1", "Milk", 2006, D("11.50"), 2), ("R1", "Milk", 2007, D(23), 1), ("R2", "Milk", 2006, D(20), 1),
                              ("R3", "Milk", 2006, None, 0), (None, "Milk", 2006, D(8), 1), (None, "Milk", 2007, D(10), 1)}
    assert rows(quotes.regional_price_index(regional)) == {
        ("R1", "Milk", 2007, D("11.50"), D(23), 200.0), (None, "Milk", 2007, D(8), D(10), 125.0)}
    # 20 is 73.91 % above 11.50.
    assert rows(quotes.regional_price_spread(regional)) == {
        ("Milk", 2006, 2, D("11.50"), D(20), 73.91, "R1"), ("Milk", 2007, 1, D(23), D(23), 0.0, "R1")}


def test_months_and_seasons(spark, categories):
    table = quoted(spark, (MILK, "2006-01-02", "10", "R1", None), (MILK, "2006-07-03", "30", "R1", None),
                   (CREAM, "2007-01-01", "20", None, None), (BREAD, "2007-01-01", None, None, None))
    assert rows(quotes.monthly_price_series(table, categories)) == {
        ("Milk", 2006, 1, D(10), 1), ("Milk", 2006, 7, D(30), 1), ("Milk", 2007, 1, D(20), 1), ("Bread", 2007, 1, None, 0)}
    # January: half the mean of 2006, all of 2007.
    assert rows(quotes.price_seasonality(table, categories)) == {("Milk", 1, 75.0, 2), ("Milk", 7, 150.0, 1)}


def test_density_of_surveys(spark, categories):
    table = quoted(spark, (MILK, "2006-01-02", "10", "R1", None), (MILK, "2006-01-02", "10", "R1", None), (CREAM, "2006-01-02", None, "R2", None),
                   (MILK, "2006-01-09", "10", None, None), (UNKNOWN, "2006-01-09", "10", None, None))
    assert rows(quotes.quote_coverage(table, categories)) == {("Milk", 2006, 4, 2, 2, 1, 1)}


def test_surveys_that_overlap(spark):
    early, late, apart = ("2006-01-02", "2006-01-08"), ("2006-01-08", "2006-01-14"), ("2006-02-01", "2006-02-07")
    found = [(0, MILK, "R1", early, "10"), (0, MILK, "R1", early, "10"), (1, MILK, "R1", early, "12"), (2, MILK, "R1", late, None),
             (3, MILK, "R1", late, "30"), (4, MILK, "R1", early, "10"), (5, MILK, "R1", apart, "99"), (6, MILK, None, early, "5"),
             (7, MILK, None, late, "7"), (8, MILK, "", early, "6"), (9, BREAD, "R2", early, "3"), (10, BREAD, "R2", early, None)]
    table = spark.createDataFrame([(k, v and D(v), code, *map(dt.datetime.fromisoformat, period), region, None)
                                   for k, code, region, period, v in found], SCHEMAS["food_prices"])
    # The copy of quote 0 doesn't count; quote 4 is another quote of the same value.  An empty region isn't the whole country.
    assert rows(overlaps.overlapping_surveys(table)) == {
        (0, 4, D(10), D(30)), (1, 4, D(10), D(30)), (2, 4, D(10), D(30)), (3, 4, D(10), D(12)), (4, 4, D(10), D(30)),
        (6, 1, D(7), D(7)), (7, 1, D(5), D(5)), (9, 1, None, None), (10, 1, D(3), D(3))}


def test_late_quotes_move_the_mean(spark, categories):
    table = quoted(spark, (MILK, "2006-12-25", "10", None, "2007-01-31T23:59:59"), (MILK, "2006-12-25", "14", None, "2007-02-01"),
                   (BREAD, "2006-12-25", "5", None, "2007-03-01"))
    assert rows(quotes.late_quote_effect(table, categories)) == {
        ("Milk", 2006, 2, 1, D(12), D(10), D(2)), ("Bread", 2006, 1, 1, D(5), None, None)}


def test_quotes_far_from_the_median(spark, categories):
    day = "2006-01-02"
    # Milk: median 12, median distance 1. Bread: more than half are equal, so no distance can be judged.
    table = quoted(spark, *[(MILK, day, v, None, None) for v in ("10", "11", "12", "13", "100")],
                   *[(BREAD, day, v, None, None) for v in ("5", "5", "5", "50")], (MILK, day, None, None, None))
    assert rows(quotes.price_outliers(table, categories)) == {(4, "Milk", 2006, D(100), 12.0, 88.0)}


def test_repeated_quotes_collapse(spark):
    day = dt.datetime(2006, 1, 2)
    table = quoted(spark, (MILK, "2006-01-02", "10", None, "2006-01-09"), (MILK, "2006-01-02", "10", None, "2006-01-08"),
                   (MILK, "2006-01-02", "11", None, "2006-01-08"), (MILK, "2006-01-02", "10", "R1", "2006-01-08"))
    assert rows(quotes.price_quote_dedup(table)) == {
        (MILK, None, day, D(10), 0, dt.datetime(2006, 1, 8), 2), (MILK, None, day, D(11), 2, dt.datetime(2006, 1, 8), 1),
        (MILK, "R1", day, D(10), 3, dt.datetime(2006, 1, 8), 1)}


def test_codes_and_names_that_do_not_fit(spark, categories, branches):
    table = quoted(spark, (UNKNOWN, "2006-01-02", "1", None, None), (None, "2006-01-02", "1", None, None), (MILK, "2006-01-02", "1", None, None))
    reports = reported(spark, ("Z", 2006, 1, 5958, 100, "1"), ("Z", 2006, 2, 316, 100, "1"), (None, 2006, 1, 5958, 100, "1"),
                       ("a", 2006, 1, 5958, 100, "1"), ("A", 2006, 1, 5958, 100, "1"))
    assert rows(quotes.unmatched_codes(table, categories, reports, branches)) == {
        ("food_prices", "9", 1), ("food_prices", None, 1), ("payroll", "Z", 2), ("payroll", None, 1), ("payroll", "a", 1)}
    names = spark.createDataFrame([(1, "Mléko", 1.0, "l"), (2, " mléko", 1.0, "l"), (3, "Mleko", 1.0, "l"), (4, "MLÉKO", 0.5, "l")],
                                  SCHEMAS["food_categories"])
    (found,) = quotes.category_name_conflicts(names).collect()
    assert (found.norm_name, found.codes, found.packages) == ("mléko", [1, 2, 4], 2)


def test_common_years_need_quotes_and_reports(spark):
    table = quoted(spark, (MILK, "2006-01-02", "1", None, None), (UNKNOWN, "2007-01-01", None, None, None), (MILK, "2007-01-01", "1", None, None))
    reports = reported(spark, ("A", 2007, 1, 316, 100, "1"), (None, 2008, 1, 5958, 100, None))
    gdp = spark.createDataFrame([("X", 2007, D(1), 1, None, None), ("Y", 2007, None, 1, None, None), ("X", 2009, None, 1, None, None)],
                                SCHEMAS["economies"])
    assert rows(quality.year_coverage(table, reports, gdp)) == {
        (2006, 1, 0, 0, False), (2007, 2, 1, 1, True), (2008, 0, 1, 0, False), (2009, 0, 0, 0, False)}


def test_wages_by_quarter(spark, branches):
    wage, people = (5958, 100), (316, 100)
    table = reported(spark, ("A", 2006, 4, *wage, "100"), ("A", 2006, 4, *wage, "101"), ("A", 2007, 1, *wage, "202"), ("A", 2007, 3, *wage, "300"),
                     ("A", 2007, None, *wage, "999"), ("A", 2007, 1, *people, "5"), ("B", 2007, 1, *wage, None), ("Z", 2007, 1, *wage, "9"))
    quarterly = payroll_stats.quarterly_wages(table, branches)
    assert rows(quarterly) == {("Farming", 2006, 4, D(101), 2), ("Farming", 2007, 1, D(202), 1), ("Farming", 2007, 3, D(300), 1),
                               ("Mining", 2007, 1, None, 0)}
    assert rows(payroll_stats.quarter_over_quarter(quarterly)) == {("Farming", 2007, 1, D(202), D(101), 2.0)}


def test_bases_headcounts_and_weights(spark, branches):
    table = reported(spark, ("A", 2006, 1, 5958, 100, "100"), ("A", 2006, 1, 5958, 200, "110"), ("B", 2006, 1, 5958, 100, "400"),
                     ("A", 2006, 1, 316, 100, "30"), ("A", 2006, 2, 316, 100, "30.01"), ("A", 2006, 1, 316, 200, "99"),
                     ("B", 2006, 1, 316, 100, "10"), ("C", 2006, 1, 5958, 100, "900"))
    assert rows(payroll_stats.fte_wage_premium(table, branches)) == {("Farming", 2006, D(100), D(110), 10.0)}
    assert rows(payroll_stats.employee_counts(table, branches)) == {
        ("Farming", 2006, D("30.005"), 2), ("Mining", 2006, D(10), 1)}
    # (100 * 30.005 + 400 * 10) / 40.005 = 174.99; Schools has no headcount.
    assert rows(payroll_stats.weighted_mean_wage(table, branches)) == {(2006, D(175), D(250), 2)}
