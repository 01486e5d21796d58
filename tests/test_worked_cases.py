"""Jobs on small inputs whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from panelwise.operators import growth, payroll_stats, purchasing, quality, quotes, revisions
from panelwise.plans import runs
from panelwise.sources.tables import SCHEMAS

D = Decimal


def test_panel_checks_count_every_kind_of_fault(spark):
    panel = spark.createDataFrame(
        [("Milk", 2006, None), ("Milk", 2006, None), ("Bread", 2006, None),
         (None, 2006, "Mining"), (None, 2006, "Mining"), (None, 2006, "Mining"),
         (None, 2006, None), ("Milk", 2007, "Mining"), ("Milk", 1999, None)],
        "food_category string, year_id int, industry string")
    years = spark.createDataFrame([(2006,), (2007,)], "year_id int")
    assert dict(map(tuple, quality.primary_panel_checks(panel, years).collect())) == {
        "duplicate_food_year": 2, "duplicate_industry_year": 3, "no_entity": 1, "two_entities": 1, "not_common_year": 1}


def test_only_gaps_above_the_threshold_are_flagged(spark):
    gaps = spark.createDataFrame([(2006, 9.9), (2007, 10.0), (2008, 10.1), (2009, None)], "year_id int, gap_pp double")
    assert {r.year_id: r.exceeds for r in growth.gap_threshold(gaps).collect()} == {
        2006: False, 2007: False, 2008: True, 2009: None}


def test_late_reports_shift_the_mean_wage(spark):
    april, may = dt.datetime(2007, 4, 30, 23), dt.datetime(2007, 5, 1)
    rows = [(1, D(100), "A", april), (2, D(103), "A", april), (3, D(200), "A", may), (4, None, "A", may), (5, D(70), "B", may),
            (6, D(999), None, may), (7, D(999), "a", may)]
    payroll = spark.createDataFrame([(i, v, 5958, 200, 100, code, 2006, None, at) for i, v, code, at in rows], SCHEMAS["payroll"])
    industries = spark.createDataFrame([("A", "Farming"), ("B", "Mining")], SCHEMAS["industry_branches"])
    assert sorted(map(tuple, payroll_stats.late_wage_effect(payroll, industries).collect())) == [
        ("Farming", 2006, 3, 1, D(134), D(102), D(32)), ("Mining", 2006, 1, 1, D(70), None, None)]


def test_wage_bill_needs_wage_and_headcount(spark):
    rows = [("A", 5958, 100, "100.00"), ("A", 5958, 100, "200.00"), ("A", 316, 100, "2.00"), ("A", 316, 200, "9.00"),
            ("B", 5958, 100, "300.00"), ("B", 316, 100, "3.00"), ("C", 5958, 100, "500.00")]
    payroll = spark.createDataFrame([(k, D(v), kind, None, basis, code, 2006, 1, None) for k, (code, kind, basis, v) in enumerate(rows)],
                                    SCHEMAS["payroll"])
    industries = spark.createDataFrame([("A", "Farming"), ("B", "Mining"), ("C", "Schools")], SCHEMAS["industry_branches"])
    assert sorted(map(tuple, payroll_stats.wage_bill(payroll, industries).collect())) == [
        ("Farming", 2006, D(300_000), 25.0), ("Mining", 2006, D(900_000), 75.0)]


def _quotes(spark, rows):
    return spark.createDataFrame([(k, D(value), code, dt.datetime(year, month, 5), None, region, None)
                                  for k, (code, region, year, month, value) in enumerate(rows)], SCHEMAS["food_prices"])


def test_monthly_inflation_compares_like_with_like(spark):
    rows = [(1, "R1", 2006, 1, "10"), (1, "R1", 2007, 1, "12"),                        # 1.2
            (1, None, 2006, 1, "10"), (1, None, 2007, 1, "13"), (1, None, 2007, 1, "15"),  # 1.4: one code, 1.3 on average
            (2, "R1", 2006, 1, "20"), (2, "R1", 2007, 1, "18"),                        # 0.9
            (2, "R2", 2007, 1, "99"), (3, "R1", 2005, 1, "1"), (3, "R1", 2007, 1, "9"),  # nothing a year earlier
            (2, "R1", 2007, 1, "1800")]                                                # an outlier
    found = quotes.monthly_food_inflation(_quotes(spark, rows), spark.createDataFrame([(10,)], "price_id bigint"))
    (row,) = found.collect()
    assert tuple(row)[:4] == (2007, 1, 3, 2) and row.index_pct == pytest.approx(110.0)


def test_latest_quote_counts_copies_once(spark):
    def quote(pid, value, day):
        return (pid, D(value), 1, dt.datetime(2006, 6, 5), None, None, dt.datetime(2006, 6, day))

    rows = [quote(1, "10", 7), quote(1, "10", 7), quote(2, "11", 9), quote(3, "12", 9)]
    (row,) = quotes.latest_quote_per_cell(spark.createDataFrame(rows, SCHEMAS["food_prices"])).collect()
    assert (row.price_id, row.value, row.n_versions) == (3, D(12), 3)


def test_regional_wage_buys_at_regional_prices(spark):
    payroll = spark.createDataFrame(
        [(k, D(v), 5958, 200, 100, region, 2006, None, None) for k, (region, v) in
         enumerate([("R1", "100"), ("R1", "101"), ("r1", "999"), (None, "999"), ("R2", "50")])], SCHEMAS["regional_payroll"])
    regions = spark.createDataFrame([("R1", "North"), ("R2", "South")], SCHEMAS["price_regions"])
    prices = spark.createDataFrame([("R1", "Milk", 2006, D("3.00")), ("R1", "Milk", 2007, D("3.00")), (None, "Milk", 2006, D("4.00"))],
                                   "region_code string, food_category string, year int, avg_price decimal(18,2)")
    assert [tuple(r) for r in purchasing.regional_purchasing_power(payroll, regions, prices).collect()] == [
        ("R1", "North", "Milk", 2006, D(101), D("3.00"), 33.67)]


def test_vintages_see_only_what_had_arrived(spark, scratch_dir):
    june, april, may = dt.datetime(2007, 6, 1), dt.datetime(2008, 4, 30, 23), dt.datetime(2008, 5, 1)
    foods = [("10", 2006, june), ("11", 2007, april), ("15", 2007, may)]                # 110.0, later 130.0
    wages = [("100", 2006, june), ("105", 2007, april), ("115", 2007, may)]             # 105.0, later 110.0
    tables = {
        "food_prices": [(k, D(v), 1, dt.datetime(y, 6, 5), None, None, at) for k, (v, y, at) in enumerate(foods)],
        "food_categories": [(1, "Milk", 1.0, "l")], "price_regions": [],
        "payroll": [(k, D(v), 5958, 200, 100, "A", y, 1, at) for k, (v, y, at) in enumerate(wages)],
        "industry_branches": [("A", "Farming")], "economies": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    found = runs.panel_vintages(spark, scratch_dir, f"{scratch_dir}/vintages")
    assert [tuple(r) for r in found.collect()] == [(2007, 2007, 105.0, 110.0, 5.0, 20.0, 15.0)]
    stored = spark.read.parquet(f"{scratch_dir}/vintages")
    assert {(r.vintage, r.year_id) for r in stored.collect()} == {(2007, 2006), (2007, 2007)}


def test_cleaning_is_shown_beside_the_raw_mean(spark):
    schema = "food_category string, industry string, year_id int, avg_price decimal(18,2), avg_wages decimal(18,0)"
    raw = spark.createDataFrame([("Milk", None, 2006, D("20"), None), (None, "Mining", 2006, None, D(300)),
                                 ("Wine", None, 2006, D("0"), None), ("Rice", None, 2006, D("5"), None)], schema)
    clean = spark.createDataFrame([("Milk", None, 2006, D("15"), None), (None, "Mining", 2006, None, D(300)),
                                   ("Wine", None, 2006, D("9"), None)], schema)
    found = {r[0] or r[1]: tuple(r)[3:] for r in revisions.compare_panels(raw, clean).collect()}
    assert found == {"Milk": (D(20), D(15), -25.0), "Mining": (D(300), D(300), 0.0),
                     "Wine": (D(0), D(9), None), "Rice": (D(5), None, None)}
