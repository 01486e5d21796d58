"""Streams over arriving reports, the as-of join and the store of price summaries; rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from panelwise.operators.known_prices import prices_known_at_report
from panelwise.plans import summaries
from panelwise.sources.sinks import store
from panelwise.sources.tables import SCHEMAS
from panelwise.streaming import arrivals

START = dt.datetime(2010, 3, 1, 12)
ALMOST = 1e-6 / 86_400
CATEGORIES = [(1, "Mléko", 1.0, "l"), (2, "Chléb", 1.0, "kg"), (3, "Mléko", 0.5, "l"), (4, "Cukr", 1.0, "kg")]


def day(n: float) -> dt.datetime:
    return START + dt.timedelta(days=n)


def quotes(spark, rows):
    """Quotes from (id, region, day of the report, value, category, day of the survey)."""
    full = [(*r, *(Decimal(10), 1, r[2])[len(r) - 3:]) for r in rows]
    return spark.createDataFrame([(i, v, c, day(s), day(s), region, day(at)) for i, region, at, v, c, s in full], SCHEMAS["food_prices"])


def reports(spark, rows):
    """Wage reports from (id, region, day of the report, value, year)."""
    return spark.createDataFrame([(i, v, 5958, 200, 100, region, year, 1, day(at)) for i, region, at, v, year in rows],
                                 SCHEMAS["regional_payroll"])


SIGNS = [(1, "A", 0), (2, "A", 28), (3, "A", 56.5), (3, "A", 56.5), (4, "A", 200), (5, None, 1), (6, None, 199), (7, "B", 190), (8, "C", 10)]
SILENT = {("A", 28, 56), ("A", 56.5, 84.5), (None, 1, 29), ("C", 10, 38)}


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1]])
def test_silent_regions_in_any_order(spark, scratch_dir, order):
    rows = quotes(spark, SIGNS)
    seen = []
    for k in order:
        store(rows.where(f"price_id % 3 = {k}"), f"{scratch_dir}/in/f{k}")
        arrivals.start_silent_regions(spark, f"{scratch_dir}/in/f*", f"{scratch_dir}/out", f"{scratch_dir}/state").awaitTermination()
        seen.append({tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out").collect()})
    assert seen[-1] == {(region, day(last), day(alert)) for region, last, alert in SILENT}
    assert any(seen[:-1])  # alerts are raised before the stream ends


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0]])
def test_report_bursts_in_any_order(spark, scratch_dir, order):
    rows = [(1, "A", 0), (2, "A", 6.9), (3, "A", 13.9), (4, "A", 13.95), (4, "A", 13.95), (5, None, 3), (6, "A", 20), (7, "A", 30),
            (10, "B", 0), (11, "B", 7 - ALMOST)]
    rows = reports(spark, [(*r, Decimal(1), 2010) for r in rows] + [(8, "A", 2, None, 2008), (9, "A", 3, None, 2008)])
    for k in order:
        store(rows.where(f"report_id % 3 = {k}"), f"{scratch_dir}/in/f{k}")
        arrivals.start_report_bursts(spark, f"{scratch_dir}/in/f*", f"{scratch_dir}/out", f"{scratch_dir}/state").awaitTermination()
    # Reports 2 and 3 are exactly seven days apart, which ends a burst; 10 and 11 are a microsecond less apart.
    want = {("A", False, 0, 6.9, 2), ("A", False, 13.9, 20, 3), ("A", False, 30, 30, 1), (None, False, 3, 3, 1), ("A", True, 2, 3, 2),
            ("B", False, 0, 7 - ALMOST, 2)}
    got = spark.read.parquet(f"{scratch_dir}/out").collect()
    assert {tuple(r) for r in got} == {(region, late, day(a), day(b), n) for region, late, a, b, n in want} and len(got) == len(want)


def test_latest_known_price(spark):
    cats = spark.createDataFrame(CATEGORIES, SCHEMAS["food_categories"])
    quoted = quotes(spark, [
        (1, "A", 5, Decimal("10.00"), 1, 4), (2, "A", 9, Decimal("20.00"), 1, 2),      # an older survey that arrives later
        (3, "A", 5, Decimal("12.00"), 3, 4),                                          # a tie but for the id, same name
        (4, "A", 9, Decimal("-1.00"), 1, 9), (5, None, 6, Decimal("3.00"), 2, 6), (6, "A", 5, Decimal("99.00"), 4, 5),
        (7, "A", 10.5, Decimal("7.00"), 1, 10)])
    told = reports(spark, [(1, "A", 5, Decimal("100.00"), 2010), (1, "A", 5, Decimal("100.00"), 2010), (2, "A", 10, Decimal("100.00"), 2010),
                           (3, "A", 4.9, Decimal("100.00"), 2010), (4, None, 7, Decimal("10.00"), 2010), (5, "A", 10.6, Decimal("1.00"), 2010)])
    got = {(r.report_id, r.food_category): (r.price_id, r.units_per_wage) for r in prices_known_at_report(told, quoted, cats).collect()}
    none = (None, None)
    assert got == {(1, "Mléko"): (3, 8.33), (2, "Mléko"): (3, 8.33), (3, "Mléko"): none, (4, "Mléko"): none, (5, "Mléko"): (7, 0.14),
                   (1, "Chléb"): none, (2, "Chléb"): none, (3, "Chléb"): none, (4, "Chléb"): (5, 3.33), (5, "Chléb"): none}


def test_price_summaries_grow_by_load(spark, scratch_dir):
    pick = random.Random(7)
    rows = [(k, pick.choice(["A", "B", None]), 0, Decimal(pick.randrange(1, 9000)) / 100 if k % 50 else None, pick.choice([1, 3, 2, 9]),
             365 * pick.choice([0, 1, 3])) for k in range(9000)]
    table, cats = quotes(spark, rows), spark.createDataFrame(CATEGORIES, SCHEMAS["food_categories"])
    names = {c: name for c, name, *_ in CATEGORIES}
    root = f"{scratch_dir}/store"
    for part in (1, 0, 2, 0):  # a repeated load replaces itself
        summaries.add_load(table.where(f"price_id % 3 = {part}"), cats, root, f"part{part}")
    summaries.merge_loads(spark, root, f"{scratch_dir}/merged")
    for source in (root, f"{scratch_dir}/merged"):
        for regions in (None, ["A", None], ["B"]):
            got = summaries.price_quartiles(spark, source, regions).collect()
            assert len({(r.food_category, r.from_year, r.to_year) for r in got}) == len(got) == 2 * 6
            for r in got:
                values = sorted(v for _, region, _, v, c, s in rows if v is not None and names.get(c) == r.food_category
                                and (regions is None or region in regions) and r.from_year <= day(s).year <= r.to_year)
                assert r.n_quotes == len(values) and r.p25 <= r.p50 <= r.p75
                for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
                    places = [k for k, v in enumerate(values, 1) if v == value]
                    assert min(abs(k - math.ceil(q * len(values))) for k in places) <= max(1, 0.02 * len(values))
