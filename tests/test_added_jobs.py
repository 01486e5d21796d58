"""Jobs without a SQL statement, checked against brute-force Python over the fixture panel."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from panelwise.operators import panel_stats
from panelwise.plans.study import Study

from . import fixtures


def half_up(x: Fraction, places: int) -> float:
    q = Decimal(x.numerator) / Decimal(x.denominator)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def study(spark):
    return Study(fixtures.tables(spark))


def test_real_wage_by_industry_brute_force(study):
    prices = {(r.food_category, r.year_id): r.avg_price for r in study.prices.collect()}
    wages = {(r.industry, r.year_id): r.avg_wages for r in study.wages.collect()}
    price_idx = {}
    for y in {y for _, y in prices}:
        ratios = [Fraction(prices[(c, y)]) / Fraction(prices[(c, y - 1)]) for c, yy in prices
                  if yy == y and (c, y - 1) in prices and prices[(c, y)] is not None
                  and prices[(c, y - 1)] not in (None, 0)]
        if ratios:
            price_idx[y] = half_up(sum(ratios) / len(ratios) * 100, 1)
    want = []
    for (ind, y), w in wages.items():
        prev = wages.get((ind, y - 1))
        if prev and y in price_idx:
            wi = half_up(Fraction(w) / Fraction(prev) * 100, 1)
            real = half_up(Fraction(Decimal(str(wi))) / Fraction(Decimal(str(price_idx[y]))) * 100, 1)
            want.append((ind, y, wi, price_idx[y], real))
    got = [tuple(r) for r in panel_stats.real_wage_by_industry(study.prices, study.wages).collect()]
    assert sorted(got) == sorted(want)


def test_price_cagr_brute_force(study):
    prices = [(r.food_category, r.year_id, r.avg_price) for r in study.prices.collect()]
    want = {}
    for cat in {c for c, _, _ in prices}:
        pts = sorted((y, p) for c, y, p in prices if c == cat and p is not None and p > 0)
        (y0, p0), (y1, p1) = pts[0], pts[-1]
        years = y1 - y0
        cagr = round(((float(p1) / float(p0)) ** (1 / years) - 1) * 100, 2) if years else None
        want[cat] = (y0, y1, years, cagr)
    got = {r.food_category: (r.first_year, r.last_year, r.years, r.cagr_pct)
           for r in panel_stats.price_cagr(study.prices).collect()}
    assert got.keys() == want.keys()
    for cat, (y0, y1, years, cagr) in want.items():
        g = got[cat]
        assert g[:3] == (y0, y1, years)
        assert (g[3] is None and cagr is None) or g[3] == pytest.approx(cagr, abs=0.011)
