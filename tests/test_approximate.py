"""Approximate quantiles: every returned value occurs in its group within the allowed rank error."""

from __future__ import annotations

import math

import duckdb

from panelwise.plans import queries
from panelwise.sources.tables import SCHEMAS, table_path


def _con(root: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _rank_ok(sorted_values: list, value, q: float) -> bool:
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_price_quartiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = queries.price_quantiles_approx(spark, root).collect()
    con = _con(root)
    groups = {}
    for name, year, value in con.sql(
            "SELECT c.name, CAST(year(p.date_from) AS INTEGER), p.value FROM food_prices p "
            "JOIN food_categories c ON p.category_code = c.code WHERE p.value IS NOT NULL").fetchall():
        groups.setdefault((name, year), []).append(value)
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.food_category, r.year)])
        assert r.n_quotes == len(vals)
        assert r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, v, q), (r, q)


def test_wage_median_within_rank_error(spark, data_dir):
    root = f"{data_dir}/odd"
    got = queries.wage_median_approx(spark, root).collect()
    con = _con(root)
    groups = {}
    for name, year, value in con.sql(
            "SELECT i.name, p.payroll_year, p.value FROM payroll p JOIN industry_branches i "
            "ON p.industry_branch_code = i.code WHERE p.value_type_code = 5958 AND p.calculation_code = 100 "
            "AND p.value IS NOT NULL").fetchall():
        groups.setdefault((name, year), []).append(value)
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.industry, r.year)])
        assert r.n_reports == len(vals)
        assert _rank_ok(vals, r.median_wage, 0.5), r
