"""Laws between jobs, and the exact-rounding core against Python's Decimal."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

from pyspark.sql import functions as F

from panelwise.functions.numeric import fine_ratio, mean_decimal, mean_fine_ratio_pct, ratio_units, to_double
from panelwise.operators import gdp, growth
from panelwise.plans.study import Study


def _half_up(x: Fraction, places: int) -> Decimal:
    """``x`` rounded half away from zero; the division runs at 60 digits, exact for these sizes."""
    with localcontext() as ctx:
        ctx.prec = 60
        q = Decimal(x.numerator) / Decimal(x.denominator)
    return q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_declining_industries_are_those_labelled_declining(spark, data_dir):
    s = Study.load(spark, f"{data_dir}/odd")
    labelled = {r.industry for r in s.wage_trend().where(F.col("trend") == growth.TREND_LABELS[0]).collect()}
    assert {r.industry for r in s.declining_industries().collect()} == labelled


def test_lag_zero_points_equal_same_year_rows(spark, data_dir):
    s = Study.load(spark, f"{data_dir}/sf0.01")
    same = sorted(tuple(r) for r in s.growth_vs_gdp(0).collect())
    pts = gdp.lagged_points(s.prices, s.wages, s.gdp_index(), (0,))
    wages = {(r.x, r.y) for r in pts.where(F.col("series") == "wages").collect()}
    assert wages == {(g, w) for _, w, _, g in same}
    lag0 = sorted(tuple(r) for r in gdp.growth_vs_gdp(s.prices, s.wages, s.gdp_index(), 0,
                                                      gdp_column="prev_gdp_growth_pct").collect())
    assert lag0 == same


def test_exact_means_and_ratios_match_decimal(spark):
    rng = random.Random(7)
    rows = []
    for g in range(300):
        n = rng.choice([1, 2, 3, 7, 40, 400])
        base = rng.choice([Decimal("0.005"), Decimal("1.005"), Decimal("-2.345"), Decimal("0"), Decimal("12.34")])
        for _ in range(n):
            rows.append((g, (base + Decimal(rng.randint(-300, 300)) / 100).quantize(Decimal("0.01"))))
    df = spark.createDataFrame(rows, "g int, v decimal(18,2)")
    agg = df.groupBy("g").agg(F.sum("v").alias("s"), F.count("v").alias("n"),
                              F.first("v").alias("a"), F.last("v").alias("b"))
    out = agg.select("g", "s", "n", "a", "b",
                     mean_decimal("s", "n", 2, 2).alias("m2"), mean_decimal("s", "n", 2, 0).alias("m0"),
                     to_double(ratio_units("a", "b", 4), 4).alias("r4"),
                     mean_fine_ratio_pct(fine_ratio("a", "b"), F.lit(1), 1).alias("pct1")).collect()
    for r in out:
        mean = Fraction(r.s) / r.n
        assert r.m2 == _half_up(mean, 2), r
        assert r.m0 == _half_up(mean, 0), r
        if r.b != 0:
            ratio = Fraction(r.a) / Fraction(r.b)
            assert r.r4 == float(_half_up(ratio, 4)), r
            assert r.pct1 == float(_half_up(ratio * 100, 1)), r
        else:
            assert r.r4 is None and r.pct1 is None
