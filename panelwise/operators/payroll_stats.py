"""Statistics over raw payroll reports: quarters, headcounts, bases, weights and wage bills.

Reports are reduced to (industry code, year, ...) cells right after the scan
with the measure filter pushed into it; names are attached to the cells and
codes that share a name merge.  All arithmetic on means is exact (sums of
unscaled values over counts) up to the final half-up rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.numeric import half_up_div, mean_decimal, ratio_units, to_double, unscaled
from panelwise.operators.growth import WAGE_SCALE, change_pct
from panelwise.operators.panel import (
    AVERAGE_WAGE,
    EMPLOYEE_COUNT,
    FULL_TIME_EQUIVALENT,
    PHYSICAL_PERSONS,
    name_industries,
    payroll_cells,
)
from panelwise.operators.pairs import previous_step


def _industry_cells(payroll: DataFrame, industry_branches: DataFrame, value_type: int,
                    calculation: int | None, *extra: str) -> DataFrame:
    cells = name_industries(payroll_cells(payroll, value_type, calculation, *extra), industry_branches)
    keys = ["industry", F.col("payroll_year").alias("year"), *extra]
    if calculation is None:
        keys.append("calculation_code")
    return cells.groupBy(*keys).agg(F.sum("value_sum").alias("value_sum"),
                                    F.sum("value_n").alias("value_n"))


def quarterly_wages(payroll: DataFrame, industry_branches: DataFrame) -> DataFrame:
    """Mean wage per industry name, year and quarter (reports without a quarter left out)."""
    rows = payroll.where(F.col("payroll_quarter").isNotNull())
    cells = _industry_cells(rows, industry_branches, AVERAGE_WAGE, PHYSICAL_PERSONS, "payroll_quarter")
    return cells.select("industry", "year", F.col("payroll_quarter").alias("quarter"),
                        mean_decimal("value_sum", "value_n", 2, WAGE_SCALE).alias("avg_wages"),
                        F.col("value_n").cast("long").alias("n_reports"))


def quarter_over_quarter(quarterly: DataFrame) -> DataFrame:
    """Wage ratio of each industry quarter to the quarter before it; missing quarters are not bridged."""
    w = Window.partitionBy("industry").orderBy("year", "quarter")
    want_y, want_q = previous_step(F.col("year"), F.col("quarter"), 4)
    lagged = quarterly.where(F.col("industry").isNotNull()).select(
        "industry", "year", "quarter", "avg_wages",
        F.lag("year").over(w).alias("py"), F.lag("quarter").over(w).alias("pq"),
        F.lag("avg_wages").over(w).alias("prev_avg_wages"))
    paired = lagged.where((F.col("py") == want_y) & (F.col("pq") == want_q))
    return paired.select("industry", "year", "quarter", "avg_wages", "prev_avg_wages",
                         to_double(ratio_units("avg_wages", "prev_avg_wages", 3, WAGE_SCALE), 3).alias("ratio"))


def fte_wage_premium(payroll: DataFrame, industry_branches: DataFrame) -> DataFrame:
    """Mean wage per full-time equivalent against per physical person, per industry and year."""
    cells = _industry_cells(payroll, industry_branches, AVERAGE_WAGE, None)
    wide = cells.groupBy("industry", "year").agg(
        F.sum(F.when(F.col("calculation_code") == PHYSICAL_PERSONS, F.col("value_sum"))).alias("s_p"),
        F.sum(F.when(F.col("calculation_code") == PHYSICAL_PERSONS, F.col("value_n"))).alias("n_p"),
        F.sum(F.when(F.col("calculation_code") == FULL_TIME_EQUIVALENT, F.col("value_sum"))).alias("s_f"),
        F.sum(F.when(F.col("calculation_code") == FULL_TIME_EQUIVALENT, F.col("value_n"))).alias("n_f"))
    means = wide.select("industry", "year",
                        mean_decimal("s_p", "n_p", 2, WAGE_SCALE).alias("wage_physical"),
                        mean_decimal("s_f", "n_f", 2, WAGE_SCALE).alias("wage_fte"))
    both = means.where(F.col("wage_physical").isNotNull() & F.col("wage_fte").isNotNull())
    return both.select("industry", "year", "wage_physical", "wage_fte",
                       change_pct("wage_fte", "wage_physical", WAGE_SCALE).alias("premium_pct"))


def wages_without_gaps(quarterly: DataFrame) -> DataFrame:
    """Quarterly wages per industry from its first known quarter to its last, missing ones filled and marked.

    A missing quarter lies on the straight line between the nearest known ones around it.
    """
    known = (quarterly.where(F.col("avg_wages").isNotNull() & F.col("quarter").between(1, 4))
             .select("industry", "avg_wages", (F.col("year") * 4 + F.col("quarter") - 1).alias("at")))
    after = Window.partitionBy("industry").orderBy("at")
    spans = known.select("industry", "avg_wages", "at", F.coalesce(F.lead("at").over(after), F.col("at") + 1).alias("next_at"),
                         F.coalesce(F.lead("avg_wages").over(after), "avg_wages").alias("next_wages"))
    every = spans.withColumn("now", F.explode(F.sequence("at", F.col("next_at") - 1)))
    line = half_up_div((F.col("avg_wages") * (F.col("next_at") - F.col("now")) + F.col("next_wages") * (F.col("now") - F.col("at")))
                       .cast("decimal(38,0)"), (F.col("next_at") - F.col("at")).cast("decimal(38,0)"))
    return every.select("industry", F.floor(F.col("now") / 4).cast("int").alias("year"), (F.col("now") % 4 + 1).alias("quarter"),
                        line.cast("decimal(18,0)").alias("avg_wages"), (F.col("now") > F.col("at")).alias("filled"))


def late_report() -> Column:
    """Whether a payroll report arrived on or after 1 May of the year after its own."""
    return F.col("reported_at") >= F.make_timestamp_ntz(F.col("payroll_year") + 1, F.lit(5), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def late_wage_effect(payroll: DataFrame, industry_branches: DataFrame) -> DataFrame:
    """Per industry name and year: how reports that arrive from 1 May of the next year on shift the mean wage."""
    cells = _industry_cells(payroll.withColumn("late", late_report()), industry_branches,
                            AVERAGE_WAGE, PHYSICAL_PERSONS, "late")
    on_time = ~F.col("late")
    sums = cells.groupBy("industry", "year").agg(
        F.sum("value_sum").alias("s_all"), F.sum("value_n").alias("n_reports"),
        F.sum(F.when(on_time, F.col("value_sum"))).alias("s_on"),
        F.sum(F.when(on_time, F.col("value_n")).otherwise(0)).alias("n_on"))
    means = sums.select("industry", "year", "n_reports", (F.col("n_reports") - F.col("n_on")).alias("n_late"),
                        mean_decimal("s_all", "n_reports", 2, WAGE_SCALE).alias("mean_all"),
                        mean_decimal("s_on", "n_on", 2, WAGE_SCALE).alias("mean_on_time"))
    return means.withColumn("shift", (F.col("mean_all") - F.col("mean_on_time")).cast("decimal(18,0)"))


def employee_counts(payroll: DataFrame, industry_branches: DataFrame) -> DataFrame:
    """Mean number of employees (thousands of persons, 3 places) per industry and year."""
    cells = _industry_cells(payroll, industry_branches, EMPLOYEE_COUNT, PHYSICAL_PERSONS)
    return cells.select("industry", "year", mean_decimal("value_sum", "value_n", 2, 3).alias("employees_k"),
                        F.col("value_n").cast("long").alias("n_reports"))


def _wage_and_headcount(payroll: DataFrame, industry_branches: DataFrame) -> DataFrame:
    """Per industry and year, exact sums and counts of the mean wage and of the headcount."""
    def of(measure: int) -> Column:
        return F.when(F.col("value_type_code") == measure, F.col("value"))

    rows = payroll.where(F.col("value_type_code").isin(AVERAGE_WAGE, EMPLOYEE_COUNT)
                         & (F.col("calculation_code") == PHYSICAL_PERSONS))
    cells = rows.groupBy("industry_branch_code", "payroll_year").agg(
        F.sum(of(AVERAGE_WAGE)).alias("sw"), F.count(of(AVERAGE_WAGE)).alias("nw"),
        F.sum(of(EMPLOYEE_COUNT)).alias("se"), F.count(of(EMPLOYEE_COUNT)).alias("ne"))
    return (name_industries(cells, industry_branches).groupBy("industry", F.col("payroll_year").alias("year"))
            .agg(*[F.sum(c).alias(c) for c in ("sw", "nw", "se", "ne")])
            .where((F.col("nw") > 0) & (F.col("ne") > 0)))


def _dec(c: str) -> Column:
    return F.col(c).cast("decimal(38,0)")


MICRO = 10 ** 6


def weighted_mean_wage(payroll: DataFrame, industry_branches: DataFrame) -> DataFrame:
    """National mean wage per year weighted by industry headcount, beside the unweighted mean of industry means.

    Per-industry means are carried at 6 places as integers so the sums are
    exact and independent of partitioning.
    """
    we = _wage_and_headcount(payroll, industry_branches).where(F.col("se") > 0)
    w6 = half_up_div(unscaled("sw", 2) * F.lit(MICRO), _dec("nw") * F.lit(100))
    e6 = half_up_div(unscaled("se", 2) * F.lit(MICRO), _dec("ne") * F.lit(100))
    # w * e at 6 places: sw * se / (nw * ne) in crowns = sw_u * se_u / (nw * ne * 10^4)
    we6 = half_up_div(unscaled("sw", 2) * unscaled("se", 2) * F.lit(MICRO), _dec("nw") * _dec("ne") * F.lit(10 ** 4))
    per = we.select("year", w6.cast("decimal(38,0)").alias("w6"), e6.cast("decimal(38,0)").alias("e6"),
                    we6.cast("decimal(38,0)").alias("we6"))
    agg = per.groupBy("year").agg(F.sum("we6").alias("s_we"), F.sum("e6").alias("s_e"),
                                  F.sum("w6").alias("s_w"), F.count(F.lit(1)).alias("n_industries"))
    return agg.select("year",
                      half_up_div(F.col("s_we"), F.col("s_e")).cast("decimal(18,0)").alias("weighted_wage"),
                      half_up_div(F.col("s_w"), _dec("n_industries") * F.lit(MICRO))
                      .cast("decimal(18,0)").alias("unweighted_wage"),
                      "n_industries")


def wage_bill(payroll: DataFrame, industry_branches: DataFrame) -> DataFrame:
    """Monthly wage bill per industry and year (mean wage times mean headcount in persons) and its share."""
    we = _wage_and_headcount(payroll, industry_branches)
    # w * e * 1000 = sw_u * se_u * 1000 / (nw * ne * 10^4), rounded once
    bill = half_up_div(unscaled("sw", 2) * unscaled("se", 2) * F.lit(1000), _dec("nw") * _dec("ne") * F.lit(10 ** 4))
    bills = we.select("industry", "year", bill.cast("decimal(28,0)").alias("wage_bill_czk"))
    totals = bills.groupBy("year").agg(F.sum("wage_bill_czk").alias("total"))
    return (bills.join(totals, "year")
            .select("industry", "year", "wage_bill_czk",
                    to_double(ratio_units("wage_bill_czk", "total", 4, 0), 2).alias("share_pct")))


def wage_median_approx(payroll: DataFrame, industry_branches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and exact mean of reported wages per industry name and year."""
    rows = payroll.where((F.col("value_type_code") == AVERAGE_WAGE) & (F.col("calculation_code") == PHYSICAL_PERSONS)
                         & F.col("value").isNotNull())
    inds = industry_branches.select(F.col("code").alias("industry_branch_code"), F.col("name").alias("industry"))
    named = rows.join(inds, "industry_branch_code")
    agg = named.groupBy("industry", F.col("payroll_year").alias("year")).agg(
        F.count(F.lit(1)).alias("n_reports"), F.sum("value").alias("s"),
        F.percentile_approx("value", 0.5, accuracy).alias("med"))
    return agg.select("industry", "year", "n_reports",
                      mean_decimal("s", "n_reports", 2, WAGE_SCALE).alias("mean_wage"),
                      F.col("med").cast("decimal(18,2)").alias("median_wage"))
