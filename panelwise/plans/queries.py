"""Named jobs over a folder of source tables, one function per result set.

Each function takes a SparkSession and the folder holding the source tables
and returns a DataFrame; nothing is collected.  Jobs of the study first reduce
the facts to small stored cells and are lazy from there.  Jobs that store tables
take their output location as an argument (see :mod:`panelwise.plans.runs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators import (code_repair, gdp, growth, known_prices, overlaps, panel, panel_stats, payroll_stats,
                                 price_levels, purchasing, quality, quotes)
from panelwise.plans.study import Study
from panelwise.sources.sinks import materialize
from panelwise.sources.tables import load_tables, read_table


# ------------------------------------------------------------ panels

def common_years(spark: SparkSession, root: str) -> DataFrame:
    """Years present in both raw fact tables."""
    return Study.load(spark, root).years


def annual_prices(spark: SparkSession, root: str) -> DataFrame:
    """Mean food price per category name and common year."""
    return Study.load(spark, root).prices


def annual_wages(spark: SparkSession, root: str) -> DataFrame:
    """Mean wage per industry name and common year."""
    return Study.load(spark, root).wages


# ------------------------------------------------------------ question 1

def wage_trend(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year wage ratio per industry with a trend label."""
    return Study.load(spark, root).wage_trend()


def declining_industries(spark: SparkSession, root: str) -> DataFrame:
    """Industries whose mean wage fell at least once."""
    return Study.load(spark, root).declining_industries()


def wage_trend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per year, number of industries with falling, flat and rising wages."""
    return panel_stats.trend_counts(Study.load(spark, root).wage_trend())


def decline_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive yearly wage declines per industry."""
    return panel_stats.decline_streaks(Study.load(spark, root).wage_trend())


def wage_rank_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each industry by mean wage within each year, and its change."""
    return panel_stats.wage_rank_per_year(Study.load(spark, root).wages)


def industry_wage_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Spread of industry mean wages per year."""
    return panel_stats.wage_dispersion(Study.load(spark, root).wages)


def cumulative_wage_change(spark: SparkSession, root: str) -> DataFrame:
    """Percent change of each industry's mean wage between the panel's first and last year."""
    s = Study.load(spark, root)
    return growth.cumulative_wage_change(s.wages, s.first_year, s.last_year)


# ------------------------------------------------------------ question 2

def purchasing_power(spark: SparkSession, root: str) -> DataFrame:
    """Milk and bread per mean wage in the panel's first and last year."""
    return Study.load(spark, root).purchasing_power()


def purchasing_power_loose(spark: SparkSession, root: str) -> DataFrame:
    """As purchasing_power, matching names regardless of case, accents and Unicode form."""
    return Study.load(spark, root).purchasing_power(loose=True)


def purchasing_power_all_foods(spark: SparkSession, root: str) -> DataFrame:
    """Packages of every food the mean wage buys, every year."""
    s = Study.load(spark, root)
    return purchasing.purchasing_power_all_foods(s.prices, s.wages)


def food_basket_cost(spark: SparkSession, root: str) -> DataFrame:
    """Cost and index of a fixed basket of foods present in every common year."""
    s = Study.load(spark, root)
    return panel_stats.basket_cost(s.prices, s.years)


def basket_affordability(spark: SparkSession, root: str) -> DataFrame:
    """How many fixed food baskets the mean wage buys each year."""
    s = Study.load(spark, root)
    return panel_stats.basket_affordability(panel_stats.basket_cost(s.prices, s.years), s.wages)


# ------------------------------------------------------------ question 3

def yearly_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year price index per food category."""
    return Study.load(spark, root).yearly_price_index()


def mean_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Mean year-over-year price index per food category."""
    return Study.load(spark, root).mean_price_index()


def cumulative_price_change(spark: SparkSession, root: str) -> DataFrame:
    """Percent change of each food category's price between the panel's first and last year."""
    return Study.load(spark, root).cumulative_price_change()


def slowest_price_growth(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The k slowest-growing food categories under three measures."""
    s = Study.load(spark, root)
    return panel_stats.slowest_growth(s.yearly_price_index(), s.mean_price_index(),
                                      s.cumulative_price_change(), k)


def chained_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Price level of each category relative to its own first year."""
    return panel_stats.chained_index(Study.load(spark, root).prices)


def price_trend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per year, number of categories that got cheaper, stayed level or got dearer."""
    return panel_stats.price_trend_summary(Study.load(spark, root).prices)


def price_moves_top_k(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per year, the k largest price rises and falls."""
    return panel_stats.price_moves_top_k(Study.load(spark, root).yearly_price_index(), k)


def price_volatility(spark: SparkSession, root: str) -> DataFrame:
    """How unsteady each category's yearly price changes are."""
    return panel_stats.price_volatility(Study.load(spark, root).yearly_price_index())


def category_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Years missing inside each category's span of annual prices."""
    return panel_stats.year_gaps(Study.load(spark, root).prices)


# ------------------------------------------------------------ question 4

def wage_growth_index(spark: SparkSession, root: str) -> DataFrame:
    """Per year, mean wage ratio of rising industries as a percent index."""
    return growth.wage_growth_index(Study.load(spark, root).wages, True)


def price_growth_index(spark: SparkSession, root: str) -> DataFrame:
    """Per year, mean price ratio of rising categories as a percent index."""
    return growth.price_growth_index(Study.load(spark, root).prices, True)


def price_wage_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per year, price growth of risers minus wage growth of risers."""
    return Study.load(spark, root).price_wage_gap(True)


def price_wage_gap_all_entities(spark: SparkSession, root: str) -> DataFrame:
    """The price-wage gap with every industry and category counted."""
    return Study.load(spark, root).price_wage_gap(False)


def gap_threshold_years(spark: SparkSession, root: str, threshold: float = 10.0) -> DataFrame:
    """Flag years whose price-wage gap exceeds the threshold."""
    return growth.gap_threshold(Study.load(spark, root).price_wage_gap(True), threshold)


def real_wage_index(spark: SparkSession, root: str) -> DataFrame:
    """Wage index deflated by the food price index, all entities counted."""
    return panel_stats.real_wage_index(Study.load(spark, root).price_wage_gap(False))


def price_wage_gap_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per category and year, its price growth minus the mean wage growth of all industries."""
    s = Study.load(spark, root)
    return panel_stats.gap_by_category(s.prices, s.wages)


# ------------------------------------------------------------ question 5

def czech_gdp_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored GDP rows of countries whose name starts with 'Czech'."""
    return Study.load(spark, root).czech_gdp_check()


def gdp_growth_index(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year GDP index for countries starting with 'Czech'."""
    return Study.load(spark, root).gdp_index()


def gdp_growth_all_countries(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year GDP index for every country and aggregate."""
    return gdp.gdp_growth_index(load_tables(spark, root).economies, prefix=None)


def gdp_growth_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank of countries by GDP growth within each year."""
    return gdp.gdp_growth_rank(gdp_growth_all_countries(spark, root))


def country_growth_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each country's GDP growth with the Czech Republic's."""
    return gdp.country_growth_correlation(gdp_growth_all_countries(spark, root))


def gdp_per_capita_growth(spark: SparkSession, root: str) -> DataFrame:
    """GDP per inhabitant and its year-over-year index."""
    return gdp.gdp_per_capita_growth(load_tables(spark, root).economies)


def growth_vs_gdp(spark: SparkSession, root: str) -> DataFrame:
    """Same-year growth of wages, prices and GDP."""
    return Study.load(spark, root).growth_vs_gdp(0)


def gdp_growth_regression(spark: SparkSession, root: str) -> DataFrame:
    """Four least-squares fits: wages and prices on same-year and previous-year GDP growth."""
    return Study.load(spark, root).gdp_growth_regression()


def gdp_lag_scan(spark: SparkSession, root: str) -> DataFrame:
    """Fits of wage and price growth on GDP growth zero to three years earlier."""
    s = Study.load(spark, root)
    return gdp.gdp_growth_regression(s.prices, s.wages, s.gdp_index(), lags=(0, 1, 2, 3),
                                     y_constant_nulls_line=True)


def gdp_regression_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """Per industry, fit of wage growth on the previous year's GDP growth."""
    s = Study.load(spark, root)
    g = gdp.gdp_growth_index(s.secondary, prefix=None, country=gdp.STUDY_COUNTRY)
    return gdp.entity_gdp_fit(growth.wage_pairs(s.wages), "industry", "avg_wages",
                              "prev_avg_wages", growth.WAGE_SCALE, g)


def gdp_regression_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per food category, fit of price growth on the previous year's GDP growth."""
    s = Study.load(spark, root)
    g = gdp.gdp_growth_index(s.secondary, prefix=None, country=gdp.STUDY_COUNTRY)
    return gdp.entity_gdp_fit(growth.price_pairs(s.prices), "food_category", "avg_price",
                              "prev_avg_price", growth.PRICE_SCALE, g)


def wage_growth_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next year's predicted wage growth from this year's GDP growth and the lagged fit."""
    s = Study.load(spark, root)
    fit = s.gdp_growth_regression().where((F.col("lag") == 1) & (F.col("series") == "wages"))
    g = gdp.gdp_growth_index(s.secondary, prefix=None, country=gdp.STUDY_COUNTRY)
    return panel_stats.forecast_next(fit, g)


def gdp_duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Country-years occurring more than once, and whether their GDP figures disagree."""
    return panel_stats.duplicate_conflicts(load_tables(spark, root).economies)


def real_wage_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """Each industry's wage index deflated by the all-food price index, per year."""
    s = Study.load(spark, root)
    return panel_stats.real_wage_by_industry(s.prices, s.wages)


def price_cagr(spark: SparkSession, root: str) -> DataFrame:
    """Compound annual price growth per food category between its first and last priced year."""
    return panel_stats.price_cagr(Study.load(spark, root).prices)


def regional_basket_cost(spark: SparkSession, root: str) -> DataFrame:
    """The national fixed food basket priced in each region, relative to its national cost."""
    s = Study.load(spark, root)
    t = s.tables
    # One pass over the quotes gives the regions' prices and, rolled up, the national ones.
    cells = materialize(panel.price_cells(t.food_prices, "region_code"), "regional_price_cells")
    s.price_cells = panel.roll_up_cells(cells)
    regional = quotes.regional_prices_from_cells(cells, t.food_categories)
    return panel_stats.regional_basket_cost(regional, panel_stats.basket_cost(s.prices, s.years), s.prices,
                                            s.years, t.price_regions)


# ------------------------------------------------------------ quotes

def regional_annual_prices(spark: SparkSession, root: str) -> DataFrame:
    """Mean food price per region (national quotes as their own group), category and year."""
    t = load_tables(spark, root)
    return quotes.regional_annual_prices(t.food_prices, t.food_categories)


def regional_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year price index per region and category."""
    return quotes.regional_price_index(regional_annual_prices(spark, root))


def regional_price_spread(spark: SparkSession, root: str) -> DataFrame:
    """How far regional mean prices of a category lie apart each year."""
    return quotes.regional_price_spread(regional_annual_prices(spark, root))


def monthly_price_series(spark: SparkSession, root: str) -> DataFrame:
    """Mean price per category and calendar month."""
    t = load_tables(spark, root)
    return quotes.monthly_price_series(t.food_prices, t.food_categories)


def price_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal price index per category and month."""
    t = load_tables(spark, root)
    return quotes.price_seasonality(t.food_prices, t.food_categories)


def quote_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How densely each category is surveyed per year."""
    t = load_tables(spark, root)
    return quotes.quote_coverage(t.food_prices, t.food_categories)


def late_quote_effect(spark: SparkSession, root: str) -> DataFrame:
    """How much late quotes move a closed year's mean price."""
    t = load_tables(spark, root)
    return quotes.late_quote_effect(t.food_prices, t.food_categories)


def _clean_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Valid quotes without outliers, each once."""
    t = load_tables(spark, root)
    return quality.clean_price_quotes(t.food_prices, t.food_categories,
                                      quotes.price_outliers(t.food_prices, t.food_categories).select("price_id"))


def price_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a food's price level shifted for good."""
    return price_levels.price_change_points(_clean_quotes(spark, root), load_tables(spark, root).food_categories)


def regional_price_levels(spark: SparkSession, root: str) -> DataFrame:
    """How dear each region is per year, whichever foods it sells."""
    return price_levels.regional_price_levels(_clean_quotes(spark, root), load_tables(spark, root).price_regions)


def price_totals_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Exact price means and counts for every mix of region, category and year, with all subtotals."""
    t = load_tables(spark, root)
    return quotes.price_totals_by_level(t.food_prices, t.food_categories)


def monthly_food_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Food prices of each month against the same month a year earlier, like with like."""
    t = load_tables(spark, root)
    return quotes.monthly_food_inflation(quality.distinct_price_quotes(t.food_prices, t.food_categories),
                                         quotes.price_outliers(t.food_prices, t.food_categories))


def regional_purchasing_power(spark: SparkSession, root: str) -> DataFrame:
    """Packages of each food that the mean wage of a region buys at the region's prices, per year."""
    t = load_tables(spark, root)
    return purchasing.regional_purchasing_power(read_table(spark, root, "regional_payroll"), t.price_regions,
                                                quotes.regional_annual_prices(t.food_prices, t.food_categories))


def prices_known_at_report(spark: SparkSession, root: str) -> DataFrame:
    """The latest milk and bread price known when each regional wage report arrived, and what the wage bought."""
    t = load_tables(spark, root)
    return known_prices.prices_known_at_report(read_table(spark, root, "regional_payroll"), t.food_prices, t.food_categories)


def price_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of quoted prices per category and year."""
    t = load_tables(spark, root)
    return quotes.price_quantiles_approx(t.food_prices, t.food_categories)


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Quotes far from their category's median price in the same year."""
    t = load_tables(spark, root)
    return quotes.price_outliers(t.food_prices, t.food_categories)


def latest_quote_per_cell(spark: SparkSession, root: str) -> DataFrame:
    """The latest received quote per category, region and survey week."""
    return quotes.latest_quote_per_cell(load_tables(spark, root).food_prices)


def overlapping_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Quotes whose survey period overlaps that of others of their category and region, and how far prices disagree."""
    return overlaps.overlapping_surveys(load_tables(spark, root).food_prices)


def price_quote_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Quotes collapsed over exact reloads and resends under a new id."""
    return quotes.price_quote_dedup(load_tables(spark, root).food_prices)


def unmatched_codes_report(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per code that finds no dimension row."""
    t = load_tables(spark, root)
    return quotes.unmatched_codes(t.food_prices, t.food_categories, t.payroll, t.industry_branches)


def code_repair_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Likely right codes for miswritten region and industry codes, which the study's joins drop."""
    t = load_tables(spark, root)
    by_region = [(t.food_prices, "price_id", "food_prices"),
                 (read_table(spark, root, "regional_payroll"), "report_id", "regional_payroll")]
    found = [code_repair.suggest_codes(facts, "region_code", key, t.price_regions, "region_code", source)
             for facts, key, source in by_region]
    return found[0].unionByName(found[1]).unionByName(
        code_repair.suggest_codes(t.payroll, "industry_branch_code", "payroll_id", t.industry_branches, "code", "payroll"))


def category_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Category names that merge several codes, or would once case, blanks and Unicode form are ignored."""
    return quotes.category_name_conflicts(load_tables(spark, root).food_categories)


def price_quote_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quotes failing validation, with the first rule each breaks."""
    t = load_tables(spark, root)
    return quality.price_quote_rejects(t.food_prices, t.food_categories)


def year_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which sources cover each year, and which years are common."""
    t = load_tables(spark, root)
    return quality.year_coverage(t.food_prices, t.payroll, t.economies)


# ------------------------------------------------------------ payroll

def quarterly_wages(spark: SparkSession, root: str) -> DataFrame:
    """Mean wage per industry, year and quarter."""
    t = load_tables(spark, root)
    return payroll_stats.quarterly_wages(t.payroll, t.industry_branches)


def wages_without_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly wages per industry as an unbroken series, filled quarters marked."""
    return payroll_stats.wages_without_gaps(quarterly_wages(spark, root))


def quarter_over_quarter_wages(spark: SparkSession, root: str) -> DataFrame:
    """Wage change per industry from each quarter to the one before."""
    return payroll_stats.quarter_over_quarter(quarterly_wages(spark, root))


def fte_wage_premium(spark: SparkSession, root: str) -> DataFrame:
    """Mean wage per full-time equivalent against per physical person."""
    t = load_tables(spark, root)
    return payroll_stats.fte_wage_premium(t.payroll, t.industry_branches)


def employee_counts(spark: SparkSession, root: str) -> DataFrame:
    """Mean number of employees per industry and year, in thousands."""
    t = load_tables(spark, root)
    return payroll_stats.employee_counts(t.payroll, t.industry_branches)


def weighted_mean_wage(spark: SparkSession, root: str) -> DataFrame:
    """Headcount-weighted national mean wage beside the unweighted mean of industry means."""
    t = load_tables(spark, root)
    return payroll_stats.weighted_mean_wage(t.payroll, t.industry_branches)


def late_wage_effect(spark: SparkSession, root: str) -> DataFrame:
    """How much late payroll reports move the mean wage of an industry's closed year."""
    t = load_tables(spark, root)
    return payroll_stats.late_wage_effect(t.payroll, t.industry_branches)


def wage_bill(spark: SparkSession, root: str) -> DataFrame:
    """Monthly wage bill per industry and year, and its share of the year's total."""
    t = load_tables(spark, root)
    return payroll_stats.wage_bill(t.payroll, t.industry_branches)


def wage_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median of reported wages beside the exact mean."""
    t = load_tables(spark, root)
    return payroll_stats.wage_median_approx(t.payroll, t.industry_branches)


def payroll_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Payroll reports failing validation, with the first rule each breaks."""
    t = load_tables(spark, root)
    return quality.payroll_rejects(t.payroll, t.industry_branches)


__all__ = [n for n, v in list(globals().items())
           if callable(v) and getattr(v, "__module__", None) == __name__ and not n.startswith("_")]
