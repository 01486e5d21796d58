"""Statistics over raw food price quotes: by region, month, season, arrival and spread.

All of these read the quote fact table.  The pattern is always the same: reduce
quotes to (code, ..., year) cells with a partial aggregate right after the
scan, attach names to the (small) cells, then merge codes that share a name.
Raw quotes are shuffled only where a job needs them row by row (outliers, the
latest version of a cell, duplicate collapse), and then by a high-cardinality
key, never by category alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.numeric import (
    half_up_div,
    mean_decimal,
    mean_fine_ratio_pct,
    ratio_units,
    to_double,
    unscaled,
)
from panelwise.functions.text import normalized
from panelwise.operators.growth import PRICE_SCALE, change_pct
from panelwise.operators.pairs import with_previous
from panelwise.operators.panel import merge_by_name, name_prices, price_cells, quote_year


def _named_cells(food_prices: DataFrame, food_categories: DataFrame, *extra: str | Column) -> DataFrame:
    return name_prices(price_cells(food_prices, *extra), food_categories)


def _mean_price(sum_col: str = "value_sum", n_col: str = "value_n") -> Column:
    return mean_decimal(sum_col, n_col, PRICE_SCALE, PRICE_SCALE)


def regional_annual_prices(food_prices: DataFrame, food_categories: DataFrame) -> DataFrame:
    """Mean price per region (NULL = national quotes), category name and year."""
    return regional_prices_from_cells(price_cells(food_prices, "region_code"), food_categories)


def regional_prices_from_cells(regional_cells: DataFrame, food_categories: DataFrame) -> DataFrame:
    """:func:`regional_annual_prices` from quotes already reduced to cells by category code, year and region."""
    cells = merge_by_name(name_prices(regional_cells, food_categories), "region_code", "year")
    return cells.select("region_code", "food_category", "year",
                        _mean_price().alias("avg_price"), F.col("value_n").alias("n_quotes"))


def price_totals_by_level(food_prices: DataFrame, food_categories: DataFrame) -> DataFrame:
    """Number, exact sum and mean of prices for every mix of region, category name and year, each given or totalled.

    Quotes are reduced to cells once; subtotals and the grand total add up cells.  The
    ``all_`` columns tell a total from the national quotes, whose region is NULL too.
    """
    cells = merge_by_name(_named_cells(food_prices, food_categories, "region_code"), "region_code", "year")
    levels = {"all_regions": "region_code", "all_categories": "food_category", "all_years": "year"}
    sums = cells.where(F.col("value_n") > 0).cube(*levels.values()).agg(
        F.sum("value_sum").alias("value_sum"), F.sum("value_n").alias("value_n"),
        *[(F.grouping(c) == 1).alias(total) for total, c in levels.items()])
    return sums.select(*levels, *levels.values(), F.col("value_n").alias("n_quotes"),
                       F.col("value_sum").cast("decimal(38,2)").alias("total_value"), _mean_price().alias("avg_price"))


def regional_price_index(regional: DataFrame) -> DataFrame:
    """Year-over-year index per (region, category); the national group pairs like a region."""
    p = with_previous(regional.where(F.col("food_category").isNotNull()),
                      ["region_code", "food_category"], "year", ["avg_price"], null_entity_ok=True)
    return p.select("region_code", "food_category", "year", "prev_avg_price", "avg_price",
                    to_double(ratio_units("avg_price", "prev_avg_price", 4, PRICE_SCALE), 2).alias("index_pct"))


def regional_price_spread(regional: DataFrame) -> DataFrame:
    """Per category and year: how far the regional means lie apart, and the cheapest region."""
    rows = regional.where(F.col("region_code").isNotNull() & F.col("avg_price").isNotNull())
    agg = rows.groupBy("food_category", "year").agg(
        F.count(F.lit(1)).alias("n_regions"),
        F.min(F.struct("avg_price", "region_code")).alias("lo"),
        F.max("avg_price").alias("max_price"))
    return agg.select("food_category", "year", "n_regions", F.col("lo.avg_price").alias("min_price"),
                      "max_price",
                      F.when(F.col("lo.avg_price") > 0, change_pct("max_price", "lo.avg_price", PRICE_SCALE))
                      .alias("spread_pct"),
                      F.col("lo.region_code").alias("cheapest_region"))


def monthly_price_series(food_prices: DataFrame, food_categories: DataFrame) -> DataFrame:
    """Mean price per category name, year and month of the survey week's Monday."""
    cells = merge_by_name(_named_cells(food_prices, food_categories, F.month("date_from").alias("month")),
                          "year", "month")
    return cells.select("food_category", "year", "month", _mean_price().alias("avg_price"),
                        F.col("value_n").alias("n_quotes"))


def price_seasonality(food_prices: DataFrame, food_categories: DataFrame) -> DataFrame:
    """Per category and month: mean over years of (monthly mean / annual mean) * 100, 1 place."""
    monthly = merge_by_name(_named_cells(food_prices, food_categories, F.month("date_from").alias("month")),
                            "year", "month").where(F.col("value_n") > 0)
    annual = (monthly.groupBy("food_category", "year")
              .agg(F.sum("value_sum").alias("a_sum"), F.sum("value_n").alias("a_n"))
              .where((F.col("a_n") > 0) & (F.col("a_sum") != 0)))
    # s = (m_sum / m_n) / (a_sum / a_n) = m_sum * a_n / (m_n * a_sum), at 12 places
    s = monthly.join(annual, ["food_category", "year"]).select(
        "food_category", "month",
        half_up_div(unscaled("value_sum", 2) * F.col("a_n") * F.lit(10 ** 12),
                    F.col("value_n").cast("decimal(38,0)") * unscaled("a_sum", 2))
        .cast("decimal(38,0)").alias("s"))
    return (s.groupBy("food_category", "month")
            .agg(F.sum("s").alias("s_sum"), F.count("s").alias("n_years"))
            .select("food_category", "month", mean_fine_ratio_pct("s_sum", "n_years", 1).alias("seasonal_index"),
                    "n_years"))


def quote_coverage(food_prices: DataFrame, food_categories: DataFrame) -> DataFrame:
    """Per category name and year: quotes, distinct weeks, regions, national weeks and null values.

    Quotes collapse first to (code, week, region) cells, whose number is bounded
    by the calendar and the region list, so the distinct counts run on small data.
    """
    cells = (food_prices.groupBy("category_code", "date_from", "region_code")
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).alias("nulls")))
    cats = food_categories.select(F.col("code").alias("category_code"), F.col("name").alias("food_category"))
    named = cells.join(cats, "category_code").withColumn("year", quote_year())
    return named.groupBy("food_category", "year").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.countDistinct("date_from").alias("weeks"),
        F.countDistinct("region_code").alias("regions"),
        F.countDistinct(F.when(F.col("region_code").isNull(), F.col("date_from"))).alias("national_weeks"),
        F.sum("nulls").cast("long").alias("null_values"))


def late_cutoff(year: Column) -> Column:
    """Quotes of ``year`` reported on or after this moment (1 February of the next year) are late."""
    return F.make_timestamp_ntz(year + 1, F.lit(2), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def late_quote_effect(food_prices: DataFrame, food_categories: DataFrame) -> DataFrame:
    """Per category name and year: how late quotes shift the mean price."""
    late = (F.col("reported_at") >= late_cutoff(quote_year())).alias("late")
    cells = merge_by_name(_named_cells(food_prices, food_categories, late), "year", "late")
    agg = cells.groupBy("food_category", "year").agg(
        F.sum("value_sum").alias("s_all"), F.sum("value_n").alias("n_all"),
        F.sum(F.when(~F.col("late"), F.col("value_sum"))).alias("s_on"),
        F.sum(F.when(~F.col("late"), F.col("value_n")).otherwise(0)).alias("n_on"),
        F.sum(F.when(F.col("late"), F.col("value_n")).otherwise(0)).alias("n_late"))
    mean_all = _mean_price("s_all", "n_all")
    mean_on = _mean_price("s_on", "n_on")
    return agg.select("food_category", "year", F.col("n_all").cast("long").alias("n_quotes"),
                      F.col("n_late").cast("long").alias("n_late"),
                      mean_all.alias("mean_all"), mean_on.alias("mean_on_time"),
                      (mean_all - mean_on).cast("decimal(18,2)").alias("shift"))


def monthly_food_inflation(quotes: DataFrame, outliers: DataFrame) -> DataFrame:
    """Per month: the mean change of food prices against the same month a year earlier, in percent (100: none).

    Only like is compared with like: a cell is one category code in one region
    (NULL = national quotes) and month, and counts where the cell a year earlier
    has a price too.  Every code counts once, however many regions it has.  Quotes
    whose ``price_id`` is among ``outliers`` are left out.
    """
    clean = quotes.join(outliers.select("price_id"), "price_id", "left_anti")
    cells = (price_cells(clean, "region_code", F.month("date_from").alias("month"))
             .select("category_code", "region_code", "year", "month",
                     (F.col("value_sum").cast("double") / F.col("value_n")).alias("price")))
    cell = Window.partitionBy("category_code", "region_code", "month").orderBy("year")
    relatives = (cells.withColumn("ratio", F.when(F.lag("year").over(cell) == F.col("year") - 1,
                                                  F.col("price") / F.lag("price").over(cell)))
                 .where(F.col("ratio").isNotNull()))
    by_code = relatives.groupBy("year", "month", "category_code").agg(F.avg("ratio").alias("ratio"),
                                                                      F.count(F.lit(1)).alias("n"))
    return by_code.groupBy("year", "month").agg(F.sum("n").alias("n_relatives"), F.count(F.lit(1)).alias("n_categories"),
                                                (F.avg("ratio") * 100).alias("index_pct"))


def named_quotes(food_prices: DataFrame, food_categories: DataFrame) -> DataFrame:
    """Raw quotes with their category name; null and unknown codes drop.

    Spark broadcasts the dimension when its files are below
    ``spark.sql.autoBroadcastJoinThreshold`` and joins by sort-merge beyond it.
    """
    cats = food_categories.select(F.col("code").alias("category_code"), F.col("name").alias("food_category"))
    return food_prices.join(cats, "category_code")


def price_quantiles_approx(food_prices: DataFrame, food_categories: DataFrame,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per category name and year (rank error at most n / ``accuracy``).

    ``percentile_approx`` keeps a mergeable quantile sketch with a partial
    aggregate per task, so a hot category is summarised map-side.
    """
    q = named_quotes(food_prices, food_categories).where(F.col("value").isNotNull())
    agg = q.groupBy("food_category", quote_year().alias("year")).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("p"))
    return agg.select("food_category", "year", "n_quotes",
                      *[F.col("p")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p25", "p50", "p75"])])


def _covers(rank: Column) -> Column:
    """The histogram row holding the value of 1-based ``rank``."""
    return (F.col("cum") - F.col("c") < rank) & (F.col("cum") >= rank)


def histogram(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Count of each distinct non-null ``value`` per ``keys`` (column ``c``); aggregated map-side first."""
    return values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))


def median_of_histogram(hist: DataFrame, keys: list[str], value: str, count: str = "c") -> DataFrame:
    """Exact median per ``keys`` from a histogram of ``value`` with multiplicities ``count``.

    The mean of the two middle values for an even total.  The ordered window
    runs over distinct values, so a group's work is bounded by its distinct
    values, not its rows.  Returns keys, ``n`` and ``median`` (one more place
    than ``value``).
    """
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(*keys, value, F.col(count).alias("c"), F.sum(count).over(w).alias("cum"),
                      F.sum(count).over(Window.partitionBy(*keys)).alias("n"))
    lo_rank = F.floor((F.col("n") + 1) / 2)
    hi_rank = F.floor(F.col("n") / 2) + 1
    picked = cum.where(_covers(lo_rank) | _covers(hi_rank))
    agg = picked.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.min(value).alias("lo"), F.max(value).alias("hi"))
    return agg.select(*keys, "n", ((F.col("lo") + F.col("hi")) / 2).alias("median"))


def exact_median(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per ``keys`` (see :func:`median_of_histogram`)."""
    return median_of_histogram(histogram(values, keys, value), keys, value)


def price_outliers(food_prices: DataFrame, food_categories: DataFrame, threshold: int = 10) -> DataFrame:
    """Quotes whose distance from the group median exceeds ``threshold`` median absolute deviations.

    Groups are (category name, year).  Both medians are exact and come from one
    histogram of the group's values: the deviations' histogram is the value
    histogram with each distinct value replaced by its distance from the
    median.  The quotes are therefore read twice, once for the histogram and
    once to pick the outlier rows.  Spark chooses how to join the per-group
    statistics, at most one row per category name and year, back to the quotes.
    """
    q = named_quotes(food_prices, food_categories).select(
        "price_id", "food_category", quote_year().alias("year"), "value")
    keys = ["food_category", "year"]
    hist = histogram(q, keys, "value")
    med = median_of_histogram(hist, keys, "value").select(*keys, F.col("median").alias("m"))
    dev = (hist.join(med, keys)
           .groupBy(*keys, F.abs(F.col("value") - F.col("m")).alias("d"))
           .agg(F.sum("c").alias("c")))
    mad = median_of_histogram(dev, keys, "d").select(*keys, F.col("median").alias("mad"))
    stats = med.join(mad, keys).where(F.col("mad") > 0)
    scored = (q.join(stats, keys)
              .select("price_id", "food_category", "year", "value", "m", "mad",
                      F.abs(F.col("value") - F.col("m")).alias("d")))
    out = scored.where(F.col("d") > F.col("mad") * threshold)
    return (out.dropDuplicates(["price_id"])
            .select("price_id", "food_category", "year", "value",
                    F.col("m").cast("double").alias("median_value"),
                    to_double(ratio_units("d", "mad", 2, 4), 2).alias("score")))


def latest_quote_per_cell(food_prices: DataFrame) -> DataFrame:
    """Per (category, region, week): the latest received quote (ties to the larger id) and its version count."""
    cell = ["category_code", "region_code", "date_from"]
    versions = (food_prices.where(F.col("category_code").isNotNull()).groupBy(*cell, "price_id")
                .agg(F.max("reported_at").alias("reported_at"), F.max("value").alias("value")))
    agg = versions.groupBy(*cell).agg(F.max(F.struct("reported_at", "price_id", "value")).alias("last"),
                                      F.count(F.lit(1)).alias("n_versions"))
    return agg.select("category_code", "region_code", "date_from", "last.price_id", "last.value",
                      "last.reported_at", "n_versions")


def price_quote_dedup(food_prices: DataFrame) -> DataFrame:
    """Collapse quotes equal in (category, region, week, value): exact reloads and resends under a new id."""
    return (food_prices.groupBy("category_code", "region_code", "date_from", "value")
            .agg(F.min("price_id").alias("price_id"), F.min("reported_at").alias("first_reported_at"),
                 F.count(F.lit(1)).alias("copies")))


def unmatched_codes(food_prices: DataFrame, food_categories: DataFrame, payroll: DataFrame,
                    industry_branches: DataFrame) -> DataFrame:
    """Fact rows per code that finds no dimension row (NULL codes included), per source."""
    pc = food_prices.groupBy("category_code").agg(F.count(F.lit(1)).alias("row_count"))
    pu = pc.join(food_categories.select(F.col("code").alias("category_code")), "category_code", "left_anti")
    wc = payroll.groupBy("industry_branch_code").agg(F.count(F.lit(1)).alias("row_count"))
    wu = wc.join(industry_branches.select(F.col("code").alias("industry_branch_code")),
                 "industry_branch_code", "left_anti")
    return (pu.select(F.lit("food_prices").alias("source"), F.col("category_code").cast("string").alias("code"),
                      "row_count")
            .unionByName(wu.select(F.lit("payroll").alias("source"),
                                   F.col("industry_branch_code").alias("code"), "row_count")))


def category_name_conflicts(food_categories: DataFrame) -> DataFrame:
    """Normal forms of category names (NFC, trimmed, lower case) held by two or more codes."""
    cats = food_categories.select("code", "name", "price_value", "price_unit",
                                  normalized("name").alias("norm_name"))
    agg = cats.groupBy("norm_name").agg(
        F.count(F.lit(1)).alias("n_codes"),
        F.array_sort(F.collect_list("code")).alias("codes"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.count_distinct(F.struct("price_value", "price_unit")).alias("packages"))
    return agg.where(F.col("n_codes") >= 2).select("norm_name", "codes", "names", "packages")
