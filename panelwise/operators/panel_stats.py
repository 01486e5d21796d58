"""Further statistics on the annual panels: counts, ranks, streaks, baskets, spreads.

Like :mod:`panelwise.operators.growth`, everything here works on
entity-by-year sized frames.  Windows are always partitioned by an entity or a
year; global values (a panel's first year, a basket's base cost) are scalar
subqueries that Spark evaluates once and broadcasts as a literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.numeric import (
    fine_ratio,
    half_up_div,
    mean_decimal,
    mean_fine_ratio_pct,
    ratio_units,
    to_double,
    unscaled,
)
from panelwise.operators.growth import (
    PRICE_SCALE,
    TREND_LABELS,
    WAGE_SCALE,
    index_difference,
    price_pairs,
    wage_pairs,
)
from panelwise.operators.purchasing import mean_wage_by_year
from panelwise.operators.quotes import exact_median


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


# ---------------------------------------------------------------- wages

def trend_counts(trend: DataFrame, labels: tuple[str, str, str] = TREND_LABELS) -> DataFrame:
    """Per year of a wage trend, how many rows carry each label."""
    decline, flat, growth = labels
    t = F.col("trend")
    return (trend.groupBy("year_id")
            .agg(_count_if(t == decline).alias("declines"),
                 _count_if(t == flat).alias("flats"),
                 _count_if(t == growth).alias("rises")))


def decline_streaks(trend: DataFrame, decline: str = TREND_LABELS[0]) -> DataFrame:
    """Longest run of consecutive declining years per industry (ties to the earliest run).

    Gaps and islands: within an industry, ``year - row_number`` is constant along
    a run of consecutive years.
    """
    d = trend.where(F.col("trend") == decline).select("industry", "year_id")
    w = Window.partitionBy("industry").orderBy("year_id")
    runs = (d.select("industry", "year_id", (F.col("year_id") - F.row_number().over(w)).alias("run"))
            .groupBy("industry", "run")
            .agg(F.count(F.lit(1)).cast("int").alias("longest"),
                 F.min("year_id").alias("start_year"), F.max("year_id").alias("end_year")))
    best = Window.partitionBy("industry").orderBy(F.col("longest").desc(), F.col("start_year"))
    total = Window.partitionBy("industry")
    ranked = runs.select("*", F.row_number().over(best).alias("pick"),
                         F.sum("longest").over(total).cast("long").alias("total_declines"))
    return ranked.where(F.col("pick") == 1).select("industry", "longest", "start_year", "end_year",
                                                   "total_declines")


def wage_rank_per_year(wages: DataFrame) -> DataFrame:
    """Rank of each industry by mean wage within its year (equal wages share a rank) and the change."""
    rows = wages.where(F.col("avg_wages").isNotNull())
    ranked = rows.select("industry", "year_id", "avg_wages",
                         F.rank().over(Window.partitionBy("year_id").orderBy(F.col("avg_wages").desc()))
                         .cast("int").alias("wage_rank"))
    w = Window.partitionBy("industry").orderBy("year_id")
    prev_rank = F.when(F.lag("year_id").over(w) == F.col("year_id") - 1, F.lag("wage_rank").over(w))
    return ranked.select("industry", "year_id", "avg_wages", "wage_rank",
                         (prev_rank - F.col("wage_rank")).cast("int").alias("rank_change"))


def wage_dispersion(wages: DataFrame) -> DataFrame:
    """Per year: number of industries, lowest and highest mean wage, their ratio and the coefficient of variation."""
    rows = wages.where(F.col("avg_wages").isNotNull())
    agg = rows.groupBy("year_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("avg_wages").alias("min_wage"), F.max("avg_wages").alias("max_wage"),
        F.stddev_pop(F.col("avg_wages").cast("double")).alias("_sd"),
        F.avg(F.col("avg_wages").cast("double")).alias("_mean"))
    return agg.select("year_id", "n", "min_wage", "max_wage",
                      to_double(ratio_units("max_wage", "min_wage", 3, WAGE_SCALE), 3).alias("max_min_ratio"),
                      F.when(F.col("_mean") != 0, F.round(F.col("_sd") / F.col("_mean"), 4)).alias("cv"))


# ---------------------------------------------------------------- prices

def chained_index(prices: DataFrame) -> DataFrame:
    """Each category's price relative to its base year (first year with a positive price), times 100."""
    valid = prices.where(F.col("avg_price") > 0)
    base = (valid.groupBy("food_category")
            .agg(F.min_by(F.struct(F.col("year_id").alias("y"), F.col("avg_price").alias("p")),
                          F.col("year_id")).alias("b"))
            .select("food_category", F.col("b.y").alias("base_year"), F.col("b.p").alias("base_price")))
    return (prices.join(base, "food_category")
            .where(F.col("year_id") >= F.col("base_year"))
            .select("food_category", "year_id", "base_year",
                    to_double(ratio_units("avg_price", "base_price", 4, PRICE_SCALE), 2).alias("level_index")))


def price_trend_summary(prices: DataFrame) -> DataFrame:
    """Per year, how many categories fell, stayed level, rose or could not be compared; median index."""
    p = price_pairs(prices)
    cur, prev = F.col("avg_price"), F.col("prev_avg_price")
    ok = cur.isNotNull() & prev.isNotNull() & (prev != 0)
    counts = p.groupBy("year_id").agg(
        _count_if(cur < prev).alias("falls"),
        _count_if(cur == prev).alias("flats"),
        _count_if(cur > prev).alias("rises"),
        _count_if(cur.isNull() | prev.isNull()).alias("unknown"))
    # exact median of 12-place ratios; an even count averages the middle two
    ratios = p.where(ok).select("year_id", fine_ratio(cur, prev, PRICE_SCALE).alias("r"))
    med = exact_median(ratios, ["year_id"], "r")
    twice = (F.col("median") * 2).cast("decimal(38,0)")
    # pct at 2 places = ratio * 10^4 units = fine ratio / 10^8
    return (counts.join(med, "year_id", "left")
            .select("year_id", "falls", "flats", "rises", "unknown",
                    to_double(half_up_div(twice, F.lit(2 * 10 ** 8).cast("decimal(38,0)")), 2)
                    .alias("median_index_pct")))


def price_moves_top_k(index: DataFrame, k: int = 3) -> DataFrame:
    """Per year, the ``k`` largest rises and the ``k`` largest falls of the yearly price index.

    Each direction filters its own ``row_number() <= k``, which Spark runs as a
    group limit: every task keeps at most ``k`` rows per year before the shuffle.
    """
    rows = index.where(F.col("index_pct").isNotNull()).select("year_id", "food_category", "index_pct")
    out = None
    for direction, order in (("rise", F.col("index_pct").desc()), ("fall", F.col("index_pct").asc())):
        w = Window.partitionBy("year_id").orderBy(order, "food_category")
        top = (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
               .select("year_id", F.lit(direction).alias("direction"), F.col("rank").cast("int").alias("rank"),
                       "food_category", "index_pct"))
        out = top if out is None else out.unionByName(top)
    return out


def price_volatility(index: DataFrame) -> DataFrame:
    """Per category: number of yearly indices, their mean, sample deviation, lowest and highest."""
    rows = index.where(F.col("index_pct").isNotNull())
    agg = rows.groupBy("food_category").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum(F.col("index_pct").cast("decimal(18,2)")).alias("_sum"),
        F.stddev_samp("index_pct").alias("_sd"),
        F.min("index_pct").alias("min_index"), F.max("index_pct").alias("max_index"))
    return (agg.select("food_category", "n_pairs",
                       mean_decimal("_sum", "n_pairs", 2, 2).cast("double").alias("mean_index"),
                       F.when(F.col("n_pairs") >= 2, F.round("_sd", 2)).alias("sd_index"),
                       "min_index", "max_index")
            .orderBy(F.col("sd_index").desc(), "food_category"))


def year_gaps(prices: DataFrame) -> DataFrame:
    """Years missing inside each category's span (first to last year with a row)."""
    span = prices.groupBy("food_category").agg(F.min("year_id").alias("lo"), F.max("year_id").alias("hi"))
    every = span.select("food_category", F.explode(F.sequence("lo", "hi")).alias("missing_year"))
    have = prices.select("food_category", F.col("year_id").alias("missing_year"))
    return every.join(have, ["food_category", "missing_year"], "left_anti")


def slowest_growth(yearly: DataFrame, mean: DataFrame, cumulative: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` lowest values of each price-growth measure, ties to the smaller category, then year."""
    rows = (yearly.select(F.lit("yearly").alias("measure"), "food_category", "year_id",
                          F.col("index_pct").alias("value"))
            .unionByName(mean.select(F.lit("mean").alias("measure"), "food_category",
                                     F.lit(None).cast("int").alias("year_id"),
                                     F.col("mean_index_pct").alias("value")))
            .unionByName(cumulative.select(F.lit("cumulative").alias("measure"), "food_category",
                                           F.lit(None).cast("int").alias("year_id"),
                                           F.col("change_pct").alias("value"))))
    w = Window.partitionBy("measure").orderBy("value", "food_category", "year_id")
    ranked = rows.where(F.col("value").isNotNull()).select("*", F.row_number().over(w).alias("rank"))
    return (ranked.where(F.col("rank") <= k)
            .select("measure", F.col("rank").cast("int").alias("rank"), "food_category", "year_id", "value"))


# ---------------------------------------------------------------- baskets

def basket_cost(prices: DataFrame, years: DataFrame) -> DataFrame:
    """Cost of one package of each category priced in every common year, and its index to the first year."""
    n_years = years.agg(F.count(F.lit(1))).scalar()
    base_year = years.agg(F.min("year_id")).scalar()
    per_name = (prices.where(F.col("avg_price").isNotNull())
                .groupBy("food_category").agg(F.countDistinct("year_id").alias("ny")))
    basket = per_name.where(F.col("ny") == n_years).select("food_category")
    sums = (prices.join(basket, "food_category", "left_semi")
            .groupBy("year_id")
            .agg(F.count(F.lit(1)).alias("n_items"), F.sum("avg_price").alias("cost")))
    out = years.join(sums, "year_id", "left")
    base_cost = sums.where(F.col("year_id") == base_year).agg(F.max("cost")).scalar()
    return out.select("year_id", F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
                      F.col("cost").cast("decimal(20,2)").alias("basket_cost"),
                      to_double(ratio_units(F.col("cost"), base_cost, 4, 2), 2).alias("basket_index"))


def basket_affordability(basket: DataFrame, wages: DataFrame) -> DataFrame:
    """Per year with a positive basket cost: how many baskets the unweighted mean wage buys."""
    b = basket.where(F.col("basket_cost") > 0)
    mw = mean_wage_by_year(wages)
    num = unscaled("wage_sum", 0) * F.lit(10 ** 4)
    den = F.col("wage_n").cast("decimal(38,0)") * unscaled("basket_cost", 2)
    return (b.join(mw, "year_id")
            .select("year_id", "mean_wage", "basket_cost",
                    to_double(half_up_div(num, den), 2).alias("baskets_per_wage")))


# ---------------------------------------------------------------- gaps and real wages

def real_wage_index(gaps: DataFrame) -> DataFrame:
    """Wage index over price index times 100, 1 place, from the rounded indices."""
    w = F.col("wage_index_pct").cast("decimal(10,1)")
    p = F.col("price_index_pct").cast("decimal(10,1)")
    return gaps.select("year_id", "wage_index_pct", "price_index_pct",
                       to_double(ratio_units(w, p, 3, 1), 1).alias("real_index_pct"))


def gap_by_category(prices: DataFrame, wages: DataFrame) -> DataFrame:
    """Per food pair: its price index minus the year's mean wage index over all industries."""
    wp = wage_pairs(wages)
    cur, prev = F.col("avg_wages"), F.col("prev_avg_wages")
    widx = (wp.where(cur.isNotNull() & prev.isNotNull() & (prev != 0))
            .select("year_id", fine_ratio(cur, prev, WAGE_SCALE).alias("r"))
            .groupBy("year_id").agg(F.sum("r").alias("r_sum"), F.count("r").alias("r_n"))
            .select("year_id", mean_fine_ratio_pct("r_sum", "r_n", 1).alias("wage_index_pct")))
    pp = price_pairs(prices)
    pidx = pp.select("food_category", "year_id",
                     to_double(ratio_units("avg_price", "prev_avg_price", 3, PRICE_SCALE), 1)
                     .alias("price_index_pct")).where(F.col("price_index_pct").isNotNull())
    return (pidx.join(widx, "year_id")
            .select("food_category", "year_id", "price_index_pct", "wage_index_pct",
                    index_difference("price_index_pct", "wage_index_pct").alias("gap_pp")))


def forecast_next(fit: DataFrame, gdp_index: DataFrame) -> DataFrame:
    """Predicted wage growth of the year after the latest GDP index, from a one-row fit."""
    slope = fit.agg(F.first("slope")).scalar()
    intercept = fit.agg(F.first("intercept")).scalar()
    n = fit.agg(F.first("n")).scalar()
    latest = (gdp_index.where(F.col("gdp_index_pct").isNotNull())
              .agg(F.max_by("gdp_index_pct", "year").alias("idx"), F.max("year").alias("y"))
              .where(F.col("y").isNotNull()))
    x = F.round(F.col("idx") - 100, 1)
    return latest.select((F.col("y") + 1).alias("target_year"), x.alias("gdp_growth_pct"),
                         (slope * x + intercept).alias("predicted_wages_growth_pct"),
                         n.cast("long").alias("n"))


# ---------------------------------------------------------------- GDP table checks

def duplicate_conflicts(economies: DataFrame) -> DataFrame:
    """Country-years stored more than once, with how many distinct GDP figures they carry."""
    agg = economies.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("gdp").alias("distinct_gdp"),
        F.min("gdp").alias("min_gdp"), F.max("gdp").alias("max_gdp"))
    return (agg.where(F.col("copies") >= 2)
            .select("country", "year", "copies", "distinct_gdp", "min_gdp", "max_gdp",
                    (F.col("distinct_gdp") > 1).alias("conflict")))


# ---------------------------------------------------------------- per-entity deflation and compound growth

def all_price_index(prices: DataFrame) -> DataFrame:
    """Per year, mean of every food's price ratio to the year before, times 100, 1 place."""
    pp = price_pairs(prices)
    cur, prev = F.col("avg_price"), F.col("prev_avg_price")
    return (pp.where(cur.isNotNull() & prev.isNotNull() & (prev != 0))
            .select("year_id", fine_ratio(cur, prev, PRICE_SCALE).alias("r"))
            .groupBy("year_id").agg(F.sum("r").alias("r_sum"), F.count("r").alias("r_n"))
            .select("year_id", mean_fine_ratio_pct("r_sum", "r_n", 1).alias("price_index_pct")))


def real_wage_by_industry(prices: DataFrame, wages: DataFrame) -> DataFrame:
    """Per industry and year: its wage index deflated by the year's all-food price index.

    ``real_index_pct`` = wage index / price index * 100, 1 place, from the rounded
    indices; above 100 means the industry's wage bought more food than a year before.
    """
    wp = wage_pairs(wages)
    widx = wp.select("industry", "year_id",
                     to_double(ratio_units("avg_wages", "prev_avg_wages", 3, WAGE_SCALE), 1)
                     .alias("wage_index_pct")).where(F.col("wage_index_pct").isNotNull())
    w = F.col("wage_index_pct").cast("decimal(10,1)")
    p = F.col("price_index_pct").cast("decimal(10,1)")
    return (widx.join(all_price_index(prices), "year_id")
            .select("industry", "year_id", "wage_index_pct", "price_index_pct",
                    to_double(ratio_units(w, p, 3, 1), 1).alias("real_index_pct")))


def price_cagr(prices: DataFrame) -> DataFrame:
    """Per category: compound annual growth of the price between its first and last year with a positive price.

    ``cagr_pct`` = ((last / first) ^ (1 / years) - 1) * 100, 2 places; NULL when
    both ends fall in the same year.
    """
    valid = prices.where(F.col("avg_price") > 0)
    ends = valid.groupBy("food_category").agg(
        F.min_by(F.struct(F.col("year_id").alias("y"), F.col("avg_price").alias("p")), "year_id").alias("f"),
        F.max_by(F.struct(F.col("year_id").alias("y"), F.col("avg_price").alias("p")), "year_id").alias("l"))
    years = F.col("l.y") - F.col("f.y")
    growth = F.pow(F.col("l.p").cast("double") / F.col("f.p").cast("double"), F.lit(1.0) / years) - 1
    return ends.select("food_category", F.col("f.y").alias("first_year"), F.col("f.p").alias("first_price"),
                       F.col("l.y").alias("last_year"), F.col("l.p").alias("last_price"),
                       years.alias("years"),
                       F.when(years > 0, F.round(growth * 100, 2)).alias("cagr_pct"))


def regional_basket_cost(regional: DataFrame, basket: DataFrame, prices: DataFrame, years: DataFrame,
                         price_regions: DataFrame) -> DataFrame:
    """The national fixed basket priced at each region's mean prices, per common year.

    ``regional`` holds mean prices per region, category and year; ``basket`` the
    rows of :func:`basket_cost`; ``prices`` the annual price rows that define the
    basket's members.  A region-year is listed when the region has a price for
    every basket item that year.  ``relative_pct`` = regional cost / national
    cost * 100, 2 places.
    """
    n_years = years.agg(F.count(F.lit(1))).scalar()
    members = (prices.where(F.col("avg_price").isNotNull())
               .groupBy("food_category").agg(F.countDistinct("year_id").alias("ny"))
               .where(F.col("ny") == n_years).select("food_category"))
    n_items = members.agg(F.count(F.lit(1))).scalar()
    rows = (regional.where(F.col("region_code").isNotNull() & F.col("avg_price").isNotNull())
            .withColumnRenamed("year", "year_id")
            .join(F.broadcast(years.select("year_id")), "year_id", "left_semi")
            .join(members, "food_category", "left_semi"))
    cost = (rows.groupBy("region_code", "year_id")
            .agg(F.count(F.lit(1)).alias("n_items"), F.sum("avg_price").alias("cost"))
            .where(F.col("n_items") == n_items))
    names = price_regions.select("region_code", F.col("name").alias("region_name"))
    national = basket.select("year_id", F.col("basket_cost").alias("national_cost"))
    return (cost.join(national, "year_id").join(names, "region_code", "left")
            .select("region_code", "region_name", "year_id", "n_items",
                    F.col("cost").cast("decimal(20,2)").alias("basket_cost"),
                    to_double(ratio_units(F.col("cost"), F.col("national_cost"), 4, 2), 2).alias("relative_pct")))
