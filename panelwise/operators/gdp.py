"""GDP series and their relation to wage and price growth (question 5)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.numeric import (
    RATIO_SCALE,
    fine_ratio,
    half_up_div,
    ratio_units,
    scale_back,
    to_double,
    unscaled,
)
from panelwise.operators.growth import price_growth_index, wage_growth_index
from panelwise.operators.pairs import with_previous
from panelwise.operators.regression import linear_fit, pearson

STUDY_COUNTRY_PREFIX = "Czech"
STUDY_COUNTRY = "Czech Republic"


def country_series(secondary: DataFrame, prefix: str = STUDY_COUNTRY_PREFIX) -> DataFrame:
    """Rows whose country starts with ``prefix`` (byte for byte), ordered by country."""
    return secondary.where(F.col("country").startswith(prefix)).orderBy("country")


def gdp_levels(economies: DataFrame, prefix: str | None = None, country: str | None = None) -> DataFrame:
    """One GDP per (country, year): rows with a known GDP, a repeated pair collapsed to its largest GDP.

    ``prefix`` keeps countries starting with it; ``country`` keeps one exact name.
    Both filters reach the Parquet scan.
    """
    rows = economies.where(F.col("gdp").isNotNull())
    if prefix:
        rows = rows.where(F.col("country").startswith(prefix))
    if country is not None:
        rows = rows.where(F.col("country") == country)
    return rows.groupBy("country", "year").agg(F.max("gdp").alias("gdp"))


def gdp_growth_index(economies: DataFrame, prefix: str | None = STUDY_COUNTRY_PREFIX,
                     country: str | None = None) -> DataFrame:
    """GDP over the previous year's times 100, 1 place, per country and year; falls kept, gaps not bridged."""
    p = with_previous(gdp_levels(economies, prefix, country), "country", "year", ["gdp"])
    return p.select("country", "year",
                    to_double(ratio_units("gdp", "prev_gdp", 3, 2), 1).alias("gdp_index_pct"))


def growth_vs_gdp(prices: DataFrame, wages: DataFrame, gdp_index: DataFrame, lag: int = 0,
                  gdp_column: str | None = None) -> DataFrame:
    """Per year, wage and price growth (risers only) beside GDP growth ``lag`` years earlier.

    All three are changes (index - 100).  GDP joins on year alone, so several
    matching countries give several rows per year.  Sorted by year.
    """
    gdp_column = gdp_column or ("gdp_growth_pct" if lag == 0 else "prev_gdp_growth_pct")
    w = wage_growth_index(wages, True)
    p = price_growth_index(prices, True)
    g = gdp_index.select((F.col("year") + lag).alias("year_id"), "gdp_index_pct")
    return (w.join(p, "year_id").join(g, "year_id")
            .select("year_id",
                    F.round(F.col("wage_index_pct") - 100, 1).alias("wages_growth_pct"),
                    F.round(F.col("price_index_pct") - 100, 1).alias("price_growth_pct"),
                    F.round(F.col("gdp_index_pct") - 100, 1).alias(gdp_column))
            .orderBy("year_id", gdp_column))


def fit_scaffold(spark_df: DataFrame, lags: list[int]) -> DataFrame:
    """Every (lag, series) pair, so a fit with no points still has a row."""
    rows = [(lag, s) for lag in lags for s in ("wages", "prices")]
    return spark_df.sparkSession.createDataFrame(rows, "lag int, series string")


def lagged_points(prices: DataFrame, wages: DataFrame, gdp_index: DataFrame,
                  lags: tuple[int, ...]) -> DataFrame:
    """Regression points (lag, series, x, y) for every lag in one join.

    The GDP index is replicated once per lag with its year shifted (a few rows
    per country and year), then joined on year to the wage and price indices,
    which are computed once for all lags.
    """
    w = wage_growth_index(wages, True)
    p = price_growth_index(prices, True)
    shifted = gdp_index.select(F.explode(F.array(*[
        F.struct(F.lit(lag).alias("lag"), (F.col("year") + lag).alias("year_id"),
                 F.round(F.col("gdp_index_pct") - 100, 1).alias("x"))
        for lag in lags])).alias("g")).select("g.*")
    rows = w.join(p, "year_id").join(shifted, "year_id")
    return rows.select("lag", F.expr(
        "stack(2, 'wages', x, round(wage_index_pct - 100, 1), "
        "'prices', x, round(price_index_pct - 100, 1)) as (series, x, y)"))


def gdp_growth_regression(prices: DataFrame, wages: DataFrame, gdp_index: DataFrame,
                          lags: tuple[int, ...] = (0, 1), y_constant_nulls_line: bool = False) -> DataFrame:
    """Least-squares line and R² of wage and of price growth on GDP growth ``lag`` years earlier."""
    pts = lagged_points(prices, wages, gdp_index, lags)
    fits = linear_fit(pts, ["lag", "series"], null_line_if_y_constant=y_constant_nulls_line)
    scaffold = F.broadcast(fit_scaffold(pts, list(lags)))
    return (scaffold.join(fits, ["lag", "series"], "left")
            .select("lag", "series", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    "slope", "intercept", "r2")
            .orderBy("lag", F.col("series").desc()))


def entity_gdp_fit(pairs: DataFrame, entity: str, cur: str, prev: str, in_scale: int,
                   gdp_index: DataFrame) -> DataFrame:
    """Per entity, fit of its yearly growth (unrounded ratio * 100 - 100) on the previous year's GDP growth."""
    c, p = F.col(cur), F.col(prev)
    growth = (pairs.where(c.isNotNull() & p.isNotNull() & (p != 0))
              .select(entity, "year_id",
                      (fine_ratio(cur, prev, in_scale).cast("double") / 10.0 ** (RATIO_SCALE - 2) - 100)
                      .alias("y")))
    g = gdp_index.select((F.col("year") + 1).alias("year_id"),
                         F.round(F.col("gdp_index_pct") - 100, 1).alias("x"))
    return linear_fit(growth.join(F.broadcast(g), "year_id"), [entity])


def gdp_growth_rank(growth: DataFrame) -> DataFrame:
    """Rank of countries by GDP index within each year; equal values share a rank."""
    rows = growth.where(F.col("gdp_index_pct").isNotNull())
    w = Window.partitionBy("year").orderBy(F.col("gdp_index_pct").desc())
    return rows.select("country", "year", "gdp_index_pct",
                       F.rank().over(w).alias("growth_rank"),
                       F.count(F.lit(1)).over(Window.partitionBy("year")).alias("n_ranked"))


def country_growth_correlation(growth: DataFrame, reference: str = STUDY_COUNTRY) -> DataFrame:
    """Per other country, Pearson correlation of its GDP index with the reference country's over shared years."""
    ref = (growth.where((F.col("country") == reference) & F.col("gdp_index_pct").isNotNull())
           .select("year", F.col("gdp_index_pct").alias("ref_index")))
    others = growth.where((F.col("country") != reference) & F.col("gdp_index_pct").isNotNull())
    pts = others.join(F.broadcast(ref), "year")
    return pearson(pts, ["country"], "ref_index", "gdp_index_pct")


def gdp_per_capita_growth(economies: DataFrame) -> DataFrame:
    """GDP per inhabitant, 2 places, and its index over the previous year, 1 place, per country and year."""
    rows = economies.where(F.col("gdp").isNotNull() & (F.col("population") > 0))
    best = (rows.groupBy("country", "year")
            .agg(F.max(F.struct("gdp", "population")).alias("b"))
            .select("country", "year", "b.gdp", "b.population"))
    # gdp has 2 places; per capita in cents = gdp_cents / population, rounded once.
    pc = best.select("country", "year",
                     scale_back(half_up_div(unscaled("gdp", 2), F.col("population").cast("decimal(38,0)")),
                                2, 38).alias("pc"))
    w = Window.partitionBy("country").orderBy("year")
    lagged = pc.select("*", F.lag("year").over(w).alias("py"), F.lag("pc").over(w).alias("ppc"))
    prev = F.when(F.col("py") == F.col("year") - 1, F.col("ppc"))
    return lagged.select("country", "year", F.col("pc").cast("double").alias("gdp_per_capita"),
                         to_double(ratio_units(F.col("pc"), prev, 3, 2), 1).alias("index_pct"))
