"""Quantiles of prices for any span of years, from mergeable summaries instead of the quotes.

A summary is a KLL sketch: it holds a few hundred of the values it has seen, and any
quantile read from it is one of them, whose rank is off by a small share of the number
of values at most.  Sketches of separate quotes merge into a sketch of all of them, so
a new load needs only its own quotes, and a span needs only the sketches of its years.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.operators.panel import quote_year
from panelwise.operators.quotes import named_quotes

SUMMARY = "food_category string, region_code string, year int, n_quotes bigint, prices binary"
# Values that a sketch keeps; at 800 the rank of a quantile is off by about 0.4 % of the values.
SIZE = 800
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summarise_prices(food_prices: DataFrame, food_categories: DataFrame, size: int = SIZE) -> DataFrame:
    """Number and sketch of the prices (in hundredths) per category name, region and year; each task sketches its own rows."""
    priced = named_quotes(food_prices, food_categories).where(F.col("value").isNotNull())
    return (priced.groupBy("food_category", "region_code", quote_year().alias("year"))
            .agg(F.count(F.lit(1)).alias("n_quotes"),
                 F.kll_sketch_agg_bigint((F.col("value") * 100).cast("long"), size).alias("prices")))


def span_quartiles(summaries: DataFrame, regions: Collection[str | None] | None = None, size: int = SIZE) -> DataFrame:
    """Quartiles per category name and span of years, for every two years in which it has prices in ``regions``.

    None among the regions stands for national quotes; ``regions=None`` takes all.
    """
    if regions is not None:
        named = F.col("region_code").isin([r for r in regions if r is not None])
        summaries = summaries.where((named | F.col("region_code").isNull()) if None in regions else named)
    years = summaries.groupBy("food_category", "year").agg(F.sum("n_quotes").alias("n"),
                                                           F.kll_merge_agg_bigint("prices", size).alias("prices"))
    starts = years.groupBy("food_category").agg(F.collect_set("year").alias("starts"))
    spans = (years.join(starts, "food_category")
             .select("food_category", "year", "n", "prices", F.explode("starts").alias("from_year"))
             .where(F.col("from_year") <= F.col("year")))
    since = (Window.partitionBy("food_category", "from_year").orderBy("year")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = spans.select("food_category", "from_year", F.col("year").alias("to_year"), F.sum("n").over(since).alias("n_quotes"),
                          F.kll_merge_agg_bigint("prices", size).over(since).alias("prices"))
    found = merged.withColumn("found", F.kll_sketch_get_quantile_bigint("prices", F.array(*map(F.lit, QUARTILES.values()))))
    return found.select("food_category", "from_year", "to_year", "n_quotes", *[
        (F.col("found")[k].cast("decimal(18,0)") / 100).cast("decimal(18,2)").alias(name) for k, name in enumerate(QUARTILES)])
