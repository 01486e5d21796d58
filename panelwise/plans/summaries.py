"""A store of price summaries that grows with each load of quotes and answers without them.

Layout: ``<store>/load=<name>/`` holds the summaries of one load's quotes.  A load reads
its own quotes only and writes a folder of its own, so a repeated load replaces itself
and loads may come in any order.  Answers merge the summaries of all loads; once there
are very many, :func:`merge_loads` stores them as one.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators import price_summaries
from panelwise.sources.sinks import store


def add_load(quotes: DataFrame, food_categories: DataFrame, root: str, load: str) -> None:
    """Add the quotes of one load to the store at ``root``, replacing an earlier load of that name."""
    store(price_summaries.summarise_prices(quotes, food_categories), f"{root}/load={load}")


def stored_summaries(spark: SparkSession, root: str) -> DataFrame:
    """All summaries in the store at ``root``, one or more per category name, region and year."""
    return spark.read.schema(price_summaries.SUMMARY).parquet(f"{root}/load=*")


def merge_loads(spark: SparkSession, root: str, out: str) -> None:
    """Write a new store at ``out`` that holds everything in ``root`` as a single load."""
    merged = stored_summaries(spark, root).groupBy("food_category", "region_code", "year").agg(
        F.sum("n_quotes").alias("n_quotes"), F.kll_merge_agg_bigint("prices", price_summaries.SIZE).alias("prices"))
    store(merged, f"{out}/load=merged")


def price_quartiles(spark: SparkSession, root: str, regions: Collection[str | None] | None = None) -> DataFrame:
    """Quartiles of prices per category name and span of years, from the store at ``root`` alone."""
    return price_summaries.span_quartiles(stored_summaries(spark, root), regions)
