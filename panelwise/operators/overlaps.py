"""Price quotes whose survey periods overlap, without pairing quotes.

Quotes of one category and region share few different periods, however many they are.
So quotes are first brought together per period and summed up there: their number, and
their lowest and highest value.  Overlaps are then found between periods, each against
those that start in the same or an earlier stretch of time, and every quote adds the sums
of the other periods that overlap its own to what the others of its own period say.

Quotes travel once, to their period, and are sorted there, copies side by side.  Nothing is
gathered while they are read, so a task holds no more than its share of the periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH_DAYS = 28


CELL = ["category_code", "region", "national"]
PERIOD = ["first", "last"]


def _stretch(day: str) -> Column:
    """The stretch of time that ``day`` lies in."""
    return F.floor(F.unix_date(day) / STRETCH_DAYS)


def _other_periods(quotes: DataFrame) -> DataFrame:
    """Number, lowest and highest value of the quotes of all other periods that overlap a period of the same cell."""
    periods = quotes.groupBy(*CELL, *PERIOD).agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))

    # Two periods overlap in the stretch in which the later one of them starts.
    spread = periods.withColumn("stretch", F.explode(F.sequence(_stretch("first"), _stretch("last"))))
    others = spread.select(*CELL, "stretch", *[F.col(c).alias(f"other_{c}") for c in (*PERIOD, "n", "low", "high")])
    return (spread.select(*CELL, "stretch", *PERIOD).join(others, [*CELL, "stretch"])
            .where(F.expr("first <= other_last and other_first <= last and not (first = other_first and last = other_last)")
                   & (F.col("stretch") == F.greatest(_stretch("first"), _stretch("other_first"))))
            .groupBy(*CELL, *PERIOD)
            .agg(F.sum("other_n").alias("n"), F.min("other_low").alias("low"), F.max("other_high").alias("high")))


def overlapping_surveys(food_prices: DataFrame) -> DataFrame:
    """Quotes that overlap others of their category and region: how many, and the lowest and highest value among those.

    Periods overlap if they share a calendar day.  Quotes without a category or with
    missing or reversed dates take no part; copies count once.
    """
    # National quotes have no region; they get a cell of their own, whose columns are never null.
    # Null dates are ruled out here for all steps below, so that these share one pass over the quotes.
    quotes = (food_prices.where(F.col("category_code").isNotNull() & (F.col("date_to") >= F.col("date_from")))
              .select("price_id", "category_code", F.coalesce("region_code", F.lit("")).alias("region"), F.isnull("region_code").alias("national"),
                      F.to_date("date_from").alias("first"), F.to_date("date_to").alias("last"), "value")
              .where(F.col("first").isNotNull() & F.col("last").isNotNull()))

    by_value = Window.partitionBy(*CELL, *PERIOD).orderBy(F.col("value").asc_nulls_last(), "price_id")
    quote = F.struct("value", "price_id")
    quotes = quotes.withColumn("copy", F.lag(quote).over(by_value).eqNullSafe(quote)).where(~F.col("copy")).drop("copy")

    # In the order of values, the lowest of the later quotes is the next one.
    before, whole = by_value.rowsBetween(Window.unboundedPreceding, -1), by_value.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.lead("value").over(by_value)
    within = quotes.select("price_id", *CELL, *PERIOD, (F.count(F.lit(1)).over(whole) - 1).alias("n_within"),
                           F.least(F.min("value").over(before), following).alias("low_within"),
                           F.greatest(F.max("value").over(before), F.when(following.isNotNull(), F.max("value").over(whole))).alias("high_within"))

    return (within.join(_other_periods(quotes), [*CELL, *PERIOD], "left")
            .select("price_id", (F.col("n_within") + F.coalesce("n", F.lit(0))).alias("n_overlaps"),
                    F.least("low_within", "low").alias("lowest_value"), F.greatest("high_within", "high").alias("highest_value"))
            .where(F.col("n_overlaps") > 0))
