"""Which price was known at a given moment: an as-of join of wage reports to price quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.numeric import ratio_units, to_double
from panelwise.functions.text import starts_with_any
from panelwise.operators.panel import AVERAGE_WAGE, PHYSICAL_PERSONS
from panelwise.operators.purchasing import MILK_AND_BREAD

QUOTE = ["date_from", "reported_at", "price_id", "value"]


def prices_known_at_report(regional_payroll: DataFrame, food_prices: DataFrame, food_categories: DataFrame,
                           foods: Sequence[str] = MILK_AND_BREAD) -> DataFrame:
    """For each regional wage report and food: the latest price known in its region when the report arrived.

    Reports and quotes are never paired.  Both are placed on one time line per region
    and food, on which the best quote so far is carried forward.  The time line is cut
    into days: the best quote of all earlier days comes from one row per day, and only
    the quotes of a report's own day are looked at one by one.  So no task holds a
    whole region, however many quotes it has.
    """
    names = food_categories.where(starts_with_any("name", foods)).select(F.col("code").alias("category_code"),
                                                                            F.col("name").alias("food_category"))
    line, day = ["region_code", "food_category"], F.to_date("reported_at").alias("day")
    quotes = (food_prices.where(F.col("value") > 0).join(names, "category_code")
              .groupBy(*line, "reported_at").agg(F.max(F.struct(*QUOTE)).alias("quote"))
              .select(*line, day, "reported_at", "quote", F.lit(None).cast("long").alias("report_id"),
                      F.lit(None).cast("decimal(18,2)").alias("wage")))
    reports = (regional_payroll.where((F.col("value_type_code") == AVERAGE_WAGE) & (F.col("calculation_code") == PHYSICAL_PERSONS)
                                      & F.col("value").isNotNull())
               .select("report_id", "region_code", "reported_at", F.col("value").alias("wage")).distinct()
               .select("region_code", F.explode(names.agg(F.collect_set("food_category")).scalar()).alias("food_category"), day, "reported_at", "report_id", "wage"))

    before = Window.partitionBy(*line).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (quotes.select(*line, "day", "quote").unionByName(reports.select(*line, "day"), allowMissingColumns=True)
            .groupBy(*line, "day").agg(F.max("quote").alias("best"))
            .select(F.col("region_code").alias("region"), F.col("food_category").alias("food"), F.col("day").alias("of_day"),
                    F.max("best").over(before).alias("earlier")))
    today = Window.partitionBy(*line, "day").orderBy("reported_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = (quotes.unionByName(reports, allowMissingColumns=True)
             .withColumn("today", F.max("quote").over(today)).where(F.col("report_id").isNotNull())
             .join(days, F.col("region_code").eqNullSafe(F.col("region")) & (F.col("food_category") == F.col("food"))
                   & (F.col("day") == F.col("of_day")))
             .withColumn("known", F.greatest("today", "earlier")))
    return known.select("report_id", "food_category", "wage", "known.price_id", F.col("known.value").alias("price"),
                        to_double(ratio_units("wage", "known.value", 2), 2).alias("units_per_wage"))
