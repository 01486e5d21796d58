"""Running annual means and late-quote alerts with Structured Streaming.

Facts arrive as Parquet files in a folder.  The stream joins each micro-batch
to a static dimension (broadcast by Spark when its files are small), keeps exact sums and counts per (entity, year) in
Spark's state store (no watermark: a quote is never dropped for arriving
late; the state is bounded by entities times years) and, after every batch,
rewrites the result table from the full state in ``complete`` mode.

Restart safety: offsets and state live in the checkpoint folder, and each
batch's write replaces the result table as a whole (``foreachBatch`` with
overwrite), so replaying a batch after a crash rewrites the same rows: nothing
is lost or counted twice.  Because sums and counts are associative, the final
table does not depend on arrival order or batch sizes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelwise.functions.numeric import mean_decimal
from panelwise.operators.panel import AVERAGE_WAGE, PHYSICAL_PERSONS, quote_year
from panelwise.operators.quotes import late_cutoff
from panelwise.sources.sinks import store
from panelwise.sources.tables import FOOD_PRICES, PAYROLL


def fact_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``glob``) as a stream."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def run_complete(agg: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                 available_now: bool) -> StreamingQuery:
    """Start a query that hands the whole result of ``agg`` to ``on_batch`` after every micro-batch."""
    w = (agg.writeStream.outputMode("complete").foreachBatch(on_batch)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def price_state(quotes: DataFrame, food_categories: DataFrame, *extra_keys: Column) -> DataFrame:
    """Streaming sums and counts of quotes per category name, year and ``extra_keys``."""
    cats = food_categories.select(F.col("code").alias("category_code"), F.col("name").alias("food_category"))
    return (quotes.join(cats, "category_code")
            .groupBy("food_category", quote_year().alias("year"), *extra_keys)
            .agg(F.sum("value").alias("value_sum"), F.count("value").alias("n_quotes")))


def _price_result(state: DataFrame) -> DataFrame:
    return state.select("food_category", "year", "n_quotes",
                        mean_decimal("value_sum", "n_quotes", 2, 2).alias("avg_price"))


def start_annual_prices(spark: SparkSession, folder: str, food_categories: DataFrame, out: str,
                        checkpoint: str, glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Keep ``out`` equal to the mean price per category name and year of every quote seen so far."""
    quotes = fact_stream(spark, folder, FOOD_PRICES, glob, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        store(_price_result(batch), out)

    return run_complete(price_state(quotes, food_categories), write, checkpoint, available_now)


def start_annual_wages(spark: SparkSession, folder: str, industry_branches: DataFrame, out: str,
                       checkpoint: str, glob: str | None = None, max_files_per_trigger: int | None = None,
                       available_now: bool = True, value_type: int = AVERAGE_WAGE,
                       calculation: int = PHYSICAL_PERSONS) -> StreamingQuery:
    """Keep ``out`` equal to the mean wage per industry name and year of every report seen so far."""
    reports = fact_stream(spark, folder, PAYROLL, glob, max_files_per_trigger)
    inds = industry_branches.select(F.col("code").alias("industry_branch_code"), F.col("name").alias("industry"))
    agg = (reports.where((F.col("value_type_code") == value_type) & (F.col("calculation_code") == calculation))
           .join(inds, "industry_branch_code")
           .groupBy("industry", F.col("payroll_year").alias("year"))
           .agg(F.sum("value").alias("value_sum"), F.count("value").alias("n_reports")))

    def write(batch: DataFrame, batch_id: int) -> None:
        store(batch.select("industry", "year", "n_reports",
                           mean_decimal("value_sum", "n_reports", 2, 0).alias("avg_wages")), out)

    return run_complete(agg, write, checkpoint, available_now)


def late_quote_alerts(state: DataFrame) -> DataFrame:
    """Per category and closed year: each month whose late quotes moved the mean price.

    ``state`` has sums and counts by category name, year and ``arrived``, the month in
    which late quotes arrived (null for quotes that were on time).  A month's late
    quotes are judged against the mean of the on-time quotes and of late ones from
    earlier months, so on-time quotes never count towards a shift.
    """
    by_month = Window.partitionBy("food_category", "year").orderBy(F.col("arrived").asc_nulls_first())
    before = by_month.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = state.select("food_category", "year", "arrived", F.col("n_quotes").alias("new_late_quotes"),
                        *[F.sum(c).over(w).alias(f"{c}_{when}") for c in ("value_sum", "n_quotes")
                          for when, w in (("before", before), ("now", upto))])
    means = sums.withColumns({
        "prev_avg_price": mean_decimal("value_sum_before", "n_quotes_before", 2, 2),
        "avg_price": mean_decimal("value_sum_now", "n_quotes_now", 2, 2)})
    return (means.where(F.col("arrived").isNotNull() & (F.col("avg_price") != F.col("prev_avg_price")))
            .select("food_category", "year", "arrived", "prev_avg_price", "avg_price", "new_late_quotes",
                    (F.col("avg_price") - F.col("prev_avg_price")).cast("decimal(18,2)").alias("shift")))


def start_late_quote_alerts(spark: SparkSession, folder: str, food_categories: DataFrame, out: str,
                            checkpoint: str, glob: str | None = None,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Keep ``out`` equal to the alerts that all quotes seen so far give rise to.

    A year is closed from 1 February of the next year on; a late quote is one
    reported after that.  The state keeps late quotes by the month of their arrival,
    so alerts depend on when quotes were reported, and not on how they are spread
    over files and batches.
    """
    quotes = fact_stream(spark, folder, FOOD_PRICES, glob, max_files_per_trigger)
    late = F.col("reported_at") >= late_cutoff(quote_year())
    month = F.when(late, F.trunc("reported_at", "month")).alias("arrived")

    def write(batch: DataFrame, batch_id: int) -> None:
        store(late_quote_alerts(batch), out)

    return run_complete(price_state(quotes, food_categories, month), write, checkpoint, available_now)
