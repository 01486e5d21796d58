"""Watch how reports arrive: regions that fall silent, and bursts of reports.

Both streams judge reports by when they were reported, not by the micro-batch that
brought them.  They keep what is needed to place a straggler correctly however late it
comes, so results depend neither on the order of files nor on batch sizes.  Each batch
replaces the result table as a whole; replaying one after a crash changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelwise.operators.payroll_stats import late_report
from panelwise.sources.sinks import store
from panelwise.sources.tables import FOOD_PRICES, REGIONAL_PAYROLL
from panelwise.streaming.annual import fact_stream, run_complete

SILENCE_DAYS = 28
BURST_GAP_DAYS = 7


def days(n: int) -> Column:
    """An interval of ``n`` days."""
    return F.make_dt_interval(F.lit(n))


def signs_of_life(quotes: DataFrame, silence: int = SILENCE_DAYS) -> DataFrame:
    """First and last report of each region per period of ``silence`` days.

    No silence fits into one period, so these rows show every silence.  Their number is
    bounded by regions and the calendar, however many quotes arrive.
    """
    period = F.floor(F.unix_date(F.to_date("reported_at")) / silence).alias("period")
    return quotes.groupBy("region_code", period).agg(F.min("reported_at").alias("first_at"), F.max("reported_at").alias("last_at"))


def silences(signs: DataFrame, silence: int = SILENCE_DAYS) -> DataFrame:
    """Each time that a region sent nothing for more than ``silence`` days.

    The newest report of any region tells the time, so a region that stays silent is
    noticed as soon as others have gone on for long enough.
    """
    region = Window.partitionBy("region_code").orderBy("period")
    now = signs.agg(F.max("last_at")).scalar()
    return (signs.select("region_code", F.col("last_at").alias("last_report_at"), (F.col("last_at") + days(silence)).alias("alert_at"),
                         F.coalesce(F.lead("first_at").over(region), now).alias("next_at"))
            .where(F.col("next_at") > F.col("alert_at")).drop("next_at"))


def start_silent_regions(spark: SparkSession, folder: str, out: str, checkpoint: str, glob: str | None = None,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep ``out`` equal to the silences that the quotes seen so far show; each batch of files may raise alerts."""
    quotes = fact_stream(spark, folder, FOOD_PRICES, glob, max_files_per_trigger)
    return run_complete(signs_of_life(quotes), lambda batch, _: store(silences(batch), out), checkpoint, available_now)


def report_bursts(reports: DataFrame, gap: int = BURST_GAP_DAYS) -> DataFrame:
    """Runs of reports of one region in which each arrives less than ``gap`` days after the one before.

    Late reports form runs of their own; copies of a report count once.
    """
    # A session window also takes in a report exactly at its end.
    burst = F.session_window("reported_at", f"{gap * 86_400 - 1} seconds 999999 microseconds").alias("burst")
    return (reports.dropDuplicates(["report_id"])
            .groupBy("region_code", late_report().alias("late"), burst)
            .agg(F.min("reported_at").alias("first_at"), F.max("reported_at").alias("last_at"), F.count(F.lit(1)).alias("n_reports"))
            .select("region_code", "late", "first_at", "last_at", "n_reports"))


def start_report_bursts(spark: SparkSession, folder: str, out: str, checkpoint: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep ``out`` equal to the bursts of all reports seen so far."""
    reports = fact_stream(spark, folder, REGIONAL_PAYROLL, glob, max_files_per_trigger)
    return run_complete(report_bursts(reports), lambda batch, _: store(batch, out), checkpoint, available_now)
