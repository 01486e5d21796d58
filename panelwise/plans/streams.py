"""Streaming jobs over a folder of source tables.

Each job streams one fact table's files from the folder, runs until every
file present has been processed (``availableNow``), and returns the table it
keeps current.  Output and checkpoint default to fresh folders under the
session's ``spark.checkpoint.dir``; pass the same ``out`` and ``checkpoint``
again to resume a stopped stream where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwise.sources.sinks import fresh_location
from panelwise.sources.tables import load_tables, table_pattern
from panelwise.streaming import annual, arrivals


def _locations(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = fresh_location(spark, name) if out is None or checkpoint is None else None
    return out or f"{base}/table", checkpoint or f"{base}/checkpoint"


def annual_prices_stream(spark: SparkSession, root: str, out: str | None = None,
                         checkpoint: str | None = None, glob: str | None = None) -> DataFrame:
    """Mean price per category name and year, kept current while quote files arrive in ``root``."""
    out, checkpoint = _locations(spark, "annual_prices_stream", out, checkpoint)
    q = annual.start_annual_prices(spark, table_pattern(root, "food_prices"), load_tables(spark, root).food_categories, out, checkpoint,
                                   glob=glob)
    q.awaitTermination()
    return spark.read.parquet(out)


def annual_wages_stream(spark: SparkSession, root: str, out: str | None = None,
                        checkpoint: str | None = None, glob: str | None = None) -> DataFrame:
    """Mean wage per industry name and year, kept current while payroll files arrive in ``root``."""
    out, checkpoint = _locations(spark, "annual_wages_stream", out, checkpoint)
    q = annual.start_annual_wages(spark, table_pattern(root, "payroll"), load_tables(spark, root).industry_branches, out, checkpoint,
                                  glob=glob)
    q.awaitTermination()
    return spark.read.parquet(out)


def late_quote_alerts_stream(spark: SparkSession, root: str, out: str | None = None,
                             checkpoint: str | None = None, glob: str | None = None) -> DataFrame:
    """Months in which late quotes moved the mean price of a closed year, found while quote files arrive in ``root``."""
    out, checkpoint = _locations(spark, "late_quote_alerts_stream", out, checkpoint)
    q = annual.start_late_quote_alerts(spark, table_pattern(root, "food_prices"), load_tables(spark, root).food_categories,
                                       out, checkpoint, glob=glob)
    q.awaitTermination()
    return spark.read.parquet(out)


def silent_region_alerts_stream(spark: SparkSession, root: str, out: str | None = None,
                                checkpoint: str | None = None, glob: str | None = None) -> DataFrame:
    """Regions that stopped reporting prices for more than four weeks, found while quote files arrive in ``root``."""
    out, checkpoint = _locations(spark, "silent_region_alerts_stream", out, checkpoint)
    arrivals.start_silent_regions(spark, table_pattern(root, "food_prices"), out, checkpoint, glob=glob).awaitTermination()
    return spark.read.parquet(out)


def report_bursts_stream(spark: SparkSession, root: str, out: str | None = None,
                         checkpoint: str | None = None, glob: str | None = None) -> DataFrame:
    """Bursts in which each region's payroll reports arrive, late ones apart, while report files arrive in ``root``."""
    out, checkpoint = _locations(spark, "report_bursts_stream", out, checkpoint)
    arrivals.start_report_bursts(spark, table_pattern(root, "regional_payroll"), out, checkpoint, glob=glob).awaitTermination()
    return spark.read.parquet(out)
