"""How later facts and cleaning change the panel: vintages of it, and a cleaned copy beside the raw one.

A vintage is the panel as it stood when a year was closed.  Facts are reduced once,
to cells that also carry the first vintage in which they count; a vintage then adds
up the cells that had arrived by its close.  Cells are bounded by codes, years and
arrival years, so no vintage reads the facts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.operators import growth, panel

VINTAGE = ["vintage"]


def first_vintage(reported_at: str = "reported_at") -> Column:
    """The first year whose close, 1 May of the next year, comes after the report."""
    at = F.col(reported_at)
    return (F.year(at) - F.when(F.month(at) < 5, 1).otherwise(0)).alias("arrival")


def vintage_panels(price_cells: DataFrame, measure_cells: DataFrame, food_categories: DataFrame,
                   industry_branches: DataFrame) -> DataFrame:
    """The primary panel of every common year's vintage, told apart by ``vintage``.

    Both kinds of cells carry :func:`first_vintage` as ``arrival``.  Each vintage has
    the common years of what had arrived by then.
    """
    priced = price_cells.select(F.col("year").alias("year_id")).distinct()
    closes = panel.common_years_of(priced, measure_cells).withColumnRenamed("year_id", "vintage")
    last = closes.agg(F.max("vintage")).scalar()

    def seen(cells: DataFrame) -> DataFrame:
        later = F.when(F.col("arrival") <= last, F.sequence("arrival", last))
        return cells.select("*", F.explode(later).alias("vintage")).join(F.broadcast(closes), "vintage", "left_semi")

    quotes, reports = seen(price_cells), seen(measure_cells)
    priced = quotes.select("vintage", F.col("year").alias("year_id")).distinct()
    years = panel.common_years_of(priced, reports, VINTAGE)
    return panel.stack_panel(
        panel.prices_from_cells(quotes, food_categories, years, VINTAGE),
        panel.wages_from_cells(panel.measure_of(reports), industry_branches, years, VINTAGE), VINTAGE)


def gap_revisions(panels: DataFrame, final_gaps: DataFrame) -> DataFrame:
    """Each vintage's price-wage gaps beside the final ones, and how far they were revised."""
    gaps = growth.price_wage_gap(panel.price_rows(panels, VINTAGE), panel.wage_rows(panels, VINTAGE), sort=False, by=VINTAGE)
    final = final_gaps.select("year_id", F.col("gap_pp").alias("final_gap_pp"))
    return (gaps.join(final, "year_id", "left")
            .select("vintage", "year_id", "wage_index_pct", "price_index_pct", "gap_pp", "final_gap_pp",
                    growth.index_difference("final_gap_pp", "gap_pp").alias("revision_pp")))


def compare_panels(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Mean price or wage of every entity and year in both panels, and the change in percent of the raw mean.

    An entity-year found in one panel only has a null mean for the other.
    """
    keys = ["food_category", "industry", "year_id"]
    mean = F.coalesce("avg_price", F.col("avg_wages").cast("decimal(18,2)"))
    none = F.lit(None).cast("decimal(18,2)")
    both = (raw.select(*keys, mean.alias("raw"), none.alias("clean"))
            .unionByName(clean.select(*keys, none.alias("raw"), mean.alias("clean"))))
    return (both.groupBy(*keys).agg(F.max("raw").alias("raw_mean"), F.max("clean").alias("clean_mean"))
            .withColumn("change_pct", growth.change_pct("clean_mean", "raw_mean", 2)))
