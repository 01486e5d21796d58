"""Merge newly arrived facts into a stored primary panel instead of rebuilding it.

Means cannot be merged from rounded means, so the store keeps, beside the
panel, the exact sums and counts per (code, year) and the years each fact
table has seen.  These are code-by-year sized, however many facts arrive.

Layout under the store folder::

    commits/             one row per merged batch: version, batch_id
    v=<n>/batch_*         cells of batch n alone
    v=<n>/price_cells    category_code, year, value_sum, value_n, n_rows
    v=<n>/wage_cells     industry_branch_code, payroll_year, value_sum, value_n, n_rows
    v=<n>/years          source ('prices' | 'payroll'), year_id
    v=<n>/panel          the primary panel after batch n

A merge writes version n+1 completely and then appends its row to
``commits``; a version without a commit row is ignored, so a merge is all or
nothing.  A batch id already in ``commits`` is skipped, so re-running a merged
batch changes nothing.  Only the (entity, year) rows a batch touches, and the
rows of years that just became common, are recomputed; every other row is
carried over unchanged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators import panel
from panelwise.sources.sinks import read_stored, store

PRICE_CELLS = "category_code bigint, year int, value_sum decimal(28,2), value_n bigint, n_rows bigint"
WAGE_CELLS = ("industry_branch_code string, payroll_year int, value_sum decimal(28,2), "
              "value_n bigint, n_rows bigint")
YEARS = "source string, year_id int"
PANEL = ("food_category string, price_volume double, price_unit string, avg_price decimal(18,2), "
         "year_id int, industry string, avg_wages decimal(18,0)")


def _commits(spark: SparkSession, root: str) -> DataFrame:
    """Version and batch id of every merge; only a missing folder means that there were none."""
    schema = "version int, batch_id string"
    try:
        return spark.read.schema(schema).parquet(f"{root}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def current_version(spark: SparkSession, root: str) -> int | None:
    """The latest committed version of the store at ``root``, or None for an empty store."""
    return _commits(spark, root).agg(F.max("version")).first()[0]


def stored_panel(spark: SparkSession, root: str) -> DataFrame:
    """The primary panel of the latest committed version."""
    v = current_version(spark, root)
    if v is None:
        return spark.createDataFrame([], PANEL)
    return spark.read.schema(PANEL).parquet(f"{root}/v={v}/panel")


def _stored(df: DataFrame, path: str) -> DataFrame:
    store(df, path)
    return read_stored(df.sparkSession, path, df)


def _sum_cells(cells: DataFrame, keys: list[str]) -> DataFrame:
    return cells.groupBy(*keys).agg(
        F.sum("value_sum").cast("decimal(28,2)").alias("value_sum"),
        F.sum("value_n").cast("long").alias("value_n"),
        F.sum("n_rows").cast("long").alias("n_rows"))


def _common(years: DataFrame) -> DataFrame:
    p = years.where(F.col("source") == "prices").select("year_id").distinct()
    w = years.where(F.col("source") == "payroll").select("year_id").distinct()
    return p.join(w, "year_id", "left_semi")


def merge_batch(spark: SparkSession, root: str, batch_id: str, food_prices: DataFrame, payroll: DataFrame,
                food_categories: DataFrame, industry_branches: DataFrame) -> DataFrame:
    """Merge one batch of quotes and payroll reports into the store at ``root``; returns the new panel."""
    if not _commits(spark, root).where(F.col("batch_id") == batch_id).isEmpty():
        return stored_panel(spark, root)
    old_v = current_version(spark, root)
    new_v = 0 if old_v is None else old_v + 1

    def old(name: str, schema: str) -> DataFrame:
        if old_v is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{root}/v={old_v}/{name}")

    # The batch is read once: cells that cover each of its rows also give its years and the keys it touches.
    base = f"{root}/v={new_v}"
    b_price = _stored(panel.price_cells(food_prices), f"{base}/batch_price_cells")
    b_payroll = _stored(panel.measure_cells(payroll), f"{base}/batch_payroll_cells")
    b_wage = panel.measure_of(b_payroll)
    b_years = (b_price.select(F.lit("prices").alias("source"), F.col("year").alias("year_id"))
               .unionByName(b_payroll.select(F.lit("payroll").alias("source"), F.col("payroll_year").alias("year_id")))
               .distinct())

    o_price, o_wage, o_years, o_panel = (old("price_cells", PRICE_CELLS), old("wage_cells", WAGE_CELLS),
                                         old("years", YEARS), old("panel", PANEL))
    n_price = _sum_cells(o_price.unionByName(b_price), ["category_code", "year"])
    n_wage = _sum_cells(o_wage.unionByName(b_wage), ["industry_branch_code", "payroll_year"])
    n_years = o_years.unionByName(b_years).distinct()

    store(n_price, f"{base}/price_cells")
    store(n_wage, f"{base}/wage_cells")
    store(n_years, f"{base}/years")
    n_price = spark.read.schema(PRICE_CELLS).parquet(f"{base}/price_cells")
    n_wage = spark.read.schema(WAGE_CELLS).parquet(f"{base}/wage_cells")
    n_years = spark.read.schema(YEARS).parquet(f"{base}/years")

    common = _common(n_years)
    newly = common.join(_common(o_years), "year_id", "left_anti")
    # keys whose rows change: cells the batch touched in a common year, and every row of a newly common year
    t_price = (panel.name_prices(b_price.withColumnRenamed("year", "year_id"), food_categories)
               .select("food_category", "year_id")
               .join(F.broadcast(common), "year_id", "left_semi"))
    t_wage = (panel.name_industries(b_wage.withColumnRenamed("payroll_year", "year_id"), industry_branches)
              .select("industry", "year_id")
              .join(F.broadcast(common), "year_id", "left_semi"))
    prices = panel.prices_from_cells(n_price, food_categories, common)
    wages = panel.wages_from_cells(n_wage, industry_branches, common)
    touched_p = t_price.unionByName(prices.join(F.broadcast(newly), "year_id", "left_semi")
                                    .select("food_category", "year_id")).distinct()
    touched_w = t_wage.unionByName(wages.join(F.broadcast(newly), "year_id", "left_semi")
                                   .select("industry", "year_id")).distinct()

    old_prices = panel.price_rows(o_panel).join(touched_p, ["food_category", "year_id"], "left_anti")
    old_wages = panel.wage_rows(o_panel).join(touched_w, ["industry", "year_id"], "left_anti")
    new_prices = prices.join(touched_p, ["food_category", "year_id"], "left_semi")
    new_wages = wages.join(touched_w, ["industry", "year_id"], "left_semi")
    merged = panel.stack_panel(old_prices.unionByName(new_prices), old_wages.unionByName(new_wages))
    store(merged, f"{base}/panel")

    spark.createDataFrame([(new_v, batch_id)], "version int, batch_id string").write.mode("append").parquet(
        f"{root}/commits")
    return spark.read.schema(PANEL).parquet(f"{base}/panel")
