"""Jobs that store tables: panel builds, validated loads and the full study run.

Every job takes its input folder and an output location.  When the output
location is omitted, a fresh folder under the session's ``spark.checkpoint.dir``
is used (on a cluster the shared folder it names), or under the warehouse
folder when no checkpoint folder is set.  Stored tables also
cut the lineage: the full study run reads the facts once, stores both panels,
and answers every question from the stored copies.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators import growth, panel, quality, quotes, revisions
from panelwise.plans.study import Study
from panelwise.sources.sinks import export_csv, fresh_location, materialize, read_stored, store
from panelwise.sources.tables import load_tables

PRIMARY_TABLE = "primary_final"
SECONDARY_TABLE = "secondary_final"


def build_primary(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Build the primary panel from the source tables in ``root`` and store it at ``out``."""
    plan = Study.load(spark, root).build_primary()
    store(plan, out)
    return read_stored(spark, out, plan)


def build_secondary(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Store country, year and GDP of every economies row with a known GDP at ``out``."""
    sec = panel.secondary_panel(load_tables(spark, root).economies)
    store(sec, out)
    return read_stored(spark, out, sec)


def primary_final_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored primary panel (price rows and wage rows over common years)."""
    return build_primary(spark, root, out or fresh_location(spark, PRIMARY_TABLE))


def secondary_final_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored secondary table (country, year, GDP)."""
    return build_secondary(spark, root, out or fresh_location(spark, SECONDARY_TABLE))


def primary_panel_checks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and store the primary panel, then check its invariants on the stored rows."""
    study = Study.load(spark, root)
    plan = study.build_primary()
    out = out or fresh_location(spark, PRIMARY_TABLE)
    store(plan, out)
    return quality.primary_panel_checks(read_stored(spark, out, plan), study.years)


def panel_vintages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How the price-wage gap published at each year's close was revised since.

    Stores the panels of all vintages at ``out``, one folder each, replacing earlier copies.
    """
    t = load_tables(spark, root)
    out = out or fresh_location(spark, "panel_vintages")
    prices = materialize(panel.price_cells(t.food_prices, revisions.first_vintage()), "price_cells")
    reports = materialize(panel.measure_cells(t.payroll, revisions.first_vintage()), "payroll_cells")
    plan = revisions.vintage_panels(prices, reports, t.food_categories, t.industry_branches)
    store(plan.repartition("vintage"), out, partition_by=["vintage"])

    years = panel.common_years_of(prices.select(F.col("year").alias("year_id")).distinct(), reports)
    final = growth.price_wage_gap(panel.prices_from_cells(prices, t.food_categories, years),
                                  panel.wages_from_cells(panel.measure_of(reports), t.industry_branches, years), sort=False)
    return revisions.gap_revisions(read_stored(spark, out, plan), final)


def cleaned_panel_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How far each mean moves when the panel is built from valid facts without outliers.

    Stores the cleaned panel at ``out``, replacing an earlier copy.
    """
    t = load_tables(spark, root)
    out = out or fresh_location(spark, "cleaned_panel")
    outliers = quotes.price_outliers(t.food_prices, t.food_categories).select("price_id")
    clean = replace(t, food_prices=quality.clean_price_quotes(t.food_prices, t.food_categories, outliers),
                    payroll=quality.valid_payroll(t.payroll, t.industry_branches))
    plan = Study(clean).build_primary()
    store(plan, out)
    return revisions.compare_panels(Study(t).build_primary(), read_stored(spark, out, plan))


# ------------------------------------------------------------ validated loads

def _validated_load(reasons: DataFrame, id_col: str, year_col: str, columns: list[str], out: str) -> DataFrame:
    """Write every row once under ``out/rows``, valid and quarantined side by side, in one pass.

    Rows are range-partitioned by (year, id), so that each write task covers one
    or two year folders; copies of a row share both and collapse there, without a
    second shuffle.  ``out/rows/status=valid`` holds the valid rows by year;
    ``out/rows/status=quarantine`` the rejected rows with their ``reason``.  The
    write replaces the whole table, so a rerun or a restart after a stop adds
    nothing twice, and a repaired row leaves the quarantine.
    """
    tagged = (reasons.repartitionByRange(year_col, id_col).dropDuplicates([year_col, id_col])
              .withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")))
    store(tagged, f"{out}/rows", partition_by=["status", year_col])
    return read_stored(reasons.sparkSession, f"{out}/rows", tagged).where(F.col("status") == "valid").select(*columns)


def quarantine(spark: SparkSession, out: str, id_col: str) -> DataFrame:
    """The rejected rows of a validated load at ``out``: id and the first rule each breaks."""
    rows = spark.read.schema(f"{id_col} bigint, reason string, status string").parquet(f"{out}/rows")
    return rows.where(F.col("status") == "quarantine").select(id_col, "reason")


def ingest_price_quotes(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load quotes with the declared schema; valid rows by year and the quarantine, in one pass.

    See :func:`_validated_load` for the layout.  Returns the valid quotes, each
    price_id once, columns unchanged plus ``year``.
    """
    t = load_tables(spark, root)
    reasons = quality.price_quote_reasons(t.food_prices, t.food_categories).withColumn(
        "year", panel.quote_year())
    return _validated_load(reasons, "price_id", "year", [*t.food_prices.columns, "year"], out)


def ingest_payroll(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load payroll reports; valid rows by payroll_year and the quarantine, in one pass."""
    t = load_tables(spark, root)
    reasons = quality.payroll_reasons(t.payroll, t.industry_branches)
    return _validated_load(reasons, "payroll_id", "payroll_year", list(t.payroll.columns), out)


def price_quote_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validated, deduplicated quotes, stored by year."""
    return ingest_price_quotes(spark, root, out or fresh_location(spark, "price_quotes"))


def payroll_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validated, deduplicated payroll reports, stored by year."""
    return ingest_payroll(spark, root, out or fresh_location(spark, "payroll"))


# ------------------------------------------------------------ the whole study

EXPORTED = ("growth_vs_gdp", "growth_vs_prev_gdp")


def run_study(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Run the whole study: store both panels, then write every result set of the five questions.

    Layout under ``out``: ``primary_final/``, ``secondary_final/``,
    ``results/<name>/`` (Parquet) and ``export/<name>/`` (CSV with a header, for
    the regression spreadsheet).  Every folder is replaced as a whole, so a
    rerun after a stop gives complete output.  Returns one row per stored table
    or result set with the number of rows written.
    """
    primary = build_primary(spark, root, f"{out}/{PRIMARY_TABLE}")
    secondary = build_secondary(spark, root, f"{out}/{SECONDARY_TABLE}")
    study = Study(load_tables(spark, root), primary=primary, secondary=secondary)
    counts = [("primary_final_build", primary.count()), ("secondary_final_build", secondary.count())]
    for name, df in study.results().items():
        path = f"{out}/results/{name}"
        store(df, path)
        if name in EXPORTED:
            export_csv(df, f"{out}/export/{name}")
        counts.append((name, read_stored(spark, path, df).count()))
    return spark.createDataFrame(counts, "result string, row_count bigint").select(
        "result", F.col("row_count").cast("long"))


def growth_vs_prev_gdp(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Wage and price growth against the previous year's GDP growth.

    Also exports these rows and those with the same year's GDP growth as CSV files
    with a header line, to ``out/growth_vs_prev_gdp`` and ``out/growth_vs_gdp``.
    """
    out = out or fresh_location(spark, "export")
    study = Study.load(spark, root)
    lagged = materialize(study.growth_vs_gdp(1).coalesce(1), "growth_vs_prev_gdp")
    export_csv(study.growth_vs_gdp(0), f"{out}/growth_vs_gdp")
    export_csv(lagged, f"{out}/growth_vs_prev_gdp")
    return lagged


def study_full_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Counts of every stored table and result set of a full study run."""
    return run_study(spark, root, out or fresh_location(spark, "study"))
