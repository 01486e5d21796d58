"""Validation of raw facts and checks of the stored panel.

Rules are plain column predicates evaluated in order with ``CASE WHEN``, so the
first rule a row breaks is its reason.  Repeated rows (same id) are exact
copies, so validation runs on the rows first and deduplication by id happens
once, on the rows that survive each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.operators.panel import (
    AVERAGE_WAGE,
    CZK,
    EMPLOYEE_COUNT,
    THOUSANDS_OF_PERSONS,
    quote_year,
)


def _first_reason(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, broken in rules:
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr


def _known(df: DataFrame, key: str, dim: DataFrame, dim_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's ``key`` exists in the dimension.

    Spark broadcasts the dimension's codes when its files are small and joins by
    sort-merge otherwise.
    """
    codes = dim.select(F.col(dim_key).alias(key)).distinct().withColumn(flag, F.lit(True))
    return (df.join(codes, key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def price_quote_reasons(food_prices: DataFrame, food_categories: DataFrame) -> DataFrame:
    """Every quote with ``reason``: the first validation rule it breaks, NULL if valid."""
    q = _known(food_prices, "category_code", food_categories, "code", "_known")
    rules = [
        ("null_value", F.col("value").isNull()),
        ("non_positive_value", F.col("value") <= 0),
        ("missing_category", F.col("category_code").isNull()),
        ("unknown_category", ~F.col("_known")),
        ("dates_reversed", F.col("date_to").isNotNull() & (F.col("date_to") < F.col("date_from"))),
    ]
    return q.withColumn("reason", _first_reason(rules)).drop("_known")


def price_quote_rejects(food_prices: DataFrame, food_categories: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct price_id breaking a rule, with the first rule broken."""
    r = price_quote_reasons(food_prices, food_categories).where(F.col("reason").isNotNull())
    return r.select("price_id", "reason").dropDuplicates(["price_id"])


def valid_price_quotes(food_prices: DataFrame, food_categories: DataFrame) -> DataFrame:
    """Valid quotes, each price_id once, all columns unchanged plus ``year``."""
    r = price_quote_reasons(food_prices, food_categories).where(F.col("reason").isNull())
    cols = [c for c in food_prices.columns]
    return r.select(*cols, quote_year().alias("year")).dropDuplicates(["price_id"])


def distinct_price_quotes(food_prices: DataFrame, food_categories: DataFrame) -> DataFrame:
    """What statistics need of the valid quotes, each once; copies collapse before they are shuffled."""
    r = price_quote_reasons(food_prices, food_categories).where(F.col("reason").isNull())
    return r.select("price_id", "category_code", "region_code", "date_from", "value").distinct()


def clean_price_quotes(food_prices: DataFrame, food_categories: DataFrame, outliers: DataFrame) -> DataFrame:
    """:func:`distinct_price_quotes` without those whose price_id is in ``outliers``."""
    return distinct_price_quotes(food_prices, food_categories).join(outliers, "price_id", "left_anti")


def payroll_reasons(payroll: DataFrame, industry_branches: DataFrame) -> DataFrame:
    """Every payroll report with ``reason``: the first validation rule it breaks, NULL if valid."""
    p = _known(payroll, "industry_branch_code", industry_branches, "code", "_known")
    vt, unit = F.col("value_type_code"), F.col("unit_code")
    rules = [
        ("null_value", F.col("value").isNull()),
        ("negative_value", F.col("value") < 0),
        ("unknown_industry", F.col("industry_branch_code").isNotNull() & ~F.col("_known")),
        ("unit_mismatch", ((vt == AVERAGE_WAGE) & (unit != CZK))
         | ((vt == EMPLOYEE_COUNT) & (unit != THOUSANDS_OF_PERSONS))),
    ]
    return p.withColumn("reason", _first_reason(rules)).drop("_known")


def payroll_rejects(payroll: DataFrame, industry_branches: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct payroll_id breaking a rule, with the first rule broken."""
    r = payroll_reasons(payroll, industry_branches).where(F.col("reason").isNotNull())
    return r.select("payroll_id", "reason").dropDuplicates(["payroll_id"])


def valid_payroll(payroll: DataFrame, industry_branches: DataFrame) -> DataFrame:
    """Valid payroll reports, each payroll_id once, columns unchanged."""
    r = payroll_reasons(payroll, industry_branches).where(F.col("reason").isNull())
    return r.select(*payroll.columns).dropDuplicates(["payroll_id"])


def year_coverage(food_prices: DataFrame, payroll: DataFrame, economies: DataFrame) -> DataFrame:
    """Per year found in any source: quote rows, payroll rows, GDP rows, and whether the year is common."""
    q = food_prices.groupBy(quote_year().alias("year")).agg(F.count(F.lit(1)).alias("n_quotes"))
    w = payroll.groupBy(F.col("payroll_year").alias("year")).agg(F.count(F.lit(1)).alias("n_payroll"))
    g = economies.groupBy("year").agg(F.count("gdp").alias("n_gdp"))
    allr = q.join(w, "year", "full").join(g, "year", "full")
    n = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_quotes", "n_payroll", "n_gdp")]
    out = allr.select("year", *n)
    return out.select("*", ((F.col("n_quotes") > 0) & (F.col("n_payroll") > 0)).alias("is_common"))


def primary_panel_checks(primary: DataFrame, years: DataFrame) -> DataFrame:
    """Violations of the primary panel's invariants, one row per check (0 when clean)."""
    food, ind = F.col("food_category"), F.col("industry")
    dup_food = (primary.where(food.isNotNull()).groupBy("food_category", "year_id")
                .agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1).agg(F.sum("c").alias("v")))
    dup_ind = (primary.where(ind.isNotNull()).groupBy("industry", "year_id")
               .agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1).agg(F.sum("c").alias("v")))
    row_checks = primary.join(F.broadcast(years.withColumn("_common", F.lit(True))), "year_id", "left").agg(
        F.sum(F.when(food.isNull() & ind.isNull(), 1).otherwise(0)).alias("no_entity"),
        F.sum(F.when(food.isNotNull() & ind.isNotNull(), 1).otherwise(0)).alias("two_entities"),
        F.sum(F.when(F.col("_common").isNull(), 1).otherwise(0)).alias("not_common_year"))

    def v(df: DataFrame, c: str) -> Column:
        return F.coalesce(df.select(F.col(c).cast("long")).scalar(), F.lit(0)).cast("long")

    checks = [
        ("duplicate_food_year", v(dup_food, "v")),
        ("duplicate_industry_year", v(dup_ind, "v")),
        ("no_entity", v(row_checks, "no_entity")),
        ("two_entities", v(row_checks, "two_entities")),
        ("not_common_year", v(row_checks, "not_common_year")),
    ]
    spark = primary.sparkSession
    names = spark.createDataFrame([(n,) for n, _ in checks], "check string")
    return names.select("check", F.coalesce(*[F.when(F.col("check") == n, c) for n, c in checks])
                        .alias("violations"))
