"""Annual entity-by-year panels built from raw facts.

The two fact tables (food price quotes and payroll reports) are the only
source-sized inputs.  Each is reduced once, right after the scan, to one row
per (code, year) holding an exact decimal sum and a count: Spark runs this as a
partial hash aggregate in every scan task and shuffles only the partial rows,
so a hot code (one milk category carries about a tenth of all quotes) never
concentrates raw rows in one task.  Dimension joins, the common-year semi join
and the merge of codes that share a name then run on code-by-year sized data.

Means are exact: sum of unscaled values over a count, rounded half away from
zero once (see :mod:`panelwise.functions.numeric`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.functions.numeric import mean_decimal

AVERAGE_WAGE = 5958
EMPLOYEE_COUNT = 316
PHYSICAL_PERSONS = 100
FULL_TIME_EQUIVALENT = 200
CZK = 200
THOUSANDS_OF_PERSONS = 80403

PRIMARY_COLUMNS = ["food_category", "price_volume", "price_unit", "avg_price",
                   "year_id", "industry", "avg_wages"]


def quote_year(c: str = "date_from") -> Column:
    """Calendar year of a survey week, decided by its Monday."""
    return F.year(F.col(c))


# ---------------------------------------------------------------- cells

def price_cells(food_prices: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """Quotes reduced to (category_code, year, *extra_keys): ``value_sum``, ``value_n``, ``n_rows``.

    All rows count, repeats and null codes included; ``value_n`` counts non-null values.
    """
    keys = [F.col("category_code"), quote_year().alias("year"), *extra_keys]
    return food_prices.groupBy(*keys).agg(
        F.sum("value").alias("value_sum"),
        F.count("value").alias("value_n"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def roll_up_cells(cells: DataFrame) -> DataFrame:
    """Cells by (category_code, year) from cells with further keys; sums and counts add up exactly."""
    return cells.groupBy("category_code", "year").agg(*[F.sum(c).alias(c) for c in ("value_sum", "value_n", "n_rows")])


def name_prices(cells: DataFrame, food_categories: DataFrame) -> DataFrame:
    """Attach category names to price cells; null and unknown codes drop (inner join)."""
    cats = food_categories.select(F.col("code").alias("category_code"),
                                  F.col("name").alias("food_category"))
    return cells.join(cats, "category_code")


def merge_by_name(named: DataFrame, *keys: str) -> DataFrame:
    """Merge cells of codes sharing a name: sums and counts add up exactly."""
    return named.groupBy("food_category", *keys).agg(
        F.sum("value_sum").alias("value_sum"),
        F.sum("value_n").alias("value_n"),
        F.sum("n_rows").alias("n_rows"),
    )


def payroll_cells(payroll: DataFrame, value_type: int, calculation: int | None,
                  *extra_keys: str) -> DataFrame:
    """Payroll rows of one measure reduced to (industry_branch_code, payroll_year, *extra_keys).

    The measure filter reaches the Parquet scan.  ``calculation=None`` keeps every
    calculation basis and adds ``calculation_code`` to the keys.
    """
    rows = payroll.where(F.col("value_type_code") == value_type)
    keys = ["industry_branch_code", "payroll_year", *extra_keys]
    if calculation is None:
        keys.append("calculation_code")
    else:
        rows = rows.where(F.col("calculation_code") == calculation)
    return rows.groupBy(*keys).agg(
        F.sum("value").alias("value_sum"),
        F.count("value").alias("value_n"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def measure_cells(payroll: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """Every payroll report reduced to (value_type_code, calculation_code, industry_branch_code, payroll_year, *extra_keys).

    One pass over the reports serves every measure and the set of payroll years;
    select one measure with :func:`measure_of`.
    """
    return payroll.groupBy("value_type_code", "calculation_code", "industry_branch_code", "payroll_year", *extra_keys).agg(
        F.sum("value").alias("value_sum"),
        F.count("value").alias("value_n"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def measure_of(cells: DataFrame, value_type: int = AVERAGE_WAGE,
               calculation: int = PHYSICAL_PERSONS) -> DataFrame:
    """The cells of one payroll measure, shaped like :func:`payroll_cells`."""
    return (cells.where((F.col("value_type_code") == value_type) & (F.col("calculation_code") == calculation))
            .drop("value_type_code", "calculation_code"))


def common_years_of(priced_years: DataFrame, measure_cells_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Common years from the years with quotes and payroll cells that cover every report (see :func:`common_years`)."""
    w = measure_cells_df.select(*by, F.col("payroll_year").alias("year_id")).distinct()
    return priced_years.join(F.broadcast(w), [*by, "year_id"], "left_semi")


def name_industries(cells: DataFrame, industry_branches: DataFrame) -> DataFrame:
    """Attach industry names on exact code equality; null, unknown and miswritten codes drop."""
    inds = industry_branches.select(F.col("code").alias("industry_branch_code"),
                                    F.col("name").alias("industry"))
    return cells.join(inds, "industry_branch_code")


# ---------------------------------------------------------------- common years

def price_years(food_prices: DataFrame) -> DataFrame:
    """Distinct years of ``date_from`` over every quote (column ``year_id``)."""
    return food_prices.select(quote_year().alias("year_id")).distinct()


def payroll_years(payroll: DataFrame) -> DataFrame:
    """Distinct ``payroll_year`` over every report (column ``year_id``)."""
    return payroll.select(F.col("payroll_year").alias("year_id")).distinct()


def common_years(food_prices: DataFrame, payroll: DataFrame) -> DataFrame:
    """Years found in both raw fact tables, before any filter or join (column ``year_id``).

    The year sets are bounded by the calendar, so the semi join broadcasts one of
    them; no fact row crosses the network for it.
    """
    return price_years(food_prices).join(F.broadcast(payroll_years(payroll)), "year_id", "left_semi")


def _in_years(df: DataFrame, years: DataFrame | None, by: Sequence[str] = ()) -> DataFrame:
    if years is None:
        return df
    return df.join(F.broadcast(years), [*by, "year_id"], "left_semi")


# ---------------------------------------------------------------- annual panels

def packages(food_categories: DataFrame) -> DataFrame:
    """Package quantity and unit per category name: the code with the smallest (quantity, unit), null unit lowest."""
    return (food_categories
            .groupBy(F.col("name").alias("food_category"))
            .agg(F.min(F.struct("price_value", "price_unit")).alias("pkg"))
            .select("food_category",
                    F.col("pkg.price_value").alias("price_volume"),
                    F.col("pkg.price_unit").alias("price_unit")))


def prices_from_cells(cells: DataFrame, food_categories: DataFrame, years: DataFrame | None,
                      by: Sequence[str] = ()) -> DataFrame:
    """Annual price rows from (category_code, year, value_sum, value_n) cells; see :func:`annual_prices`.

    ``by`` names columns that tell several panels apart, in the cells and in ``years``.
    """
    cells = _in_years(cells.withColumnRenamed("year", "year_id"), years, by)
    merged = merge_by_name(name_prices(cells, food_categories), *by, "year_id")
    return (merged.join(packages(food_categories), "food_category")
            .select(*by, "food_category", "price_volume", "price_unit",
                    mean_decimal("value_sum", "value_n", 2, 2).alias("avg_price"),
                    "year_id"))


def annual_prices(food_prices: DataFrame, food_categories: DataFrame,
                  years: DataFrame | None) -> DataFrame:
    """Mean price per category name and year, 2 places, with package quantity and unit.

    ``years`` restricts the output to those years (pass :func:`common_years`);
    ``None`` keeps all years.  Columns: food_category, price_volume, price_unit,
    avg_price DECIMAL(18,2), year_id.
    """
    return prices_from_cells(price_cells(food_prices), food_categories, years)


def wages_from_cells(cells: DataFrame, industry_branches: DataFrame, years: DataFrame | None,
                     by: Sequence[str] = ()) -> DataFrame:
    """Annual wage rows from (industry_branch_code, payroll_year, value_sum, value_n) cells; ``by`` as for prices."""
    cells = _in_years(cells.withColumnRenamed("payroll_year", "year_id"), years, by)
    named = name_industries(cells, industry_branches)
    return (named.groupBy(*by, "industry", "year_id")
            .agg(F.sum("value_sum").alias("value_sum"), F.sum("value_n").alias("value_n"))
            .select(*by, "industry", "year_id",
                    mean_decimal("value_sum", "value_n", 2, 0).alias("avg_wages")))


def annual_wages(payroll: DataFrame, industry_branches: DataFrame, years: DataFrame | None,
                 value_type: int = AVERAGE_WAGE, calculation: int = PHYSICAL_PERSONS) -> DataFrame:
    """Mean of one payroll measure per industry name and year, 0 places; quarters ignored.

    Columns: industry, year_id, avg_wages DECIMAL(18,0).
    """
    return wages_from_cells(payroll_cells(payroll, value_type, calculation), industry_branches, years)


def stack_panel(prices: DataFrame, wages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One table holding price rows and wage rows, each padded with typed NULLs.

    Rows are unique per (entity, year) by construction, so no distinct (and no
    shuffle) is needed for the union.
    """
    return (prices.unionByName(wages, allowMissingColumns=True)
            .select(*by, *PRIMARY_COLUMNS))


def primary_panel(food_prices: DataFrame, food_categories: DataFrame, payroll: DataFrame,
                  industry_branches: DataFrame) -> DataFrame:
    """The primary panel over common years: annual prices stacked on annual wages."""
    years = common_years(food_prices, payroll)
    return stack_panel(annual_prices(food_prices, food_categories, years),
                       annual_wages(payroll, industry_branches, years))


def price_rows(primary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Price rows of a primary panel."""
    return (primary.where(F.col("food_category").isNotNull())
            .select(*by, "food_category", "price_volume", "price_unit", "avg_price", "year_id"))


def wage_rows(primary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Wage rows of a primary panel."""
    return primary.where(F.col("industry").isNotNull()).select(*by, "industry", "year_id", "avg_wages")


def first_year(primary: DataFrame) -> Column:
    """Smallest year over all rows of the panel, as a scalar subquery (global, not per entity)."""
    return primary.agg(F.min("year_id")).scalar()


def last_year(primary: DataFrame) -> Column:
    """Largest year over all rows of the panel, as a scalar subquery."""
    return primary.agg(F.max("year_id")).scalar()


def secondary_panel(economies: DataFrame) -> DataFrame:
    """Country, year and GDP of every economies row with a known GDP; repeats kept."""
    return economies.where(F.col("gdp").isNotNull()).select("country", "year", "gdp")
