"""Declared schemas and readers for the study's source tables.

Every source is read with a declared schema instead of an inferred one, so a
file whose types drift fails loudly at the scan instead of silently changing
the arithmetic downstream.  Only the columns a job selects are read: Parquet
column pruning and predicate pushdown apply because everything stays a plain
DataFrame scan.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FOOD_PRICES = T.StructType([
    T.StructField("price_id", T.LongType()),
    T.StructField("value", T.DecimalType(18, 2)),
    T.StructField("category_code", T.LongType()),
    T.StructField("date_from", T.TimestampNTZType()),
    T.StructField("date_to", T.TimestampNTZType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("reported_at", T.TimestampNTZType()),
])

FOOD_CATEGORIES = T.StructType([
    T.StructField("code", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price_value", T.DoubleType()),
    T.StructField("price_unit", T.StringType()),
])

PRICE_REGIONS = T.StructType([
    T.StructField("region_code", T.StringType()),
    T.StructField("name", T.StringType()),
])

PAYROLL = T.StructType([
    T.StructField("payroll_id", T.LongType()),
    T.StructField("value", T.DecimalType(18, 2)),
    T.StructField("value_type_code", T.IntegerType()),
    T.StructField("unit_code", T.IntegerType()),
    T.StructField("calculation_code", T.IntegerType()),
    T.StructField("industry_branch_code", T.StringType()),
    T.StructField("payroll_year", T.IntegerType()),
    T.StructField("payroll_quarter", T.IntegerType()),
    T.StructField("reported_at", T.TimestampNTZType()),
])

REGIONAL_PAYROLL = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("value", T.DecimalType(18, 2)),
    T.StructField("value_type_code", T.IntegerType()),
    T.StructField("unit_code", T.IntegerType()),
    T.StructField("calculation_code", T.IntegerType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("payroll_year", T.IntegerType()),
    T.StructField("payroll_quarter", T.IntegerType()),
    T.StructField("reported_at", T.TimestampNTZType()),
])

INDUSTRY_BRANCHES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

ECONOMIES = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("gdp", T.DecimalType(24, 2)),
    T.StructField("population", T.LongType()),
    T.StructField("gini", T.DoubleType()),
    T.StructField("taxes", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "food_prices": FOOD_PRICES,
    "food_categories": FOOD_CATEGORIES,
    "price_regions": PRICE_REGIONS,
    "payroll": PAYROLL,
    "regional_payroll": REGIONAL_PAYROLL,
    "industry_branches": INDUSTRY_BRANCHES,
    "economies": ECONOMIES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root`` (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_pattern(root: str, name: str) -> str:
    """A path pattern for table ``name`` that a stream can read, be the table one file or a folder of files."""
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class StudyTables:
    """The six source tables of the study, as lazy DataFrames."""

    food_prices: DataFrame
    food_categories: DataFrame
    price_regions: DataFrame
    payroll: DataFrame
    industry_branches: DataFrame
    economies: DataFrame


def load_tables(spark: SparkSession, root: str) -> StudyTables:
    """Read every source table of the study from the folder ``root``."""
    return StudyTables(**{name: read_table(spark, root, name) for name in (f.name for f in fields(StudyTables))})
