"""The study: two annual panels and the five questions asked of them.

:class:`Study` wires the source tables into the primary panel (food prices and
wages per entity and common year), its bounds and the secondary GDP table.
Each fact table is read once per study: quotes and payroll reports are
reduced to per-code cells (sums and counts by code and year, bounded by codes
times years) and materialized.  The common years, both panels, their bounds
and every question are lazy plans over those small cells, so no question
scans the facts again.  A question about wages alone needs no prices, only the
years that have any, and reads just the dates of the quotes.
A study can also start from stored panels, so a full run reads the facts once
and answers every question from the stored copies.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators import gdp, growth, panel, purchasing
from panelwise.sources.sinks import materialize
from panelwise.sources.tables import StudyTables, load_tables


class Study:
    """Lazy frames of the study over one set of source tables."""

    def __init__(self, tables: StudyTables, primary: DataFrame | None = None,
                 secondary: DataFrame | None = None):
        self.tables = tables
        self._primary = primary
        self._secondary = secondary

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Study:
        """A study over the source tables stored in the folder ``root``."""
        return cls(load_tables(spark, root))

    # ------------------------------------------------------------ panels
    @cached_property
    def price_cells(self) -> DataFrame:
        """Quotes reduced to (category_code, year) sums and counts, computed once and materialized."""
        return materialize(panel.price_cells(self.tables.food_prices), "price_cells")

    @cached_property
    def measure_cells(self) -> DataFrame:
        """Payroll reports reduced to (measure, basis, code, year) sums and counts, materialized."""
        return materialize(panel.measure_cells(self.tables.payroll), "payroll_cells")

    @cached_property
    def years(self) -> DataFrame:
        """Common years of the two fact tables, from price cells if the study has them, else from the dates alone."""
        if "price_cells" in self.__dict__:
            priced = self.price_cells.select(F.col("year").alias("year_id")).distinct()
        else:
            priced = materialize(panel.price_years(self.tables.food_prices), "price_years")
        return panel.common_years_of(priced, self.measure_cells)

    @cached_property
    def prices(self) -> DataFrame:
        """Annual price rows P (food_category, price_volume, price_unit, avg_price, year_id)."""
        return panel.price_rows(self.primary)

    @cached_property
    def wages(self) -> DataFrame:
        """Annual wage rows W (industry, year_id, avg_wages)."""
        if self._primary is not None or "primary" in self.__dict__:
            return panel.wage_rows(self.primary)
        return panel.wage_rows(self._annual_wages())

    def _annual_wages(self) -> DataFrame:
        return panel.wages_from_cells(panel.measure_of(self.measure_cells), self.tables.industry_branches, self.years)

    @cached_property
    def primary(self) -> DataFrame:
        """The primary panel (a stored one when the study was given it)."""
        if self._primary is not None:
            return self._primary
        return self.build_primary()

    def build_primary(self) -> DataFrame:
        """The primary panel as a lazy plan over the materialized cells."""
        t = self.tables
        return panel.stack_panel(panel.prices_from_cells(self.price_cells, t.food_categories, self.years),
                                 self._annual_wages())

    @property
    def first_year(self) -> Column:
        return panel.first_year(self.primary)

    @property
    def last_year(self) -> Column:
        return panel.last_year(self.primary)

    @cached_property
    def secondary(self) -> DataFrame:
        if self._secondary is not None:
            return self._secondary
        return panel.secondary_panel(self.tables.economies)

    def gdp_index(self, prefix: str = gdp.STUDY_COUNTRY_PREFIX) -> DataFrame:
        return gdp.gdp_growth_index(self.secondary, prefix)

    # ------------------------------------------------------------ questions
    def wage_trend(self) -> DataFrame:
        return growth.wage_trend(self.wages)

    def declining_industries(self) -> DataFrame:
        return growth.declining_industries(self.wages)

    def purchasing_power(self, loose: bool = False) -> DataFrame:
        return purchasing.purchasing_power(self.prices, self.wages, self.first_year, self.last_year,
                                           loose=loose)

    def yearly_price_index(self) -> DataFrame:
        return growth.yearly_price_index(self.prices)

    def mean_price_index(self) -> DataFrame:
        return growth.mean_price_index(self.prices)

    def cumulative_price_change(self) -> DataFrame:
        return growth.cumulative_price_change(self.prices, self.first_year, self.last_year)

    def price_wage_gap(self, rising_only: bool = True) -> DataFrame:
        return growth.price_wage_gap(self.prices, self.wages, rising_only)

    def czech_gdp_check(self, prefix: str = gdp.STUDY_COUNTRY_PREFIX) -> DataFrame:
        return gdp.country_series(self.secondary, prefix)

    def growth_vs_gdp(self, lag: int = 0) -> DataFrame:
        return gdp.growth_vs_gdp(self.prices, self.wages, self.gdp_index(), lag)

    def gdp_growth_regression(self) -> DataFrame:
        return gdp.gdp_growth_regression(self.prices, self.wages, self.gdp_index())

    def results(self) -> dict[str, DataFrame]:
        """Every result set of questions one to five, by name."""
        return {
            "wage_trend": self.wage_trend(),
            "declining_industries": self.declining_industries(),
            "purchasing_power": self.purchasing_power(),
            "yearly_price_index": self.yearly_price_index(),
            "mean_price_index": self.mean_price_index(),
            "cumulative_price_change": self.cumulative_price_change(),
            "price_wage_gap": self.price_wage_gap(),
            "czech_gdp_check": self.czech_gdp_check(),
            "growth_vs_gdp": self.growth_vs_gdp(0),
            "growth_vs_prev_gdp": self.growth_vs_gdp(1),
            "gdp_growth_regression": self.gdp_growth_regression(),
        }
