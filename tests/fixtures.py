"""Hand-sized source tables with known answers (made up for the tests).

Five foods, three industries and two countries over 2005-2009.  Prices run
2006-2009 and wages 2005-2008, so the common years are 2006-2008.  The rows
include a NULL price, a gap year, a late-starting food, an unknown category
code, a rounding tie, a flat and a hidden decline, and payroll rows of other
measures and with no industry, which must all have no effect.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from panelwise.sources.tables import SCHEMAS, StudyTables

D = Decimal

CATEGORIES = [
    (1, "Mléko polotučné", 1.0, "l"),
    (2, "Chléb konzumní", 1.0, "kg"),
    (3, "Cukr krystalový", 1.0, "kg"),
    (4, "Víno bílé", 0.75, "l"),
    (5, "Vejce slepičí", 10.0, "ks"),
]

# (category_code, year, value) - every quote dated in mid-June of its year
QUOTES = [
    (1, 2006, D("14.00")), (1, 2006, D("15.00")), (1, 2007, D("15.95")), (1, 2008, D("17.40")),
    (2, 2006, D("16.00")), (2, 2007, D("20.00")), (2, 2007, None), (2, 2008, D("25.00")),
    (3, 2006, D("20.00")), (3, 2007, D("18.00")), (3, 2008, D("14.40")), (3, 2009, D("30.00")),
    (4, 2006, D("90.00")), (4, 2008, D("99.00")),
    (5, 2007, D("30.00")), (5, 2008, D("30.00")),
    (9, 2007, D("5.00")),
]

INDUSTRIES = [("A", "Farming"), ("B", "Mining"), ("C", "Schools")]

# (industry code, year, value_type_code, calculation_code, value)
REPORTS = [
    ("A", 2005, 5958, 100, D("14000")), ("A", 2006, 5958, 100, D("15000")), ("A", 2006, 5958, 100, D("15001")),
    ("A", 2007, 5958, 100, D("16500")), ("A", 2008, 5958, 100, D("16500")),
    ("B", 2006, 5958, 100, D("24000")), ("B", 2007, 5958, 100, D("23995")), ("B", 2008, 5958, 100, D("26400")),
    ("C", 2006, 5958, 100, D("20000")), ("C", 2007, 5958, 100, D("21000")), ("C", 2008, 5958, 100, D("18900")),
    # no effect on the wage panel: another measure, another basis, no industry
    ("A", 2007, 316, 100, D("50")), ("A", 2007, 5958, 200, D("99999")), (None, 2007, 5958, 100, D("30000")),
]

ECONOMIES = [
    ("Czech Republic", 2005, D("1000.00")), ("Czech Republic", 2006, D("1060.00")),
    ("Czech Republic", 2007, D("1113.00")), ("Czech Republic", 2008, D("1135.26")),
    ("Czech Republic", 2009, None), ("Austria", 2006, D("3000.00")), ("Austria", 2007, D("3090.00")),
]


def _ts(year: int, month: int = 6, day: int = 15) -> dt.datetime:
    return dt.datetime(year, month, day)


def tables(spark: SparkSession, quotes=QUOTES, categories=CATEGORIES, reports=REPORTS,
           industries=INDUSTRIES, economies=ECONOMIES) -> StudyTables:
    """The fixture as source tables with the declared schemas."""
    fp = [(i, v, c, _ts(y), _ts(y, 6, 21), None, _ts(y, 6, 25)) for i, (c, y, v) in enumerate(quotes)]
    cats = list(categories)
    pay = [(i, v, vt, 200 if vt == 5958 else 80403, calc, code, y, 2, _ts(y, 8, 1))
           for i, (code, y, vt, calc, v) in enumerate(reports)]
    eco = [(c, y, g, 1000, None, None) for c, y, g in economies]
    return StudyTables(
        food_prices=spark.createDataFrame(fp, SCHEMAS["food_prices"]),
        food_categories=spark.createDataFrame(cats, SCHEMAS["food_categories"]),
        price_regions=spark.createDataFrame([("R1", "Region one")], SCHEMAS["price_regions"]),
        payroll=spark.createDataFrame(pay, SCHEMAS["payroll"]),
        industry_branches=spark.createDataFrame(list(industries), SCHEMAS["industry_branches"]),
        economies=spark.createDataFrame(eco, SCHEMAS["economies"]),
    )
