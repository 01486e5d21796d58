"""Annual panel analytics on Spark.

Raw food price quotes, payroll reports and GDP tables become entity-by-year
panels; growth, purchasing power, price-wage gaps and GDP regressions are
DataFrame jobs over them.  Start with :mod:`panelwise.plans.queries`.
"""
