"""Each job against its plain-SQL statement, run in DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from panelwise.plans import queries, runs, streams
from panelwise.plans.sql import load_all
from panelwise.sources.tables import SCHEMAS, table_path

from .compare import diff_rows

STATEMENTS = load_all()
STORED = {
    "primary_final_build": runs.primary_final_build,
    "secondary_final_build": runs.secondary_final_build,
    "primary_panel_checks": runs.primary_panel_checks,
    "price_quote_ingest": runs.price_quote_ingest,
    "payroll_ingest": runs.payroll_ingest,
    "growth_vs_prev_gdp": runs.growth_vs_prev_gdp,
    "panel_vintages": runs.panel_vintages,
    "cleaned_panel_build": runs.cleaned_panel_build,
}
STREAMS = {
    "annual_prices_stream": streams.annual_prices_stream,
    "annual_wages_stream": streams.annual_wages_stream,
    "silent_region_alerts_stream": streams.silent_region_alerts_stream,
    "report_bursts_stream": streams.report_bursts_stream,
}


def duck_rows(root: str, sql: str) -> list:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql_statement(spark, data_dir, scratch_dir, name, scale):
    root = f"{data_dir}/{scale}"
    if name in STORED:
        df = STORED[name](spark, root, f"{scratch_dir}/{name}")
    elif name in STREAMS:
        df = STREAMS[name](spark, root, f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-checkpoint")
    else:
        df = getattr(queries, name)(spark, root)
    got = [tuple(r) for r in df.collect()]
    want = duck_rows(root, STATEMENTS[name])
    problem = diff_rows(got, want)
    assert problem is None, f"{name} at {scale}: {problem}"
