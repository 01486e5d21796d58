"""Physical plan shape: what the jobs must never do at scale."""

from __future__ import annotations

import inspect
import re

import pytest

from panelwise.operators import panel
from panelwise.plans import queries
from panelwise.sources.tables import load_tables

# Jobs that fold Unicode names run one vectorised pandas UDF over a small label column.
FOLDING = {"purchasing_power_loose", "category_name_conflicts"}
NAMES = sorted(n for n in queries.__all__ if inspect.isfunction(getattr(queries, n)))


def top_level_groups(args: str) -> list[str]:
    """The bracketed lists of a plan node's arguments: "[a], [b], [c]" -> ["a", "b", "c"]."""
    groups, depth, start = [], 0, 0
    for i, ch in enumerate(args):
        if ch == "[":
            depth += 1
            if depth == 1:
                start = i + 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(args[start:i])
    return groups


def window_is_partitioned(args: str) -> bool:
    """A Window node prints [expressions], [partition keys], [ordering]; empty lists are left out."""
    groups = top_level_groups(args)
    if len(groups) >= 3:
        return True
    ordering_only = len(groups) == 2 and re.search(r" (ASC|DESC) NULLS", groups[1]) is not None
    return len(groups) == 2 and not ordering_only


def test_window_check_detects_unpartitioned(spark, capsys):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("g", F.col("id") % 2)
    for w, expected in ((Window.partitionBy("g").orderBy("id"), True), (Window.orderBy("id"), False)):
        text = plan_text(df.select(F.lag("id").over(w).alias("p")), capsys)
        args = re.search(r"\(\d+\) Window\n.*\nArguments: (.*)", text).group(1)
        assert window_is_partitioned(args) is expected


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_cartesian_product_and_no_row_udf(spark, data_dir, capsys, name):
    text = plan_text(getattr(queries, name)(spark, f"{data_dir}/sf0.001"), capsys)
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text
    if name not in FOLDING:
        assert "ArrowEvalPython" not in text
    for section in re.split(r"\n(?=\(\d+\) )", text):
        if re.match(r"\(\d+\) Window\n", section):
            assert window_is_partitioned(re.search(r"Arguments: (.*)", section).group(1)), section


def test_fact_scans_read_only_needed_columns(spark, data_dir, capsys):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    for cells, needed in ((panel.price_cells(t.food_prices), {"value", "category_code", "date_from"}),
                          (panel.measure_cells(t.payroll), {"value", "value_type_code", "calculation_code",
                                                            "industry_branch_code", "payroll_year"})):
        text = plan_text(cells, capsys)
        schema = re.search(r"ReadSchema: struct<(.*)>", text).group(1)
        assert set(re.findall(r"(\w+):", schema)) == needed
        assert "partial_sum" in text  # aggregated in each scan task before the shuffle


def test_wage_questions_read_only_the_dates_of_quotes(spark, data_dir, monkeypatch):
    from panelwise.plans import study

    kept, compute = {}, study.materialize
    monkeypatch.setattr(study, "materialize", lambda df, name: kept.setdefault(name, df) and compute(df, name))
    queries.wage_trend(spark, f"{data_dir}/sf0.001")
    assert sorted(kept) == ["payroll_cells", "price_years"]
    plan = kept["price_years"]._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"ReadSchema: struct<(.*?)>", plan)) == {"date_from:timestamp_ntz"}


def test_overlapping_surveys_gather_nothing_while_quotes_are_read(spark, data_dir):
    """Quotes hardly repeat: a task that aggregated or sorted them before the shuffle would hold all it reads."""
    plan = queries.overlapping_surveys(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    scans = [k for k, line in enumerate(lines) if "FileScan" in line]
    assert scans
    for scan in scans:
        shuffle = max(k for k in range(scan) if "Exchange hashpartitioning" in lines[k])
        assert not re.search("Aggregate|Sort|Window", "\n".join(lines[shuffle + 1:scan])), plan
