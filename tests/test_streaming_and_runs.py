"""Streams, stored runs and the incremental merge: laws that hold whatever the arrival order."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelwise.operators import panel, quality
from panelwise.plans import runs, streams, upsert
from panelwise.plans.study import Study
from panelwise.sources.sinks import store
from panelwise.sources.tables import SCHEMAS, load_tables
from panelwise.streaming import annual

from . import fixtures
from .compare import diff_rows


def _write_files(t, folder: str, order: list[int], parts: int = 3) -> None:
    """Quotes of the fixture written as ``parts`` files, in the given file order."""
    q = t.food_prices.withColumn("_part", F.col("price_id") % parts)
    for k in order:
        store(q.where(F.col("_part") == k).drop("_part"), f"{folder}/f{k}")


def _batch_means(t):
    cells = panel.merge_by_name(panel.name_prices(panel.price_cells(t.food_prices), t.food_categories), "year")
    return [tuple(r) for r in cells.select("food_category", "year", F.col("value_n").alias("n"),
                                           panel.mean_decimal("value_sum", "value_n", 2, 2)).collect()]


def _run_stream(spark, t, src, out, ckpt):
    q = annual.start_annual_prices(spark, f"{src}/f*", t.food_categories, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    return [tuple(r) for r in spark.read.parquet(out).collect()]


def test_stream_result_ignores_arrival_order(spark, scratch_dir):
    t = fixtures.tables(spark)
    want = _batch_means(t)
    for i, order in enumerate(([0, 1, 2], [2, 0, 1])):
        src = f"{scratch_dir}/src{i}"
        _write_files(t, src, order)
        got = _run_stream(spark, t, src, f"{scratch_dir}/out{i}", f"{scratch_dir}/ck{i}")
        assert diff_rows(got, want) is None


def test_stream_restart_neither_loses_nor_doubles(spark, scratch_dir):
    t = fixtures.tables(spark)
    src, out, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _write_files(t, src, [0, 1])
    _run_stream(spark, t, src, out, ckpt)
    _write_files(t, src, [2])
    got = _run_stream(spark, t, src, out, ckpt)
    assert diff_rows(got, _batch_means(t)) is None
    again = _run_stream(spark, t, src, out, ckpt)
    assert diff_rows(again, _batch_means(t)) is None


def test_ingest_and_rejects_partition_every_id(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    valid = runs.ingest_price_quotes(spark, root, f"{scratch_dir}/q")
    t = load_tables(spark, root)
    rejects = quality.price_quote_rejects(t.food_prices, t.food_categories)
    ids = t.food_prices.select("price_id").distinct()
    assert valid.select("price_id").distinct().count() == valid.count()
    assert valid.join(rejects, "price_id").count() == 0
    n_valid = valid.count()
    assert n_valid + rejects.count() == ids.count()
    assert set(valid.columns) == {*t.food_prices.columns, "year"}
    stored = [tuple(r) for r in runs.quarantine(spark, f"{scratch_dir}/q", "price_id").collect()]
    assert diff_rows(stored, [tuple(r) for r in rejects.collect()]) is None
    again = runs.ingest_price_quotes(spark, root, f"{scratch_dir}/q")
    assert again.count() == n_valid


def test_payroll_ingest_partitions_every_id(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    valid = runs.ingest_payroll(spark, root, f"{scratch_dir}/p")
    t = load_tables(spark, root)
    rejects = quality.payroll_rejects(t.payroll, t.industry_branches)
    assert valid.count() + rejects.count() == t.payroll.select("payroll_id").distinct().count()
    assert valid.columns == t.payroll.columns


def test_full_run_counts_match_each_result(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    counts = {r.result: r.row_count for r in runs.run_study(spark, root, f"{scratch_dir}/s").collect()}
    study = Study.load(spark, root)
    for name, df in study.results().items():
        assert counts[name] == df.count(), name
    assert counts["primary_final_build"] == study.primary.count()
    assert spark.read.option("header", True).csv(f"{scratch_dir}/s/export/growth_vs_prev_gdp").count() == \
        counts["growth_vs_prev_gdp"]


def test_merge_equals_rebuild_and_is_idempotent(spark, scratch_dir):
    t = fixtures.tables(spark)
    early = F.col("price_id") % 2 == 0
    first = upsert.merge_batch(spark, scratch_dir, "one", t.food_prices.where(early),
                               t.payroll.where(F.col("payroll_year") < 2007), t.food_categories, t.industry_branches)
    assert first.count() > 0
    rest_p, rest_w = t.food_prices.where(~early), t.payroll.where(F.col("payroll_year") >= 2007)
    merged = upsert.merge_batch(spark, scratch_dir, "two", rest_p, rest_w, t.food_categories, t.industry_branches)
    want = [tuple(r) for r in Study(t).primary.collect()]
    assert diff_rows([tuple(r) for r in merged.collect()], want) is None
    again = upsert.merge_batch(spark, scratch_dir, "two", rest_p, rest_w, t.food_categories, t.industry_branches)
    assert diff_rows([tuple(r) for r in again.collect()], want) is None
    assert upsert.current_version(spark, scratch_dir) == 1


def test_full_run_rerun_replaces_output(spark, data_dir, scratch_dir):
    root, out = f"{data_dir}/sf0.001", f"{scratch_dir}/s"
    first = sorted(tuple(r) for r in runs.run_study(spark, root, out).collect())
    second = sorted(tuple(r) for r in runs.run_study(spark, root, out).collect())
    assert first == second
    stored = spark.read.parquet(f"{out}/results/wage_trend")
    assert stored.count() == dict(first)["wage_trend"]


def _quote(pid, code, value, reported):
    return (pid, value and Decimal(value), code, dt.datetime(2006, 6, 12), dt.datetime(2006, 6, 18), None, reported)


def _with_quotes(spark, folder: str, quotes: list, files: int = 1) -> str:
    """A folder of source tables with the fixture's categories and the given quotes in so many files."""
    store(fixtures.tables(spark).food_categories, f"{folder}/food_categories.parquet")
    for name in set(SCHEMAS) - {"food_categories", "food_prices"}:
        store(spark.createDataFrame([], SCHEMAS[name]), f"{folder}/{name}.parquet")
    store(spark.createDataFrame(quotes, SCHEMAS["food_prices"]).repartition(files), f"{folder}/food_prices.parquet")
    return folder


def test_late_quote_alerts_do_not_depend_on_files(spark, scratch_dir):
    on_time, march, april = dt.datetime(2006, 6, 20), dt.datetime(2007, 3, 1), dt.datetime(2007, 4, 9)
    quotes = [
        _quote(1, 1, "10.00", on_time), _quote(2, 1, "12.00", march),    # milk moves from 10.00 to 11.00 in March
        _quote(3, 1, "17.00", april), _quote(4, 1, None, april),         # and to 13.00 in April
        _quote(5, 2, "20.00", on_time), _quote(6, 2, "20.00", march),    # bread: late, but no move
        _quote(7, 3, "30.00", on_time), _quote(8, 3, "50.00", on_time),  # sugar: on time
    ]
    milk = fixtures.CATEGORIES[0][1]
    want = [(milk, 2006, dt.date(2007, 3, 1), Decimal("10.00"), Decimal("11.00"), 1, Decimal("1.00")),
            (milk, 2006, dt.date(2007, 4, 1), Decimal("11.00"), Decimal("13.00"), 1, Decimal("2.00"))]
    for files in (1, 6):
        root = _with_quotes(spark, f"{scratch_dir}/{files}", quotes, files)
        got = streams.late_quote_alerts_stream(spark, root, f"{root}/alerts", f"{root}/checkpoint")
        assert sorted(tuple(r) for r in got.collect()) == want


def test_reload_replaces_both_outputs(spark, scratch_dir):
    seen, out = dt.datetime(2006, 6, 20), f"{scratch_dir}/out"
    cases = [
        ([_quote(1, 1, "10.00", seen), _quote(2, 1, None, seen), _quote(2, 1, None, seen)], {1}, {(2, "null_value")}),
        ([_quote(1, 1, "10.00", seen), _quote(2, 1, "11.00", seen)], {1, 2}, set()),
        ([_quote(1, 1, None, seen), _quote(2, 9, "1.00", seen)], set(), {(1, "null_value"), (2, "unknown_category")}),
    ]
    for k, (quotes, valid, rejected) in enumerate(cases):
        loaded = runs.ingest_price_quotes(spark, _with_quotes(spark, f"{scratch_dir}/{k}", quotes), out)
        assert {r.price_id for r in loaded.collect()} == valid
        assert {tuple(r) for r in runs.quarantine(spark, out, "price_id").collect()} == rejected


def test_growth_rows_are_exported_as_csv(spark, data_dir, scratch_dir):
    rows = runs.growth_vs_prev_gdp(spark, f"{data_dir}/sf0.001", scratch_dir)
    for name, df in (("growth_vs_prev_gdp", rows), ("growth_vs_gdp", Study.load(spark, f"{data_dir}/sf0.001").growth_vs_gdp(0))):
        exported = spark.read.option("header", True).csv(f"{scratch_dir}/{name}")
        assert exported.columns == df.columns
        assert sorted(float(r[1]) for r in exported.collect()) == sorted(r[1] for r in df.collect())


def test_full_run_reads_the_facts_once(spark, data_dir, scratch_dir, monkeypatch):
    from panelwise.plans import study

    names, compute = [], study.materialize
    monkeypatch.setattr(study, "materialize", lambda df, name: names.append(name) or compute(df, name))
    runs.run_study(spark, f"{data_dir}/sf0.001", scratch_dir)
    assert sorted(names) == ["payroll_cells", "price_cells"]


def test_unreadable_commits_are_not_an_empty_store(spark, scratch_dir):
    os.mkdir(f"{scratch_dir}/commits")
    with open(f"{scratch_dir}/commits/part-0.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="part-0.parquet"):
        upsert.current_version(spark, scratch_dir)
