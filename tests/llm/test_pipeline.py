"""The corpus pipeline from documents to shards."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from panelwise.llm.frames import keep, read
from tests.llm.rows import SCHEMA, sentence


def test_stages_take_effect(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = read(spark, root, "documents")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = keep(stage(spark, docs, root), name.replace(" ", "-"))
        assert out.columns[:len(docs.columns)] == docs.columns
        sizes.append(out.count())
        docs = out
    poor, copies, leaks = sizes[0] - sizes[1], sizes[1] - sizes[2], sizes[2] - sizes[3]
    assert 0 < poor < 0.3 * sizes[0] and copies > 0 and leaks > 0 and sizes[4] == sizes[5]
    assert docs.select("shard").distinct().count() == 8


def test_rows_are_judged_one_by_one(spark, scratch_dir):
    item = sentence(1, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    texts = [(1, sentence(2, 200)), (1, sentence(2, 200)), (None, sentence(2, 200)), (None, sentence(3, 200)),
             (None, sentence(3, 200)), (5, sentence(4, 200)), (5, f"{sentence(5, 200)} {item}"),
             (None, f"{sentence(6, 200)} {item}"), (None, sentence(7, 200))]
    docs = keep(spark.createDataFrame([(*t, "en", "s0", "x", 1, "y", 2) for t in texts], SCHEMA), "documents")
    alone = corpus_pipeline.keep_one_of_near_copies(spark, docs, scratch_dir)
    assert Counter((r["doc_id"], r["text"]) for r in alone.collect()) == Counter(set(texts) - {texts[2]})
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir)
    assert Counter((r["doc_id"], r["text"]) for r in clean.collect()) == Counter(t for t in texts if item not in t[1])


def test_poor_rows_go_without_an_id(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = read(spark, root, "documents")
    twice = keep(docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType))), "documents")
    good = corpus_pipeline.keep_good(spark, twice, root)
    named, unnamed = good.where("doc_id is not null").drop("doc_id"), good.where("doc_id is null").drop("doc_id")
    assert 0 < unnamed.count() < docs.count()
    assert named.exceptAll(unnamed).isEmpty() and unnamed.exceptAll(named).isEmpty()
