"""From raw documents to shards of training text, in five stages.

Poor documents go, one document of each group of near copies stays, documents that
hold benchmark items go, sources are mixed to target weights, and the mixture is dealt
into shards.  Each stage reads what its predecessor stored, so a failed run can be
taken up at the stage that failed.

A document whose source is to weigh more than its size is taken twice, so rows may
repeat after mixing.  The filtering stages judge each stored row on its own, whether its
id is missing or other rows have it too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm import decontamination, mixing, queries, sharding, simhash
from panelwise.llm.frames import keep, read


ROW = "stored_row"


def _by_row(docs: DataFrame) -> DataFrame:
    """The stored ``docs`` with a key for each row: its id and its place; rows without an id sort last."""
    return docs.withColumn(ROW, F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                                         F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.row_index").alias("row")))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose quality score reaches the bar."""
    rows = _by_row(docs)
    poor = queries.poor_documents(spark, rows, root, key=ROW, name=f"{ROW}.id")
    return rows.join(poor, ROW, "left_anti").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    rows = _by_row(docs)
    groups = simhash.near_duplicates(rows, shingle=3, budget=2, id_column=ROW)
    others = groups.where(F.col(ROW) != F.col("component_id")).select(ROW)
    return rows.join(keep(others, "near-copies"), ROW, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = _by_row(docs)
    leaks = decontamination.contained_items(rows, read(spark, root, "benchmark"), id_column=ROW)
    return rows.join(keep(leaks.select(ROW).distinct(), "leaks"), ROW, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mixture, each document as often as it is taken."""
    return mixing.mixed_stream(docs, weights=queries.MIXTURE_WEIGHTS, budget=queries.MIXTURE_BUDGET,
                               repeats=queries.MIXTURE_REPEATS)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mixture with each row's shard and its slot in the shard."""
    return sharding.interleave(docs, shards=8)


STAGES = [
    ("quality classifier", keep_good),
    ("near-copy removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in the folder ``root``; each result is stored before the next stage."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
