"""Find documents with identical text while document files arrive as a stream.

The stream keeps one entry of state per distinct text, without expiry and on disk
(RocksDB): the text's digest, how many rows had it, and of the row that stays its
identifier and the place of its content (file and row).  No text is held in the
state.  A digest seen more than once is a hit; the texts of its rows are then read
from the table again and compared in full.  Texts that share a digest without being equal are grouped by their whole
text instead, so the result never depends on the digest.

The state lives in the stream's checkpoint folder.  A later call with the same
folder reads only files that have arrived since.

Defined results: a missing text equals an empty one; of rows that occur twice, id
included, exactly one stays; a missing id is smaller than any other; an empty
table gives an empty result; other columns, whatever their names, are not read.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.frames import keep
from panelwise.sources.sinks import fresh_location

# Disk-backed state; without preallocation a store takes only the disk that its entries need.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# A file copied with its old time is new to the stream all the same.
ANY_AGE = "36500d"


def sha256(text: Column) -> Column:
    """The default digest."""
    return F.unhex(F.sha2(text, 256))


@contextmanager
def _state_on_disk(spark: SparkSession):
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _rows(files: DataFrame, id_column: str, text_column: str, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    place = F.struct(F.col(id_column).alias("id"), F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    return files.select(digest(text).alias("digest"), place.alias("place"), text.alias("body"))


def exact_duplicates(spark: SparkSession, path: str, id_column: str = "doc_id", text_column: str = "text",
                     digest: Callable[[Column], Column] = sha256, state: str | None = None) -> DataFrame:
    """One row per document of the Parquet table at ``path``: who stays of its group of equal texts.

    Returns the id, keep_id (id of the row that stays: the largest), group_size,
    kept and text_sha256.
    """
    state = state or fresh_location(spark, "duplicate-state")
    table = spark.read.parquet(path)
    one_or_many = f"{path[:-1]}[{path[-1]}]"  # streams read folders or patterns, and a table may be one file
    rows = _rows(table, id_column, text_column, digest)
    if table.isEmpty():
        groups = rows.groupBy("digest").agg(F.count("*").alias("copies"), F.max("place").alias("stays"))
    else:
        with _state_on_disk(spark):
            files = spark.readStream.schema(table.schema).option("maxFileAge", ANY_AGE).parquet(one_or_many)
            arriving = _rows(files, id_column, text_column, digest)
            (arriving.groupBy("digest").agg(F.count("*"), F.max("place"))
             .writeStream.outputMode("update").format("noop").option("checkpointLocation", state)
             .trigger(availableNow=True).start().awaitTermination())
            groups = keep(spark.read.format("statestore").load(state)
                          .select("key.digest", F.col("value.count").alias("copies"), F.col("value.max").alias("stays")),
                          "duplicate-groups")

    # The key changes its form after the join, so that one very large group is joined and reduced in several tasks.
    hits = groups.where("copies > 1").select("digest")
    compared = (rows.select("digest", "body").join(hits, "digest").groupBy(F.hex("digest").alias("known"))
                .agg(F.min("body").alias("low"), F.max("body").alias("high")))
    clashes = keep(compared.where("low != high").select(F.unhex("known").alias("digest")), "digest-clashes")
    plain = rows.select("digest", "place", F.sha2("body", 256).alias("text_sha256"))
    found = plain.join(groups, "digest")
    if not clashes.isEmpty():
        mixed = rows.join(clashes, "digest", "left_semi")
        by_text = mixed.groupBy("body").agg(F.count("*").alias("copies"), F.max("place").alias("stays"))
        found = found.join(clashes, "digest", "left_anti").unionByName(
            mixed.join(by_text, "body").withColumn("text_sha256", F.sha2("body", 256)).drop("body"))
    return found.select(F.col("place.id").alias(id_column), F.col("stays.id").alias("keep_id"),
                        F.col("copies").alias("group_size"), (F.col("place") == F.col("stays")).alias("kept"),
                        "text_sha256")
