"""Where and how results are stored.

Tables are Parquet folders written in ``overwrite`` mode: Spark's file commit
protocol publishes a folder only when the job commits, so a stop mid-write
leaves no half table behind under the final name, and a rerun replaces the
folder with one complete copy, partitions that the new copy lacks included.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    """The shared folder for job output, read from the session.

    ``spark.checkpoint.dir`` when the cluster names one, otherwise the session's
    warehouse folder (``spark.sql.warehouse.dir``), where Spark keeps its tables.
    """
    base = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    return base.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder for ``name`` under :func:`output_root`."""
    return f"{output_root(spark)}/panelwise/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Uses ``checkpoint()`` into the session's checkpoint folder (on a cluster,
    the shared folder it names) when one is set, otherwise stores ``df`` as a
    table under :func:`output_root` and reads it back.  Meant for small derived
    tables (panels) that many later steps read.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = fresh_location(spark, name)
    store(df, path)
    return read_stored(spark, path, df)


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing any earlier copy."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    w.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header line, for a spreadsheet; replaces earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_stored(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a stored table back, with the schema of ``like`` when given."""
    r = spark.read
    if like is not None:
        r = r.schema(like.schema)
    return r.parquet(path)
