"""Helpers shared by the text operators: reading tables, keeping small results, carrying whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.sources.sinks import fresh_location, read_stored, store
from panelwise.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_RUN = 50_000


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under the folder ``root``, one Parquet file or a folder of them."""
    return spark.read.parquet(table_path(root, name))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, write it to the session's shared folder and read it back.

    Later steps then start from files that every executor can read, so losing an
    executor never repeats the work before this point.
    """
    path = fresh_location(df.sparkSession, name)
    store(df, path)
    return read_stored(df.sparkSession, path, df)


def run_bits(df: DataFrame) -> int:
    """How many leading bits of a random order cut ``df`` into runs of about :data:`ROWS_PER_RUN` rows; 10 at least.

    Counts the rows, which a stored table answers from its metadata.
    """
    return max(10, (df.count() // ROWS_PER_RUN).bit_length())


def shuffled_turn(seed: int, id_column: str, tie: Column) -> Column:
    """A row's turn in a seeded random order by id; rows without an id take their turns by ``tie``."""
    return F.when(F.col(id_column).isNull(), F.xxhash64(F.lit(seed), tie)).otherwise(F.xxhash64(F.lit(seed), F.col(id_column)))


def word_count(text: str) -> Column:
    """Number of blank-separated words; a missing text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that working columns can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")


def unpacked(df: DataFrame, columns: list[str], added: dict[str, Column]) -> DataFrame:
    """The packed input ``columns`` again, with ``added`` beside them; an added column replaces its namesake."""
    names = {a.lower() for a in added}
    own = [F.col(f"row.`{c}`") for c in columns if c.lower() not in names]
    return df.select(*own, *[c.alias(a) for a, c in added.items()])
