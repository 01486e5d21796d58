"""Suggest the likely right code for codes that no dimension knows, such as ' rg03' or 'RG3' for 'RG03'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain(code: Column) -> Column:
    """A code without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(code, r"^\s+|\s+$", ""))


def without_one_letter(code: Column) -> Column:
    """The code itself and every form of it that lacks one character.

    Two codes that one edit turns into each other share at least one of these.
    """
    return F.array_distinct(F.concat(F.array(code), F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(code), F.lit(1))),
        lambda k: F.concat(code.substr(F.lit(1), k - 1), code.substr(k + 1, F.length(code))))))


def suggest_codes(facts: DataFrame, code: str, id_column: str, known: DataFrame, known_code: str, source: str) -> DataFrame:
    """For each written ``code`` that isn't exactly a known one: known codes at most one edit away, and how many records have it.

    Only the closest known codes count, and a single one of them is suggested.  One edit
    never replaces a whole code.  Written codes are few once counted; an index of
    letters left out then finds their candidates, so codes aren't compared all with all.
    """
    known = known.select(F.col(known_code).alias("known")).distinct()
    written = (facts.select(F.col(code).alias("written_code"), F.col(id_column).alias("id")).where("written_code is not null")
               .join(known, F.col("written_code") == F.col("known"), "left_anti")
               .groupBy("written_code").agg(F.count_distinct("id").alias("n_records")))
    a = written.select("written_code", plain(F.col("written_code")).alias("a"))
    b = known.select("known", plain(F.col("known")).alias("b"))
    pairs = (a.withColumn("key", F.explode(without_one_letter(F.col("a"))))
             .join(b.withColumn("key", F.explode(without_one_letter(F.col("b")))), "key")
             .select("written_code", "known", F.levenshtein("a", "b").alias("distance"), F.length("b").alias("size")))
    near = (pairs.where((F.col("distance") <= 1) & (F.col("distance") < F.col("size")))
            .groupBy("written_code", "distance").agg(F.count_distinct("known").alias("n"), F.min("known").alias("known"))
            .groupBy("written_code").agg(F.min(F.struct("distance", "n", "known")).alias("best")))
    return written.join(near, "written_code", "left").select(
        F.lit(source).alias("source"), "written_code", F.when(F.col("best.n") == 1, F.col("best.known")).alias("suggested_code"),
        "best.distance", F.coalesce("best.n", F.lit(0)).cast("long").alias("n_candidates"), "n_records")
