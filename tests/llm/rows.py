"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, size string, row int, `shard` string, score int"
WORDS = ("river stone lantern marble orchid thunder velvet copper meadow harbor willow ember falcon canyon "
         "saffron glacier puzzle ribbon walnut anchor").split()


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(n))


def odd_documents(spark: SparkSession, *more: tuple) -> DataFrame:
    """Missing values, empty, blank and long texts, a repeated row, a repeated id, and columns named like results."""
    rows = [(k, sentence(k, 5 + 7 * k), "en", f"s{k % 3}") for k in range(1, 31)]
    rows += [(40, None, None, None), (41, "", "en", "s0"), (42, " \n\t ", None, "s1"), (43, sentence(43, 20_000), "en", None),
             (44, "ÄÖ ß 漢字\n12", "de", "ü"), (44, "another text", "en", "s0"), (None, "no id here at all", "en", "s2")]
    rows += [rows[3], rows[3], *more]
    return spark.createDataFrame([(*r, "x", 1, "y", 2) for r in rows], SCHEMA)


def none(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
