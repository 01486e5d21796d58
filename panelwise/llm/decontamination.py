"""Find documents that contain benchmark items, however long the document around the item is.

Both sides are read as sets of shingles of five words; a shorter item is one shingle,
looked for among the documents' runs of the same length.  An item is contained in a
document when at least ``threshold`` of its shingles occur there.  Whole-document
similarity can't show this, because a long document shares little with any short
item; so the search goes by containment, with sketches sized to the items.

An item of n shingles is represented by its k smallest hashes, where k = n - ceil(threshold * n) + 1: a
document that lacks all k lacks too many shingles to contain the item, so no match
is missed.  Documents that hold a sketch value are candidates, and each candidate
is verified by comparing the shingles themselves.

Words are runs of letters, digits and non-ASCII characters, in lower case.
Defined results: a text without words has no shingles, so such items match nothing; an item or document that occurs twice gives its pair once; a
missing id is an id like any other; empty tables give an empty result; other
columns, whatever their names, are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.llm.frames import keep

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), f"^{SEPARATORS}|{SEPARATORS}$", "")
    return F.split(plain, SEPARATORS)


def _shingles(words: str, length: int, one: str) -> Column:
    """Distinct runs of ``length`` words, each made by the SQL function ``one`` of its words."""
    run = ", ".join(f"get({words}, i + {k})" for k in range(length))
    starts = f"if(size({words}) < {length}, array(), sequence(0, size({words}) - {length}))"
    return F.expr(f"transform({starts}, i -> {one.format(run)})")


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle: int = 5,
                    id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document and item it contains: both ids, shared and item_shingles, and containment."""
    phrase, hashed = "concat_ws(' ', {})", "xxhash64({})"

    def own_shingles(words: str, one: str) -> Column:
        return F.concat(*[F.when(F.col("length") == k, _shingles(words, k, one)).otherwise(F.array())
                          for k in range(1, shingle + 1)])

    def all_shingles(words: str, one: str) -> Column:
        return F.concat(*[_shingles(words, k, one) for k in lengths])

    sets = keep(items.select(F.col(item_column).alias("item"), _words(item_text_column).alias("words"))
                .where("words != array('')").withColumn("length", F.least(F.size("words"), F.lit(shingle)))
                .withColumn("codes", F.transform("words", lambda word: F.xxhash64(word)))
                .select("item", "length", F.array_distinct(own_shingles("words", phrase)).alias("phrases"),
                        F.array_sort(F.array_distinct(own_shingles("codes", hashed))).alias("hashes"))
                .withColumn("n", F.size("phrases")).where("n > 0")
                .withColumn("needed", F.ceil(F.col("n") * F.lit(threshold) - 1e-9).cast("int")), "items")
    lengths = [row["length"] for row in sets.select("length").distinct().collect()] or [shingle]
    sketches = keep(sets.select("item", F.explode(F.slice("hashes", F.lit(1), F.col("n") - F.col("needed") + 1)).alias("hash"))
                    .distinct(), "item-sketches")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("body"))
    hashes = (texts.select("id", F.transform(_words("body"), lambda word: F.xxhash64(word)).alias("codes"))
              .select("id", F.explode(all_shingles("codes", hashed)).alias("hash")))
    candidates = keep(hashes.join(sketches, "hash").select("id", "item").distinct(), "candidates")
    held = (texts.withColumnRenamed("id", "own").join(candidates, F.col("own").eqNullSafe(F.col("id")))
            .groupBy("id", F.xxhash64("body").alias("copy")).agg(F.first("body").alias("body"), F.collect_set("item").alias("found")))
    held = (held.select("id", F.explode("found").alias("item"), _words("body").alias("words"))
            .select("id", "item", all_shingles("words", phrase).alias("own_phrases")))
    return (held.join(sets, "item")
            .withColumn("shared", F.size(F.array_intersect("phrases", "own_phrases")))
            .where(F.col("shared") >= F.col("needed"))
            .groupBy("id", "item").agg(F.max("shared").alias("shared"), F.max("n").alias("item_shingles"))
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "shared", "item_shingles",
                    (F.col("shared") / F.col("item_shingles")).alias("containment")))
