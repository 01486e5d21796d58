"""Group spelling variants: words that differ from a far more frequent word by one letter.

Words are near if one letter inserted, deleted or replaced turns one into the other.
Near words are found by chunks.  The shorter word of a pair contributes two disjoint
chunks, its first and its last letters; the longer one all its grams of that length
with their positions.  One edit can't touch both chunks, so one of them is a gram of
the longer word, at its own position or shifted by one.  Chunks and grams are joined
on letters, position and length, and each pair that meets is verified by its edit
distance inside the join, so pairs that aren't near never leave it.  Grams at
positions that no chunk can reach are dropped before the join.

A word's form is its most frequent near word, if that is much more frequent.  Forms
may have forms themselves; the last one is the root that stands for the whole group.

Defined results: a missing text has no words; texts that occur twice count twice; of
equally frequent near words, the first in code-point order is the form; an empty
table gives an empty result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.llm.frames import keep


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_words(docs: DataFrame, text_column: str = "text", letters: int = 7, count: int = 2) -> DataFrame:
    """Lower-cased words (runs of Latin letters) of at least ``letters`` letters that occur ``count`` times or more."""
    words = F.regexp_extract_all(lower_ascii(F.col(text_column)), F.lit(f"[a-zÀ-ÿ]{{{letters},}}"), F.lit(0))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= count)


def letter_set(word: Column) -> Column:
    """The letters of ``word`` as bits of a long; some letters share a bit."""
    return F.aggregate(F.split(word, ""), F.lit(0).cast("long"),
                       lambda bits, letter: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter))))


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words once, the shorter one as ``a``, with their counts ``a_n`` and ``b_n``."""
    length = F.length("word")

    def grams(size: Column) -> Column:
        """Grams of ``size`` letters with their positions, at the positions that a chunk can reach."""
        every = F.transform(F.sequence(F.lit(0), length - size), lambda p: F.struct(
            F.col("word").substr(p + 1, size).alias("gram"), p.alias("position"), length.alias("size")))
        return F.filter(every, lambda g: (g["position"] == 0) | (g["position"] == length - size))

    half = F.floor(length / 2).cast("int")
    # The partner is as long as the word or longer by one letter; the last chunk then stands one further on.
    chunks = F.array(*[F.struct(gram.alias("gram"), position.alias("position"), (length + more).alias("size"))
                       for more in (0, 1)
                       for gram, position in ((F.left("word", half), F.lit(0)), (F.right("word", half), length - half + more))])
    # A partner of the same length has chunks of half the letters, and one that is a letter shorter may have smaller ones.
    smaller = F.floor((length - 1) / 2).cast("int")
    a = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), letter_set(F.col("word")).alias("a_set"),
                     F.inline(chunks))
    b = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), letter_set(F.col("word")).alias("b_set"), F.inline(
        F.when(half == smaller, grams(half)).otherwise(F.concat(grams(half), grams(smaller)))))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    size = F.length("gram")
    found_before = (F.col("position") > 0) & (F.left("a", size) == F.left("b", size))
    # One edit adds a letter and removes another at most; that rules out most pairs before their distance is computed.
    alike = F.bit_count(F.col("a_set").bitwiseXOR(F.col("b_set"))) <= 2
    return (a.join(b, ["gram", "position", "size"])
            .where(alike & once & ~found_before & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "a_n", "b", "b_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """For each (word, form): the ``root`` at which the chain of forms that starts at the word ends."""
    roots = keep(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = keep(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                             F.col("next").isNotNull().alias("moved")), "roots")
        if further.where("moved").isEmpty():
            return roots
        roots = further.drop("moved")


def spelling_variants(docs: DataFrame, text_column: str = "text", letters: int = 7, count: int = 2,
                      times: int = 10) -> DataFrame:
    """One row per word: word, n, n_near, form, form_n and root; a form is at least ``times`` as frequent as its word."""
    words = keep(count_words(docs, text_column, letters, count), "words")
    pairs = keep(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    nearest = both.groupBy("word").agg(F.count("*").alias("n_near"),
                                       F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    is_form = -F.col("best.order") >= F.col("n") * times
    judged = keep(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.order")).alias("form_n")), "forms")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
