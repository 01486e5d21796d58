"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a seeded random order.  A document's
virtual finish time is the number of words its queue has served once it is
through, divided by the queue's target.  All queues then reach time 1 together,
so sorting every document by finish time and cutting the list at the word budget
gives each source its target, to within a document.  A source whose target
exceeds its size queues its documents again, up to ``repeats`` times in all.

No task ever holds a whole source.  A queue is cut into runs by the leading bits of
the random order, more of them the more rows there are; the words of the earlier runs
are added from a small table of sums.  The place of the cut is found from sums by
finish time, in passes of at most 1,024 sums each.  Texts stay where they are until
the cut is known.

Defined results: a missing text has no words and costs nothing; documents without
a source form one source, which comes last; rows that occur twice are mixed twice;
documents with the same id are queued by size, then by a hash of the whole row, and
those without an id by that hash; of documents that finish together all are taken or none;
an empty table gives an empty mixture; input columns named like an output column
are replaced by it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.llm.frames import keep, run_bits, shuffled_turn, unpacked, whole_row, word_count

TICKS = 2.0 ** 32


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, repeats: int) -> DataFrame:
    """One row per source with its target number of words.

    ``sizes`` has queue, source and source_size.  Weights repeat over the sources
    in code-point order.  The targets share ``budget`` times all words by weight;
    what would exceed ``repeats`` times a source's size goes to the others.  With
    sources ordered by the share at which they are full, those full at the final
    share come first, so running sums give that share without iteration.
    """
    everything = Window.partitionBy()
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", "queue").rowsBetween(Window.unboundedPreceding, -1)
    choice = F.array(*[F.lit(float(w)) for w in weights])
    levels = (sizes
              .withColumn("weight", F.get(choice, (F.row_number().over(by_source) - 1) % len(weights)))
              .withColumn("most", F.col("source_size") * float(repeats))
              .withColumn("level", F.col("most") / F.col("weight"))
              .withColumn("words", F.sum("source_size").over(everything) * float(budget))
              .withColumn("full_before", F.coalesce(F.sum("most").over(by_level), F.lit(0.0)))
              .withColumn("weight_left", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(by_level), F.lit(0.0)))
              .withColumn("full", F.col("level") * F.col("weight_left") + F.col("full_before") <= F.col("words")))
    share = ((F.max("words").over(everything) - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything))
             / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
    return levels.select("queue", "source_size",
                         F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * share).alias("target"))


def _cut(copies: DataFrame, words: float) -> int:
    """The last tick at which the copies served so far fit into ``words``.

    Narrows the range of ticks to one of at most 1,024 equal parts per pass,
    reading only one sum for each part.
    """
    top = copies.agg(F.max("tick")).first()[0]
    if top is None:
        return 0
    shift, low, served = max(0, int(top).bit_length() - 10), 0, 0
    while True:
        part = F.shiftright("tick", shift)
        sums = (copies.where((F.col("tick") >= low) & (F.col("tick") < low + (1 << shift + 10)))
                .groupBy(part.alias("part")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
                .orderBy("part").collect())
        for found in sums:
            if served + found["size"] > words:
                break
            served += found["size"]
        else:
            return low + (1 << shift + 10) - 1
        low = found["part"] << shift
        if shift == 0 or found["n"] == 1:
            return low - 1
        shift = max(0, shift - 10)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, repeats: int = 2,
                seed: int = 7, id_column: str = "doc_id", source_column: str = "source",
                size: Column | None = None) -> DataFrame:
    """The columns of ``docs`` with each document's part in the mixture.

    Adds size, source_size, target, copies (how often the mixture takes the
    document), taken (its words, repeats counted) and finish (virtual time at which
    its first copy is through).  ``size`` defaults to the word count of ``text``.
    """
    size = word_count("text") if size is None else size
    source = F.col(source_column).cast("string")
    tie = F.xxhash64(whole_row(docs))
    turn = shuffled_turn(seed, id_column, tie)
    queued = docs.select(whole_row(docs), tie.alias("tie"), source.alias("source"),
                         F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("queue"),
                         size.cast("long").alias("size"), turn.alias("turn"),
                         F.shiftrightunsigned(turn, 64 - run_bits(docs)).alias("slot"))
    sums = keep(queued.groupBy("queue", "source", "slot").agg(F.sum("size").alias("slot_size")), "mixture-slots")
    targets = source_targets(sums.groupBy("queue", "source").agg(F.sum("slot_size").alias("source_size")),
                             weights, budget, repeats)
    earlier = Window.partitionBy("queue").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (sums.select("queue", "slot", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("before"))
             .join(targets, "queue"))
    within = (Window.partitionBy("queue", "slot").orderBy("turn", "size", "tie")
              .rowsBetween(Window.unboundedPreceding, 0))
    served = queued.join(slots, ["queue", "slot"]).withColumn("end", F.col("before") + F.sum("size").over(within))

    def tick(copy: int) -> Column:
        end = F.col("end") + F.lit(copy) * F.col("source_size")
        return F.coalesce(F.try_divide(end.cast("double"), F.col("target")) * TICKS, F.lit(0.0)).cast("long")

    ticks = keep(served.select("size", *[tick(k).alias(f"tick{k}") for k in range(repeats)]), "mixture-times")
    copies = ticks.select("size", F.explode(F.array(*[f"tick{k}" for k in range(repeats)])).alias("tick"))
    total = sums.agg(F.sum("slot_size")).first()[0] or 0
    last = _cut(copies, total * budget)
    taken = sum((F.when(tick(k) <= last, 1).otherwise(0) for k in range(repeats)), F.lit(0))
    return unpacked(served, docs.columns, {
        "size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"),
        "copies": taken, "taken": taken * F.col("size"), "finish": tick(0) / TICKS})


def mixed_stream(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source",
                 size: Column | None = None, **options) -> DataFrame:
    """The mixture itself: each row of ``docs`` as often as it is taken, in order of virtual finish time."""
    packed = docs.select(whole_row(docs).alias("document"), F.col(id_column).alias("id"),
                         F.col(source_column).alias("source"), (word_count("text") if size is None else size).alias("size"))
    mixed = mix_sources(packed, id_column="id", size=F.col("size"), **options)
    lap = F.coalesce(F.try_divide("source_size", "target"), F.lit(0.0))
    times = F.transform(F.sequence(F.lit(1), "copies"), lambda copy: F.col("finish") + (copy - 1) * lap)
    rows = mixed.where("copies > 0").select("document", F.explode(times).alias("time"))
    return rows.orderBy("time").select(*[F.col(f"document.`{c}`") for c in docs.columns])
