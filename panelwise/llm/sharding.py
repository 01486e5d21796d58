"""Deal documents into shards that all have the corpus's mixture of sources.

Within each source the documents get a rank in a seeded random order.  Sorted by
fractional rank, (rank - 1/2) / source size, the sources interleave in constant
proportion, so equal cuts of that order hold each source in equal number, to
within one or two documents, and differ in length by at most one.

Both orders are global, yet no task ranks a whole source or the whole table: rows
are ranked within short runs, more of them the more rows there are, and the number of
rows in the earlier runs comes from small tables of counts.  For the second order these counts follow
from the sources' sizes by arithmetic, without reading the documents again.

Defined results: a missing text has no bytes; documents without a source form a
source of their own; rows that occur twice are dealt twice; documents with the same id,
or without one, are ranked by a hash of their text; an empty table gives
no shards; input columns named like an output column are replaced by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.llm.frames import keep, run_bits, shuffled_turn, unpacked, whole_row


def interleave(docs: DataFrame, shards: int = 8, seed: int = 11, id_column: str = "doc_id",
               source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The columns of ``docs`` with shard (from 0) and slot, the row's place in its shard (from 0, without gaps)."""
    source = F.col(source_column).cast("string")
    tie = F.xxhash64(F.col(text_column))
    turn, bits = shuffled_turn(seed, id_column, tie), run_bits(docs)
    cuts = 1 << bits
    rows = docs.select(whole_row(docs), F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("queue"),
                       turn.alias("turn"), tie.alias("tie"),
                       F.shiftrightunsigned(turn, 64 - bits).alias("part"))
    counts = keep(rows.groupBy("queue", "part").agg(F.count("*").alias("rows")), "shard-counts")
    sources = counts.groupBy("queue").agg(F.sum("rows").alias("n"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (counts.select("queue", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
             .join(sources, "queue"))
    in_part = Window.partitionBy("queue", "part").orderBy("turn", "tie")
    ranked = (rows.join(parts, ["queue", "part"])
              .withColumn("rank", F.col("before") + F.row_number().over(in_part))
              .withColumn("run", F.expr(f"((2 * rank - 1) * {cuts}L) div (2 * n)")))

    # Rank r is in run (2r - 1) * cuts div 2n, so (2nk + cuts - 1) div (2 * cuts) ranks come before run k.
    upto = f"(2 * n * (i + {{}}) + {cuts} - 1) div {2 * cuts}"
    runs = (sources.select("n", F.explode(F.sequence(F.lit(0), F.least("n", F.lit(cuts)) - 1)).alias("i"))
            .select(F.expr(f"if(n < {cuts}, ((2 * i + 1) * {cuts}L) div (2 * n), i)").alias("run"),
                    F.expr(f"if(n < {cuts}, 1, {upto.format(1)} - {upto.format(0)})").alias("rows"))
            .groupBy("run").agg(F.sum("rows").alias("rows")))
    so_far = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("run", F.coalesce(F.sum("rows").over(so_far), F.lit(0)).alias("start"),
                         F.sum("rows").over(Window.partitionBy()).alias("total"))
    in_run = Window.partitionBy("run").orderBy((2 * F.col("rank") - 1) / F.col("n"), "queue")
    placed = (ranked.join(starts, "run")
              .withColumn("place", F.col("start") + F.row_number().over(in_run) - 1)
              .withColumn("shard", F.expr(f"place * {shards} div total")))
    first = F.expr(f"(shard * total + {shards} - 1) div {shards}")
    return unpacked(placed, docs.columns, {"shard": F.col("shard").cast("int"), "slot": F.col("place") - first})


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write each shard of :func:`interleave` as the folder ``path``/shard=N, its rows in slot order."""
    placed = interleave(docs, **options)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
