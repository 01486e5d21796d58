"""Connected components of a graph given as links between long integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.frames import keep


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point each node's neighbours at its smallest neighbour: the larger ones, or the others and itself."""
    both = links.select("node", "root")
    if larger:
        both = both.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    low = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
    moved = both.join(low, "node")
    moved = moved.where("root > node") if larger else moved
    out = moved.select(F.col("root").alias("node"), F.col("low").alias("root"))
    return (out if larger else out.unionByName(low.select("node", F.col("low").alias("root")))).where("node > root")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that isn't the smallest of its component; ``links`` has columns a and b.

    Alternates two steps that pull every node towards the smallest one it can
    reach, until nothing moves.  The number of links never grows, and every round
    is stored, so no round repeats an earlier one after a failure.
    """
    links = keep(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                 .where("node > root").distinct(), "links")
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return links
        before = state
        links = keep(_star(_star(links, larger=True).distinct(), larger=False).distinct(), "links")
