"""Near-duplicate documents by SimHash: equal classes of fingerprints that differ in few bits.

A fingerprint has a bit set where more than half of the text's shingle hashes do.
Two documents are linked if their fingerprints differ in at most ``budget`` bits,
and linked documents form a group.

Close fingerprints are found by joining a binary trie of fingerprints with itself:
pairs of nodes are followed downwards together, their differing bits are counted,
and a pair is dropped once it has more than the budget.  To spread this over tasks,
the bits are cut into budget + 1 parts.  Close fingerprints agree in one part at
least, so each part in turn leads the trie, and only tries that share that part are
joined.  Where very many fingerprints share a part, their other bits are cut in the
same way again, until no trie is larger than :data:`LARGEST`.  A task reads its tries in
order and holds a few at a time, however many it gets.

Equal fingerprints enter the trie once, and each task returns a spanning forest of
the links that it finds, so large groups of copies cost no more than their members.

Defined results: a missing text counts as empty, and an empty one has fingerprint
zero, linked like any other; rows that occur twice share a group; a row without an
id has a group but can't name it; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.components import components
from panelwise.llm.frames import keep

LARGEST = 20_000
CHUNK = 255 * 4096
HELD = 100_000
LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the lower-cased (A-Z) text's word shingles, hashed with XXH64, seed 42; unsigned."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(min(shingle, len(words)))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42))
    ones, n = np.zeros(64, np.int64), 0
    while len(part := np.fromiter(islice(hashes, CHUNK), np.uint64)):
        n += len(part)
        # Each byte of a sum counts one bit of up to 255 hashes.
        starts = np.arange(0, len(part), 255)
        for bit in range(8):
            sums = np.add.reduceat((part >> np.uint64(bit)) & LANES, starts)
            ones[bit::8] += sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << k for k in range(64) if 2 * ones[k] > n)


def _fingerprints(batches: Iterator[pd.Series], shingle: int) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))


def close_pairs(values: np.ndarray, fixed: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of the sorted, distinct ``values`` that share their first ``fixed`` bits and differ in at most ``budget``."""
    group = values >> np.uint64(64 - fixed) if fixed else np.zeros(len(values), np.uint64)
    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    low, high = edges[:-1], edges[1:]
    big = high - low > 1
    # A pair of nodes: the ranges of values below each, and the bits in which their prefixes differ.
    work = [(fixed, np.stack([low[big], high[big], low[big], high[big], np.zeros(big.sum(), np.int64)]))]
    while work:
        depth, pairs = work.pop()
        if pairs.shape[1] > 1_000_000:
            half = pairs.shape[1] // 2
            work += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(values[a] ^ values[b]) <= budget
        if near.any():
            yield a[near], b[near]
        pairs = pairs[:, ~single]
        if depth == 64 or not pairs.shape[1]:
            continue
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)])
        a0, a1, b0, b1, bits = pairs
        cut_a, cut_b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        below = [np.stack([a0, cut_a, b0, cut_b, bits]), np.stack([cut_a, a1, cut_b, b1, bits]),
                 np.stack([a0, cut_a, cut_b, b1, bits + 1]), np.stack([cut_a, a1, b0, cut_b, bits + 1])[:, ~same]]
        below = np.concatenate(below, axis=1)
        alive = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)
        alive &= ~((below[0] == below[2]) & (below[1] - below[0] == 1))
        work.append((depth + 1, below[:, alive]))


def whole_tries(batches: Iterator[pd.DataFrame], held: int = HELD) -> Iterator[pd.DataFrame]:
    """The sorted rows again in frames of about ``held`` rows, none of which ends within a trie."""
    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch)
        n += len(batch)
        if n < held:
            continue
        rows = pd.concat(waiting)
        last = rows.iloc[-1]
        open_trie = ((rows["order"] == last["order"]) & (rows["fixed"] == last["fixed"])
                     & (rows["lead"] == last["lead"])).to_numpy()
        if not open_trie.all():
            yield rows[~open_trie]
        waiting, n = [rows[open_trie]], int(open_trie.sum())
    if n:
        yield pd.concat(waiting)


def _forest(batches: Iterator[pd.DataFrame], budget: int) -> Iterator[pd.DataFrame]:
    """Links that join every group of close fingerprints within each trie of one task."""
    for (_, fixed), part in (g for rows in whole_tries(batches) for g in rows.groupby(["order", "fixed"], sort=False)):
        turned, place = np.unique(part["turned"].to_numpy(np.int64).view(np.uint64), return_index=True)
        value, parent = part["value"].to_numpy(np.int64)[place], list(range(len(turned)))

        def top(k: int) -> int:
            while parent[k] != k:
                parent[k] = parent[parent[k]]
                k = parent[k]
            return k

        for a, b in close_pairs(turned, int(fixed), budget):
            for x, y in zip(a.tolist(), b.tolist()):
                x, y = top(x), top(y)
                if x != y:
                    parent[y] = x
        tops = np.array([top(k) for k in range(len(parent))], np.int64)
        linked = tops != np.arange(len(tops))
        yield pd.DataFrame({"a": value[linked], "b": value[tops[linked]]})


def near_links(values: DataFrame, budget: int = 2, largest: int = LARGEST) -> DataFrame:
    """Links (a, b) that connect exactly the distinct longs in column ``value`` that close pairs connect."""
    rows = values.select(F.lit(0).cast("long").alias("order"), F.col("value").alias("turned"), "value")
    fixed, ready = 0, []
    while True:
        width, free = (64 - fixed) // (budget + 1), 64 - fixed
        mask = (1 << free) - 1
        low = F.col("turned").bitwiseAND(F.lit(mask if mask < 1 << 63 else -1))
        high = F.col("turned").bitwiseAND(F.lit(~mask if mask < 1 << 63 else 0))

        def led_by(k: int):
            """The free bits rotated so that part k comes first."""
            if not k:
                return F.col("turned")
            back = F.shiftrightunsigned(low, free - k * width)
            return high.bitwiseOR(F.shiftleft(low, k * width).bitwiseAND(F.lit(mask if mask < 1 << 63 else -1))).bitwiseOR(back)

        rows = rows.select(F.explode(F.array(*[
            F.struct((F.col("order") * (budget + 1) + k).alias("order"), led_by(k).alias("turned"), "value")
            for k in range(budget + 1)])).alias("r")).select("r.*")
        fixed += width
        rows = rows.withColumn("fixed", F.lit(fixed).cast("long")).withColumn("lead", F.shiftrightunsigned("turned", 64 - fixed))
        if (64 - fixed) // (budget + 1) < 4:
            ready.append(rows)
            break
        large = keep(rows.groupBy("order", "lead").count().where(F.col("count") > largest).select("order", "lead"), "large-tries")
        if large.isEmpty():
            ready.append(rows)
            break
        ready.append(rows.join(large, ["order", "lead"], "left_anti"))
        rows = rows.join(large, ["order", "lead"], "left_semi").drop("fixed", "lead")
    every = ready[0]
    for more in ready[1:]:
        every = every.unionByName(more)
    return (every.select("order", "fixed", "lead", "turned", "value").repartition("order", "fixed", "lead")
            .sortWithinPartitions("order", "fixed", "lead")
            .mapInPandas(partial(_forest, budget=budget), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, budget: int = 2, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id, fingerprint (16 hex digits) and component_id, the smallest id of its group."""
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _fingerprints(batches, shingle)

    prints = keep(docs.select(F.col(id_column).alias("id"), hashed(text_column).alias("value")), "fingerprints")
    distinct = keep(prints.groupBy("value").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = components(near_links(distinct, budget)).withColumnRenamed("node", "value")
    grouped = distinct.join(roots, "value", "left").withColumn("root", F.coalesce("root", "value"))
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "root").select("value", "component_id")
    return prints.join(named, "value").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")
