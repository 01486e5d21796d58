"""Exact and near duplicates and contained items against brute force."""

from __future__ import annotations

import glob
import os
import time
from collections import defaultdict

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

from panelwise.llm.decontamination import contained_items
from panelwise.llm.exact_dedup import exact_duplicates
from panelwise.llm.simhash import fingerprint, near_duplicates, near_links, whole_tries
from panelwise.llm.components import components
from tests.llm.rows import none, odd_documents, sentence


def check_exact(rows, docs):
    groups = defaultdict(list)
    for d in docs:
        groups[d["text"] or ""].append(d["doc_id"])
    kept = defaultdict(int)
    sizes = {xxhash.xxh64_hexdigest(t): len(ids) for t, ids in groups.items()}
    assert sorted(r["group_size"] for r in rows) == sorted(n for n in sizes.values() for _ in range(n))
    for r in rows:
        kept[r["text_sha256"]] += r["kept"]
        assert not r["kept"] or r["doc_id"] == r["keep_id"]
    assert len(kept) == len(groups) and set(kept.values()) == {1}
    largest = {(i, max((x for x in ids if x is not None), default=None)) for ids in groups.values() for i in ids}
    assert {(r["doc_id"], r["keep_id"]) for r in rows} == largest


def test_exact_duplicates_with_any_digest(spark, scratch_dir):
    copies = [(200 + k, "the very same text", "en", "s0") for k in range(40)]
    odd_documents(spark, *copies).repartition(3).write.parquet(f"{scratch_dir}/docs.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/docs.parquet").collect()
    check_exact(exact_duplicates(spark, f"{scratch_dir}/docs.parquet").collect(), docs)
    weak = exact_duplicates(spark, f"{scratch_dir}/docs.parquet", digest=lambda t: F.unhex(F.hex(F.length(t) % 3)))
    check_exact(weak.collect(), docs)


def test_files_that_arrive_with_an_old_time_count(spark, scratch_dir):
    table = f"{scratch_dir}/docs.parquet"
    odd_documents(spark).write.parquet(table)
    exact_duplicates(spark, table, state=f"{scratch_dir}/state")
    before = set(glob.glob(f"{table}/part-*"))
    odd_documents(spark, (900, "only in the late file", "en", "s0")).write.mode("append").parquet(table)
    for file in set(glob.glob(f"{table}/part-*")) - before:
        os.utime(file, (time.time() - 30 * 86400,) * 2)
    check_exact(exact_duplicates(spark, table, state=f"{scratch_dir}/state").collect(), spark.read.parquet(table).collect())


def test_exact_duplicates_of_nothing(spark, scratch_dir):
    none(spark).write.parquet(f"{scratch_dir}/docs.parquet")
    assert exact_duplicates(spark, f"{scratch_dir}/docs.parquet").count() == 0


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(values, budget):
    """The smallest value that each distinct value reaches."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in root:
            low = min(root[b] for b in root if (a ^ b).bit_count() <= budget)
            changed |= low < root[a]
            root[a] = min(root[a], low)
    return root


def test_near_duplicates(spark):
    near = [(300 + k, sentence(1, 400) + f" tail{k}", "en", "s0") for k in range(30)]
    docs = odd_documents(spark, *near)
    texts = {(r["doc_id"], r["text"]) for r in docs.collect()}
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = defaultdict(set)
    for i, text in texts:
        assert fingerprint(text) == slow_fingerprint(text)
        prints[fingerprint(text)].add(i)
    root = groups_by_hand(prints, 2)
    smallest = defaultdict(set)
    for v, ids in prints.items():
        smallest[root[v]] |= ids - {None}
    for r in rows:
        assert r["component_id"] == min(smallest[root[int(r["fingerprint"], 16)]], default=None)
    assert near_duplicates(none(spark)).count() == 0


def test_links_survive_the_split_of_large_tries(spark):
    pick = np.random.default_rng(3)
    seeds = pick.integers(0, 1 << 63, 5)
    values = {int(s) ^ (1 << int(a)) ^ (1 << int(b)) for s in seeds for a, b in pick.integers(0, 40, (60, 2))}
    table = spark.createDataFrame([(v,) for v in values], "value long")
    root = groups_by_hand(values, 2)
    for largest in (10_000, 4):
        found = {r["node"]: r["root"] for r in components(near_links(table, 2, largest)).collect()}
        assert {v: found.get(v, v) for v in values} == root


def test_tries_stay_whole_however_rows_arrive():
    rows = pd.DataFrame({"order": 0, "fixed": 21, "lead": np.repeat(np.arange(40), np.arange(40)), "value": np.arange(780)})
    for size, held in ((1, 1), (7, 50), (100, 10), (780, 10), (100, 10_000)):
        frames = list(whole_tries((rows[k:k + size] for k in range(0, 780, size)), held))
        assert pd.concat(frames).equals(rows)
        leads = [set(f["lead"]) for f in frames]
        assert sum(map(len, leads)) == 39 and len(set().union(*leads)) == 39
    assert not list(whole_tries(iter([rows[:0]])))


def test_contained_items(spark):
    items = [(1, sentence(901, 30)), (2, sentence(902, 12)), (3, "too short"), (4, None), (2, sentence(902, 12))]
    part = " ".join(sentence(901, 30).split()[:26])
    docs = odd_documents(spark, (500, f"{sentence(5, 9000)} {sentence(901, 30).upper()} {sentence(6, 900)}", "en", "s0"),
                         (501, f"x {sentence(902, 12)}. y", "en", "s0"), (502, f"a {part} b", "en", "s0"),
                         (None, sentence(902, 12), "en", "s0"), (503, "too short", "en", "s0"))
    found = contained_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()

    def runs(text, item):
        words, n = (text or "").lower().replace(".", " ").split(), min(5, len((item or "").split()))
        return {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set()

    expected = {(d["doc_id"], i) for d in docs.collect() for i, text in items
                if runs(text, text) and len(runs(text, text) & runs(d["text"], text)) >= 0.8 * len(runs(text, text))}
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected) == 5
    assert contained_items(none(spark), spark.createDataFrame(items, "item_id long, text string")).count() == 0
