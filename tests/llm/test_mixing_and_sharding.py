"""Source targets, the cut of the mixture, and equal shards."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from panelwise.llm import mixing, sharding
from panelwise.llm.frames import run_bits
from panelwise.llm.mixing import mix_sources, mixed_stream
from panelwise.llm.sharding import interleave
from tests.llm.rows import none, odd_documents


def shares(sizes: dict, weights: list, total: float, most: float) -> dict:
    """Targets by resharing what exceeds the limit, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full: set = set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        each = left / max(1e-9, sum(weight[s] for s in sizes if s not in full))
        over = {s for s in sizes if s not in full and each * weight[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else each * weight[s] for s in sizes}
        full |= over


def test_targets_and_taken_words(spark):
    docs = odd_documents(spark)
    rows = mix_sources(docs, (3, 1, 2), 1.5, 2).collect()
    assert len(rows) == docs.count()
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len((r["text"] or "").split()) and r["taken"] in (0, r["size"], 2 * r["size"])
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
    expected = shares(sizes, [3, 1, 2], 1.5 * sum(sizes.values()), 2)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(expected[r["source"]])
    assert sum(taken.values()) <= 1.5 * sum(sizes.values())
    assert all(abs(taken[s] - expected[s]) <= max(longest.values()) for s in sizes)
    again = mix_sources(docs.repartition(5), (3, 1, 2), 1.5, 2).collect()
    assert Counter((r["doc_id"], r["taken"]) for r in rows) == Counter((r["doc_id"], r["taken"]) for r in again)


def test_stream_repeats_documents(spark):
    docs = odd_documents(spark)
    stream = mixed_stream(docs)
    assert stream.columns == docs.columns
    expected = Counter()
    for r in mix_sources(docs).collect():
        expected[r["doc_id"], r["text"]] += r["copies"]
    assert Counter((r["doc_id"], r["text"]) for r in stream.collect()) == +expected


def test_length_of_runs_changes_nothing(spark, monkeypatch):
    docs = odd_documents(spark, *[(100 + k, f"t{k} " * (k % 9), "en", "hot") for k in range(700)],
                         *[(None, f"unnamed {k}", "en", "hot") for k in range(50)]).drop("shard", "size")
    found = []
    for bits in (1, 4, 10, 15):
        monkeypatch.setattr(mixing, "run_bits", lambda _: bits)
        monkeypatch.setattr(sharding, "run_bits", lambda _: bits)
        found.append((Counter(map(tuple, mix_sources(docs).collect())), Counter(map(tuple, interleave(docs).collect()))))
    assert all(f == found[0] for f in found)


def test_runs_grow_in_number_with_the_table(spark):
    assert [run_bits(spark.range(n)) for n in (0, 1000, 50_000 * 1023, 50_000 * 1024, 10 ** 9)] == [10, 10, 10, 11, 15]


def test_empty_tables(spark):
    assert mix_sources(none(spark)).count() == 0 and mixed_stream(none(spark)).count() == 0
    assert interleave(none(spark)).count() == 0


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_equal_and_mixed(spark, shards):
    docs = odd_documents(spark, *[(100 + k, f"t{k}", "en", "hot") for k in range(1200)])
    rows = interleave(docs, shards).collect()
    slots = defaultdict(list)
    by_source = defaultdict(Counter)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        by_source[r["source"]][r["shard"]] += 1
    assert len(rows) == docs.count() and set(slots) == set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for counts in by_source.values():
        n = [counts[k] for k in range(shards)]
        assert max(n) - min(n) <= 2
