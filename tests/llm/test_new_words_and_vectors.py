"""Spelling variants, vector codes and toxicity scores against brute force and held-out rows; all rows are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwise.llm import queries, spelling, toxicity, vector_codes
from panelwise.sources.sinks import store

from .rows import none, odd_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _near(a: str, b: str) -> bool:
    """Whether one edit turns ``a`` into ``b``, tried out letter by letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _variants(texts: list) -> set[tuple]:
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(LOWER)) if len(w) >= 7)
    words = {w: n for w, n in counts.items() if n >= 2}
    near = {w: sorted((v for v in words if _near(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= 10 * words[w] else None for w in words}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_spelling_variants_equal_brute_force(spark, seed):
    pick = random.Random(seed)
    words = ["lantern", "lanterne", "lntern", "lanterns", "Élégance", "elegance", "abcdefgh", "bcdefgh", "abcdefg", "abcdfgh",
             "abcdefghi", "éabcdefg", "aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "aaaabaaa", "short"]
    words += ["".join(pick.choice("ab") for _ in range(pick.randrange(7, 10))) for _ in range(60)]
    texts = [" ".join(pick.choices(words, [3 ** (k % 8) for k in range(len(words))], k=400)) for _ in range(12)]
    # A chain: each word is an edit from the next, which is ten times as frequent.
    texts += [" ".join(["chainabc"] * 2 + ["chainabcd"] * 20 + ["chainabcde"] * 200 + ["CHAINABCDEF"] * 2000), None, "", "1 - 2"]
    docs = odd_documents(spark, *[(k, t, None, None) for k, t in enumerate(texts)])
    found = spelling.spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root")
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _variants([r.text for r in docs.select("text").collect()])
    assert ("chainabc", 2, 1, "chainabcd", 20, "chainabcdef") in rows


def test_spelling_of_nothing(spark):
    assert spelling.spelling_variants(none(spark)).collect() == []


def _codes(rows: list[tuple], parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[dict, list]:
    """Codes and errors by id, and codebooks, in plain Python."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = [[tuple(v[k * size:(k + 1) * size]) for _, v in kept] for k in range(parts)]
    books = [part[:entries] for part in cut]

    def nearest(book: list, part: tuple) -> tuple[int, int]:
        return min((sum((x - y) ** 2 for x, y in zip(entry, part)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            members = defaultdict(list)
            for part in cut[k]:
                members[nearest(book, part)[1]].append(part)
            books[k] = [tuple(sum(c) // len(members[e]) for c in zip(*members[e])) if e in members else entry
                        for e, entry in enumerate(book)]
    found = {}
    for row, (i, _) in enumerate(kept):
        best = [nearest(books[k], cut[k][row]) for k in range(parts)]
        found[i] = "".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best)
    return found, books


def _vectors(n: int) -> list[tuple]:
    pick = random.Random(n)
    rows = [(k, [pick.gauss(0, 0.1) for _ in range(16)], k % 3 or None) for k in range(n)]
    return rows + [(n + 1, None, 1), (n + 2, [float("nan")] * 16, 1), (n + 3, [None] + [0.5] * 15, 2), (n + 4, [0.25] * 16, None),
                   (n + 5, [0.25] * 16, None), (n + 6, [float("-inf")] + [0.5] * 15, 2)]


@pytest.mark.parametrize("n", [5, 300])
def test_embedding_codes_equal_brute_force(spark, scratch_dir, n):
    rows = _vectors(n)
    schema = "vec_id long, embedding array<float>, label int, row int, error string"
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], schema).repartition(3)
    store(df, f"{scratch_dir}/embeddings.parquet")
    exact = [tuple(r)[:3] for r in df.collect()]
    want, books = _codes(exact)
    labels, error = {i: label for i, _, label in exact}, Counter()
    for i, (_, e) in want.items():
        error[labels[i]] += e
    got = queries.embedding_codes(spark, scratch_dir)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    found = got.collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == want and len(found) == len(want)
    assert all(r.label_error == error[labels[r.vec_id]] for r in found)
    coded, codebooks = vector_codes.vector_codes(df)
    assert coded.columns == ["vec_id", "embedding", "label", "row", "code", "error"]
    assert [[tuple(e) for e in book] for book in codebooks.tolist()] == books


def test_vectors_without_a_common_length(spark):
    schema = "vec_id long, embedding array<float>"
    rows = [(1, [1.0] * 8), (2, [1.0] * 16), (3, []), (4, [3e38] * 8)]
    assert {r.vec_id for r in vector_codes.vector_codes(spark.createDataFrame(rows, schema))[0].collect()} == {1, 4}
    for rest in ([], [(1, [1.0] * 9)], [(1, [])]):
        assert vector_codes.vector_codes(spark.createDataFrame(rest, schema))[0].collect() == []


def test_remembered_cells_keep_every_nearest_entry():
    pick = np.random.default_rng(3)
    entries, points = pick.integers(-900, 900, (16, 4)), pick.integers(-1000, 1000, (5000, 4))
    for cell in (1, 64, 700):
        find = vector_codes.NearestEntries(entries, cell)
        distance = ((points[:, None] - entries) ** 2).sum(axis=2)
        for _ in range(2):
            number, least = find(points)
            assert (number == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


INSULTS = ["grubble", "snarkle", "vileface"]


def _rude(seed: int) -> tuple[str, int]:
    pick = random.Random(seed)
    words = [pick.choice("river stone lantern marble orchid thunder velvet copper".split()) for _ in range(40)]
    toxic = seed % 6 == 0
    return " ".join(words + toxic * [pick.choice(INSULTS) + pick.choice(["", "s", "d"]) for _ in range(2)]), int(toxic)


def test_toxicity_on_held_out_texts(spark, scratch_dir):
    texts = {k: _rude(k) for k in range(600)}
    docs = odd_documents(spark, *[(1000 + k, t, "en", "s") for k, (t, _) in texts.items()])
    store(docs, f"{scratch_dir}/documents.parquet")
    # Labels of held-out rows are turned round: a model that looked at them would fail.
    judged = spark.createDataFrame([(1000 + k, 1, toxic) for k, (_, toxic) in texts.items() if k % 2] + [(1, 1, None), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    more = spark.createDataFrame([(1000 + k, 1, toxic) for k, (_, toxic) in texts.items() if not k % 2], judged.schema)
    labels = judged.unionByName(more).withColumn("toxic", F.when(queries.held_out(3, 1), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    store(labels, f"{scratch_dir}/labels.parquet")
    found = queries.document_toxicity(spark, scratch_dir)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = found.collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    judged = [(r.predicted, texts[r.doc_id - 1000][1]) for r in rows if r.held_out and (r.doc_id or 0) >= 1000]
    assert len(judged) > 100 and all(a == b for a, b in judged)
    assert all(r.predicted == 0 for r in rows if (r.doc_id or 0) < 1000)


def test_toxicity_without_confirmed_texts(spark):
    docs = odd_documents(spark)
    model = toxicity.learn_toxicity(docs, docs.select("doc_id").limit(0), 0.2)
    scored = toxicity.score_toxicity(docs, model)
    assert scored.columns == ["doc_id", "text", "lang", "source", "size", "row", "shard", "score"]
    assert all(r.score == pytest.approx(0.2) for r in scored.collect())
    assert toxicity.score_toxicity(none(spark), model).collect() == []
