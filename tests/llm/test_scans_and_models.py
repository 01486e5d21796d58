"""License and secret scans, token attribution, language and quality models."""

from __future__ import annotations

import base64
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from panelwise.llm.automaton import Automaton
from panelwise.llm.language import CODES, LanguageModel, identify_languages, learn_languages, proportions
from panelwise.llm.licenses import NOTICES, SPREAD, held_notices, scan_licenses
from panelwise.llm.quality import described, fit_quality, score_quality
from panelwise.llm.secrets import RULES, find_secrets, scan_secrets
from panelwise.llm.tokens import PIECES, attribute, section_tokens
from tests.llm.rows import none, odd_documents, sentence


def test_licenses(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    docs = odd_documents(spark, (600, "a b\nReleased under the MIT-License. c under the mit license", "en", "s0"),
                         (601, f"{sentence(3, 50)}\n{notice}", "en", "s0"), (602, "CC BY-NC 4.0 only", "en", "s0"),
                         (603, "summit license under the permit license", "en", "s0"))
    rows = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert scan_licenses(docs).count() == docs.count()
    known = rows[600]
    assert (known["n_words"], known["n_base"], known["first_word"], known["last_word"]) == (12, 2, 3, 8)
    assert (known["base_labels"], known["labels"], known["score"]) == ("mit", "mit", 1.0)
    assert (rows[601]["base_labels"], rows[601]["labels"], rows[601]["n_base"]) == ("", "gpl", 0)
    assert rows[602]["base_labels"] == "cc-by-nc" and rows[602]["first_word"] == 0
    assert rows[603]["labels"] == "" and rows[603]["first_word"] is None and rows[40]["n_words"] == 0
    assert scan_licenses(none(spark)).count() == 0


def test_wrapped_license_notices(spark):
    headers = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
               "associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including "
               "without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell",
        "gpl": " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU "
               "General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or",
        "bsd": "# Redistribution and use in source and binary forms, with or without\r\n# modification, are permitted provided "
               "that the following conditions are\r\n# met:",
        "lgpl": "dnl it under the terms of the GNU Lesser General\ndnl Public License as published by",
    }
    cases = {(label, before): f"{sentence(before, before)}\n{header}\n{sentence(7, 300)}"
             for label, header in headers.items() for before in (0, 55, 110, 1000)}
    apart = "\n".join(f"{word} {sentence(k, 12)}" for k, word in enumerate("released under the MIT license".split()))
    docs = odd_documents(spark, *[(1000 + k, text, "en", "s0") for k, text in enumerate([*cases.values(), apart])])
    rows = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    for k, (label, _) in enumerate(cases):
        assert label in rows[1000 + k]["labels"].split(",") and rows[1000 + k]["score"] >= 0.9
    assert rows[1000 + len(cases)]["labels"] == ""


def test_notices_equal_brute_force(spark):
    """Every document against every notice, in every place; words scattered over a line or over lines are no notice."""
    pick = random.Random(4)
    texts = [f"{sentence(1, 9)} released {sentence(2, 30)} MIT {sentence(3, 20)} under the {sentence(4, 20)} license"]
    for notice in NOTICES:
        words = notice.split()
        for gap in (0, 1, 3, 9):
            some = [w for w in words if pick.random() > 0.06]
            texts.append(sentence(gap, 40) + "".join(pick.choice([" ", "\n"]) + " ".join([*sentence(k, gap).split(), w])
                                                     for k, w in enumerate(some)))

    def plain(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())

    want = []
    for text in texts:
        words, best = plain(text), {}
        for notice, label in NOTICES.items():
            known, span = set(plain(notice)), SPREAD * len(plain(notice))
            best[label] = max(best.get(label, 0), max(len(known & set(words[k:k + span])) for k in range(len(words))) / len(known))
        want.append({label: score for label, score in best.items() if score >= 0.9 - 1e-9})
    docs = spark.createDataFrame(list(enumerate(texts)), "key int, body string")
    found = {}
    for row in held_notices(docs).collect():
        found.setdefault(row["key"], {})[row["label"]] = pytest.approx(row["score"])
    assert [found.get(k, {}) for k in range(len(texts))] == want and not want[0] and sum(map(bool, want)) > 15


def test_automaton_finds_what_regular_expressions_find():
    by_hand = [(re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
                lambda m: len(m[1]) >= 8),
               (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16), (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 32)]
    # Made-up fragments, none of them a real credential.
    parts = ["password", "passwd", "secret", "TOKEN", "toke", "api_key", "ApI", '"', "'", " ", ":", "=", "a1", "é", "\n",
             "0123456789abcdef", "AKIA", "ABCDEF12", "x_/+.", "-", "abcdefgh"]
    automaton, pick = Automaton([r.pattern for r in RULES]), random.Random(2)
    for _ in range(5000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(14)))
        expected = sorted((m.start(), k, m.end()) for k, (rule, long_enough) in enumerate(by_hand)
                          for m in rule.finditer(text) if long_enough(m))
        assert [(a, k, b) for a, k, _, b in find_secrets(text, RULES, automaton) if k < 3] == expected, text


def test_secrets_in_tables(spark):
    # A made-up credential.
    rows = scan_secrets(odd_documents(spark, (700, "ü my token = abcdefgh1", "en", "s0"))).collect()
    assert [(s["start"], s["kind"], s["end"]) for r in rows if r["doc_id"] == 700 for s in r["secrets"]] == [(5, "assign", 22)]
    assert all(r["secrets"] == [] for r in rows if r["doc_id"] != 700) and scan_secrets(none(spark)).count() == 0


def test_crossing_tokens_are_allocated_by_rule():
    lengths, ends = np.array([3, 4, 5]), np.array([4, 12])
    assert [x.tolist() for x in attribute(lengths, ends, "start")] == [[2, 1], [1, 0]]
    assert [x.tolist() for x in attribute(lengths, ends, "most")] == [[1, 2], [0, 1]]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of token ranks")
def test_sections_cover_texts_and_tokens(spark):
    docs = odd_documents(spark, (800, "a\n\n\nb  \n c\n", "en", "s0"), (801, "\n\n", "en", "s0"))
    rows = section_tokens(docs.select("doc_id", "text", "size")).collect()
    for text in {r["text"] for r in rows}:
        own = sorted((r["section"], r["start"], r["end"], r["n_tokens"]) for r in {tuple(r): r for r in rows if r["text"] == text}.values())
        assert own[0][1] == 0 and own[-1][2] == len(text or "") and all(a[2] == b[1] for a, b in zip(own, own[1:]))
        assert [text[s:e] for _, s, e, _ in own] == text.splitlines(keepends=True) or not (text or "").isascii() if text else True
    assert section_tokens(none(spark)).count() == 0


def test_languages_of_held_out_and_mixed_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held))
    found = identify_languages(docs.where(held), model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    texts = {lang: docs.where(held & (F.col("lang") == lang)).orderBy(F.desc("n_chars")).first()["text"][:3000] for lang in ("de", "fr")}
    mixed = odd_documents(spark, (900, texts["de"] + " " + texts["fr"], None, None), (901, "12 !? 34", None, None))
    rows = {r["doc_id"]: r for r in identify_languages(mixed, model).collect()}
    assert set(rows[900]["languages"]) == {"de", "fr"} and 0.3 < min(rows[900]["languages"].values())
    assert [rows[k]["lang_pred"] for k in (40, 41, 42, 901)] == ["und"] * 4
    nothing = learn_languages(none(spark))
    assert {r["lang_pred"] for r in identify_languages(mixed, nothing).collect()} == {"und"}


def test_quality_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    known = described(docs).join(labels, "doc_id").cache()
    names = [c for c in known.columns if c not in ("doc_id", "label")]
    model = fit_quality(known.where(~held), names)
    right = known.where(held).select("label", (model.score() >= 0.3).cast("int").alias("predicted"))
    assert right.where("label = 1 and predicted = 0").count() <= 0.01 * right.count()
    assert right.where("label = 0 and predicted = 0").count() >= 0.9 * right.where("label = 0").count()
    odd = odd_documents(spark)
    assert all(0 <= r["score"] <= 1 for r in score_quality(odd, model).collect())
    constant = fit_quality(known.where("label = 1"), names)
    assert {r["score"] for r in score_quality(odd, constant).collect()} == {1.0}
    assert score_quality(none(spark), fit_quality(known.limit(0), names)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of token ranks")
def test_long_blank_runs_are_counted(spark):
    texts = [" " * 1_000_000 + "end", "a" + "\n" * 1_000_000, "a b" + " \n" * 700 + " c\nd", "one two\nthree"]
    rows = section_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).groupBy("doc_id").sum("n_tokens").collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("whole", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    found = {r["doc_id"]: r["sum(n_tokens)"] for r in rows}
    assert all(found[k] == len(encoding.encode(texts[k])) for k in (2, 3)) and len(found) == 4
    # The pattern itself can't take these; a run is one piece, but for the last blank before a word.
    whole = tiktoken.Encoding("run", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    assert found[0] == len(whole.encode(" " * 999_999)) + len(encoding.encode(" end"))
    assert found[1] == 1 + len(whole.encode("\n" * 1_000_000))


def test_languages_of_a_text_do_not_depend_on_its_neighbours():
    pick = np.random.default_rng(5)
    chances = pick.dirichlet(np.full(CODES, 0.02), 5).astype(np.float32) * 0.99 + np.float32(0.01 / CODES)
    model = LanguageModel(tuple("abcde"), chances / chances.sum(axis=1, keepdims=True))

    def text(*sizes):
        counts = sum(pick.multinomial(n, p / p.sum()) for n, p in zip(sizes, model.chances.astype(float)))
        return np.flatnonzero(counts), counts[counts > 0]

    sizes = [(300,), (7_680, 320), (0, 50, 50), (400, 400, 400, 400, 400), (0, 0, 90_000, 900), (20,), (0, 3000, 1000)]
    texts = [text(*s) for s in sizes]
    together = proportions(texts, model)
    for k, size in enumerate(sizes):
        assert (proportions([texts[k]], model)[0] == together[k]).all()
        want = np.array([*size, 0, 0, 0, 0][:5]) / sum(size)
        assert ((together[k] > 0) == (want > 0)).all() and abs(together[k] - want).max() < 0.1
