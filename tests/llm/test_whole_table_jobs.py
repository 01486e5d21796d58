"""The jobs over whole tables against plain Python, columns included; documents, credentials and labels are made up."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from panelwise.llm import queries
from panelwise.sources.sinks import store

from .rows import odd_documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
SECRETS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of tables whose ids are unique and present; every other column may be missing."""
    root = str(tmp_path_factory.mktemp("tables"))
    base = sentence(77, 60)
    more = [(500 + k, base + " tail" * (k % 2), "en", "s1") for k in range(6)] + [
        (520, "Under the MIT-License, under the mit license", "en", "s0"), (521, "x cc by nc apache LICENSE version 2.0", "de", None),
        (522, f"Password = 'abcdefgh12' token: short AKIA{'Z9' * 8} {'0af3' * 9} {'ab' * 3}", "en", "s2"), (523, " ", "fr", "s2")]
    docs = odd_documents(spark, *more).where("doc_id is not null").dropDuplicates(["doc_id"])
    store(docs, f"{root}/documents.parquet")
    labels = [(k, k % 2, 0) for k in range(1, 31)] + [(500, None, 1), (501, 1, None)]
    store(spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), f"{root}/labels.parquet")
    rows = {r.doc_id: (r.text, r.source) for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    return root, rows


def results(job, spark, root, columns):
    df = job(spark, root)
    assert df.columns[:len(columns)] == columns
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_license_phrases(spark, folder):
    root, docs = folder
    found = results(queries.license_notices, spark, root,
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
    assert found.keys() == docs.keys()
    for doc_id, (text, _) in docs.items():
        words = PLAIN.findall((text or "").translate(LOWER))
        hits = sorted((k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split())
        r = found[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(hits), hits[0][0] if hits else None,
                                                                    hits[-1][0] if hits else None)
        assert r.base_labels == ",".join(sorted({label for _, label in hits})) and set(r.base_labels.split(",")) <= {"", *r.labels.split(",")}


def test_secret_spans(spark, folder):
    root, docs = folder
    found = results(queries.document_secrets, spark, root, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])
    for doc_id, (text, _) in docs.items():
        spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, (rule, group, least)) in enumerate(SECRETS.items())
                 for m in re.finditer(rule, text or "") if len(m[group]) >= least]
        r = found[doc_id]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == kind for _, k, _ in spans) for kind in range(3))
        assert r.base_sha256 == hashlib.sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest()
        assert {s for *_, s in spans} <= set(r.spans.split(","))
    assert found[522].n_assign == found[522].n_access == found[522].n_hex == 1


def _fingerprint(text: str | None) -> int:
    words = WORD.findall((text or "").translate(LOWER))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, folder):
    root, docs = folder
    found = results(queries.near_duplicate_groups, spark, root, ["doc_id", "fingerprint", "component_id"])
    prints = {d: _fingerprint(text) for d, (text, _) in docs.items()}
    group = {d: d for d in docs}
    for _ in docs:
        group = {d: min(group[e] for e in docs if (prints[d] ^ prints[e]).bit_count() <= 2) for d in docs}
    assert {d: (r.fingerprint, r.component_id) for d, r in found.items()} == {d: (f"{prints[d]:016x}", group[d]) for d in docs}


def test_shards_and_mixture(spark, folder):
    root, docs = folder
    found = results(queries.document_shards, spark, root, ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"])
    texts = {d: (text or "").encode() for d, (text, _) in docs.items()}
    assert {d: (r.size, r.text_crc32) for d, r in found.items()} == {d: (len(t) + 1, zlib.crc32(t)) for d, t in texts.items()}
    slots = defaultdict(list)
    for r in found.values():
        assert r.law == "rows" and r.grown_shard is None
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1

    mixed = results(queries.source_mixture, spark, root, ["doc_id", "size", "source_size", "target", "taken"])
    sizes = {d: len(WORD.findall(text or "")) for d, (text, _) in docs.items()}
    by_source = Counter()
    for d, (_, source) in docs.items():
        by_source[source] += sizes[d]
    assert all((r.size, r.source_size) == (sizes[d], by_source[docs[d][1]]) and r.taken <= 2 * r.size for d, r in mixed.items())
    target = {docs[d][1]: r.target for d, r in mixed.items()}
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values())) and all(t <= 2 * by_source[s] + 1e-6 for s, t in target.items())


def test_equal_texts(spark, folder):
    root, docs = folder
    found = results(queries.exact_duplicate_groups, spark, root, ["doc_id", "keep_id", "group_size", "kept", "text_sha256"])
    groups = defaultdict(list)
    for d, (text, _) in docs.items():
        groups[text or ""].append(d)
    assert {d: (r.keep_id, r.group_size, r.kept, r.text_sha256) for d, r in found.items()} == {
        d: (max(ids), len(ids), d == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for d in ids}


def test_learned_scores_have_their_columns(spark, folder):
    root, docs = folder
    quality = results(queries.document_quality, spark, root, ["doc_id", "held_out", "score", "predicted"])
    language = results(queries.document_languages, spark, root, ["doc_id", "held_out", "lang_pred", "score"])
    for d, (text, _) in docs.items():
        chance = zlib.crc32(str(d).encode())
        assert quality[d].held_out == (chance % 5 == 0) and quality[d].predicted == (quality[d].score >= 0.3)
        assert language[d].held_out == (chance % 4 == 2) and (language[d].lang_pred == "und") == (not re.search(r"[^\W\d_]", text or ""))
