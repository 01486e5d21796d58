"""Estimate in which languages a document is written, and in what proportions.

A language is known by how often its runs of three bytes occur (lower-cased UTF-8,
everything but letters read as blanks).  A document is taken as a mixture of such
languages.  Expectation-maximisation finds the proportions under which its text is
most likely.  Then languages are added one by one, from the one with the largest share
downwards, until the likelihood, less a penalty for each further language that grows
with the logarithm of the text's length, stops rising.

Counts of all labelled texts are summed by Spark; the model has at most
:data:`CODES` numbers per language, whatever the size of the corpus.

Defined results: a missing text and one without any letter are ``und`` with score 0,
as is every text when no labelled text exists; missing labels are not learned from;
rows that occur twice are judged twice; of languages with equal shares, the first in
code-point order leads; input columns named like an output column are replaced by it;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.frames import unpacked, whole_row

CODES = 1 << 15
LETTER = regex.compile(r"\p{L}")
BLANKS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
BLOCK = 30_000


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed byte trigrams of a text and how often each occurs."""
    words = text.lower().encode("utf-8", "surrogatepass").translate(BLANKS)
    b = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    runs = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(17)
    counts = np.bincount(runs, minlength=CODES)
    found = np.flatnonzero(counts > 0)
    return found, counts[found]


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the probability of each trigram code in each of them."""

    languages: tuple[str, ...]
    chances: np.ndarray  # languages x CODES


def learn_languages(docs: DataFrame, language_column: str = "lang", text_column: str = "text",
                    smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row that has a text and a language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch["language"], batch["text"]):
                codes, n = trigrams(text)
                sums.setdefault(language, np.zeros(CODES, np.int64))[codes] += n
        for language, n in sums.items():
            codes = np.flatnonzero(n > 0)
            yield pd.DataFrame({"language": language, "code": codes, "n": n[codes]})

    found = (docs.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).dropna()
             .mapInPandas(count, "language string, code int, n long")
             .groupBy("language", "code").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(found["language"].unique()))
    counts = np.full((CODES, len(languages)), smoothing)
    counts[found["code"], [languages.index(x) for x in found["language"]]] += found["n"]
    return LanguageModel(languages, np.ascontiguousarray((counts / counts.sum(axis=0)).T, np.float32))


def _fit(chances: np.ndarray, n: np.ndarray, sizes: np.ndarray, allowed: np.ndarray,
         rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Proportions of the allowed languages (one row each), log-likelihoods, and how much any proportions could add to those."""
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    words = np.add.reduceat(n, starts)
    share = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(rounds):
        part = np.repeat(share, sizes, axis=1)
        part *= chances
        part *= n / part.sum(axis=0)
        share = np.add.reduceat(part, starts, axis=1) / words
    mixed = (chances * np.repeat(share, sizes, axis=1)).sum(axis=0)
    # The likelihood is concave, so its slope towards the best single language bounds what is left to gain.
    slope = np.add.reduceat(chances * (n / mixed), starts, axis=1).max(axis=0)
    return share, np.add.reduceat(n * np.log(mixed), starts, dtype=np.float64), slope - words


def proportions(grams: list[tuple[np.ndarray, np.ndarray]], model: LanguageModel, penalty: float = 2.0) -> np.ndarray:
    """One row of language proportions for each document's trigrams; each document is judged by itself."""
    def block(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        some = [grams[k] for k in chosen]
        return (model.chances[:, np.concatenate([codes for codes, _ in some])],
                np.concatenate([n for _, n in some]).astype(np.float32), np.array([len(codes) for codes, _ in some]))

    every = block(np.arange(len(grams)))
    free, most, gap = _fit(*every, np.ones((len(model.languages), len(grams))), rounds=6)
    rank = np.argsort(np.argsort(-free, axis=0, kind="stable"), axis=0, kind="stable")
    cost = penalty * np.log([n.sum() for _, n in grams])
    out, best, _ = _fit(*every, rank < 1, rounds=0)
    # Where even the best mixture of all languages isn't worth a second one, none is tried.
    growing = np.flatnonzero(most + gap - best > cost)
    for size in range(2, len(model.languages) + 1):
        if not len(growing):
            break
        share, likelihood, _ = _fit(*block(growing), rank[:, growing] < size, rounds=15)
        value = likelihood - (size - 1) * cost[growing]
        better = value > best[growing]
        growing = growing[better]
        best[growing], out[:, growing] = value[better], share[:, better]
    return out.T


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text", penalty: float = 2.0) -> DataFrame:
    """The columns of ``docs`` with lang_pred (largest share), score (that share) and languages (all shares)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, languages map<string,double>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            out: list[tuple] = [("und", 0.0, {})] * len(texts)
            grams, places, held = [], [], 0
            for place, text in enumerate(texts):
                if text and known.languages and LETTER.search(text):
                    grams.append(trigrams(text))
                    places.append(place)
                    held += len(grams[-1][0])
                if grams and (held > BLOCK or place == len(texts) - 1):
                    for k, share in zip(places, proportions(grams, known, penalty)):
                        top = int(share.argmax())
                        out[k] = (known.languages[top], min(1.0, float(share[top])),
                                  {x: float(p) for x, p in zip(known.languages, share) if p > 0})
                    grams, places, held = [], [], 0
            yield pd.DataFrame(out, columns=["lang_pred", "score", "languages"])

    found = docs.select(whole_row(docs), judge(F.col(text_column)).alias("found"))
    return unpacked(found, docs.columns, {c: F.col(f"found.{c}") for c in ("lang_pred", "score", "languages")})
