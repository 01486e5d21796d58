"""Score texts for toxicity, learned from confirmed toxic texts and unlabelled ones.

Texts that nobody has confirmed as toxic aren't clean: some of them are toxic too.  So
none are taken as negative examples.  A logistic classifier is fitted to confirmed and
unlabelled texts by non-negative positive-unlabelled learning.  Its estimate of the
error on clean texts is the error on all texts, less the part that the toxic ones among
them account for, which is known from the confirmed ones and the share of toxic texts.
Where that estimate falls below zero, the classifier has begun to learn the unlabelled
texts by heart, and the step is taken back.

The classifier sees the shares of a text's words that begin with telling stems: beginnings
of words that confirmed texts have clearly more often than texts at large (a short word is its own stem).  Spark
counts them over all texts.  The fit itself takes a bounded sample of rows, chosen by the hash
of their ids.

Defined results: a missing text counts as empty, and an empty one gets the score of a
text without telling stems; without confirmed texts every score is the given share of
toxic texts; rows that occur twice are scored twice; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.frames import keep, unpacked, whole_row

WORD = re.compile(r"[^\W\d_]+")
STEMS = (3, 5, 7)
ALL = ""
SCALE = 100.0


def _count(texts: DataFrame, known: Broadcast | None = None) -> DataFrame:
    """In how many ``texts`` each stem (only ``known`` ones, if given) occurs; :data:`ALL` counts the texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                words = set(WORD.findall((text or "").lower()))
                stems = {word[:k] for k in STEMS for word in words}
                found.update(stems & known.value if known else stems)
            found[ALL] += len(batch)
        yield pd.DataFrame({"stem": pd.Series(list(found), dtype=object), "n": list(found.values())})

    return texts.select("text").mapInPandas(count, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))


def telling_stems(confirmed: DataFrame, texts: DataFrame, share: float = 0.01, least: int = 2, clarity: float = 4.0,
                  times: float = 3.0) -> list[str]:
    """Stems that occur in ``confirmed`` texts clearly more often than in ``texts``, both with a column ``text``.

    Stems in under ``share`` of the confirmed texts aren't considered; that bounds their
    number however many texts there are.  A telling stem occurs ``times`` as often as
    expected, and at least ``clarity`` standard deviations more.
    """
    often = keep(_count(confirmed), "toxic-stems")
    size = often.where(F.col("stem") == ALL).agg(F.sum("n")).first()[0] or 0
    often = often.where((F.col("stem") != ALL) & (F.col("n") >= max(least, share * size))).toPandas().set_index("stem")["n"]
    if not len(often):
        return []
    known = texts.sparkSession.sparkContext.broadcast(frozenset([*often.index, ALL]))
    everywhere = _count(texts, known).toPandas().set_index("stem")["n"]
    expected = size * (everywhere.reindex(often.index).fillna(0) + 1) / (everywhere[ALL] + 1)
    return sorted(often.index[(often > times * expected) & (often - expected > clarity * np.sqrt(expected))])


def _shares(batches: Iterator[pd.Series], stems: list[str]) -> Iterator[list[dict[int, float]]]:
    """For each text, the numbers of its telling stems with the share of words that begin so, on a log scale."""
    place = {stem: k for k, stem in enumerate(stems)}
    heads = {stem[:STEMS[0]] for stem in stems}
    for texts in batches:
        out = []
        for text in texts:
            words = WORD.findall((text or "").lower())
            found = Counter(place[stem] for word in words if word[:STEMS[0]] in heads
                            for stem in place.keys() & {word[:k] for k in STEMS})
            out.append({k: float(np.log1p(SCALE * n / len(words))) for k, n in found.items()})
        yield out


def fit(confirmed: list[dict[int, float]], unlabelled: list[dict[int, float]], features: int, prior: float,
        rounds: int = 400, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Logistic weights of the numbered ``features``, then the intercept; a text is the values of its features.

    ``prior`` is the share of toxic texts among the unlabelled ones.
    """
    def sums(texts: list[dict[int, float]]):
        """Functions that give the texts' scores, and the gradient of the weights from that of the scores."""
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        column = np.array([k for t in texts for k in t], np.int64)
        value = np.array([v for t in texts for v in t.values()], np.float64)
        return (lambda w: np.bincount(row, w[column] * value, len(texts)) + w[-1],
                lambda g: np.append(np.bincount(column, g[row] * value, features), g.sum()) / len(texts))

    (score_p, back_p), (score_u, back_u) = sums(confirmed), sums(unlabelled)
    weights, mean, square = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    for k in range(1, rounds + 1):
        p, u = score_p(weights), score_u(weights)
        clean_error = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        chance_p, chance_u = 1 / (1 + np.exp(-p)), 1 / (1 + np.exp(-u))
        clean = back_u(chance_u) - prior * back_p(chance_p)
        step = prior * back_p(chance_p - 1) + clean if clean_error >= 0 else -clean
        step[:-1] += decay * weights[:-1]
        # Adam: each weight moves by its mean step over its usual size.
        mean, square = 0.9 * mean + 0.1 * step, 0.999 * square + 0.001 * step ** 2
        weights -= rate * mean / (1 - 0.9 ** k) / (np.sqrt(square / (1 - 0.999 ** k)) + 1e-8)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Telling stems with their weights, the intercept last."""

    stems: list[str]
    weights: np.ndarray


def learn_toxicity(docs: DataFrame, confirmed_ids: DataFrame, prior: float, sample: int = 20_000,
                   id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Learn from all ``docs`` as unlabelled texts and from those whose id is in the only column of ``confirmed_ids``.

    ``prior`` is the share of toxic texts among all.  At most ``sample`` confirmed texts are
    used, and the weights are fitted to them and to as many unlabelled ones.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def some(ids: DataFrame) -> DataFrame:
        """The texts of at most ``sample`` of the ``ids``, few enough to be sent to every task."""
        chosen = keep(ids.orderBy(F.xxhash64("id"), "id").limit(sample).distinct(), "sample")
        return texts.join(F.broadcast(chosen), "id", "left_semi")

    confirmed = some(confirmed_ids.toDF("id"))
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    stems = telling_stems(confirmed, texts)

    @F.pandas_udf("map<int,double>")
    def shares(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return map(pd.Series, _shares(batches, stems))

    def described(some_texts: DataFrame) -> list[dict[int, float]]:
        return [r.found for r in some_texts.select(shares("text").alias("found")).collect()]

    if not stems:
        return ToxicityModel([], np.array([np.log(prior / (1 - prior))]))
    return ToxicityModel(stems, fit(described(confirmed), described(some(texts.select("id"))), len(stems), prior))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The columns of ``docs`` with ``score``, the chance that the text is toxic; an input column of that name is replaced."""
    @F.pandas_udf("double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in _shares(batches, model.stems):
            totals = [model.weights[-1] + sum(model.weights[k] * v for k, v in found.items()) for found in texts]
            yield 1 / (1 + np.exp(-pd.Series(totals, dtype=float)))

    return unpacked(docs.select(whole_row(docs), judge(F.col(text_column)).alias("score")), docs.columns, {"score": F.col("score")})
