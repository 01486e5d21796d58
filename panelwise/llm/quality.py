"""Score documents for quality with a sparse ensemble of rules.

Each text is described by a few statistics, such as the share of symbols or of
repeated words.  A forest of shallow trees is grown on labelled documents, and
every path in it becomes a rule: a conjunction of bounds on statistics.  A
logistic regression with an L1 penalty then weighs the rules and leaves most at
zero.  What remains is a short list of readable rules, which becomes one Spark
column expression.

All labelled documents are used for the fit, in distributed passes.

Defined results: a missing text counts as empty, and an empty text gets a score from
the same rules; missing labels are not learned from; without labels of both kinds
every score is the share of good labels, or 0.5 when there are none; rows that
occur twice are scored twice; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.llm.frames import unpacked, whole_row

SPLIT = re.compile(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a text, as Spark expressions; shares are between 0 and 1."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.lower(text), r"\s+")
    lines = F.split(text, r"\n")
    length = F.greatest(F.length(text), F.lit(1))
    spaces = F.regexp_count(text, F.lit(r"\s+"))
    return {
        "characters": F.length(text).cast("double"),
        "word_length": F.length(text) / (spaces + 1),
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / length,
        "symbols": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'\"()-]")) / length,
        "stops": F.regexp_count(text, F.lit(r"[.!?]")) / length,
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "doubled_words": F.regexp_count(text, F.lit(r"(?<!\S)(\S++)\s++\1(?!\S)")) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_length": F.length(text) / F.size(lines),
    }


@dataclass(frozen=True)
class Rule:
    """A weighted conjunction of bounds (statistic, '<=' or '>', value)."""

    bounds: tuple[tuple[str, str, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        """The rule as a condition on the columns of statistics."""
        return reduce(lambda a, b: a & b, (F.col(s) <= v if op == "<=" else F.col(s) > v for s, op, v in self.bounds))


def tree_paths(forest_text: str, names: list[str]) -> list[Rule]:
    """Every path from a root to a node below it, from the printed form of a forest."""
    found, path = {}, []
    for line in forest_text.splitlines():
        if "Tree" in line:
            path = []
        elif m := SPLIT.match(line):
            depth, bound = len(m[1]), (names[int(m[2])], m[3], float(m[4]))
            path = [*((d, b) for d, b in path if d < depth), (depth, bound)]
            found[tuple(sorted({b for _, b in path}))] = None
    return [Rule(bounds) for bounds in found]


@dataclass(frozen=True)
class QualityModel:
    """Rules with their weights; ``score`` is the probability of a good label."""

    rules: tuple[Rule, ...]
    intercept: float | None
    constant: float = 0.5

    def score(self) -> Column:
        """The score as an expression over columns named as in :func:`statistics`."""
        if self.intercept is None:
            return F.lit(self.constant)
        total = sum((F.when(r.holds(), r.weight).otherwise(0.0) for r in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def fit_quality(labelled: DataFrame, names: list[str], label: str = "label", trees: int = 16, depth: int = 3,
                penalty: float = 0.001, seed: int = 5) -> QualityModel:
    """Fit on a table of statistics with a 0/1 label."""
    labelled = labelled.where(F.col(label).isin(0, 1)).withColumn(label, F.col(label).cast("double"))
    n, ones = labelled.agg(F.count("*"), F.sum(label)).first()
    if not n or ones in (0, n):
        return QualityModel((), None, ones / n if n else 0.5)
    described = VectorAssembler(inputCols=names, outputCol="statistics").transform(labelled)
    forest = RandomForestClassifier(featuresCol="statistics", labelCol=label, numTrees=trees, maxDepth=depth,
                                    featureSubsetStrategy="0.5", seed=seed).fit(described)
    rules = tree_paths(forest.toDebugString, names)
    if not rules:
        return QualityModel((), None, ones / n)
    tests = labelled.select(label, *[r.holds().cast("double").alias(f"rule{k}") for k, r in enumerate(rules)])
    tests = VectorAssembler(inputCols=[f"rule{k}" for k in range(len(rules))], outputCol="rules").transform(tests)
    fit = LogisticRegression(featuresCol="rules", labelCol=label, elasticNetParam=1.0, regParam=penalty,
                             maxIter=50, standardization=False).fit(tests.select(label, "rules"))
    weights = fit.coefficients.toArray()
    return QualityModel(tuple(Rule(r.bounds, float(w)) for r, w in zip(rules, weights) if w), float(fit.intercept))


def described(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and the statistics of each document."""
    return docs.select(id_column, *[c.alias(name) for name, c in statistics(F.col(text_column)).items()])


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """The columns of ``docs`` with ``score``; an input column of that name is replaced."""
    rows = docs.select(whole_row(docs), *[c.alias(name) for name, c in statistics(F.col(text_column)).items()])
    return unpacked(rows, docs.columns, {"score": model.score()})
