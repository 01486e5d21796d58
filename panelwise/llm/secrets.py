"""Find passwords, keys and tokens in documents, all rules in one pass over each text.

Defined results: a missing text has no spans; rows that occur twice are scanned twice;
an empty table gives an empty result; input columns named like an output column are
replaced by it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.automaton import Automaton
from panelwise.llm.frames import unpacked, whole_row

SPANS = "array<struct<start:long,rule:int,kind:string,end:long>>"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret; ``shortest`` counts the characters of the match, or only those of its value.

    The value is what follows from the first character at which the match is complete.
    """

    kind: str
    pattern: str
    shortest: int = 0
    of_value: bool = False


# Kinds of secrets in the order in which spans with equal starts are listed.
RULES = (
    SecretRule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=\-]+""", 8, True),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("hub_token", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9\-]+", 15),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+", 40),
)


def find_secrets(text: str | None, rules: Sequence[SecretRule], automaton: Automaton) -> list[tuple[int, int, str, int]]:
    """(start, rule, kind, end) of every secret, in characters, by start and then rule."""
    data, spans = (text or "").encode("utf-8", "surrogatepass"), []
    for k, start, complete, end in automaton.matches(data):
        if end - (complete if rules[k].of_value else start) >= rules[k].shortest:
            spans.append((start, k, rules[k].kind, end))
    if spans and len(data) != len(text):
        spans = [(len(data[:a].decode("utf-8", "surrogatepass")), k, kind, len(data[:b].decode("utf-8", "surrogatepass")))
                 for a, k, kind, b in spans]
    return sorted(spans)


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES, text_column: str = "text") -> DataFrame:
    """The columns of ``docs`` with ``secrets``: an array of (start, rule, kind, end), ends exclusive."""
    shared = docs.sparkSession.sparkContext.broadcast(Automaton([r.pattern for r in rules]))

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([find_secrets(text, rules, shared.value) for text in texts])

    found = docs.select(whole_row(docs), scan(F.col(text_column)).alias("secrets"))
    return unpacked(found, docs.columns, {"secrets": F.col("secrets")})
