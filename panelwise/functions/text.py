"""Unicode-aware name matching.

Spark has no Unicode normalisation function, so the two folds below are
vectorised pandas UDFs (Arrow batches, no per-row Python calls).  They are
applied only to label columns of small dimension or panel tables, never to a
fact table.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(s: str | None) -> str | None:
    """Canonical decomposition, combining marks removed, case folded: 'MLÉKO' -> 'mleko'."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


def normal_name(s: str | None) -> str | None:
    """NFC, surrounding white space removed, lower case."""
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().lower()


def _series_udf(kind: str):
    """A pandas UDF applying one fold; built in a closure so executors need not import this package."""

    def fold(v: str) -> str:
        import unicodedata as ud

        if kind == "fold":
            return "".join(ch for ch in ud.normalize("NFD", v) if not ud.combining(ch)).casefold()
        return ud.normalize("NFC", v).strip().lower()

    def apply(s: pd.Series) -> pd.Series:
        return s.map(fold, na_action="ignore")

    return F.pandas_udf(apply, T.StringType())


def folded(c: Column | str) -> Column:
    """Column of :func:`fold_text` values."""
    return _series_udf("fold")(F.col(c) if isinstance(c, str) else c)


def normalized(c: Column | str) -> Column:
    """Column of :func:`normal_name` values."""
    return _series_udf("normal")(F.col(c) if isinstance(c, str) else c)


def starts_with_any(c: Column | str, prefixes: list[str] | tuple[str, ...]) -> Column:
    """Byte-wise, case-sensitive prefix match against any of ``prefixes`` (pushed down as StartsWith)."""
    c = F.col(c) if isinstance(c, str) else c
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond


def folded_starts_with_any(c: Column | str, prefixes: list[str] | tuple[str, ...]) -> Column:
    """Prefix match after :func:`fold_text` on both sides: case, accents and Unicode form ignored."""
    f = folded(c)
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | f.startswith(fold_text(p))
    return cond
