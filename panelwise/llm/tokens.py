"""Count tokens per section of a document without changing how the document is tokenised.

Cutting a text before encoding it changes the tokens at the cuts.  So each text is
encoded once, as a whole, and its tokens are then attributed to its sections by
their places in the text.  A token that crosses the end of a section is allocated by
a rule: ``start`` gives it to the section in which it starts, ``most`` to the one
that holds most of its bytes, and the earlier one if they hold equally much.

Sections are the lines of a text; a line's end belongs to it, so the sections cover
the whole text and their counts add up to the text's tokens.

Defined results: a missing or empty text has one empty section without tokens; rows
that occur twice are counted twice; an empty table gives an empty result; a section
that lies within one token may have none.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.frames import unpacked, whole_row

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern needs memory for every blank of a run, so long runs are cut off before it sees them.
LONG_BLANK = regex.compile(r"\p{White_Space}{1000,}")
SECTION = "array<struct<section:int,start:long,end:long,n_tokens:long,n_crossing:long>>"


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The tokens of ``text``; long runs of blanks are cut where the pattern would cut them.

    It takes a run as one piece, but for the last blank, which may belong to the next word.
    """
    found, start = [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        found += [encoding.encode_to_numpy(text[start:run.start()]), encoding._encode_single_piece(text[run.start():end])]
        start = end
    found.append(encoding.encode_to_numpy(text[start:]))
    return np.concatenate(found).astype(np.int64)


def attribute(lengths: np.ndarray, ends: np.ndarray, crossing: str = "start") -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of them cross its end; both inputs are in bytes, ``ends`` ascending."""
    stop = np.cumsum(lengths)
    start = stop - lengths
    first = np.searchsorted(ends, start, side="right")
    last = np.searchsorted(ends, stop, side="left")
    section = first.copy()
    if crossing == "most":
        for k in np.flatnonzero(last > first):
            inner = np.concatenate([[start[k]], ends[first[k]:last[k]], [stop[k]]])
            section[k] += int(np.diff(inner).argmax())
    return np.bincount(section, minlength=len(ends)), np.bincount(section[last > first], minlength=len(ends))


def section_tokens(docs: DataFrame, vocabulary: str | None = None, crossing: str = "start",
                   text_column: str = "text") -> DataFrame:
    """The columns of ``docs`` once per section, with its place in characters and its tokens.

    ``vocabulary`` is a file of token ranks; by default byte_bpe_50k.tiktoken in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf(SECTION)
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, shared.value.splitlines())}
        encoding = tiktoken.Encoding("whole-texts", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        length = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            length[rank] = len(token)
        for texts in batches:
            out = []
            for text in texts:
                text = text or ""
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                ends = np.flatnonzero(data == 10) + 1
                if not len(ends) or ends[-1] < len(data):
                    ends = np.append(ends, len(data))
                n, over = attribute(length[encode(encoding, text)], ends, crossing)
                places = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[ends].tolist()
                out.append(list(zip(range(len(ends)), [0, *places], places, n.tolist(), over.tolist())))
            yield pd.Series(out)

    counted = docs.select(whole_row(docs), F.explode(count(F.col(text_column))).alias("found"))
    return unpacked(counted, docs.columns,
                    {c: F.col(f"found.{c}") for c in ("section", "start", "end", "n_tokens", "n_crossing")})
