"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Components become whole numbers, and a vector is cut into equal consecutive parts.
Every part position has a codebook of its own.  It starts as that part of the first
vectors by id; each round then assigns all parts to their nearest entries and moves
every entry to the mean of its parts, rounded down.

To find the nearest entry, each part is hashed to a coarse grid cell.  For a cell, the
least and the greatest distance from its box to every entry are worked out once.  An
entry whose least distance exceeds another entry's greatest one can't be nearest to
anything in the box; the others are remembered with the cell, and only these are
compared exactly.

All arithmetic is on integers, so results depend neither on the order of rows nor on
how they are spread over tasks.  Each task returns sums per codebook entry; the driver
holds the codebooks and nothing else.

Defined results: vectors that are missing, hold missing or non-finite components, or
differ in length from the usable vector with the smallest id are left out, and so are
all of them if that length can't be cut into equal parts; values too large for exact
distances are held at :data:`LIMIT`; equally near entries go to the lower number;
vectors that share an id start codebooks in the order of their components, and ones
without an id come last; with fewer vectors than entries, codebooks are shorter; rows
that occur twice count twice; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.frames import keep, unpacked, whole_row

LIMIT = 1 << 26
REMEMBERED = 20_000


class NearestEntries:
    """Finds the nearest entry of one codebook, remembering for each grid cell which entries can be nearest."""

    def __init__(self, entries: np.ndarray, cell: int):
        self.entries, self.cell, self.seen = entries, cell, {}

    def _able(self, cells: np.ndarray) -> np.ndarray:
        """For each cell (a row) and entry: whether the entry can be nearest to a point of the cell's box."""
        low = cells[:, None, :] * self.cell
        high = low + self.cell - 1
        least = (np.maximum(np.maximum(low - self.entries, self.entries - high), 0) ** 2).sum(axis=2)
        greatest = (np.maximum(self.entries - low, high - self.entries) ** 2).sum(axis=2)
        return least <= greatest.min(axis=1, keepdims=True)

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the entry nearest to each of ``points``."""
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        cells = points // self.cell
        names, first, place = np.unique(cells.view(f"V{8 * cells.shape[1]}").ravel(), return_index=True, return_inverse=True)
        names = names.tolist()
        if new := [k for k, name in enumerate(names) if name not in self.seen]:
            self.seen.update(zip((names[k] for k in new), self._able(cells[first[new]])))
        row, entry = np.nonzero(np.array([self.seen[name] for name in names])[place])
        distance = ((points[row] - self.entries[entry]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(distance * len(self.entries) + entry, np.searchsorted(row, np.arange(len(points))))
        return best % len(self.entries), best // len(self.entries)


def _parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """The vectors as an array of part position x vector x place in the part."""
    whole = vectors.flatten().to_numpy().astype(np.int64)
    return np.ascontiguousarray(whole.reshape(len(vectors), parts, -1).swapaxes(0, 1))


def _sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, cell: int) -> Iterator[pa.RecordBatch]:
    """Number of parts assigned to each entry of each codebook, and the sums of their components."""
    finders = [NearestEntries(entries, cell) for entries in codebooks]
    counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
    for batch in batches:
        if len(batch):
            for k, points in enumerate(_parts(batch.column("units"), len(codebooks))):
                nearest, _ = finders[k](points)
                counts[k] += np.bincount(nearest, minlength=codebooks.shape[1])
                np.add.at(sums[k], nearest, points)
    place = np.arange(sums.size)
    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.repeat(counts.ravel(), sums.shape[2])),
                                      pa.array(sums.ravel())], names=["place", "n", "total"])


def whole_units(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                scale: int = 4096) -> DataFrame:
    """The usable rows of ``vectors``, packed as ``row``, with ``id`` and the vector in whole ``units`` of 1 / scale."""
    def unit(x):
        return F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int")

    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(vector_column).isNotNull() & finite)
            .select(F.col(id_column).alias("id"), F.transform(vector_column, unit).alias("units"), whole_row(vectors)))


def learn_codebooks(points: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, cell: int = 256) -> np.ndarray:
    """Codebooks (part position x entry x place in the part) from all ``points``, as :func:`whole_units` gives them.

    ``points`` is read once a round, so store it first.
    """
    first = [r.units for r in points.select("id", "units").orderBy(F.col("id").asc_nulls_last(), "units").limit(entries).collect()]
    first = [units for units in first if len(units) == len(first[0])]
    if not first or not first[0] or len(first[0]) % parts:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        found = (points.where(F.size("units") == len(first[0])).select("units")
                 .mapInArrow(partial(_sums, codebooks=books, cell=cell), "place long, n long, total long")
                 .groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas().sort_values("place"))
        n, total = (found[c].to_numpy().reshape(books.shape) for c in ("n", "total"))
        books = np.where(n > 0, total // np.maximum(n, 1), books)
    return books


def encode(points: DataFrame, codebooks: np.ndarray, columns: list[str], cell: int = 256) -> DataFrame:
    """The input ``columns`` of ``points`` with ``code`` (two hex digits a part) and ``error`` (squared distance)."""
    @F.arrow_udf("struct<code:string,error:long>")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finders = [NearestEntries(entries, cell) for entries in codebooks]
        for vectors in batches:
            if not len(vectors):
                yield pa.array([], pa.struct({"code": pa.string(), "error": pa.int64()}))
                continue
            found = [find(points) for find, points in zip(finders, _parts(vectors, len(codebooks)))]
            digits = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
            yield pa.StructArray.from_arrays([pa.array([row.tobytes().hex() for row in digits]),
                                              pa.array(sum(distance for _, distance in found))], names=["code", "error"])

    usable = points.where(F.size("units") == codebooks.shape[0] * codebooks.shape[2])
    found = (usable if codebooks.size else points.limit(0)).select("row", nearest("units").alias("found"))
    return unpacked(found, columns, {c: F.col(f"found.{c}") for c in ("code", "error")})


def vector_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                 id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The usable rows of ``vectors`` with code and error, and the codebooks that the codes refer to."""
    points = keep(whole_units(vectors, id_column, vector_column, scale), "vectors")
    codebooks = learn_codebooks(points, parts, entries, rounds)
    return encode(points, codebooks, vectors.columns), codebooks
