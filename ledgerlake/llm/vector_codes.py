"""Compress vectors to a few bytes: one codebook entry for each of their parts.

Vectors lie on a grid of whole numbers, so results don't depend on the order of
rows.  To find a part's nearest entry, the part is hashed to a coarse cell.  A
task remembers for each cell the entries that can be nearest to some point in it:
those whose least distance from the cell does not exceed another's greatest.
Only these are compared with the part itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.inner_products import usable
from ledgerlake.llm.tables import stored
from ledgerlake.operators.joins import fits_broadcast

#: Parts of a vector, entries in a codebook, and rounds that improve the codebooks.
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Grid steps in a unit, and the largest grid number: squares of all parts then add up within 64 bits.
STEPS, LARGEST = 1024, 1 << 24
#: Grid steps along the side of a cell; cells that a task remembers for each part.
CELL, REMEMBERED = 64, 50_000
#: Parts that are looked up at once.
AT_ONCE = 2_000


class Codebook:
    """Finds the nearest of some entries; remembers what can be nearest in each cell it has met."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.cells: dict[bytes, np.ndarray] = {}

    def _possible(self, cells: np.ndarray) -> Iterator[np.ndarray]:
        """For each cell, the entries that no other one beats everywhere in it."""
        for at in range(0, len(cells), 500):
            least = greatest = 0
            for place, entry in zip(cells[at:at + 500].T, self.entries.T):
                # Along one axis, few positions occur, so distances to them are worked out once.
                places, of = np.unique(place, return_inverse=True)
                below, above = places[:, None] * CELL - entry, entry - places[:, None] * CELL - (CELL - 1)
                least = least + (np.maximum(np.maximum(below, above), 0) ** 2)[of]
                greatest = greatest + (np.maximum(np.abs(below), np.abs(above)) ** 2)[of]
            for possible in least <= greatest.min(1, keepdims=True):
                yield np.flatnonzero(possible)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each part's nearest entry (the lower one on a tie) and its squared distance."""
        cells = np.ascontiguousarray(parts // CELL)
        if len(self.cells) > REMEMBERED:
            self.cells.clear()
        keys = [row.tobytes() for row in cells]
        new = {key: i for i, key in enumerate(keys) if key not in self.cells}
        if new:
            self.cells.update(zip(new, self._possible(cells[list(new.values())])))
        possible = [self.cells[key] for key in keys]
        n = np.array([len(x) for x in possible])
        entry, begins = np.concatenate(possible), np.cumsum(n) - n
        distance = ((np.repeat(parts, n, axis=0) - self.entries[entry]) ** 2).sum(1)
        least = np.minimum.reduceat(distance, begins)
        places = np.flatnonzero(distance == np.repeat(least, n))
        return entry[places[np.searchsorted(places, begins)]], least


def _cuts(width: int, parts: int) -> list[int]:
    return [width * i // parts for i in range(parts + 1)]


def _matched(vectors: pa.Array, books: list[Codebook], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(vectors, index of each part's entry, squared distance of each part) for slices of a list column."""
    cuts = _cuts(width, len(books))
    rows = vectors.flatten().to_numpy().reshape(len(vectors), width)
    for at in range(0, len(rows), AT_ONCE):
        some = rows[at:at + AT_ONCE]
        found = [book.nearest(some[:, a:b]) for book, a, b in zip(books, cuts, cuts[1:])]
        yield some, np.column_stack([x[0] for x in found]), np.column_stack([x[1] for x in found])


def _moved(vectors: DataFrame, books: list[np.ndarray], width: int) -> list[np.ndarray]:
    """Each entry replaced by the mean of the parts nearest to it, rounded down; unused ones stay."""
    widest = max(book.shape[1] for book in books)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [Codebook(book) for book in books]
        cuts = _cuts(width, len(books))
        sums = [np.zeros((len(book), widest + 1), np.int64) for book in books]
        for batch in batches:
            for rows, entries, _ in _matched(batch.column("vector"), finders, width):
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    np.add.at(sums[i][:, :b - a], entries[:, i], rows[:, a:b])
                    sums[i][:, -1] += np.bincount(entries[:, i], minlength=len(books[i]))
        for i, part in enumerate(sums):
            used = np.flatnonzero(part[:, -1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), i), pa.int32()), pa.array(used, pa.int32()), pa.array(list(part[used]), pa.list_(pa.int64()))],
                ["part", "entry", "sums"])

    total = (vectors.select("vector").mapInArrow(add, "part int, entry int, sums array<long>")
             .groupBy("part", "entry").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(widest + 1)]).alias("sums")))
    moved = [book.copy() for book in books]
    for part, entry, sums in total.collect():  # one row per codebook entry at most
        moved[part][entry] = [x // sums[-1] for x in sums[:moved[part].shape[1]]]
    return moved


def coded(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
          entries: int = ENTRIES, rounds: int = ROUNDS,
          group_col: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """(id, group, code, error) of every vector, and the codebooks.

    A code has one byte per part, and the error is the squared distance from what
    it stands for, in grid steps.  The codebooks start from the vectors with the
    smallest ids and follow all of them.  Vectors that are NULL or empty, or hold
    NULL or non-finite components, get no row, nor do those that differ in length
    from the one with the smallest id.  Components beyond LARGEST grid steps count
    as that.  Repeated rows are coded each.
    """
    grid = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(
        F.greatest(F.least(x * STEPS, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("long"))
    rows = stored(vectors.filter(usable(F.col(vector_col)) & (F.size(vector_col) > 0))
                  .select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), grid.alias("vector")), "grid-vectors")
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(1).collect()
    width = len(first[0]["vector"]) if first else parts
    rows = rows.filter(F.size("vector") == width)
    start = np.array([r["vector"] for r in rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()],
                     np.int64).reshape(-1, width)
    cuts = _cuts(width, parts)
    books = [start[:, a:b] for a, b in zip(cuts, cuts[1:])]
    for _ in range(rounds if first else 0):
        books = _moved(rows, books, width)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [Codebook(book) for book in books]
        for batch in batches:
            at = 0
            for some, found, distance in _matched(batch.column("vector"), finders, width):
                codes = [row.tobytes() for row in found.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(at, len(some)) for c in ("id", "group")),
                     pa.array(codes, pa.binary()), pa.array(distance.sum(1))], ["id", "group", "code", "error"])
                at += len(some)

    kinds = [vectors.schema[c].dataType.simpleString() for c in (id_col, group_col)]
    return rows.mapInArrow(encode, f"id {kinds[0]}, group {kinds[1]}, code binary, error long"), books


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in order of part, entry and place, written in decimal and joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def with_group_error(codes: DataFrame) -> DataFrame:
    """Add ``group_error``: the error summed over all rows of a group, NULL being one; NULL beyond 64 bits."""
    codes = stored(codes, "vector-codes")
    total = stored(codes.groupBy(F.col("group").alias("of")).agg(F.try_sum("error").alias("group_error")), "group-errors")
    side = F.broadcast(total) if fits_broadcast(total) else total
    return codes.join(side, F.col("group").eqNullSafe(F.col("of"))).drop("of")
