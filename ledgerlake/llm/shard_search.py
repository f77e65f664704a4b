"""Search shards of a table: each is indexed once, in one task, and all queries stream past it."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Queries that are looked up at once.
AT_ONCE = 1_000


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaling first keeps extreme components from overflowing."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, bool, pa.RecordBatch]]:
    """The stretches of a sorted batch that belong to one shard and width, and whether they are queries."""
    shard, width, asks = (np.asarray(batch.column(c).to_numpy(zero_copy_only=False)) for c in ("shard", "width", "asks"))
    changed = (np.diff(shard) != 0) | (np.diff(width) != 0) | (np.diff(asks.astype(np.int8)) != 0)
    cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), len(batch)]
    for begin, end in zip(cuts, cuts[1:]):
        if end > begin:
            yield (shard[begin], width[begin]), bool(asks[begin]), batch.slice(begin, end - begin)


def searched(held: DataFrame, queries: DataFrame, parts: int, index: Callable[[pa.Table], Any],
             search: Callable[[Any, pa.RecordBatch], pa.RecordBatch], result: str) -> DataFrame:
    """``search(index(rows of a shard), queries dealt to it)`` for every shard, in blocks of queries.

    Both tables have the same columns, ``shard`` (any whole number) and ``width`` among
    them.  They are dealt to ``parts`` tasks.  Vectors of different width never meet.
    A task holds one shard and one block at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, rows, built = None, [], None
        for batch in batches:
            for own, asks, part in _runs(batch):
                if own != place:
                    place, rows, built = own, [], None
                if not asks:
                    rows.append(part)
                    continue
                if rows:
                    built, rows = index(pa.Table.from_batches(rows).combine_chunks()), []
                for at in range(0, len(part) if built is not None else 0, AT_ONCE):
                    yield search(built, part.slice(at, AT_ONCE))

    both = held.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)))
    return (both.repartitionById(parts, F.pmod("shard", F.lit(parts)).cast("int")).sortWithinPartitions("shard", "width", "asks")
            .mapInArrow(run, result))
