"""Left lookups from a fact to dimensions, sized before any broadcast.

A dimension is broadcast only after its filtered, projected rows have been
measured (one aggregate over the dimension) and found under a byte limit, so
what is broadcast never grows past that limit.  A larger dimension is joined
by shuffle.  Adaptive execution splits the partition of a key that holds a large
share of the facts, NULL and exact copies included, over several tasks, so the
join reads no more columns than the query needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest measured dimension that is broadcast to every executor.
DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Bytes added per row on top of the values when measuring (row header, offsets).
ROW_OVERHEAD_BYTES = 16

_VERSION_KEY = "__version_key"


@dataclass(frozen=True)
class MeasuredSize:
    rows: int
    bytes: int


def _value_bytes(field: T.StructField) -> Column:
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)).cast("long")
    return F.lit(8).cast("long")


def _size_row(df: DataFrame) -> DataFrame:
    width = F.lit(ROW_OVERHEAD_BYTES).cast("long")
    for field in df.schema.fields:
        width = width + _value_bytes(field)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(width).alias("bytes"))


def measure_many(dfs: Sequence[DataFrame]) -> list[MeasuredSize]:
    """Measure several DataFrames in one Spark job (a union of one-row aggregates)."""
    if not dfs:
        return []
    parts = [_size_row(df).select(F.lit(i).alias("i"), "rows", "bytes") for i, df in enumerate(dfs)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    found = {r["i"]: MeasuredSize(int(r["rows"]), int(r["bytes"] or 0)) for r in union.collect()}
    return [found[i] for i in range(len(dfs))]


def measure(df: DataFrame) -> MeasuredSize:
    """Count the rows of ``df`` and the bytes its values take (one aggregate job)."""
    return measure_many([df])[0]


def fits_broadcast(df: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> bool:
    """True when the measured size of ``df`` is within ``limit_bytes``."""
    return limit_bytes > 0 and measure(df).bytes <= limit_bytes


def lookup(fact: DataFrame, dim: DataFrame, key: str, columns: Sequence[str], *,
           broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Left outer equi-join of ``fact`` to ``dim`` on ``key``, adding ``columns``.

    Every fact row is kept; facts with no match (NULL, unknown or filtered-out
    keys) get NULL attributes, and several matching dimension rows repeat the
    fact.  The key column in the output is the fact's.
    """
    return enrich(fact, [Lookup(dim, key, tuple(columns))], broadcast_limit_bytes=broadcast_limit_bytes)


@dataclass(frozen=True)
class Lookup:
    """One dimension of a star join: its rows, join key and the columns it adds.

    ``aggregated`` tells that the rows come from an aggregate over the key.  Adaptive
    execution splits a hot key only if they are stored before a join by shuffle.
    """
    dim: DataFrame
    key: str
    columns: tuple[str, ...]
    aggregated: bool = False


def enrich(fact: DataFrame, lookups: Sequence[Lookup], *,
           broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Chain left lookups from one fact to several already-filtered dimensions.

    All dimensions are measured together in one job; each is then broadcast or
    joined by shuffle on its own size.
    """
    sides = [lk.dim.select(lk.key, *lk.columns) for lk in lookups]
    sizes = measure_many(sides) if broadcast_limit_bytes > 0 else [None] * len(sides)
    out = fact
    for lk, side, size in zip(lookups, sides, sizes):
        if size is not None and size.bytes <= broadcast_limit_bytes:
            side = F.broadcast(side)
        elif lk.aggregated:
            side = side.checkpoint()
        out = out.join(side, lk.key, "left").select(*out.columns, *lk.columns)
    return out


def _in_range(date: Column, valid_from: Column, valid_to: Column) -> Column:
    return ((valid_from.isNull() | (valid_from <= date)) & (valid_to.isNull() | (date < valid_to)))


def lookup_as_of(fact: DataFrame, versions: DataFrame, key: str, date: str, columns: Sequence[str], *,
                 valid_from: str = "valid_from", valid_to: str = "valid_to",
                 broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Left join of ``fact`` to the version(s) of its ``key`` valid on its ``date``.

    ``versions`` holds one row per version with a half-open validity range
    ``[valid_from, valid_to)``; NULL bounds are open.  The join is an
    equi-join on the key with the range as a join condition, so each fact row
    is only ever paired with the versions of its own key.  The versions are
    broadcast when measured small.
    """
    side = versions.select(F.col(key).alias(_VERSION_KEY), valid_from, valid_to, *columns)
    if fits_broadcast(side, broadcast_limit_bytes):
        side = F.broadcast(side)
    valid = (F.col(key) == F.col(_VERSION_KEY)) & _in_range(F.col(date), F.col(valid_from), F.col(valid_to))
    return fact.join(side, valid, "left").select(*fact.columns, *columns)
