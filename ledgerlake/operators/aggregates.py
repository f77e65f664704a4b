"""Grouped summaries and row counts.

``summarise`` is one ``groupBy().agg()``: Spark runs it as a partial hash
aggregate on each map task and a final one after a single shuffle on the keys,
so a hot group is collapsed to one row per task before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import cents, infinite_or_null

_CENTS = "__cents"
_INFINITE = "__infinite"


def summarise(df: DataFrame, keys: Sequence[str], amount: str = "amount", *,
              exact_cents: bool = False) -> DataFrame:
    """Per distinct key tuple (NULL is a key value): entry_count, total, mean, min and max.

    ``entry_count`` counts the group's rows.  By default the measures are the
    plain double aggregates, so a NaN amount makes the total, mean and maximum
    NaN.  With ``exact_cents`` every amount is first taken to whole cents as a
    decimal (NaN becomes NULL and is skipped): the total is an exact decimal sum,
    independent of row order, and the mean is that total over the number of
    amounts; all measures are returned as double.  An infinite amount makes the
    measures infinite, as in the plain summary.
    """
    if not exact_cents:
        a = F.col(amount)
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("entry_count"),
            F.sum(a).alias("total_amount"),
            F.avg(a).alias("avg_amount"),
            F.min(a).alias("min_amount"),
            F.max(a).alias("max_amount"),
        )
    c, infinite = F.col(_CENTS), F.col(_INFINITE)
    total = F.sum(c).cast("double")
    return (df.select(*keys, cents(F.col(amount)).alias(_CENTS),
                      infinite_or_null(F.col(amount)).alias(_INFINITE))
            .groupBy(*keys).agg(
                F.count(F.lit(1)).alias("entry_count"),
                F.coalesce(F.sum(infinite), total).alias("total_amount"),
                F.coalesce(F.avg(infinite), F.try_divide(total, F.count(c))).alias("avg_amount"),
                F.least(F.min(c).cast("double"), F.min(infinite)).alias("min_amount"),
                F.greatest(F.max(c).cast("double"), F.max(infinite)).alias("max_amount"),
            ))


def row_count(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """A one-row DataFrame counting every row of ``df``, NULLs and repeats included."""
    return df.agg(F.count(F.lit(1)).alias(alias))
