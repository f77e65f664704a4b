"""A quick look at a table: its first rows under an optional order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

DEFAULT_PREVIEW_ROWS = 20


def preview(df: DataFrame, n: int = DEFAULT_PREVIEW_ROWS,
            order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows, under ``order_by`` when given.

    With an order Spark plans a top-k: each task keeps its own best ``n`` rows
    and only those are merged, so nothing large reaches one task.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
