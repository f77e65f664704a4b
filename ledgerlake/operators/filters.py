"""Row filters of the Silver layer.  All of them reach the Parquet scan as pushed filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_set(flag: str) -> Column:
    """True only for a true flag; false and NULL are not set."""
    return F.coalesce(F.col(flag), F.lit(False))


def active_only(df: DataFrame, flag: str = "is_active") -> DataFrame:
    """Rows whose soft-delete flag is set; retired (false) and NULL flags are dropped."""
    return df.where(F.col(flag))


def present(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a value in each column.  NaN is a value, so it stays (unlike ``dropna``)."""
    return df.where(present(columns))


def lacking(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The complement of ``require_present``: rows with a NULL in one of the columns."""
    return df.where(~present(columns))
