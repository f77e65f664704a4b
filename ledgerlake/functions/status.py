"""Status expressions for data-quality checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label outcome of a fact's foreign key against one dimension.
NULL_KEY = "null_key"
UNKNOWN_KEY = "unknown_key"
INACTIVE_KEY = "inactive_key"
MATCHED = "matched"

# Freshness outcomes.
PASS, WARN, ERROR = "pass", "warn", "error"


def key_status(fact_key: Column, key_found: Column, any_active: Column) -> Column:
    """Why a fact key does or does not get a label.

    ``key_found`` is true when the dimension has a row with the key and
    ``any_active`` when one of those rows is active.
    """
    return (F.when(fact_key.isNull(), F.lit(NULL_KEY))
            .when(key_found.isNull() | ~key_found, F.lit(UNKNOWN_KEY))
            .when(F.coalesce(any_active, F.lit(False)), F.lit(MATCHED))
            .otherwise(F.lit(INACTIVE_KEY)))


def freshness_status(latest: Column, age_seconds: Column,
                     warn_after_seconds: int, error_after_seconds: int) -> Column:
    """'error' with no timestamp or an age above the error limit, 'warn' above the
    warning limit, else 'pass'.  An age exactly at a limit does not trip it."""
    return (F.when(latest.isNull(), F.lit(ERROR))
            .when(age_seconds > F.lit(error_after_seconds), F.lit(ERROR))
            .when(age_seconds > F.lit(warn_after_seconds), F.lit(WARN))
            .otherwise(F.lit(PASS)))
