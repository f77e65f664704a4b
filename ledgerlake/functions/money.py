"""Money expressions.

Amounts are doubles.  Summing doubles depends on the order rows arrive in, so
the exact variant of the summary first takes each amount to whole cents as a
decimal; decimal sums are exact and order independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision of a cent amount: 26 digits before the point, 2 after.  A sum of
# decimal(28, 2) values is typed decimal(38, 2) by Spark.
CENT_PRECISION = 28
CENT_SCALE = 2


def finite_or_null(amount: Column) -> Column:
    """NaN becomes NULL, so that aggregates skip it."""
    return F.when(~F.isnan(amount), amount)


def infinite_or_null(amount: Column) -> Column:
    """Only infinite amounts stay."""
    return F.when(F.abs(amount) == float("inf"), amount)


def cents(amount: Column) -> Column:
    """Round to whole cents, half away from zero, from the shortest decimal form.

    Spark casts a double to decimal through its shortest decimal representation
    and rounds half up (away from zero), so ``1.005`` becomes ``1.01``.  NaN and
    infinite amounts have no cents and become NULL.
    """
    return F.when(F.abs(amount) < float("inf"), amount).cast(f"decimal({CENT_PRECISION},{CENT_SCALE})")
