"""Column expressions used across the ledger plans (all built-in Spark functions)."""

from ledgerlake.functions.dates import (days_between_utc, month_start, timestamp_literal,
                                        utc_date, whole_seconds_between)
from ledgerlake.functions.money import cents, finite_or_null
from ledgerlake.functions.status import freshness_status, key_status

__all__ = [
    "cents", "days_between_utc", "finite_or_null", "freshness_status", "key_status",
    "month_start", "timestamp_literal", "utc_date", "whole_seconds_between",
]
