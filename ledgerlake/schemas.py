"""Declared schemas of the three ledger tables.

Ids are 64-bit.  ``nullable=False`` marks the required columns that a Bronze
load checks; Parquet does not persist the flag, so the loader enforces it.
"""

from __future__ import annotations

from pyspark.sql import types as T

POSTING_TYPE = T.StructType([
    T.StructField("posting_type_id", T.LongType(), False),
    T.StructField("posting_type_code", T.StringType(), False),
    T.StructField("posting_type_description", T.StringType(), True),
    T.StructField("is_active", T.BooleanType(), False),
    T.StructField("created_date", T.TimestampType(), True),
    T.StructField("modified_date", T.TimestampType(), True),
])

COST_CENTRE = T.StructType([
    T.StructField("cost_centre_id", T.LongType(), False),
    T.StructField("cost_centre_code", T.StringType(), False),
    T.StructField("cost_centre_name", T.StringType(), True),
    T.StructField("department", T.StringType(), True),
    T.StructField("is_active", T.BooleanType(), False),
    T.StructField("created_date", T.TimestampType(), True),
    T.StructField("modified_date", T.TimestampType(), True),
])

JOURNAL_ENTRY = T.StructType([
    T.StructField("journal_entry_id", T.LongType(), False),
    T.StructField("journal_date", T.DateType(), False),
    T.StructField("posting_type_id", T.LongType(), True),
    T.StructField("cost_centre_id", T.LongType(), True),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("currency_code", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("created_date", T.TimestampType(), True),
    T.StructField("modified_date", T.TimestampType(), True),
])

# The later extract carries the journal columns plus the sending system.
SOURCE_SYSTEM = T.StructField("source_system", T.StringType(), True)
JOURNAL_ENTRY_WITH_SOURCE = T.StructType(list(JOURNAL_ENTRY.fields) + [SOURCE_SYSTEM])

LEDGER_SCHEMAS = {
    "posting_type": POSTING_TYPE,
    "cost_centre": COST_CENTRE,
    "journal_entry": JOURNAL_ENTRY,
}

# Bronze load order: lookup, dimension, then facts.
LOAD_ORDER = ("posting_type", "cost_centre", "journal_entry")

ENRICHED_COLUMNS = (
    "journal_entry_id", "journal_date", "amount", "currency_code", "description",
    "posting_type_code", "posting_type_description",
    "cost_centre_code", "cost_centre_name", "department",
    "created_date", "modified_date",
)

SUMMARY_KEYS = ("department", "posting_type_code", "posting_type_description",
                "currency_code", "journal_date")
SUMMARY_MEASURES = ("entry_count", "total_amount", "avg_amount", "min_amount", "max_amount")


def required_columns(schema: T.StructType) -> list[str]:
    """Names of the columns a load must find non-NULL."""
    return [f.name for f in schema.fields if not f.nullable]


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
