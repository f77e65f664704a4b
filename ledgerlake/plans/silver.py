"""Silver layer: active lookup rows, complete facts, and the enriched star join.

The dimensions are filtered before the join, so a fact that points at a retired
row keeps its money with NULL labels; retired, unknown and NULL keys all look
alike downstream.  Several active rows for one id repeat the fact (fan-out):
nothing here deduplicates, that is a separate, explicit step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake import schemas
from ledgerlake.operators.conform import project
from ledgerlake.operators.filters import active_only, lacking, require_present
from ledgerlake.operators.joins import DEFAULT_BROADCAST_LIMIT_BYTES, Lookup, enrich

POSTING_TYPE_COLUMNS = schemas.column_names(schemas.POSTING_TYPE)
COST_CENTRE_COLUMNS = schemas.column_names(schemas.COST_CENTRE)
JOURNAL_COLUMNS = schemas.column_names(schemas.JOURNAL_ENTRY)


def silver_posting_type(posting_type: DataFrame) -> DataFrame:
    """Active posting types, the six declared columns in order."""
    return project(active_only(posting_type), POSTING_TYPE_COLUMNS)


def silver_cost_centre(cost_centre: DataFrame) -> DataFrame:
    """Active cost centres, the seven declared columns in order."""
    return project(active_only(cost_centre), COST_CENTRE_COLUMNS)


def silver_journal_entry(journal_entry: DataFrame) -> DataFrame:
    """Entries that have an amount (zero, negative and NaN stay); nine columns."""
    return project(require_present(journal_entry, ["amount"]), JOURNAL_COLUMNS)


def excluded_journal_entries(journal_entry: DataFrame) -> DataFrame:
    """The entries Silver drops for lack of an amount, nine columns unchanged."""
    return project(lacking(journal_entry, ["amount"]), JOURNAL_COLUMNS)


def label_entries(entries: DataFrame, posting_types: DataFrame, cost_centres: DataFrame, *,
                  broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Star join of already-filtered Silver inputs into the twelve enriched columns."""
    joined = enrich(entries, [
        Lookup(posting_types, "posting_type_id", ("posting_type_code", "posting_type_description")),
        Lookup(cost_centres, "cost_centre_id", ("cost_centre_code", "cost_centre_name", "department")),
    ], broadcast_limit_bytes=broadcast_limit_bytes)
    return project(joined, schemas.ENRICHED_COLUMNS)


def journal_entry_enriched(journal_entry: DataFrame, posting_type: DataFrame,
                           cost_centre: DataFrame, **join_options) -> DataFrame:
    """Each kept entry labelled with its posting type and cost centre (from Bronze inputs)."""
    return label_entries(silver_journal_entry(journal_entry), silver_posting_type(posting_type),
                         silver_cost_centre(cost_centre), **join_options)


# Check queries (DuckDB dialect) over views named after the raw tables;
# the tests compare the DataFrame plans with them.
SILVER_POSTING_TYPE_SQL = """
SELECT posting_type_id, posting_type_code, posting_type_description, is_active,
       created_date, modified_date
FROM posting_type WHERE is_active
"""

SILVER_COST_CENTRE_SQL = """
SELECT cost_centre_id, cost_centre_code, cost_centre_name, department, is_active,
       created_date, modified_date
FROM cost_centre WHERE is_active
"""

SILVER_JOURNAL_ENTRY_SQL = """
SELECT journal_entry_id, journal_date, posting_type_id, cost_centre_id, amount,
       currency_code, description, created_date, modified_date
FROM journal_entry WHERE amount IS NOT NULL
"""

EXCLUDED_JOURNAL_ENTRIES_SQL = """
SELECT journal_entry_id, journal_date, posting_type_id, cost_centre_id, amount,
       currency_code, description, created_date, modified_date
FROM journal_entry WHERE amount IS NULL
"""

JOURNAL_ENTRY_ENRICHED_SQL = f"""
SELECT je.journal_entry_id, je.journal_date, je.amount, je.currency_code, je.description,
       pt.posting_type_code, pt.posting_type_description,
       cc.cost_centre_code, cc.cost_centre_name, cc.department,
       je.created_date, je.modified_date
FROM ({SILVER_JOURNAL_ENTRY_SQL}) je
LEFT JOIN ({SILVER_POSTING_TYPE_SQL}) pt ON je.posting_type_id = pt.posting_type_id
LEFT JOIN ({SILVER_COST_CENTRE_SQL}) cc ON je.cost_centre_id = cc.cost_centre_id
"""
