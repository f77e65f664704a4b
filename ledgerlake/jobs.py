"""Runnable jobs: one per ledger dataset, each taking a session and a raw landing folder.

Every job reads the raw extracts ``<source_dir>/<table>.parquet`` and returns a
DataFrame (nothing is collected).  Jobs that store tables take a ``Layers``
set; without one, all but the two deployments create a fresh, uniquely named set of namespaces under
the session's shared folder (``spark.checkpoint.dir``), so runs never collide.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators.preview import DEFAULT_PREVIEW_ROWS, preview
from ledgerlake.plans import corrections, gold, history, medallion, quality, silver
from ledgerlake.sources.catalog import Layers, ensure_layers, overwrite_table, read_table
from ledgerlake.sources.catalog import table_inventory as catalog_inventory
from ledgerlake.sources.raw import RawLedger

QUARANTINE_TABLE = "journal_entry_excluded"
REPORT_START = dt.date(2024, 1, 1)
REPORT_END = dt.date(2024, 3, 31)
REPORT_CURRENCY = "GBP"


def _raw(spark: SparkSession, source_dir: str) -> RawLedger:
    return RawLedger(spark, source_dir)


def _layers(spark: SparkSession, layers: Layers | None, tag: str) -> Layers:
    chosen = layers or Layers.fresh(spark, tag)
    ensure_layers(spark, chosen)
    return chosen


def _sources(raw: RawLedger) -> dict[str, DataFrame]:
    return {t: raw.table(t) for t in schemas.LOAD_ORDER}


def _enriched(raw: RawLedger, journal: DataFrame | None = None) -> DataFrame:
    facts = raw.journal_entry if journal is None else journal
    return silver.journal_entry_enriched(facts, raw.posting_type, raw.cost_centre)


# Silver -------------------------------------------------------------------

def silver_posting_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active posting types with the declared columns."""
    return silver.silver_posting_type(_raw(spark, source_dir).posting_type)


def silver_cost_centre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active cost centres with the declared columns."""
    return silver.silver_cost_centre(_raw(spark, source_dir).cost_centre)


def silver_journal_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journal entries that have an amount."""
    return silver.silver_journal_entry(_raw(spark, source_dir).journal_entry)


def journal_entry_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept entries labelled with posting type and cost centre details."""
    return _enriched(_raw(spark, source_dir))


def excluded_journal_entries(spark: SparkSession, source_dir: str,
                             layers: Layers | None = None) -> DataFrame:
    """Entries without an amount, written to a quarantine table and read back."""
    chosen = _layers(spark, layers, "quarantine")
    rows = silver.excluded_journal_entries(_raw(spark, source_dir).journal_entry)
    return overwrite_table(spark, rows, chosen.silver, QUARANTINE_TABLE)


# Gold ----------------------------------------------------------------------

def journal_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold summary by department, posting type, currency and date."""
    return gold.journal_summary(_enriched(_raw(spark, source_dir)))


def journal_summary_cents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold summary over amounts taken to whole cents, summed exactly."""
    return gold.journal_summary(_enriched(_raw(spark, source_dir)), exact_cents=True)


def journal_summary_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold summary by calendar month."""
    return gold.journal_summary_by_month(_enriched(_raw(spark, source_dir)))


def journal_summary_for_period(spark: SparkSession, source_dir: str, *,
                               start_date: dt.date = REPORT_START, end_date: dt.date = REPORT_END,
                               currency: str = REPORT_CURRENCY) -> DataFrame:
    """Gold rows of one accounting period and currency."""
    summary = gold.journal_summary(_enriched(_raw(spark, source_dir)))
    return gold.journal_summary_for_period(summary, start_date, end_date, currency)


def currency_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold entry count and net amount per currency."""
    return gold.currency_control_totals(gold.journal_summary(_enriched(_raw(spark, source_dir))))


def department_currency_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries, net amount and date range per department and currency."""
    return gold.department_currency_totals(_enriched(_raw(spark, source_dir)))


def cost_centre_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries, net amount and date range per cost centre and currency."""
    return gold.cost_centre_totals(_enriched(_raw(spark, source_dir)))


def posting_type_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries, net amount and extremes per posting type and currency."""
    return gold.posting_type_totals(_enriched(_raw(spark, source_dir)))


def amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile per department and currency."""
    return gold.amount_quantiles(_enriched(_raw(spark, source_dir)))


def active_cost_centres_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct posting cost centres per department and month."""
    return gold.active_cost_centres_approx(_enriched(_raw(spark, source_dir)))


# Checks --------------------------------------------------------------------

def source_freshness(spark: SparkSession, source_dir: str, *,
                     as_of: dt.datetime = quality.DEFAULT_AS_OF) -> DataFrame:
    """Latest modification, its age and a pass/warn/error status per raw table."""
    return quality.source_freshness(_sources(_raw(spark, source_dir)), as_of=as_of)


def layer_row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze, Silver and excluded row counts per ledger table."""
    return quality.layer_row_audit(_sources(_raw(spark, source_dir)))


def required_field_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the required columns before loading."""
    return quality.required_field_nulls(_sources(_raw(spark, source_dir)))


def unmatched_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept entries lacking a label, with the reason per dimension."""
    raw = _raw(spark, source_dir)
    return quality.unmatched_entries(raw.journal_entry, raw.posting_type, raw.cost_centre)


def unmatched_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entry rows and amount by label status and currency."""
    raw = _raw(spark, source_dir)
    return quality.unmatched_summary(raw.journal_entry, raw.posting_type, raw.cost_centre)


def dimension_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension ids with several active rows."""
    raw = _raw(spark, source_dir)
    return quality.dimension_key_duplicates(raw.posting_type, raw.cost_centre)


def silver_gold_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver against Gold rows and amounts per currency."""
    raw = _raw(spark, source_dir)
    return quality.silver_gold_reconciliation(silver.silver_journal_entry(raw.journal_entry),
                                              gold.journal_summary(_enriched(raw)))


def journal_entry_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entry ids sent more than once."""
    return quality.journal_entry_duplicates(_raw(spark, source_dir).journal_entry)


def late_posted_entries(spark: SparkSession, source_dir: str, *,
                        lag_days: int = quality.DEFAULT_LAG_DAYS) -> DataFrame:
    """Rows keyed long after their accounting date."""
    return quality.late_posted_entries(_raw(spark, source_dir).journal_entry, lag_days)


def label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department and currency spellings that differ only in case, spacing or accents."""
    return quality.label_variants(_enriched(_raw(spark, source_dir)))


def schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the later extract that differ from the declared journal schema."""
    return quality.schema_drift(spark, _raw(spark, source_dir).journal_entry_update.schema)


def table_preview(spark: SparkSession, source_dir: str, *, n: int = DEFAULT_PREVIEW_ROWS) -> DataFrame:
    """First rows of the journal by entry id, then modification time (NULL first)."""
    facts = _raw(spark, source_dir).journal_entry.select(*schemas.column_names(schemas.JOURNAL_ENTRY))
    return preview(facts, n, [F.col("journal_entry_id").asc(), F.col("modified_date").asc_nulls_first()])


# Versions --------------------------------------------------------------------

def cost_centre_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest row(s) of each cost centre."""
    return history.cost_centre_current(_raw(spark, source_dir).cost_centre)


def posting_type_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest row(s) of each posting type."""
    return history.posting_type_current(_raw(spark, source_dir).posting_type)


def journal_entry_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version(s) of each journal entry."""
    return history.journal_entry_latest(_raw(spark, source_dir).journal_entry)


def journal_summary_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold summary over the latest version of each entry."""
    raw = _raw(spark, source_dir)
    return history.journal_summary_deduplicated(raw.journal_entry, raw.posting_type, raw.cost_centre)


def journal_summary_current_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold summary labelled from the current version of each dimension row."""
    raw = _raw(spark, source_dir)
    return history.journal_summary_current_labels(raw.journal_entry, raw.posting_type, raw.cost_centre)


def department_month_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month movement of each department's entries and net amount per currency."""
    return gold.department_month_movement(_enriched(_raw(spark, source_dir)))


def posting_type_month_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month movement of each posting type's entries and net amount per currency."""
    return gold.posting_type_month_movement(_enriched(_raw(spark, source_dir)))


def journal_balance_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net amount per currency and month with the running balance."""
    return gold.journal_balance_by_period(silver.silver_journal_entry(_raw(spark, source_dir).journal_entry))


def journal_entry_enriched_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept entries labelled with the cost-centre version in effect on their journal date."""
    raw = _raw(spark, source_dir)
    return history.journal_entry_enriched_as_of(raw.journal_entry, raw.posting_type, raw.cost_centre)


def journal_summary_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold group counts and totals before and after merging the later extract."""
    raw = _raw(spark, source_dir)
    merged = history.merge_journal(raw.journal_entry, raw.journal_entry_update)
    before = gold.journal_summary(_enriched(raw))
    after = gold.journal_summary(_enriched(raw, merged.select(*history.JOURNAL_COLUMNS)))
    return gold.journal_summary_change(before, after)


# Catalog jobs ------------------------------------------------------------------

def bronze_posting_type_load(spark: SparkSession, source_dir: str,
                             layers: Layers | None = None) -> DataFrame:
    """Land the posting-type lookup as Bronze posting_type."""
    chosen = _layers(spark, layers, "bronze-posting-type")
    return medallion.load_bronze(spark, _raw(spark, source_dir).posting_type, "posting_type", chosen)


def bronze_cost_centre_load(spark: SparkSession, source_dir: str,
                            layers: Layers | None = None) -> DataFrame:
    """Land the cost-centre dimension as Bronze cost_centre."""
    chosen = _layers(spark, layers, "bronze-cost-centre")
    return medallion.load_bronze(spark, _raw(spark, source_dir).cost_centre, "cost_centre", chosen)


def bronze_journal_entry_load(spark: SparkSession, source_dir: str,
                              layers: Layers | None = None) -> DataFrame:
    """Land the journal facts, incomplete ones included, as Bronze journal_entry."""
    chosen = _layers(spark, layers, "bronze-journal-entry")
    return medallion.load_bronze(spark, _raw(spark, source_dir).journal_entry, "journal_entry", chosen)


def bronze_load(spark: SparkSession, source_dir: str, layers: Layers | None = None) -> DataFrame:
    """Land all three tables in order and list the Bronze tables with their row counts."""
    chosen = _layers(spark, layers, "bronze-load")
    return medallion.bronze_load(spark, _sources(_raw(spark, source_dir)), chosen)


def journal_entry_reload(spark: SparkSession, source_dir: str,
                         layers: Layers | None = None) -> DataFrame:
    """Load the facts, then reload them from the later extract that adds source_system."""
    chosen = _layers(spark, layers, "journal-reload")
    raw = _raw(spark, source_dir)
    medallion.load_bronze(spark, raw.journal_entry, "journal_entry", chosen)
    return medallion.load_bronze(spark, raw.journal_entry_update, "journal_entry", chosen,
                                 schema=schemas.JOURNAL_ENTRY, keep_extra=True)


def medallion_deploy(spark: SparkSession, source_dir: str, layers: Layers | None = None) -> DataFrame:
    """Store the Bronze tables, publish the Silver and Gold views, return the Gold view.

    The layers are named bronze, silver and gold unless told otherwise.
    """
    chosen = _layers(spark, layers or Layers(), "medallion")
    raw = _raw(spark, source_dir)
    for table in schemas.LOAD_ORDER:
        medallion.load_bronze(spark, raw.table(table), table, chosen)
    return medallion.deploy_medallion(spark, chosen)


def ledger_refresh(spark: SparkSession, source_dir: str, layers: Layers | None = None) -> DataFrame:
    """Bronze load, view deployment and the Gold summary in one run.

    The layers are named bronze, silver and gold unless told otherwise.
    """
    chosen = _layers(spark, layers or Layers(), "ledger-refresh")
    return medallion.ledger_refresh(spark, _sources(_raw(spark, source_dir)), chosen)


def table_inventory(spark: SparkSession, source_dir: str, layers: Layers | None = None) -> DataFrame:
    """Store the three tables in Bronze, then list the namespace with row counts."""
    chosen = _layers(spark, layers, "inventory")
    raw = _raw(spark, source_dir)
    for table in schemas.LOAD_ORDER:
        medallion.load_bronze(spark, raw.table(table), table, chosen)
    return catalog_inventory(spark, chosen.bronze)


def journal_entry_upsert(spark: SparkSession, source_dir: str, layers: Layers | None = None) -> DataFrame:
    """Store the facts, merge the later extract into them by entry id, return the table."""
    chosen = _layers(spark, layers, "upsert")
    raw = _raw(spark, source_dir)
    medallion.load_bronze(spark, raw.journal_entry, "journal_entry", chosen)
    return medallion.upsert_journal(spark, raw.journal_entry_update, chosen.bronze)


def journal_entry_partitioned_store(spark: SparkSession, source_dir: str,
                                    layers: Layers | None = None) -> DataFrame:
    """Store the facts with one folder per accounting month and read them back."""
    chosen = _layers(spark, layers, "by-month")
    return medallion.store_journal_by_month(spark, _raw(spark, source_dir).journal_entry, chosen.bronze)


def journal_summary_materialize(spark: SparkSession, source_dir: str,
                                layers: Layers | None = None) -> DataFrame:
    """Store the Gold summary as a table and read it back."""
    chosen = _layers(spark, layers, "materialize")
    summary = gold.journal_summary(_enriched(_raw(spark, source_dir)))
    return medallion.materialize_summary(spark, summary, chosen.gold)


def journal_summary_incremental(spark: SparkSession, source_dir: str,
                                layers: Layers | None = None) -> DataFrame:
    """Store facts and Gold, then merge the later extract and refresh only touched dates."""
    chosen = _layers(spark, layers, "incremental")
    raw = _raw(spark, source_dir)
    medallion.load_bronze(spark, raw.journal_entry, "journal_entry", chosen)
    facts = read_table(spark, chosen.bronze, "journal_entry")
    medallion.materialize_summary(spark, gold.journal_summary(_enriched(raw, facts)), chosen.gold)
    return medallion.refresh_summary_incremental(
        spark, raw.journal_entry_update, raw.posting_type, raw.cost_centre,
        facts_namespace=chosen.bronze, gold_namespace=chosen.gold)


# Check query (DuckDB dialect) for the preview: the first rows under the same order.
JOURNAL_PREVIEW_SQL = """
SELECT journal_entry_id, journal_date, posting_type_id, cost_centre_id, amount, currency_code, description,
       created_date, modified_date
FROM journal_entry ORDER BY journal_entry_id, modified_date NULLS FIRST LIMIT 20
"""


def suspected_double_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings that look booked twice under different ids."""
    return history.suspected_double_postings(_raw(spark, source_dir).journal_entry)


def unusual_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries far larger than is typical for their posting type and currency."""
    return history.unusual_entries(_raw(spark, source_dir).journal_entry)


def period_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months as known at their close beside the figures as known now."""
    return corrections.period_restatement(_raw(spark, source_dir).journal_entry)


def journal_entry_audit_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every changed version of an entry with the one before it."""
    raw = _raw(spark, source_dir)
    return corrections.journal_entry_audit_trail(raw.journal_entry, raw.journal_entry_update)


def reversal_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reversals with the entries they cancel."""
    raw = _raw(spark, source_dir)
    return corrections.reversal_matches(raw.journal_entry, raw.posting_type)


def ledger_daily_run(spark: SparkSession, source_dir: str, layers: Layers | None = None) -> DataFrame:
    """Merge the later extract into the stored ledger, refresh Gold and report on the extract's rows."""
    chosen = _layers(spark, layers, "daily-run")
    raw = _raw(spark, source_dir)
    medallion.load_missing(spark, _sources(raw), chosen)
    medallion.summarise_missing(spark, chosen)
    return medallion.merge_extract(spark, raw.journal_entry_update, chosen)
