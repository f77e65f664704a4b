"""Every job whose result SQL can state is compared with its DuckDB check query,
on the sf0.01 tables and on the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck_for
from ledgerlake import jobs
from ledgerlake.plans import corrections, gold, history, medallion, quality, silver
from ledgerlake.streaming import jobs as stream_jobs

CASES = {
    "silver_posting_type": (jobs.silver_posting_type, silver.SILVER_POSTING_TYPE_SQL),
    "silver_cost_centre": (jobs.silver_cost_centre, silver.SILVER_COST_CENTRE_SQL),
    "silver_journal_entry": (jobs.silver_journal_entry, silver.SILVER_JOURNAL_ENTRY_SQL),
    "excluded_journal_entries": (jobs.excluded_journal_entries, silver.EXCLUDED_JOURNAL_ENTRIES_SQL),
    "journal_entry_enriched": (jobs.journal_entry_enriched, silver.JOURNAL_ENTRY_ENRICHED_SQL),
    "journal_summary": (jobs.journal_summary, gold.JOURNAL_SUMMARY_SQL),
    "journal_summary_cents": (jobs.journal_summary_cents, gold.JOURNAL_SUMMARY_CENTS_SQL),
    "journal_summary_by_month": (jobs.journal_summary_by_month, gold.JOURNAL_SUMMARY_BY_MONTH_SQL),
    "journal_summary_for_period": (jobs.journal_summary_for_period, gold.JOURNAL_SUMMARY_FOR_PERIOD_SQL),
    "currency_control_totals": (jobs.currency_control_totals, gold.CURRENCY_CONTROL_TOTALS_SQL),
    "department_currency_totals": (jobs.department_currency_totals, gold.DEPARTMENT_CURRENCY_TOTALS_SQL),
    "cost_centre_totals": (jobs.cost_centre_totals, gold.COST_CENTRE_TOTALS_SQL),
    "posting_type_totals": (jobs.posting_type_totals, gold.POSTING_TYPE_TOTALS_SQL),
    "source_freshness": (jobs.source_freshness, quality.SOURCE_FRESHNESS_SQL),
    "layer_row_audit": (jobs.layer_row_audit, quality.LAYER_ROW_AUDIT_SQL),
    "required_field_nulls": (jobs.required_field_nulls, quality.REQUIRED_FIELD_NULLS_SQL),
    "unmatched_entries": (jobs.unmatched_entries, quality.UNMATCHED_ENTRIES_SQL),
    "unmatched_summary": (jobs.unmatched_summary, quality.UNMATCHED_SUMMARY_SQL),
    "dimension_key_duplicates": (jobs.dimension_key_duplicates, quality.DIMENSION_KEY_DUPLICATES_SQL),
    "silver_gold_reconciliation": (jobs.silver_gold_reconciliation, quality.SILVER_GOLD_RECONCILIATION_SQL),
    "journal_entry_duplicates": (jobs.journal_entry_duplicates, quality.JOURNAL_ENTRY_DUPLICATES_SQL),
    "late_posted_entries": (jobs.late_posted_entries, quality.LATE_POSTED_ENTRIES_SQL),
    "cost_centre_current": (jobs.cost_centre_current, history.COST_CENTRE_CURRENT_SQL),
    "journal_entry_latest": (jobs.journal_entry_latest, history.JOURNAL_ENTRY_LATEST_SQL),
    "posting_type_current": (jobs.posting_type_current, history.POSTING_TYPE_CURRENT_SQL),
    "suspected_double_postings": (jobs.suspected_double_postings, history.SUSPECTED_DOUBLE_POSTINGS_SQL),
    "unusual_entries": (jobs.unusual_entries, history.UNUSUAL_ENTRIES_SQL),
    "label_variants": (jobs.label_variants, quality.LABEL_VARIANTS_SQL),
    "journal_summary_current_labels": (jobs.journal_summary_current_labels,
                                       history.JOURNAL_SUMMARY_CURRENT_LABELS_SQL),
    "journal_balance_by_period": (jobs.journal_balance_by_period, gold.JOURNAL_BALANCE_BY_PERIOD_SQL),
    "department_month_movement": (jobs.department_month_movement, gold.DEPARTMENT_MONTH_MOVEMENT_SQL),
    "posting_type_month_movement": (jobs.posting_type_month_movement, gold.POSTING_TYPE_MONTH_MOVEMENT_SQL),
    "journal_entry_enriched_as_of": (jobs.journal_entry_enriched_as_of,
                                     history.JOURNAL_ENTRY_ENRICHED_AS_OF_SQL),
    "journal_summary_deduplicated": (jobs.journal_summary_deduplicated,
                                     history.JOURNAL_SUMMARY_DEDUPLICATED_SQL),
    "journal_summary_change": (jobs.journal_summary_change, history.JOURNAL_SUMMARY_CHANGE_SQL),
    "journal_entry_upsert": (jobs.journal_entry_upsert, history.MERGED_JOURNAL_SQL),
    "bronze_posting_type_load": (jobs.bronze_posting_type_load, medallion.BRONZE_POSTING_TYPE_SQL),
    "bronze_cost_centre_load": (jobs.bronze_cost_centre_load, medallion.BRONZE_COST_CENTRE_SQL),
    "bronze_journal_entry_load": (jobs.bronze_journal_entry_load, medallion.BRONZE_JOURNAL_ENTRY_SQL),
    "bronze_load": (jobs.bronze_load, medallion.BRONZE_INVENTORY_SQL),
    "table_inventory": (jobs.table_inventory, medallion.BRONZE_INVENTORY_SQL),
    "journal_entry_reload": (jobs.journal_entry_reload, medallion.RELOADED_JOURNAL_SQL),
    "medallion_deploy": (jobs.medallion_deploy, gold.JOURNAL_SUMMARY_SQL),
    "ledger_refresh": (jobs.ledger_refresh, gold.JOURNAL_SUMMARY_SQL),
    "journal_summary_materialize": (jobs.journal_summary_materialize, gold.JOURNAL_SUMMARY_SQL),
    "journal_entry_partitioned_store": (jobs.journal_entry_partitioned_store, medallion.JOURNAL_BY_MONTH_SQL),
    "journal_summary_incremental": (jobs.journal_summary_incremental, history.MERGED_JOURNAL_SUMMARY_SQL),
    "journal_entry_stream_ingest": (stream_jobs.journal_entry_stream_ingest, medallion.BRONZE_JOURNAL_ENTRY_SQL),
    "silver_journal_entry_stream": (stream_jobs.silver_journal_entry_stream, silver.SILVER_JOURNAL_ENTRY_SQL),
    "journal_entry_enriched_stream": (stream_jobs.journal_entry_enriched_stream,
                                      silver.JOURNAL_ENTRY_ENRICHED_SQL),
    "journal_summary_stream": (stream_jobs.journal_summary_stream, gold.JOURNAL_SUMMARY_SQL),
    "period_restatement": (jobs.period_restatement, corrections.PERIOD_RESTATEMENT_SQL),
    "journal_entry_audit_trail": (jobs.journal_entry_audit_trail, corrections.JOURNAL_ENTRY_AUDIT_TRAIL_SQL),
    "ledger_daily_run": (jobs.ledger_daily_run, corrections.EXTRACT_OUTCOMES_SQL),
    "ledger_continuous_refresh": (stream_jobs.ledger_continuous_refresh, history.MERGED_JOURNAL_SUMMARY_SQL),
    "journal_entry_upsert_stream": (stream_jobs.journal_entry_upsert_stream, history.MERGED_JOURNAL_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duck_for(folder)
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_check_query(spark, folder, duck, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), duck, sql)


def test_preview_order(spark, folder, duck):
    got = jobs.table_preview(spark, folder)
    keys = [(r["journal_entry_id"], r["modified_date"]) for r in got.orderBy(
        "journal_entry_id", got["modified_date"].asc_nulls_first()).collect()]
    want = [(r[0], r[8]) for r in duck.sql(jobs.JOURNAL_PREVIEW_SQL).fetchall()]
    assert got.columns == duck.sql(jobs.JOURNAL_PREVIEW_SQL).columns
    assert [k[0] for k in keys] == [w[0] for w in want]
    assert [k[1] is None for k in keys] == [w[1] is None for w in want]
