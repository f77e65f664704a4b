"""Reports over a small made-up ledger, with results worked out by hand.

One posting type is sent twice, one cost centre has two active rows, and the entries
hold retired, unknown and NULL keys and a NULL amount.
"""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_bags
from ledgerlake import schemas
from ledgerlake.plans import gold, quality, silver

JAN, FEB = dt.date(2024, 1, 31), dt.date(2024, 2, 10)
KEYED, LATE = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 15)


@pytest.fixture(scope="module")
def ledger(spark):
    types = [(1, "MAN", "Manual", True, None, None)] * 2 + [(2, "REV", "Reversal", False, None, None)]
    centres = [(10, "C10", "North", "Sales", True, None, None), (11, "C11", "South", None, True, None, None),
               (11, "C11", "South 2", "Ops", True, None, None)]
    entries = [(1, JAN, 1, 10, 100.0, "GBP", None, KEYED, None), (2, JAN, 2, 11, -40.0, "GBP", None, LATE, None),
               (3, FEB, None, 99, 7.0, None, None, None, None), (4, FEB, 1, None, None, "GBP", None, KEYED, None)]
    return {"posting_type": spark.createDataFrame(types, schemas.POSTING_TYPE),
            "cost_centre": spark.createDataFrame(centres, schemas.COST_CENTRE),
            "journal_entry": spark.createDataFrame(entries, schemas.JOURNAL_ENTRY)}


def enriched(ledger, condition="true"):
    return silver.journal_entry_enriched(ledger["journal_entry"].where(condition), ledger["posting_type"],
                                         ledger["cost_centre"])


def test_totals_repeat_entries_of_repeated_dimension_rows(ledger):
    assert_same_bags(gold.cost_centre_totals(enriched(ledger)).collect(), [
        ("C10", "North", "Sales", "GBP", 2, 200.0, JAN, JAN), ("C11", "South", None, "GBP", 1, -40.0, JAN, JAN),
        ("C11", "South 2", "Ops", "GBP", 1, -40.0, JAN, JAN), (None, None, None, None, 1, 7.0, FEB, FEB)])
    assert_same_bags(gold.posting_type_totals(enriched(ledger)).collect(), [
        ("MAN", "Manual", "GBP", 2, 200.0, 100.0, 100.0), (None, None, "GBP", 2, -80.0, -40.0, -40.0),
        (None, None, None, 1, 7.0, 7.0, 7.0)])


def test_reconciliation_shows_the_repeats(ledger):
    summary = gold.journal_summary(enriched(ledger))
    got = quality.silver_gold_reconciliation(silver.silver_journal_entry(ledger["journal_entry"]), summary)
    assert_same_bags(got.select("currency_code", "silver_rows", "silver_total", "gold_entry_count", "gold_total",
                                "row_difference").collect(),
                     [("GBP", 2, 60.0, 4, 120.0, 2), (None, 1, 7.0, 1, 7.0, 0)])
    assert_same_bags(quality.dimension_key_duplicates(ledger["posting_type"], ledger["cost_centre"]).collect(),
                     [("posting_type", 1, 2, 1), ("cost_centre", 11, 2, 2)])


def test_running_balance(ledger):
    entries = ledger["journal_entry"].na.fill({"currency_code": "GBP"})
    assert_same_bags(gold.journal_balance_by_period(silver.silver_journal_entry(entries)).collect(),
                     [("GBP", dt.date(2024, 1, 1), 2, 60.0, 60.0), ("GBP", dt.date(2024, 2, 1), 1, 7.0, 67.0)])


def test_change_of_groups(ledger):
    before, after = (gold.journal_summary(enriched(ledger, f"journal_entry_id IN {ids}")) for ids in ((1, 2), (2, 3)))
    assert_same_bags(gold.journal_summary_change(before, after).collect(), [
        ("Sales", "MAN", "Manual", "GBP", JAN, 2, 0, 200.0, None), (None, None, None, "GBP", JAN, 1, 1, -40.0, -40.0),
        ("Ops", None, None, "GBP", JAN, 1, 1, -40.0, -40.0), (None, None, None, None, FEB, 0, 1, None, 7.0)])


def test_row_audit_and_required_values(ledger):
    assert_same_bags(quality.layer_row_audit(ledger).collect(),
                     [("posting_type", 3, 2, 1), ("cost_centre", 3, 3, 0), ("journal_entry", 4, 3, 1)])
    gaps = ledger["posting_type"].selectExpr("posting_type_id", "nullif(posting_type_code, 'REV') posting_type_code",
                                             "is_active")
    assert_same_bags(quality.required_field_nulls({"posting_type": gaps}).collect(),
                     [("posting_type", "posting_type_id", 0, 3), ("posting_type", "posting_type_code", 1, 3),
                      ("posting_type", "is_active", 0, 3)])


def test_unlabelled_entries_and_reasons(ledger):
    tables = ledger["journal_entry"], ledger["posting_type"], ledger["cost_centre"]
    assert_same_bags(quality.unmatched_entries(*tables).collect(),
                     [(2, JAN, 2, 11, -40.0, "GBP", "inactive_key", "matched"),
                      (3, FEB, None, 99, 7.0, None, "null_key", "unknown_key")])
    assert_same_bags(quality.unmatched_summary(*tables).collect(),
                     [("matched", "matched", "GBP", 1, 100.0), ("inactive_key", "matched", "GBP", 1, -40.0),
                      ("null_key", "unknown_key", None, 1, 7.0)])


def test_late_only_beyond_the_lag(ledger):
    late = [r.journal_entry_id for r in quality.late_posted_entries(ledger["journal_entry"], 43).collect()]
    assert late == [2]
    assert quality.late_posted_entries(ledger["journal_entry"], 44).isEmpty()


@pytest.mark.parametrize("age, status", [(30 * 86400, "pass"), (30 * 86400 + 1, "warn"),
                                         (365 * 86400, "warn"), (365 * 86400 + 1, "error")])
def test_freshness_at_both_limits(spark, age, status):
    as_of = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    table = spark.createDataFrame([(as_of - dt.timedelta(seconds=age),), (None,)], "modified_date timestamp")
    row = quality.source_freshness({"t": table}, as_of=as_of, warn_after=dt.timedelta(days=30),
                                   error_after=dt.timedelta(days=365)).first()
    assert (row.age_seconds, row.status) == (age, status)
