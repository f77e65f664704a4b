"""Reversals against a brute-force version, and daily and continuous merges into a stored ledger."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import assert_same_bags, data_dir
from ledgerlake import jobs, schemas
from ledgerlake.plans import corrections, gold, history, medallion, silver
from ledgerlake.sources.catalog import Layers, read_table
from ledgerlake.sources.raw import RawLedger
from ledgerlake.streaming import jobs as stream_jobs

DAY = dt.date(2024, 1, 1)
entries = st.lists(st.tuples(st.integers(0, 3), st.sampled_from([1, 6, None]), st.sampled_from([7, 7, 7, None]),
                             st.sampled_from([5.0, -5.0, 5.0, -5.0, 0.0, float("nan"), None]),
                             st.sampled_from(["GBP", "GBP", None])), max_size=16)


def brute_matches(rows):
    """Let each reversal, in order, search all entries for the first it can cancel."""
    order = sorted((r for r in rows if r[4] is not None), key=lambda r: (r[1], r[0]))
    free = [r for r in order if r[2] != 6]
    out = []
    for r in (r for r in order if r[2] == 6):
        hit = next((o for o in free if None not in (r[3], r[5]) and r[4] and o[1] <= r[1]
                    and (o[3], o[5], o[4]) == (r[3], r[5], -r[4])), None)
        if hit:
            free.remove(hit)
        out.append((r[0], r[1], r[3], r[5], r[4], hit and hit[0], hit and hit[1]))
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(made=entries)
def test_reversals_match_brute_force(spark, made):
    rows = [(i, DAY + dt.timedelta(day), kind, centre, amount, currency, None, None, None)
            for i, (day, kind, centre, amount, currency) in enumerate(made)]
    facts = spark.createDataFrame(rows, schemas.JOURNAL_ENTRY)
    types = spark.createDataFrame([(1, "MANUAL", None, True, None, None), (6, "REVERSE", None, False, None, None),
                                   (6, "REVERSE", None, True, None, None)], schemas.POSTING_TYPE)
    assert_same_bags(corrections.reversal_matches(facts, types).collect(), brute_matches(rows))


def merged_summary(raw):
    merged = history.merge_journal(raw.journal_entry, raw.journal_entry_update)
    return gold.journal_summary(silver.journal_entry_enriched(merged, raw.posting_type, raw.cost_centre)).collect()


def test_daily_run_updates_the_stored_ledger_once(spark):
    raw, layers = RawLedger(spark, data_dir("sf0.001")), Layers.fresh(spark, "daily")
    jobs.ledger_daily_run(spark, data_dir("sf0.001"), layers)
    for _ in range(2):
        assert_same_bags(medallion.stored_summary(spark, layers.gold).collect(), merged_summary(raw))
        stored = read_table(spark, layers.bronze, "journal_entry").select(*history.MERGED_COLUMNS)
        assert_same_bags(stored.collect(),
                         history.merge_journal(raw.journal_entry, raw.journal_entry_update).collect())
        again = jobs.ledger_daily_run(spark, data_dir("sf0.001"), layers)
        assert {r.outcome for r in again.collect()} <= {"repeated", "superseded"}


def test_daily_run_checks_before_it_changes(spark):
    raw, layers = RawLedger(spark, data_dir("sf0.001")), Layers.fresh(spark, "daily")
    jobs.ledger_daily_run(spark, data_dir("sf0.001"), layers)
    files = read_table(spark, layers.bronze, "journal_entry").inputFiles()
    for column, value in (("journal_date", F.lit(None).cast("date")), ("amount", F.lit("1"))):
        with pytest.raises(ValueError, match=column):
            medallion.merge_extract(spark, raw.journal_entry_update.withColumn(column, value), layers)
    assert read_table(spark, layers.bronze, "journal_entry").inputFiles() == files


def test_continuous_refresh_in_parts_equals_one_merge(spark):
    """Changes arrive newest first, in two runs that share their layers; the ledger is loaded once."""
    raw, layers = RawLedger(spark, data_dir("sf0.001")), Layers.fresh(spark, "continuous")
    landing, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for table in schemas.LOAD_ORDER:
        raw.table(table).write.parquet(f"{landing}/{table}.parquet")
    late = F.coalesce(F.col("modified_date") > F.lit("2026-01-15").cast("timestamp"), F.lit(False))
    for part in (late, ~late):
        raw.journal_entry_update.where(part).write.mode("append").parquet(f"{landing}/journal_entry_update.parquet")
        result = stream_jobs.ledger_continuous_refresh(spark, landing, layers, root)
    assert_same_bags(result.collect(), merged_summary(raw))


def test_refresh_writes_only_touched_months(spark):
    """One month loses all its amounts: its Gold rows go, and the files of other months stay."""
    raw, layers = RawLedger(spark, data_dir("sf0.001")), Layers.fresh(spark, "months")
    jobs.ledger_daily_run(spark, data_dir("sf0.001"), layers)
    before = set(read_table(spark, layers.gold, medallion.SUMMARY_TABLE).inputFiles())
    month = dt.date(2023, 5, 1)
    emptied = (raw.journal_entry.unionByName(raw.journal_entry_update.drop("source_system"))
               .where(F.trunc("journal_date", "month") == F.lit(month))
               .withColumn("amount", F.lit(None).cast("double"))
               .withColumn("modified_date", F.lit("2030-01-01").cast("timestamp")))
    stored = read_table(spark, layers.bronze, "journal_entry")
    emptied = emptied.join(stored.where(F.trunc("journal_date", "month") == F.lit(month))
                           .select("journal_entry_id").distinct(), "journal_entry_id", "left_semi")
    medallion.merge_extract(spark, emptied.select(*history.JOURNAL_COLUMNS), layers)
    after = set(read_table(spark, layers.gold, medallion.SUMMARY_TABLE).inputFiles())
    assert before - after == {f for f in before if f"journal_month={month}" in f} != set()
    assert after < before
    kept = medallion.stored_summary(spark, layers.gold)
    assert kept.where(F.trunc("journal_date", "month") == F.lit(month)).isEmpty()
