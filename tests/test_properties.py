"""Properties of the enrichment and summaries when every dimension id has one active row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bags, data_dir
from ledgerlake.plans import gold, history, silver
from ledgerlake.sources.raw import RawLedger


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ledger(spark, request):
    raw = RawLedger(spark, data_dir(request.param))
    # One row per id, chosen deterministically (the smallest current row), so keys are unique.
    pts = smallest_row_per_id(history.posting_type_current(raw.posting_type), "posting_type_id")
    ccs = smallest_row_per_id(history.cost_centre_current(raw.cost_centre), "cost_centre_id")
    return raw.journal_entry, pts, ccs


def smallest_row_per_id(df, key):
    return df.groupBy(key).agg(F.min(F.struct(*df.columns)).alias("r")).select("r.*")


def test_unique_keys_do_not_fan_out(ledger):
    facts, pts, ccs = ledger
    kept = silver.silver_journal_entry(facts)
    enriched = silver.journal_entry_enriched(facts, pts, ccs)
    assert enriched.count() == kept.count()
    summary = gold.journal_summary(enriched)
    assert summary.agg(F.sum("entry_count")).first()[0] == kept.count()


def test_currency_totals_agree_between_silver_and_gold(ledger):
    facts, pts, ccs = ledger
    kept = silver.silver_journal_entry(facts)
    exact = gold.journal_summary(silver.journal_entry_enriched(facts, pts, ccs), exact_cents=True)
    from_gold = {r[0]: (r[1], r[2]) for r in exact.groupBy("currency_code").agg(
        F.sum("entry_count"), F.sum(F.col("total_amount").cast("decimal(38,2)"))).collect()}
    from_silver = {r[0]: (r[1], r[2]) for r in kept.groupBy("currency_code").agg(
        F.count(F.lit(1)), F.sum(F.col("amount").cast("decimal(28,2)"))).collect()}
    assert from_gold == from_silver


def test_exact_mode_ignores_partitioning(spark, ledger):
    facts, pts, ccs = ledger
    one = gold.journal_summary(silver.journal_entry_enriched(facts.repartition(1), pts, ccs), exact_cents=True)
    many = gold.journal_summary(silver.journal_entry_enriched(
        facts.repartition(16, F.col("journal_entry_id")), pts, ccs), exact_cents=True)
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)


def test_summaries_roll_up_consistently(ledger):
    facts, pts, ccs = ledger
    enriched = silver.journal_entry_enriched(facts, pts, ccs)
    by_day = gold.journal_summary(enriched)
    rolled = by_day.groupBy("department", "currency_code").agg(
        F.sum("entry_count").cast("bigint").alias("entry_count"), F.sum("total_amount").alias("total_amount"),
        F.min("journal_date").alias("first_date"), F.max("journal_date").alias("last_date"))
    assert_same_bags(rolled.collect(), gold.department_currency_totals(enriched).collect())
