"""Merges into the stored journal move each row once, also where one id has very many rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bags
from ledgerlake.plans import journal_store
from ledgerlake.plans.history import MERGED_COLUMNS, merge_journal
from ledgerlake.plans.medallion import changed_dates
from ledgerlake.sources.catalog import Layers, ensure_layers, overwrite_table, read_table


def entries(spark, ids, version, amount="1.5D"):
    """Made-up entries, several of them on each date."""
    return spark.range(ids).selectExpr(
        "id AS journal_entry_id", "date_add(DATE'2024-01-01', CAST(id % 9 AS int)) AS journal_date",
        "1L AS posting_type_id", "2L AS cost_centre_id", f"{amount} AS amount", "'GBP' AS currency_code",
        "CAST(NULL AS string) AS description", "CAST(NULL AS timestamp) AS created_date",
        f"TIMESTAMP'{version}' AS modified_date")


def exchanges(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return [line for line in plan.splitlines() if "Exchange " in line]


def test_a_merge_moves_each_row_once(spark):
    old, new = entries(spark, 90, "2024-02-01"), entries(spark, 20, "2024-03-01", "2.5D")
    merged = merge_journal(old.unionAll(old), new, 8)
    assert len(exchanges(merged)) == 1
    assert_same_bags(merged.collect(), merge_journal(old, new).collect())


def test_changed_dates_are_found_by_sums(spark):
    old = entries(spark, 90, "2024-02-01")
    new = old.withColumn("description", F.when(F.col("journal_entry_id") == 12, "late"))
    found = changed_dates(old.unionAll(old.where("journal_entry_id = 4")), new)
    moved = exchanges(found)
    assert len(moved) == 1 and "hashpartitioning(journal_date" in moved[0]
    assert sorted(r[0] for r in found.collect()) == [dt.date(2024, 1, 4), dt.date(2024, 1, 5)]
    swapped = old.withColumns({"posting_type_id": F.lit(None).cast("long"), "cost_centre_id": F.lit(1).cast("long")})
    other = old.withColumns({"posting_type_id": F.lit(1).cast("long"), "cost_centre_id": F.lit(None).cast("long")})
    assert changed_dates(swapped, other).count() == 9 and changed_dates(old, old).isEmpty()


@pytest.mark.parametrize("rows_per_task", [500_000, 30])
def test_an_id_with_very_many_rows_is_merged_alike(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(journal_store, "ROWS_PER_TASK", rows_per_task)
    layers = Layers.fresh(spark, "crowded")
    ensure_layers(spark, layers)
    old = entries(spark, 90, "2024-02-01")
    old = old.unionAll(old.withColumns({"amount": F.col("journal_entry_id") + 0.5, "journal_entry_id": F.lit(7).cast("long")}))
    new = entries(spark, 40, "2024-03-01", "2.5D").where("journal_entry_id <> 7")
    overwrite_table(spark, old, layers.bronze, "journal_entry")
    for changes in (new.limit(0), new, new):
        journal_store.merge_into_store(spark, changes, layers.bronze)
        assert_same_bags(read_table(spark, layers.bronze, "journal_entry").select(*MERGED_COLUMNS).collect(),
                         merge_journal(old, changes if changes is new else new.limit(0)).collect())
