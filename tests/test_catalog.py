"""Catalog behaviour: loads replace tables, failed loads keep them, views follow reloads."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bags, data_dir
from ledgerlake import jobs, schemas
from ledgerlake.plans import gold, medallion, silver
from ledgerlake.sources import catalog
from ledgerlake.sources.catalog import (Layers, ensure_layers, overwrite_table, read_table,
                                        table_inventory)
from ledgerlake.sources.raw import RawLedger


@pytest.fixture()
def layers(spark):
    chosen = Layers.fresh(spark, "test")
    ensure_layers(spark, chosen)
    return chosen


@pytest.fixture(scope="module")
def raw(spark):
    return RawLedger(spark, data_dir("sf0.001"))


def test_load_is_repeatable_and_typed(spark, raw, layers):
    first = medallion.load_bronze(spark, raw.posting_type, "posting_type", layers).collect()
    again = medallion.load_bronze(spark, raw.posting_type, "posting_type", layers)
    assert again.schema.simpleString() == schemas.POSTING_TYPE.simpleString().replace(" NOT NULL", "")
    assert_same_bags(again.collect(), first)


def test_null_in_required_column_fails_and_keeps_table(spark, raw, layers):
    medallion.load_bronze(spark, raw.journal_entry, "journal_entry", layers)
    before = read_table(spark, layers.bronze, "journal_entry").collect()
    broken = raw.journal_entry.withColumn(
        "journal_date", F.when(F.col("journal_entry_id") % 7 == 0, F.lit(None)).otherwise(F.col("journal_date")))
    with pytest.raises(Exception, match="journal_date"):
        medallion.load_bronze(spark, broken, "journal_entry", layers)
    assert_same_bags(read_table(spark, layers.bronze, "journal_entry").collect(), before)
    assert [t for t in spark.catalog.listTables(layers.bronze) if catalog.DATA_MARK in t.name][1:] == []


def test_reload_replaces_rows_and_schema_views_follow(spark, raw, layers):
    for table in schemas.LOAD_ORDER:
        medallion.load_bronze(spark, raw.table(table), table, layers)
    gold_view = medallion.deploy_medallion(spark, layers)
    assert gold_view.count() == gold.journal_summary(silver.journal_entry_enriched(
        raw.journal_entry, raw.posting_type, raw.cost_centre)).count()
    reloaded = medallion.load_bronze(spark, raw.journal_entry_update, "journal_entry", layers,
                                     schema=schemas.JOURNAL_ENTRY, keep_extra=True)
    assert reloaded.columns[-1] == "source_system"
    assert reloaded.count() == raw.journal_entry_update.count()
    silver_view = read_table(spark, layers.silver, "journal_entry")
    assert "source_system" not in silver_view.columns
    assert_same_bags(silver_view.collect(),
                     silver.silver_journal_entry(raw.journal_entry_update).collect())
    expected = gold.journal_summary(silver.journal_entry_enriched(
        raw.journal_entry_update, raw.posting_type, raw.cost_centre))
    assert_same_bags(read_table(spark, layers.gold, "journal_summary").collect(), expected.collect())


def test_views_equal_dataframe_plans(spark, raw, layers):
    for table in schemas.LOAD_ORDER:
        medallion.load_bronze(spark, raw.table(table), table, layers)
    medallion.deploy_medallion(spark, layers)
    enriched = silver.journal_entry_enriched(raw.journal_entry, raw.posting_type, raw.cost_centre)
    assert_same_bags(read_table(spark, layers.silver, "journal_entry_enriched").collect(), enriched.collect())
    assert read_table(spark, layers.silver, "journal_entry_enriched").columns == list(schemas.ENRICHED_COLUMNS)


def test_layer_sets_are_independent(spark, raw):
    dev, prod = Layers.fresh(spark, "dev"), Layers.fresh(spark, "prod")
    jobs.ledger_refresh(spark, data_dir("sf0.001"), dev)
    jobs.ledger_refresh(spark, data_dir("odd"), prod)
    dev_rows = read_table(spark, dev.gold, "journal_summary").count()
    prod_rows = read_table(spark, prod.gold, "journal_summary").count()
    assert dev_rows != prod_rows
    assert dev_rows == gold.journal_summary(silver.journal_entry_enriched(
        raw.journal_entry, raw.posting_type, raw.cost_centre)).count()


def test_refresh_fails_before_deploying_views(spark, raw, layers):
    sources = {t: raw.table(t) for t in schemas.LOAD_ORDER}
    sources["cost_centre"] = raw.cost_centre.withColumn("is_active", F.lit(None).cast("boolean"))
    with pytest.raises(Exception, match="is_active"):
        medallion.ledger_refresh(spark, sources, layers)
    assert not spark.catalog.tableExists(f"{layers.gold}.journal_summary")
    assert spark.catalog.tableExists(f"{layers.bronze}.posting_type")


def test_inventory_empty_and_missing(spark, layers):
    assert table_inventory(spark, layers.bronze).count() == 0
    with pytest.raises(Exception):
        table_inventory(spark, "no_such_namespace_here")


def test_inventory_lists_views_not_temp_views(spark, raw, layers):
    medallion.load_bronze(spark, raw.posting_type, "posting_type", layers)
    raw.cost_centre.createOrReplaceTempView("scratch_cost_centre")
    spark.sql(f"CREATE VIEW `{layers.bronze}`.`active_pt` AS SELECT * FROM `{layers.bronze}`.`posting_type` WHERE is_active")
    got = {r.table_name: r.row_count for r in table_inventory(spark, layers.bronze).collect()}
    assert got == {"posting_type": raw.posting_type.count(), "active_pt": raw.posting_type.where("is_active").count()}


def test_materialize_then_rerun_same(spark, raw, layers):
    summary = gold.journal_summary(silver.journal_entry_enriched(raw.journal_entry, raw.posting_type, raw.cost_centre))
    first = medallion.materialize_summary(spark, summary, layers.gold).collect()
    assert_same_bags(medallion.materialize_summary(spark, summary, layers.gold).collect(), first)


def test_incremental_keeps_unaffected_rows_and_reruns_clean(spark, raw, layers):
    medallion.load_bronze(spark, raw.journal_entry, "journal_entry", layers)
    facts = read_table(spark, layers.bronze, "journal_entry")
    facts_before = facts.collect()
    medallion.materialize_summary(spark, gold.journal_summary(silver.journal_entry_enriched(
        facts, raw.posting_type, raw.cost_centre)), layers.gold)
    before = {tuple(r[:5]): tuple(r) for r in read_table(spark, layers.gold, medallion.SUMMARY_TABLE).drop("journal_month").collect()}
    refreshed = medallion.refresh_summary_incremental(
        spark, raw.journal_entry_update, raw.posting_type, raw.cost_centre,
        facts_namespace=layers.bronze, gold_namespace=layers.gold)
    after = {tuple(r[:5]): tuple(r) for r in refreshed.collect()}
    merged = read_table(spark, layers.bronze, "journal_entry")
    cols = schemas.column_names(schemas.JOURNAL_ENTRY)
    old_rows = Counter(tuple(r) for r in facts_before)
    new_rows = Counter(tuple(r) for r in merged.select(*cols).collect())
    touched = {row[1] for row in (old_rows - new_rows) + (new_rows - old_rows)}
    assert touched
    untouched_keys = [k for k in before if k[4] not in touched]
    assert untouched_keys
    for k in untouched_keys:
        assert after[k] == before[k]
    assert set(after) - set(before) <= {k for k in after if k[4] in touched}
    assert "source_system" in merged.columns
    again = medallion.refresh_summary_incremental(
        spark, raw.journal_entry_update, raw.posting_type, raw.cost_centre,
        facts_namespace=layers.bronze, gold_namespace=layers.gold)
    assert_same_bags(again.collect(), list(after.values()))


def test_upsert_rerun_is_noop(spark, raw, layers):
    medallion.load_bronze(spark, raw.journal_entry, "journal_entry", layers)
    once = medallion.upsert_journal(spark, raw.journal_entry_update, layers.bronze).collect()
    twice = medallion.upsert_journal(spark, raw.journal_entry_update, layers.bronze).collect()
    assert_same_bags(twice, once)


def test_partitioned_store_one_folder_per_month(spark, raw, layers):
    stored = medallion.store_journal_by_month(spark, raw.journal_entry, layers.bronze)
    data = catalog.data_table(spark, layers.bronze, medallion.PARTITIONED_JOURNAL_TABLE)
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {catalog.qualified(layers.bronze, data)}").collect()}
    months = {r[0] for r in raw.journal_entry.select(F.trunc("journal_date", "month")).distinct().collect()}
    assert parts == {f"journal_month={m.isoformat()}" for m in months}
    month = sorted(months)[3]
    pruned = stored.where(F.col("journal_month") == F.lit(month))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(journal_month" in plan
    assert pruned.count() == raw.journal_entry.where(F.trunc("journal_date", "month") == F.lit(month)).count()


def _files_by_bucket(df) -> dict[str, set[str]]:
    out: dict[str, set[str]] = {}
    for path in df.inputFiles():
        bucket = next(p for p in path.split("/") if p.startswith("id_bucket="))
        out.setdefault(bucket, set()).add(path.rsplit("/", 1)[-1])
    return out


def test_second_merge_rewrites_only_touched_buckets(spark, raw, layers):
    from ledgerlake.plans import history
    from ledgerlake.plans.journal_store import id_bucket, merge_into_store
    medallion.load_bronze(spark, raw.journal_entry, "journal_entry", layers)
    updates = raw.journal_entry_update
    few = updates.where(F.col("journal_entry_id") % 50 == 0)
    rest = updates.where(F.col("journal_entry_id") % 50 != 0)
    merge_into_store(spark, rest, layers.bronze)
    before = _files_by_bucket(read_table(spark, layers.bronze, "journal_entry"))
    touched = {f"id_bucket={r[0]}" for r in few.select(id_bucket(F.col("journal_entry_id"), 16)).distinct().collect()}
    assert 0 < len(touched) < len(before)
    merged = merge_into_store(spark, few, layers.bronze)
    after = _files_by_bucket(read_table(spark, layers.bronze, "journal_entry"))
    for bucket in set(before) - touched:
        assert after[bucket] == before[bucket]
    for bucket in touched & set(before):
        assert after[bucket] != before[bucket]
    assert_same_bags(merged.collect(), history.merge_journal(raw.journal_entry, updates).collect())


def test_bronze_load_rerun_after_failure_reaches_same_state(spark, raw, layers):
    sources = {t: raw.table(t) for t in schemas.LOAD_ORDER}
    broken = dict(sources)
    broken["journal_entry"] = raw.journal_entry.withColumn("journal_entry_id", F.lit(None).cast("bigint"))
    with pytest.raises(Exception, match="journal_entry_id"):
        medallion.bronze_load(spark, broken, layers)
    stopped = {r.table_name: r.row_count for r in table_inventory(spark, layers.bronze).collect()}
    assert stopped == {"posting_type": raw.posting_type.count(), "cost_centre": raw.cost_centre.count()}
    rerun = {r.table_name: r.row_count for r in medallion.bronze_load(spark, sources, layers).collect()}
    clean_layers = Layers.fresh(spark, "clean")
    clean = {r.table_name: r.row_count for r in medallion.bronze_load(spark, sources, clean_layers).collect()}
    assert rerun == clean == {t: raw.table(t).count() for t in schemas.LOAD_ORDER}
    for t in schemas.LOAD_ORDER:
        assert_same_bags(read_table(spark, layers.bronze, t).collect(),
                         read_table(spark, clean_layers.bronze, t).collect())


def test_stored_journal_files_are_date_ordered(spark, raw, layers):
    import pyarrow.parquet as pq
    from ledgerlake.plans.journal_store import merge_into_store
    medallion.load_bronze(spark, raw.journal_entry, "journal_entry", layers)
    merge_into_store(spark, raw.journal_entry_update, layers.bronze)
    files = read_table(spark, layers.bronze, "journal_entry").inputFiles()
    assert files
    for path in files[:5]:
        dates = pq.read_table(path.replace("file:", ""), columns=["journal_date"]).column(0).to_pylist()
        assert dates == sorted(dates)


@pytest.mark.parametrize("exact_cents", [False, True])
def test_gold_view_equals_dataframe_summary(spark, raw, layers, exact_cents):
    for table in schemas.LOAD_ORDER:
        medallion.load_bronze(spark, raw.table(table), table, layers)
    view = medallion.deploy_medallion(spark, layers, exact_cents=exact_cents)
    enriched = silver.journal_entry_enriched(raw.journal_entry, raw.posting_type, raw.cost_centre)
    frame = gold.journal_summary(enriched, exact_cents=exact_cents)
    assert view.columns == frame.columns
    assert view.schema.simpleString() == frame.schema.simpleString()
    assert_same_bags(view.collect(), frame.collect())


@pytest.mark.parametrize("stop_at", range(1, 12))
def test_a_stopped_replacement_leaves_the_old_or_the_new_table(spark, monkeypatch, stop_at):
    """Stop before each statement of a replacement: a plain read finds one of the two tables."""
    layers = Layers.fresh(spark, "swap")
    ensure_layers(spark, layers)
    overwrite_table(spark, spark.range(3), layers.bronze, "t")
    calls, real = [], type(spark).sql

    def stopping(self, query, *args, **kwargs):
        calls.append(query)
        if len(calls) == stop_at:
            raise KeyboardInterrupt
        return real(self, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stopping)
    try:
        overwrite_table(spark, spark.range(5), layers.bronze, "t")
        stopped = False
    except KeyboardInterrupt:
        stopped = True
    monkeypatch.setattr(type(spark), "sql", real)
    switched = any(query.startswith("CREATE OR REPLACE VIEW") for query in calls[:stop_at - stopped])
    assert read_table(spark, layers.bronze, "t").count() == (5 if switched else 3)
    assert overwrite_table(spark, spark.range(7), layers.bronze, "t").count() == 7
    assert catalog.list_tables(spark, layers.bronze) == ["t"]


def test_loads_stay_readable_and_can_be_restored(spark, layers):
    ns = layers.bronze
    overwrite_table(spark, spark.range(3), ns, "t", keep_loads=True)
    overwrite_table(spark, spark.range(5).withColumn("b c", F.lit(1)), ns, "t", keep_loads=True)
    assert catalog.restore_load(spark, ns, "t", 1).columns == ["id"]
    assert [catalog.read_load(spark, ns, "t", n).count() for n in (1, 2, 3)] == [3, 5, 3]
    assert read_table(spark, ns, "t").count() == 3
    with pytest.raises(ValueError, match="no load 9"):
        catalog.read_load(spark, ns, "t", 9)
    overwrite_table(spark, spark.range(1), ns, "t")
    assert len([t for t in spark.catalog.listTables(ns) if catalog.DATA_MARK in t.name]) == 1


def test_a_batch_that_is_appended_again_counts_once(spark, layers):
    ns = layers.bronze
    overwrite_table(spark, spark.range(3), ns, "t")
    for writer, batch, rows in (("a", 0, 10), ("a", 1, 20), ("b", 0, 30), ("a", 1, 20), ("a", 0, 10)):
        catalog.append_batch(spark, spark.range(rows), ns, "t", writer, batch)
    assert read_table(spark, ns, "t").count() == 63
    assert read_table(spark, ns, "t").columns == ["id"]
    folded = catalog.appended_batches(spark, ns, "t")
    assert folded == {"a": 1, "b": 0}
    staging = catalog.write_staging(spark, read_table(spark, ns, "t"), ns, "t")
    catalog.append_batch(spark, spark.range(40), ns, "t", "b", 1)  # arrives while the new load is written
    catalog.promote_staging(spark, ns, staging, "t", folded=folded)
    catalog.append_batch(spark, spark.range(20), ns, "t", "a", 1)
    assert read_table(spark, ns, "t").count() == 103
    assert catalog.appended_batches(spark, ns, "t") == {"b": 1}


def test_a_foreign_table_or_view_is_not_replaced(spark, layers):
    spark.range(3).write.saveAsTable(f"{layers.bronze}.plain")
    with pytest.raises(ValueError, match="plain"):
        overwrite_table(spark, spark.range(5), layers.bronze, "plain")
    assert read_table(spark, layers.bronze, "plain").count() == 3
    overwrite_table(spark, spark.range(5), layers.bronze, "t")
    with pytest.raises(ValueError, match="stored table"):
        catalog.publish_view(spark, layers.bronze, "t", "SELECT 1 AS id")
