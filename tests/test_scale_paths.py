"""Plans and the paths taken at scale: size-checked broadcasts, shuffle joins,
approximate aggregates within their stated error."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bags, data_dir, duck_for
from ledgerlake.operators.joins import lookup, measure
from ledgerlake.plans import gold, history, quality, silver
from ledgerlake.sources.raw import RawLedger


@pytest.fixture(scope="module")
def raw(spark):
    return RawLedger(spark, data_dir("sf0.01"))


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan_broadcasts_measured_dimensions(raw):
    summary = gold.journal_summary(silver.journal_entry_enriched(raw.journal_entry, raw.posting_type,
                                                                 raw.cost_centre))
    plan = physical_plan(summary)
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(amount)]" in plan
    assert plan.count("EqualTo(is_active,true)") == 2
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    # Only the columns the summary needs are read from the facts.
    assert "ReadSchema: struct<journal_date:date,posting_type_id:bigint" in plan
    for unused in ("journal_entry_id", ",description:string", "created_date", "cost_centre_name"):
        assert unused not in plan


def test_measure_counts_rows_and_bytes(spark):
    df = spark.createDataFrame([(1, "ab"), (2, None), (3, "xyz")], "k bigint, s string")
    size = measure(df)
    assert size.rows == 3
    assert size.bytes == 3 * (16 + 8) + 2 + 0 + 3


@pytest.fixture()
def no_auto_broadcast(spark):
    """Spark's own size estimates broadcast nothing, as for a very large dimension."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_shuffle_join_equals_broadcast_join(raw, no_auto_broadcast):
    args = (raw.journal_entry, raw.posting_type, raw.cost_centre)
    shuffled = silver.journal_entry_enriched(*args, broadcast_limit_bytes=0)
    assert physical_plan(shuffled).count("SortMergeJoin") == 2
    assert_same_bags(shuffled.collect(), silver.journal_entry_enriched(*args).collect())


def test_shuffle_join_reads_only_needed_columns(raw, no_auto_broadcast):
    plan = physical_plan(gold.journal_summary(silver.journal_entry_enriched(
        raw.journal_entry, raw.posting_type, raw.cost_centre, broadcast_limit_bytes=0)))
    assert "SortMergeJoin" in plan
    for unused in ("journal_entry_id", ",description:string", "created_date", "cost_centre_name"):
        assert unused not in plan


def test_label_status_by_shuffle_equals_broadcast(raw, no_auto_broadcast):
    args = (raw.journal_entry, raw.posting_type, raw.cost_centre)
    shuffled = quality.unmatched_summary(*args, broadcast_limit_bytes=0)
    assert_same_bags(shuffled.collect(), quality.unmatched_summary(*args).collect())


@pytest.mark.parametrize("hot", [7, None])
def test_copies_of_one_key_are_joined_by_several_tasks(spark, no_auto_broadcast, hot):
    """Half of the facts are exact copies with one key, or with none."""
    small = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.shuffle.partitions": "8"}
    old = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        copy = F.col("id") % 2 == 0
        fact = spark.range(0, 400_000, 1, 8).select(
            F.when(copy, F.lit(hot).cast("long")).otherwise(F.col("id") % 1000).alias("k"),
            F.when(copy, 0).otherwise(F.col("id")).alias("v"))
        dim = spark.range(1000).select(F.col("id").alias("k"), F.col("id").cast("string").alias("name"))
        joined = lookup(fact, dim, "k", ["name"], broadcast_limit_bytes=0)
        copies = joined.where(F.col("k").eqNullSafe(F.lit(hot)) & (F.col("v") == 0))
        tasks = joined.withColumn("task", F.spark_partition_id()).where(
            F.col("k").eqNullSafe(F.lit(hot))).select("task").distinct().count()
        assert tasks > 1
        assert copies.count() == 200_000
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_amount_quantiles_within_rank_error(raw):
    enriched = silver.journal_entry_enriched(raw.journal_entry, raw.posting_type, raw.cost_centre)
    got = {(r.department, r.currency_code): r for r in gold.amount_quantiles(enriched).collect()}
    groups = {}
    for r in enriched.select("department", "currency_code", "amount").collect():
        if not math.isnan(r.amount):
            groups.setdefault((r.department, r.currency_code), []).append(r.amount)
    assert set(got) == {(r.department, r.currency_code)
                        for r in enriched.select("department", "currency_code").distinct().collect()}
    for key, row in got.items():
        values = sorted(groups.get(key, []))
        assert row.row_count == len(values)
        if not values:
            assert row.p50 is None and row.p95 is None
            continue
        n = len(values)
        for q, got_value in ((0.5, row.p50), (0.95, row.p95)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got_value]
            assert ranks, f"{got_value} is not an amount of {key}"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_active_cost_centres_within_error(raw):
    enriched = silver.journal_entry_enriched(raw.journal_entry, raw.posting_type, raw.cost_centre)
    got = {(r.department, r.journal_month): r for r in gold.active_cost_centres_approx(enriched).collect()}
    con = duck_for(data_dir("sf0.01"))
    exact = con.sql(f"""
        SELECT department, CAST(date_trunc('month', journal_date) AS DATE) m,
               COUNT(DISTINCT cost_centre_code) n, COUNT(*) rows
        FROM ({silver.JOURNAL_ENTRY_ENRICHED_SQL}) e GROUP BY ALL""").fetchall()
    assert len(exact) == len(got)
    for dept, month, n, rows in exact:
        row = got[(dept, month)]
        assert row.row_count == rows
        assert abs(row.centre_count - n) <= (1 if n < 20 else 0.05 * n)


def test_period_filter_reaches_scan(raw):
    import datetime as dt
    summary = gold.journal_summary(silver.journal_entry_enriched(raw.journal_entry, raw.posting_type,
                                                                 raw.cost_centre))
    period = gold.journal_summary_for_period(summary, dt.date(2024, 1, 1), dt.date(2024, 3, 31), "GBP")
    plan = physical_plan(period)
    assert re.search(r"Filter .*journal_date#\d+ >= 2024-01-01.*currency_code#\d+ = GBP", plan)
    assert "PushedFilters: [IsNotNull(journal_date), IsNotNull(currency_code), IsNotNull(amount), " \
           "GreaterThanOrEqual(journal" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_exact_medians_of_odd_and_even_groups(spark):
    import statistics
    groups = {("a", None): [1.0, 2.0, 2.0, 900.0], ("a", 1): [5.0], (None, 1): [0.01 * i for i in range(1, 1000)],
              ("b", 2): [1e-3, 1e12], ("c", 3): [7.0] * 500 + [8.0] * 500}
    rows = [(*key, x) for key, values in groups.items() for x in values]
    got = history.exact_medians(spark.createDataFrame(rows, "k string, l int, size double"), ["k", "l"], "size").collect()
    assert {(r.k, r.l): r.median for r in got} == pytest.approx({k: statistics.median(v) for k, v in groups.items()})


def test_a_hot_centre_is_labelled_by_several_tasks(spark, no_auto_broadcast):
    """The dimension is reduced to a row per id first, which must not keep its join from being split."""
    small = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8"}
    old = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        hot = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 1000)
        fact = spark.range(0, 300_000, 1, 8).selectExpr(
            "id AS journal_entry_id", "DATE'2024-01-01' AS journal_date", "1L AS posting_type_id",
            "CAST(id AS double) AS amount", "'GBP' AS currency_code", "id").withColumn("cost_centre_id", hot.cast("long"))
        centres = spark.range(1000).selectExpr("id AS cost_centre_id", "true AS is_active")
        types = spark.range(3).selectExpr("id AS posting_type_id", "true AS is_active")
        status = quality.label_status(fact, types, centres, broadcast_limit_bytes=0)
        tasks = (status.withColumn("task", F.spark_partition_id()).where("cost_centre_id = 7").select("task").distinct())
        assert tasks.count() > 1
        assert status.where("cost_centre_status = 'matched'").count() == 300_000
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
