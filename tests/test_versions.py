"""The latest-version rule against a brute-force version, and merge properties."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import assert_same_bags, data_dir
from ledgerlake.operators.versions import duplicate_profile, latest_versions
from ledgerlake.plans import history
from ledgerlake.sources.raw import RawLedger

SCHEMA = "id bigint, v timestamp, x string"
STAMPS = [None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)]

rows_strategy = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(STAMPS), st.sampled_from([None, "a", "b"])),
    max_size=25)


def brute_latest(rows):
    out = set()
    for key in {r[0] for r in rows}:
        mine = {r for r in rows if r[0] == key}
        stamps = [r[1] for r in mine if r[1] is not None]
        best = max(stamps) if stamps else None
        out |= {r for r in mine if r[1] == best}
    return sorted(out, key=str)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_latest_rule_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in latest_versions(df, "id", "v").collect()), key=str)
    assert got == brute_latest(rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_duplicate_profile_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: (r.row_count, r.distinct_rows, r.versions) for r in duplicate_profile(df, "id", "v").collect()}
    want = {}
    for key in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == key]
        if len(mine) >= 2:
            want[key] = (len(mine), len(set(mine)), len({r[1] for r in mine}))
    assert got == want


def test_latest_is_idempotent_and_merge_order_free(spark):
    raw = RawLedger(spark, data_dir("sf0.01"))
    latest = history.journal_entry_latest(raw.journal_entry)
    assert_same_bags(history.journal_entry_latest(latest).collect(), latest.collect())
    updates = raw.journal_entry_update
    part = F.pmod(F.col("journal_entry_id"), F.lit(2))
    first, second = updates.where(part == 0), updates.where(part == 1)
    one_go = history.merge_journal(raw.journal_entry, updates).collect()
    ab = history.merge_journal(history.merge_journal(raw.journal_entry, first), second)
    ba = history.merge_journal(history.merge_journal(raw.journal_entry, second), first)
    assert_same_bags(ab.collect(), one_go)
    assert_same_bags(ba.collect(), one_go)
    assert_same_bags(history.merge_journal(ab, updates).collect(), one_go)
