"""Streaming jobs: results equal the batch jobs across stops, restarts and replayed batches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bags, data_dir
from ledgerlake import schemas
from ledgerlake.plans import gold, history, medallion, silver
from ledgerlake.sources.catalog import Layers, ensure_layers, read_table
from ledgerlake.sources.raw import RawLedger
from ledgerlake.streaming import jobs, journal
from ledgerlake.streaming.jobs import run_to_end

PARTS = 4


@pytest.fixture(scope="module")
def raw(spark):
    return RawLedger(spark, data_dir("sf0.001"))


@pytest.fixture()
def landing(spark, raw):
    """A landing folder and a function that drops the next slice of the journal into it."""
    folder = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    facts = raw.journal_entry.withColumn("__part", F.pmod(F.col("journal_entry_id"), F.lit(PARTS)))
    state = {"next": 0}

    def drop(table_df=None) -> None:
        part = state["next"]
        state["next"] += 1
        src = facts if table_df is None else table_df
        (src.where(F.col("__part") == part).drop("__part").coalesce(1)
         .write.parquet(f"{folder}/batch-{part}"))

    return folder, drop


def stream_of(spark, folder, schema=schemas.JOURNAL_ENTRY):
    return journal.journal_file_stream(spark, f"{folder}/batch-*", schema=schema,
                                       base_path=folder, max_files_per_trigger=1)


def fresh_layers(spark):
    chosen = Layers.fresh(spark, "stream-test")
    ensure_layers(spark, chosen)
    return chosen, f"{chosen.location}/checkpoints/q"


def drop_last_commit(checkpoint: str) -> None:
    """Simulate a crash after a batch was written but before it was committed."""
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")


def test_ingest_survives_restart_and_replay(spark, raw, landing):
    folder, drop = landing
    layers, ckpt = fresh_layers(spark)
    drop()
    drop()
    run_to_end(journal.ingest_journal(stream_of(spark, folder), layers.bronze, ckpt))
    drop_last_commit(ckpt)
    drop()
    drop()
    run_to_end(journal.ingest_journal(stream_of(spark, folder), layers.bronze, ckpt))
    assert_same_bags(read_table(spark, layers.bronze, "journal_entry").collect(), raw.journal_entry.collect())


def test_ingest_counts_a_batch_once_that_stopped_right_after_its_append(spark, raw, landing, monkeypatch):
    folder, drop = landing
    layers, ckpt = fresh_layers(spark)
    drop()
    drop()
    real, calls = journal.append_batch, []

    def stopping(*args):
        real(*args)
        calls.append(args)
        if len(calls) in (1, 3):
            raise RuntimeError("stopped")

    monkeypatch.setattr(journal, "append_batch", stopping)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            run_to_end(journal.ingest_journal(stream_of(spark, folder), layers.bronze, ckpt))
    drop()
    drop()
    run_to_end(journal.ingest_journal(stream_of(spark, folder), layers.bronze, ckpt))
    assert_same_bags(read_table(spark, layers.bronze, "journal_entry").collect(), raw.journal_entry.collect())


def test_ingest_fails_naming_required_column(spark, raw):
    folder = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    raw.journal_entry.withColumn("journal_entry_id", F.lit(None).cast("bigint")).limit(5) \
        .write.parquet(f"{folder}/batch-0")
    layers, ckpt = fresh_layers(spark)
    with pytest.raises(Exception, match="journal_entry_id"):
        run_to_end(journal.ingest_journal(stream_of(spark, folder), layers.bronze, ckpt))


def test_silver_and_enriched_streams(spark, raw, landing):
    folder, drop = landing
    for _ in range(PARTS):
        drop()
    layers, ckpt = fresh_layers(spark)
    run_to_end(journal.silver_journal(stream_of(spark, folder), layers.silver, ckpt + "-silver"))
    drop_last_commit(ckpt + "-silver")
    run_to_end(journal.silver_journal(stream_of(spark, folder), layers.silver, ckpt + "-silver"))
    assert_same_bags(read_table(spark, layers.silver, "journal_entry_streamed").collect(),
                     silver.silver_journal_entry(raw.journal_entry).collect())
    run_to_end(journal.enrich_journal(stream_of(spark, folder), raw.posting_type, raw.cost_centre,
                                      layers.silver, ckpt + "-enriched"))
    assert_same_bags(read_table(spark, layers.silver, "journal_entry_enriched_streamed").collect(),
                     silver.journal_entry_enriched(raw.journal_entry, raw.posting_type,
                                                   raw.cost_centre).collect())


def test_summary_stream_counts_late_rows(spark, raw, landing):
    folder, drop = landing
    layers, ckpt = fresh_layers(spark)
    drop()
    run_to_end(journal.summarise_journal(spark, stream_of(spark, folder), raw.posting_type,
                                         raw.cost_centre, layers.gold, ckpt))
    for _ in range(PARTS - 1):
        drop()
    drop_last_commit(ckpt)
    run_to_end(journal.summarise_journal(spark, stream_of(spark, folder), raw.posting_type,
                                         raw.cost_centre, layers.gold, ckpt))
    expected = gold.journal_summary(silver.journal_entry_enriched(
        raw.journal_entry, raw.posting_type, raw.cost_centre))
    assert_same_bags(read_table(spark, layers.gold, "journal_summary_streamed").collect(), expected.collect())


def test_upsert_stream_any_batching_equals_batch_merge(spark, raw):
    updates = raw.journal_entry_update.withColumn(
        "__part", F.pmod(F.xxhash64("journal_entry_id", "modified_date"), F.lit(3)))
    expected = history.merge_journal(raw.journal_entry, raw.journal_entry_update).collect()
    for order in ([0, 1, 2], [2, 0, 1]):
        folder = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
        layers, ckpt = fresh_layers(spark)
        medallion.load_bronze(spark, raw.journal_entry, "journal_entry", layers)
        for i, part in enumerate(order):
            updates.where(F.col("__part") == part).drop("__part").coalesce(1) \
                .write.parquet(f"{folder}/batch-{i}")
        stream = stream_of(spark, folder, schemas.JOURNAL_ENTRY_WITH_SOURCE)
        run_to_end(journal.upsert_journal_stream(spark, stream, layers.bronze, ckpt))
        drop_last_commit(ckpt)
        run_to_end(journal.upsert_journal_stream(spark, stream_of(
            spark, folder, schemas.JOURNAL_ENTRY_WITH_SOURCE), layers.bronze, ckpt))
        stored = read_table(spark, layers.bronze, "journal_entry")
        assert "id_bucket" in stored.columns
        assert_same_bags(stored.select(*history.MERGED_COLUMNS).collect(), expected)


def test_batch_and_stream_share_the_bronze_table(spark):
    """Rows of a batch load stay when a stream appends; a second run with the same layers changes nothing."""
    source = data_dir("sf0.001")
    raw = RawLedger(spark, source)
    layers = Layers.fresh(spark, "shared")
    sources = {t: raw.table(t) for t in ("posting_type", "cost_centre", "journal_entry")}
    medallion.ledger_refresh(spark, sources, layers)
    before = raw.journal_entry.count()
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for job in (jobs.journal_entry_stream_ingest, jobs.silver_journal_entry_stream,
                jobs.journal_entry_enriched_stream, jobs.journal_summary_stream):
        first = job(spark, source, layers, root).count()
        assert job(spark, source, layers, root).count() == first
    assert read_table(spark, layers.bronze, "journal_entry").count() == 2 * before


def test_upserts_stay_when_the_job_runs_again(spark):
    layers = Layers.fresh(spark, "upserts")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = jobs.journal_entry_upsert_stream(spark, data_dir("sf0.001"), layers, root).collect()
    assert_same_bags(jobs.journal_entry_upsert_stream(spark, data_dir("sf0.001"), layers, root).collect(), first)
