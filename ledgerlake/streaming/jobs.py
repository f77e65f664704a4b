"""Streaming jobs over a raw landing folder, each run until the files present are consumed.

Every job starts its query with an ``availableNow`` trigger: it processes all
files present in micro-batches, checkpoints its progress and stops.  Running
it again later picks up only files that arrived since, so the same job serves
as a scheduled incremental load; a stop at any point resumes from the
checkpoint without loss or duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlake import schemas
from ledgerlake.plans.history import MERGED_COLUMNS
from ledgerlake.plans.journal_store import merge_into_store
from ledgerlake.plans.medallion import load_missing, stored_summary, summarise_missing
from ledgerlake.session import new_run_dir
from ledgerlake.sources.catalog import Layers, ensure_layers, read_table
from ledgerlake.sources.raw import RawLedger
from ledgerlake.streaming import journal


def raw_table_stream(spark: SparkSession, source_dir: str, table: str,
                     schema: T.StructType = schemas.JOURNAL_ENTRY,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<source_dir>/<table>.parquet`` (a file or a folder of files)."""
    base = source_dir.rstrip("/")
    # The bracket makes the name a glob that matches exactly this file or folder,
    # which the file source needs when the extract is a single file.
    return journal.journal_file_stream(spark, f"{base}/{table}.parque[t]", schema=schema,
                                       base_path=base, max_files_per_trigger=max_files_per_trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _setup(spark: SparkSession, layers: Layers | None, checkpoint_root: str | None,
           tag: str) -> tuple[Layers, str]:
    chosen = layers or Layers.fresh(spark, tag)
    ensure_layers(spark, chosen)
    root = checkpoint_root or f"{chosen.location or new_run_dir(spark, tag)}/checkpoints"
    return chosen, f"{root}/{tag}"


def journal_entry_stream_ingest(spark: SparkSession, source_dir: str, layers: Layers | None = None,
                                checkpoint_root: str | None = None) -> DataFrame:
    """Land the journal files into Bronze journal_entry as a stream; return the table."""
    chosen, ckpt = _setup(spark, layers, checkpoint_root, "journal-ingest")
    run_to_end(journal.ingest_journal(raw_table_stream(spark, source_dir, "journal_entry"),
                                      chosen.bronze, ckpt))
    return read_table(spark, chosen.bronze, "journal_entry")


def silver_journal_entry_stream(spark: SparkSession, source_dir: str, layers: Layers | None = None,
                                checkpoint_root: str | None = None) -> DataFrame:
    """Keep Silver journal_entry up to date from the journal stream; return the table."""
    chosen, ckpt = _setup(spark, layers, checkpoint_root, "silver-journal")
    run_to_end(journal.silver_journal(raw_table_stream(spark, source_dir, "journal_entry"),
                                      chosen.silver, ckpt))
    return read_table(spark, chosen.silver, journal.STREAMED_SILVER)


def journal_entry_enriched_stream(spark: SparkSession, source_dir: str, layers: Layers | None = None,
                                  checkpoint_root: str | None = None) -> DataFrame:
    """Label streamed entries with posting type and cost centre; return the table."""
    chosen, ckpt = _setup(spark, layers, checkpoint_root, "enriched-journal")
    raw = RawLedger(spark, source_dir)
    run_to_end(journal.enrich_journal(raw_table_stream(spark, source_dir, "journal_entry"),
                                      raw.posting_type, raw.cost_centre, chosen.silver, ckpt))
    return read_table(spark, chosen.silver, journal.STREAMED_ENRICHED)


def journal_summary_stream(spark: SparkSession, source_dir: str, layers: Layers | None = None,
                           checkpoint_root: str | None = None) -> DataFrame:
    """Maintain the Gold summary from the journal stream; return the stored summary."""
    chosen, ckpt = _setup(spark, layers, checkpoint_root, "summary-stream")
    raw = RawLedger(spark, source_dir)
    run_to_end(journal.summarise_journal(spark, raw_table_stream(spark, source_dir, "journal_entry"),
                                         raw.posting_type, raw.cost_centre, chosen.gold, ckpt))
    return read_table(spark, chosen.gold, journal.STREAMED_SUMMARY)


def journal_entry_upsert_stream(spark: SparkSession, source_dir: str, layers: Layers | None = None,
                                checkpoint_root: str | None = None) -> DataFrame:
    """Store the facts unless they are stored, then merge the streamed later extract; return the table."""
    chosen, ckpt = _setup(spark, layers, checkpoint_root, "upsert-stream")
    raw = RawLedger(spark, source_dir)
    load_missing(spark, {"journal_entry": raw.journal_entry}, chosen)
    changes = raw_table_stream(spark, source_dir, "journal_entry_update",
                               schema=schemas.JOURNAL_ENTRY_WITH_SOURCE)
    run_to_end(journal.upsert_journal_stream(spark, changes, chosen.bronze, ckpt))
    return read_table(spark, chosen.bronze, "journal_entry").select(*MERGED_COLUMNS)


def ledger_continuous_refresh(spark: SparkSession, source_dir: str, layers: Layers | None = None,
                              checkpoint_root: str | None = None) -> DataFrame:
    """Load the ledger once, then merge the streamed later extract; return the stored Gold summary."""
    chosen, ckpt = _setup(spark, layers, checkpoint_root, "continuous-refresh")
    raw = RawLedger(spark, source_dir)
    load_missing(spark, {t: raw.table(t) for t in schemas.LOAD_ORDER}, chosen)
    # Merging nothing leaves the latest versions only, which is right even if no change ever arrives.
    merge_into_store(spark, spark.createDataFrame([], schemas.JOURNAL_ENTRY_WITH_SOURCE), chosen.bronze)
    summarise_missing(spark, chosen)
    changes = raw_table_stream(spark, source_dir, "journal_entry_update",
                               schema=schemas.JOURNAL_ENTRY_WITH_SOURCE)
    run_to_end(journal.refresh_ledger(changes, chosen, ckpt))
    return stored_summary(spark, chosen.gold)
