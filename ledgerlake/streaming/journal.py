"""Structured Streaming pipelines over journal files.

Journal files are read as a file stream under the declared schema.  Progress
is checkpointed in the given folder, so a stopped or failed query resumes
where it left off.  Appends go to ordinary tables that batch jobs share, where a
replayed batch replaces itself; whole-table results (the running summary, the
merged journal) are written per micro-batch by an idempotent replace.  So a
replayed batch changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlake import schemas
from ledgerlake.operators.conform import conform
from ledgerlake.plans.gold import journal_summary
from ledgerlake.plans.journal_store import DEFAULT_ID_BUCKETS, merge_into_store
from ledgerlake.plans.medallion import SUMMARY_TABLE, refresh_summary_incremental
from ledgerlake.plans.silver import (label_entries, silver_cost_centre, silver_journal_entry,
                                     silver_posting_type)
from ledgerlake.sources.catalog import Layers, append_batch, overwrite_table, qualified, read_table

# Tables that streams keep, named apart from the views over the batch tables.
STREAMED_SILVER = "journal_entry_streamed"
STREAMED_ENRICHED = "journal_entry_enriched_streamed"
STREAMED_SUMMARY = "journal_summary_streamed"


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def journal_file_stream(spark: SparkSession, path: str, *,
                        schema: T.StructType = schemas.JOURNAL_ENTRY,
                        base_path: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the journal rows in the Parquet files under ``path`` (a folder or a glob).

    New files are picked up as they land.  ``base_path`` anchors a glob that
    names a single file or folder; ``max_files_per_trigger`` bounds each
    micro-batch.
    """
    reader = spark.readStream.format("parquet").schema(_nullable(schema))
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def append_to_table(stream: DataFrame, namespace: str, table: str, checkpoint: str, *,
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a table, which batch jobs may have written and may go on writing.

    The table is created on first use.  Each micro-batch is written as a whole and
    replaced when it is replayed, so every row counts once, wherever a run stops.
    """
    writer = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def append(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.sparkSession, batch, namespace, table, writer, batch_id)
        # Batches run in a session of their own; the caller's still lists the earlier files.
        stream.sparkSession.catalog.refreshTable(qualified(namespace, table))

    return for_each_batch(stream, append, checkpoint, available_now=available_now,
                          processing_time=processing_time)


def for_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, *,
                   output_mode: str = "append", available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    return _trigger(writer, available_now, processing_time).start()


def ingest_journal(stream: DataFrame, namespace: str, checkpoint: str, *,
                   table: str = "journal_entry", **trigger) -> StreamingQuery:
    """Land journal rows in the Bronze table as they arrive.

    Each row is checked against the declared schema; a NULL in a required
    column fails the stream with an error naming the column.
    """
    typed = conform(stream, schemas.JOURNAL_ENTRY, "journal_entry")
    return append_to_table(typed, namespace, table, checkpoint, **trigger)


def silver_journal(stream: DataFrame, namespace: str, checkpoint: str, *,
                   table: str = STREAMED_SILVER, **trigger) -> StreamingQuery:
    """Keep the Silver journal table up to date: rows with an amount are appended."""
    return append_to_table(silver_journal_entry(stream), namespace, table, checkpoint, **trigger)


def snapshot(df: DataFrame) -> DataFrame:
    """Fix a lookup table as it stands now: a reliable checkpoint in the shared folder."""
    return df.checkpoint(eager=True)


def enrich_journal(stream: DataFrame, posting_type: DataFrame, cost_centre: DataFrame,
                   namespace: str, checkpoint: str, *, table: str = STREAMED_ENRICHED,
                   **trigger) -> StreamingQuery:
    """Label streamed entries against the lookup and dimension as they stand at start.

    The active dimension rows are snapshotted once; each micro-batch is then a
    stream-static left join (broadcast when the measured dimension is small).
    """
    pts = snapshot(silver_posting_type(posting_type))
    ccs = snapshot(silver_cost_centre(cost_centre))
    labelled = label_entries(silver_journal_entry(stream), pts, ccs)
    return append_to_table(labelled, namespace, table, checkpoint, **trigger)


def summarise_journal(spark: SparkSession, stream: DataFrame, posting_type: DataFrame,
                      cost_centre: DataFrame, namespace: str, checkpoint: str, *,
                      table: str = STREAMED_SUMMARY, **trigger) -> StreamingQuery:
    """Maintain the Gold summary as journal rows stream in.

    The aggregate keeps one state row per Gold group (no watermark: late rows
    update old groups and nothing is dropped); the number of groups is bounded
    by departments, posting types, currencies and calendar days, not by the
    number of facts.  Each micro-batch replaces the stored table with the full
    current summary, which is idempotent under replay.
    """
    pts = snapshot(silver_posting_type(posting_type))
    ccs = snapshot(silver_cost_centre(cost_centre))
    summary = journal_summary(label_entries(silver_journal_entry(stream), pts, ccs))

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_table(spark, batch, namespace, table)

    return for_each_batch(summary, write, checkpoint, output_mode="complete", **trigger)


def upsert_journal_stream(spark: SparkSession, stream: DataFrame, namespace: str, checkpoint: str, *,
                          table: str = "journal_entry", buckets: int | None = DEFAULT_ID_BUCKETS,
                          **trigger) -> StreamingQuery:
    """Merge streamed corrections and new entries into the stored journal by entry id.

    Each micro-batch is merged under the latest-version rule, which is
    idempotent and order independent: a replayed batch, or the same rows in
    other batch boundaries, give the same table, and a stale row never
    replaces a newer one.  The journal is kept bucketed by entry id, so a
    micro-batch rewrites only the buckets its ids fall into.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_store(spark, batch, namespace, table, buckets=buckets)

    return for_each_batch(stream, merge, checkpoint, **trigger)


def refresh_ledger(stream: DataFrame, layers: Layers, checkpoint: str, **trigger) -> StreamingQuery:
    """Merge streamed corrections and new entries into the stored journal, and keep stored Gold right.

    Each micro-batch recomputes Gold for the dates it touches, so a correction leaves
    the group of the version it replaces.  A replayed batch changes nothing.
    """
    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        refresh_summary_incremental(spark, batch, read_table(spark, layers.bronze, "posting_type"),
                                    read_table(spark, layers.bronze, "cost_centre"),
                                    facts_namespace=layers.bronze, gold_namespace=layers.gold)
        for table in (qualified(layers.bronze, "journal_entry"), qualified(layers.gold, SUMMARY_TABLE)):
            stream.sparkSession.catalog.refreshTable(table)

    return for_each_batch(stream, refresh, checkpoint, **trigger)
