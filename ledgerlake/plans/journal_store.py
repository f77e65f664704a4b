"""A stored journal laid out by entry-id bucket, so merges rewrite only what they touch.

The merge rule (newest version per entry id wins, see ``history.merge_journal``)
only ever compares rows of the same id.  Storing the journal partitioned by
``id_bucket = pmod(xxhash64(journal_entry_id), buckets)`` therefore lets a merge
read and rewrite just the buckets that its changes fall into:

1. The first merge into a raw table (not yet bucketed, or holding copies and
   superseded versions anywhere) rewrites the whole table once, bucketed, and
   records in the table properties that every bucket now holds latest
   versions only.
2. Later merges find the buckets of the changed ids (at most ``buckets``
   values), read those partitions only, merge, write the result to a staging
   table and then overwrite exactly those partitions from it (dynamic
   partition overwrite).  Partitions are replaced only after the staging
   write has completed, so a failed merge changes nothing.

Both steps are idempotent, so a rerun or a replayed micro-batch leaves the table
as it is.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators.conform import conform
from ledgerlake.plans.history import MERGED_COLUMNS, merge_journal
from ledgerlake.sources.catalog import (appended_batches, data_table, overwrite_partitions, pointer,
                                        promote_staging, qualified, read_table, table_exists, table_properties, write_staging)

ID_BUCKET = "id_bucket"
# Bucket count chosen on the first merge: about ROWS_PER_BUCKET rows each, so
# a merge that touches a bucket rewrites a bounded amount of data.
ROWS_PER_BUCKET = 2_000_000
MIN_ID_BUCKETS = 16
DEFAULT_ID_BUCKETS = None
# Rows that one task merges.  Ids are counted in groups; those of a group with far more rows are spread over tasks.
ROWS_PER_TASK = 500_000
COUNTED_GROUPS = 4096
LATEST_PROPERTY = "ledgerlake.latest_versions"
BUCKETS_PROPERTY = "ledgerlake.id_buckets"


def id_bucket(key: Column, buckets: int) -> Column:
    """The storage bucket of an entry id."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def choose_buckets(rows: int) -> int:
    """Buckets for a journal of ``rows`` rows: ~ROWS_PER_BUCKET each, but at least MIN_ID_BUCKETS."""
    wanted = -(-rows // ROWS_PER_BUCKET)
    return max(MIN_ID_BUCKETS, wanted)


def _merged_by_bucket(old_rows: DataFrame, changes: DataFrame, buckets: int | None,
                      touched: list[int]) -> tuple[DataFrame, int]:
    """The merged rows with their bucket, dealt for a table partitioned by it, and the bucket count.

    Rows move once, to the task that merges and writes their part of a bucket.  Only
    ids with more rows than a task should hold go through the joins that split them.
    """
    group = id_bucket(F.col("journal_entry_id"), COUNTED_GROUPS)
    ids = old_rows.select("journal_entry_id").unionAll(changes.select("journal_entry_id"))
    counts = dict(ids.groupBy(group).count().collect())
    total = sum(counts.values())
    crowded = [g for g, n in counts.items() if n > ROWS_PER_TASK + 4 * total // COUNTED_GROUPS]
    chosen = buckets or choose_buckets(total)
    slots = chosen * max(1, -(-total // (ROWS_PER_TASK * (len(touched) or chosen))))

    def bucketed(merged: DataFrame) -> DataFrame:
        return merged.select(*MERGED_COLUMNS, id_bucket(F.col("journal_entry_id"), chosen).alias(ID_BUCKET))

    if not crowded:
        return bucketed(merge_journal(old_rows, changes, slots)), chosen
    few, many = ~group.isin(crowded), group.isin(crowded)
    return (bucketed(merge_journal(old_rows.where(few), changes.where(few), slots)).unionByName(
        bucketed(merge_journal(old_rows.where(many), changes.where(many))).hint("rebalance", ID_BUCKET)), chosen)


def _bucketed_layout(spark: SparkSession, namespace: str, table: str) -> int | None:
    """The bucket count when the table is bucketed and holds latest versions only."""
    if appended_batches(spark, namespace, table):
        return None
    props = table_properties(spark, namespace, data_table(spark, namespace, table))
    if props.get(LATEST_PROPERTY) == "true" and BUCKETS_PROPERTY in props:
        return int(props[BUCKETS_PROPERTY])
    return None


@dataclass
class MergePlan:
    """A merge staged but not yet applied: the rows it replaces and the staged result."""
    spark: SparkSession
    namespace: str
    table: str
    buckets: int
    full: bool
    old_rows: DataFrame
    staging: str
    touched: list[int]
    folded: dict[str, int] = field(default_factory=dict)
    keep_loads: bool = False

    @property
    def new_rows(self) -> DataFrame:
        return read_table(self.spark, self.namespace, self.staging)

    def apply(self) -> DataFrame:
        """Replace the affected part of the stored journal with the staged rows."""
        spark, ns = self.spark, self.namespace
        found = pointer(spark, ns, self.table)
        # Staged rows of all buckets are the whole table, which need not be copied; kept loads stay.
        if self.full or (len(self.touched) == self.buckets and found and len(found.data) == 1):
            spark.sql(f"ALTER TABLE {qualified(ns, self.staging)} SET TBLPROPERTIES "
                      f"('{LATEST_PROPERTY}' = 'true', '{BUCKETS_PROPERTY}' = '{self.buckets}')")
            return promote_staging(spark, ns, self.staging, self.table, keep_loads=self.keep_loads, folded=self.folded)
        target = qualified(ns, data_table(spark, ns, self.table))
        if self.touched:
            overwrite_partitions(spark, self.new_rows.select(*spark.table(target).columns), target)
            spark.catalog.refreshTable(target)
        self.discard()
        return read_table(spark, ns, self.table)

    def discard(self) -> None:
        """Drop the staged rows, unless they are the stored ones by now."""
        if data_table(self.spark, self.namespace, self.table) != self.staging:
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified(self.namespace, self.staging)}")


def stage_merge(spark: SparkSession, changes: DataFrame, namespace: str,
                table: str = "journal_entry", *, buckets: int | None = DEFAULT_ID_BUCKETS,
                keep_loads: bool = False) -> MergePlan:
    """Compute and stage the merge of ``changes`` into the stored journal (not yet applied).

    ``buckets`` fixes the bucket count of a first merge; by default it follows
    the size of the journal (``choose_buckets``).  Later merges keep the count
    recorded in the table.  ``keep_loads`` merges into a new load that holds all
    rows, so that the loads before it stay as they are.
    """
    if not table_exists(spark, namespace, table):
        raise ValueError(f"target table {namespace}.{table} does not exist")
    typed = conform(changes, schemas.JOURNAL_ENTRY, "journal_entry", keep_extra=True)
    folded = appended_batches(spark, namespace, table)
    target = read_table(spark, namespace, table)
    layout = None if keep_loads else _bucketed_layout(spark, namespace, table)
    if layout is None:
        old_rows = target.select(*[c for c in target.columns if c != ID_BUCKET])
        touched: list[int] = []
    else:
        touched = sorted(r[0] for r in typed.select(id_bucket(F.col("journal_entry_id"), layout))
                         .distinct().collect())
        old_rows = (target.where(F.col(ID_BUCKET).isin(touched))
                    .select(*[c for c in target.columns if c != ID_BUCKET]))
    merged, chosen = _merged_by_bucket(old_rows, typed, layout or buckets, touched)
    # Rows are ordered by date inside each written file, so readers that filter
    # on journal_date (the incremental Gold refresh) skip row groups by their
    # statistics; the sort is local to each write task.
    staging = write_staging(spark, merged.sortWithinPartitions(ID_BUCKET, "journal_date"), namespace, table,
                            partition_by=[ID_BUCKET])
    return MergePlan(spark, namespace, table, chosen, layout is None, old_rows, staging, touched, folded,
                     keep_loads)


def merge_into_store(spark: SparkSession, changes: DataFrame, namespace: str,
                     table: str = "journal_entry", *,
                     buckets: int | None = DEFAULT_ID_BUCKETS, keep_loads: bool = False) -> DataFrame:
    """Merge ``changes`` into the stored journal by entry id; return the ten merged columns."""
    stored = stage_merge(spark, changes, namespace, table, buckets=buckets, keep_loads=keep_loads).apply()
    return stored.select(*MERGED_COLUMNS)
