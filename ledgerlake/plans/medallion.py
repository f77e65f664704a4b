"""The medallion pipeline on the catalog: Bronze tables, Silver and Gold views, stored Gold.

* Bronze: raw extracts landed as tables under the declared schemas, fully
  replaced on each load (``load_bronze``, ``bronze_load``).
* Silver and Gold: persistent views published in dependency order
  (``deploy_medallion``); they store no rows, so each read reflects the Bronze
  tables as they are then, and Catalyst inlines the whole chain.
* Stored Gold: a table snapshot of the summary (``materialize_summary``) that
  can be refreshed for just the dates a later extract touches
  (``refresh_summary_incremental``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas
from ledgerlake.functions.dates import month_start
from ledgerlake.functions.money import CENT_PRECISION, CENT_SCALE
from ledgerlake.operators.conform import check_input, conform
from ledgerlake.operators.joins import fits_broadcast
from ledgerlake.operators.preview import preview
from ledgerlake.plans.corrections import extract_outcomes
from ledgerlake.plans.gold import journal_summary
from ledgerlake.plans.history import JOURNAL_COLUMNS
from ledgerlake.plans.journal_store import DEFAULT_ID_BUCKETS, ID_BUCKET, merge_into_store, stage_merge
from ledgerlake.plans.silver import journal_entry_enriched
from ledgerlake.sources.catalog import (Layers, data_table, ensure_layers, ensure_namespace, overwrite_partitions,
                                        overwrite_table, publish_view, qualified, read_table, table_exists,
                                        table_inventory, write_staging)

SUMMARY_TABLE = "journal_summary_snapshot"
PARTITIONED_JOURNAL_TABLE = "journal_entry_by_month"
OUTCOMES_TABLE = "extract_outcomes"
# Partition column of the stored journal by month and of stored Gold.
MONTH = "journal_month"


def load_bronze(spark: SparkSession, df: DataFrame, table: str, layers: Layers, *,
                schema: T.StructType | None = None, keep_extra: bool = False,
                fmt: str = "parquet") -> DataFrame:
    """Land ``df`` as Bronze ``table`` under its declared schema and return the stored table.

    Required columns are checked while writing; a NULL there fails the load
    with an error naming the column and leaves the previous table as it was.
    The load replaces the table's rows and schema.
    """
    declared = schema or schemas.LEDGER_SCHEMAS[table]
    ensure_namespace(spark, layers.bronze, layers.location)
    typed = conform(df, declared, table, keep_extra=keep_extra)
    return overwrite_table(spark, typed, layers.bronze, table, fmt=fmt)


def show_preview(df: DataFrame, table: str, n: int = 20) -> None:
    """Print the first rows of a loaded table, as a quick look after loading."""
    print(f"{table}: first rows")
    preview(df, n).show(n)


def bronze_load(spark: SparkSession, sources: Mapping[str, DataFrame], layers: Layers) -> DataFrame:
    """Load posting_type, cost_centre and journal_entry in that order; return the inventory.

    There is no transaction across tables: a failing load stops the job, tables
    loaded before it stay and the failing one keeps its previous content.
    Each load is a full replacement, so a rerun after a stop reaches the same
    tables and counts.
    """
    for table in schemas.LOAD_ORDER:
        stored = load_bronze(spark, sources[table], table, layers)
        show_preview(stored, table)
    return table_inventory(spark, layers.bronze)


def load_missing(spark: SparkSession, sources: Mapping[str, DataFrame], layers: Layers) -> None:
    """Load the Bronze tables that aren't stored yet; stored ones, merges included, stay as they are."""
    for table, df in sources.items():
        if not table_exists(spark, layers.bronze, table):
            load_bronze(spark, df, table, layers)


def _gold_body(enriched: str, exact_cents: bool) -> str:
    keys = "department, posting_type_code, posting_type_description, currency_code, journal_date"
    if not exact_cents:
        return f"""
            SELECT {keys},
                   COUNT(*) AS entry_count, SUM(amount) AS total_amount, AVG(amount) AS avg_amount,
                   MIN(amount) AS min_amount, MAX(amount) AS max_amount
            FROM {enriched}
            GROUP BY {keys}"""
    cents = f"CAST(CASE WHEN abs(amount) < double('infinity') THEN amount END AS DECIMAL({CENT_PRECISION},{CENT_SCALE}))"
    infinite = "CASE WHEN abs(amount) = double('infinity') THEN amount END"
    return f"""
            SELECT {keys},
                   COUNT(*) AS entry_count, COALESCE(SUM(infinite), CAST(SUM(cents) AS DOUBLE)) AS total_amount,
                   COALESCE(AVG(infinite), try_divide(CAST(SUM(cents) AS DOUBLE), COUNT(cents))) AS avg_amount,
                   LEAST(CAST(MIN(cents) AS DOUBLE), MIN(infinite)) AS min_amount,
                   GREATEST(CAST(MAX(cents) AS DOUBLE), MAX(infinite)) AS max_amount
            FROM (SELECT {keys}, {cents} AS cents, {infinite} AS infinite FROM {enriched}) e
            GROUP BY {keys}"""


def view_bodies(layers: Layers, *, exact_cents: bool = False) -> dict[str, tuple[str, str]]:
    """The five view definitions in dependency order: name -> (namespace, SELECT).

    With ``exact_cents`` the Gold view takes amounts to whole cents and sums
    them exactly, as ``journal_summary(..., exact_cents=True)`` does.
    """
    bronze = {t: qualified(layers.bronze, t) for t in schemas.LOAD_ORDER}
    silver = {t: qualified(layers.silver, t)
              for t in (*schemas.LOAD_ORDER, "journal_entry_enriched")}
    return {
        "posting_type": (layers.silver, f"""
            SELECT posting_type_id, posting_type_code, posting_type_description, is_active,
                   created_date, modified_date
            FROM {bronze['posting_type']} WHERE is_active"""),
        "cost_centre": (layers.silver, f"""
            SELECT cost_centre_id, cost_centre_code, cost_centre_name, department, is_active,
                   created_date, modified_date
            FROM {bronze['cost_centre']} WHERE is_active"""),
        "journal_entry": (layers.silver, f"""
            SELECT journal_entry_id, journal_date, posting_type_id, cost_centre_id, amount,
                   currency_code, description, created_date, modified_date
            FROM {bronze['journal_entry']} WHERE amount IS NOT NULL"""),
        "journal_entry_enriched": (layers.silver, f"""
            SELECT je.journal_entry_id, je.journal_date, je.amount, je.currency_code, je.description,
                   pt.posting_type_code, pt.posting_type_description,
                   cc.cost_centre_code, cc.cost_centre_name, cc.department,
                   je.created_date, je.modified_date
            FROM {silver['journal_entry']} je
            LEFT JOIN {silver['posting_type']} pt ON je.posting_type_id = pt.posting_type_id
            LEFT JOIN {silver['cost_centre']} cc ON je.cost_centre_id = cc.cost_centre_id"""),
        "journal_summary": (layers.gold, _gold_body(silver["journal_entry_enriched"], exact_cents)),
    }


def deploy_medallion(spark: SparkSession, layers: Layers, *, exact_cents: bool = False) -> DataFrame:
    """Create missing layer namespaces, publish the five views in order, return the Gold view.

    Rerunning replaces the view definitions and changes no data; two sets of
    layers deploy side by side without touching each other.  ``exact_cents``
    publishes the whole-cents Gold summary instead of the plain double sums.
    """
    ensure_layers(spark, layers)
    for name, (namespace, body) in view_bodies(layers, exact_cents=exact_cents).items():
        publish_view(spark, namespace, name, body)
    return read_table(spark, layers.gold, "journal_summary")


def ledger_refresh(spark: SparkSession, sources: Mapping[str, DataFrame], layers: Layers, *,
                   exact_cents: bool = False) -> DataFrame:
    """Load the three raw tables into Bronze, deploy the views and return the Gold summary.

    A failed load (NULL in a required column) raises before any view is
    deployed.  Every step replaces its result, so a rerun after a stop reaches
    the same tables, views and output.
    """
    bronze_load(spark, sources, layers)
    return deploy_medallion(spark, layers, exact_cents=exact_cents)


def materialize_summary(spark: SparkSession, gold: DataFrame, namespace: str,
                        table: str = SUMMARY_TABLE) -> DataFrame:
    """Store the Gold summary as a table so reports do not recompute it.

    The previous snapshot stays readable until the new one is complete.  The table
    has a folder per month, ordered by date, so period reports read little and
    refreshes replace only the months they touch.
    """
    overwrite_table(spark, _by_month(gold), namespace, table, partition_by=[MONTH])
    return stored_summary(spark, namespace, table)


def stored_summary(spark: SparkSession, namespace: str, table: str = SUMMARY_TABLE) -> DataFrame:
    """The stored Gold summary with the columns of ``journal_summary``."""
    return read_table(spark, namespace, table).select(*schemas.SUMMARY_KEYS, *schemas.SUMMARY_MEASURES)


def _by_month(df: DataFrame) -> DataFrame:
    """Rows with their month, dealt and ordered for a table partitioned by it.

    Adaptive execution splits large months over several tasks and puts small ones together.
    """
    return (df.withColumn(MONTH, month_start(F.col("journal_date"))).hint("rebalance", MONTH)
            .sortWithinPartitions(MONTH, "journal_date"))


def store_journal_by_month(spark: SparkSession, journal_entry: DataFrame, namespace: str,
                           table: str = PARTITIONED_JOURNAL_TABLE) -> DataFrame:
    """Store the journal facts with one folder per accounting month (``journal_month``).

    Required columns are checked before anything is replaced.  Readers that
    filter on ``journal_month`` (or on a month-aligned date range expressed on
    it) read only their months: Spark prunes the other folders.
    """
    typed = conform(journal_entry, schemas.JOURNAL_ENTRY, "journal_entry")
    return overwrite_table(spark, _by_month(typed), namespace, table, partition_by=[MONTH])


def changed_dates(before: DataFrame, after: DataFrame, columns=tuple(JOURNAL_COLUMNS),
                  date_column: str = "journal_date") -> DataFrame:
    """Dates of the rows whose multiplicity differs between two versions of the facts.

    Both sides are summed per date, so only sums are shuffled: the number of rows and
    the halves of two 64-bit hashes of each row.  A change leaves all five alike about
    once in 2 ** 128 dates.
    """
    held = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    hashes = [F.xxhash64(F.lit(seed), *held) for seed in (1, 2)]
    parts = {"rows": F.lit(1), **{f"part_{i}{half}": value for i, h in enumerate(hashes) for half, value in (
        ("a", F.shiftright(h, 32)), ("b", h.bitwiseAND(F.lit(0xFFFFFFFF))))}}
    signed = (before.select(date_column, *[value.alias(name) for name, value in parts.items()])
              .unionByName(after.select(date_column, *[(-value).alias(name) for name, value in parts.items()])))
    return (signed.groupBy(date_column).agg(*[F.sum(name).alias(name) for name in parts])
            .where(" OR ".join(f"{name} <> 0" for name in parts)).select(date_column))


def _restrict(df: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is (left_semi) or is not (left_anti) among ``keys``.

    For a semi join the range of the keys is a filter that reaches the Parquet
    scan, which skips row groups outside it by their statistics.
    """
    if how == "left_semi":
        least, most = keys.agg(F.min(key), F.max(key)).first()
        df = df.where(F.col(key).between(F.lit(least), F.lit(most)))
    side = F.broadcast(keys) if fits_broadcast(keys) else keys
    return df.join(side, key, how).select(*df.columns)


def refresh_summary_incremental(spark: SparkSession, changes: DataFrame, posting_type: DataFrame,
                                cost_centre: DataFrame, *, facts_namespace: str,
                                gold_namespace: str, facts_table: str = "journal_entry",
                                gold_table: str = SUMMARY_TABLE,
                                buckets: int | None = DEFAULT_ID_BUCKETS) -> DataFrame:
    """Merge ``changes`` into the stored facts and rewrite stored Gold only for touched dates.

    1. The merge is staged: only the id buckets the changes touch are read and
       rewritten (the whole table on the first merge into raw facts).
    2. The affected dates (rows added or removed by the merge) are computed by
       diffing the replaced rows with the staged ones, and checkpointed.
    3. Gold rows of affected dates are recomputed from the merged facts of those
       dates.  Only the months that hold them are written again; in these, the rows
       of other dates are copied.
    4. Gold is replaced before the facts, so a run stopped between the two
       recomputes the same rows when rerun.

    Rerunning with the same changes finds no affected date and writes nothing.
    """
    plan = stage_merge(spark, changes, facts_namespace, facts_table, buckets=buckets)
    try:
        affected = changed_dates(plan.old_rows, plan.new_rows).checkpoint(eager=True)
        months = [r[0] for r in affected.select(month_start(F.col("journal_date"))).distinct().collect()]
        if months:
            touched_facts = _restrict(_merged_view(spark, plan), affected, "journal_date", "left_semi")
            recomputed = journal_summary(journal_entry_enriched(touched_facts, posting_type, cost_centre))
            stored = read_table(spark, gold_namespace, gold_table).where(F.col(MONTH).isin(months)).drop(MONTH)
            kept = _restrict(stored, affected, "journal_date", "left_anti")
            _replace_months(spark, kept.unionByName(recomputed), months, gold_namespace, gold_table)
        if months or plan.full:
            # A first merge also records the bucketed layout for later ones.
            plan.apply()
    finally:
        plan.discard()
    return stored_summary(spark, gold_namespace, gold_table)


def _replace_months(spark: SparkSession, rows: DataFrame, months: list, namespace: str, table: str) -> None:
    """Make ``rows`` the content of ``months`` in a table partitioned by month; a month without rows goes."""
    target = qualified(namespace, data_table(spark, namespace, table))
    staging = write_staging(spark, _by_month(rows), namespace, table, partition_by=[MONTH])
    try:
        staged = read_table(spark, namespace, staging)
        filled = {r[0] for r in staged.select(MONTH).distinct().collect()}
        overwrite_partitions(spark, staged.select(*spark.table(target).columns), target)
        for month in set(months) - filled:
            spark.sql(f"ALTER TABLE {target} DROP IF EXISTS PARTITION ({MONTH} = DATE'{month}')")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(namespace, staging)}")
    spark.catalog.refreshTable(target)


def summarise_missing(spark: SparkSession, layers: Layers) -> None:
    """Store the Gold summary of the stored Bronze tables, unless there is one."""
    if not table_exists(spark, layers.gold, SUMMARY_TABLE):
        facts, types, centres = (read_table(spark, layers.bronze, t)
                                 for t in ("journal_entry", "posting_type", "cost_centre"))
        materialize_summary(spark, journal_summary(journal_entry_enriched(facts, types, centres)), layers.gold)


def merge_extract(spark: SparkSession, changes: DataFrame, layers: Layers) -> DataFrame:
    """Merge an extract into the stored journal, refresh stored Gold, and report what became of its rows.

    The extract is checked before anything changes.  The report is stored before
    the merge, as it compares the extract with the journal as it was.  A rerun
    after a stop reaches the same tables, and a second run changes no stored row.
    """
    check_input(changes, schemas.JOURNAL_ENTRY, "extract")
    journal = read_table(spark, layers.bronze, "journal_entry")
    report = overwrite_table(spark, extract_outcomes(journal, changes), layers.gold, OUTCOMES_TABLE)
    refresh_summary_incremental(spark, changes, read_table(spark, layers.bronze, "posting_type"),
                                read_table(spark, layers.bronze, "cost_centre"),
                                facts_namespace=layers.bronze, gold_namespace=layers.gold)
    return report


def _merged_view(spark: SparkSession, plan) -> DataFrame:
    """The facts as they will be once ``plan`` is applied (nine journal columns)."""
    staged = plan.new_rows.select(*JOURNAL_COLUMNS)
    if plan.full:
        return staged
    untouched = (read_table(spark, plan.namespace, plan.table)
                 .where(~F.col(ID_BUCKET).isin(plan.touched)).select(*JOURNAL_COLUMNS))
    return untouched.unionByName(staged)


def upsert_journal(spark: SparkSession, changes: DataFrame, namespace: str,
                   table: str = "journal_entry", *,
                   buckets: int | None = DEFAULT_ID_BUCKETS) -> DataFrame:
    """Merge ``changes`` into the stored journal table by entry id; return the ten columns.

    The target gains the ``source_system`` column and is kept bucketed by entry
    id, so later merges rewrite only the buckets they touch; rerunning with the
    same changes leaves the table as it is.
    """
    return merge_into_store(spark, changes, namespace, table, buckets=buckets)


# Check queries (DuckDB dialect) over views named after the raw tables:
# what each stored table must hold after its job.
BRONZE_POSTING_TYPE_SQL = """
SELECT posting_type_id, posting_type_code, posting_type_description, is_active, created_date, modified_date
FROM posting_type
"""

BRONZE_COST_CENTRE_SQL = """
SELECT cost_centre_id, cost_centre_code, cost_centre_name, department, is_active, created_date, modified_date
FROM cost_centre
"""

BRONZE_JOURNAL_ENTRY_SQL = """
SELECT journal_entry_id, journal_date, posting_type_id, cost_centre_id, amount, currency_code, description,
       created_date, modified_date
FROM journal_entry
"""

BRONZE_INVENTORY_SQL = """
SELECT 'posting_type' AS table_name, COUNT(*)::BIGINT AS row_count FROM posting_type
UNION ALL SELECT 'cost_centre', COUNT(*) FROM cost_centre
UNION ALL SELECT 'journal_entry', COUNT(*) FROM journal_entry
"""

RELOADED_JOURNAL_SQL = """
SELECT journal_entry_id, journal_date, posting_type_id, cost_centre_id, amount, currency_code, description,
       created_date, modified_date, source_system
FROM journal_entry_update
"""

JOURNAL_BY_MONTH_SQL = """
SELECT journal_entry_id, journal_date, posting_type_id, cost_centre_id, amount, currency_code, description,
       created_date, modified_date, CAST(date_trunc('month', journal_date) AS DATE) AS journal_month
FROM journal_entry
"""
