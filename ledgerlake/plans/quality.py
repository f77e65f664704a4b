"""Data-quality checks over the raw and Silver ledger tables.

Every check is a Spark aggregate or filter over whole tables; only the schema
comparison, which looks at metadata, runs on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas
from ledgerlake.functions.dates import days_between_utc, timestamp_literal, whole_seconds_between
from ledgerlake.functions.status import MATCHED, freshness_status, key_status
from ledgerlake.operators.filters import require_present
from ledgerlake.operators.joins import DEFAULT_BROADCAST_LIMIT_BYTES, Lookup, enrich
from ledgerlake.operators.versions import duplicate_profile
from ledgerlake.plans.gold import JOURNAL_SUMMARY_SQL
from ledgerlake.plans.silver import JOURNAL_ENTRY_ENRICHED_SQL, SILVER_JOURNAL_ENTRY_SQL

DEFAULT_AS_OF = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)
DEFAULT_WARN_AFTER = dt.timedelta(days=30)
DEFAULT_ERROR_AFTER = dt.timedelta(days=365)
DEFAULT_LAG_DAYS = 30


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_freshness(tables: Mapping[str, DataFrame], *, column: str = "modified_date",
                     as_of: dt.datetime = DEFAULT_AS_OF,
                     warn_after: dt.timedelta = DEFAULT_WARN_AFTER,
                     error_after: dt.timedelta = DEFAULT_ERROR_AFTER) -> DataFrame:
    """Per table: latest ``column`` value, its age at ``as_of`` in whole seconds, and a status."""
    parts = [df.agg(F.max(column).alias("latest")).select(F.lit(name).alias("table_name"), "latest")
             for name, df in tables.items()]
    latest = F.col("latest")
    age = whole_seconds_between(latest, timestamp_literal(as_of))
    return (_union_all(parts)
            .withColumn("age_seconds", age)
            .withColumn("status", freshness_status(latest, F.col("age_seconds"),
                                                   int(warn_after.total_seconds()),
                                                   int(error_after.total_seconds()))))


def silver_keeps(table: str) -> Column:
    """The condition the Silver view of ``table`` keeps rows by."""
    if table == "journal_entry":
        return F.col("amount").isNotNull()
    return F.col("is_active")


def layer_row_audit(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: Bronze rows, rows the Silver filter keeps, and rows it excludes (one scan each)."""
    parts = []
    for name, df in bronze.items():
        keep = F.coalesce(silver_keeps(name), F.lit(False))
        parts.append(df.agg(F.count(F.lit(1)).alias("bronze_rows"),
                            F.count_if(keep).alias("silver_rows"))
                     .select(F.lit(name).alias("table_name"), "bronze_rows", "silver_rows"))
    return _union_all(parts).withColumn("excluded_rows", F.col("bronze_rows") - F.col("silver_rows"))


def required_field_nulls(tables: Mapping[str, DataFrame],
                         declared: Mapping[str, T.StructType] = schemas.LEDGER_SCHEMAS) -> DataFrame:
    """NULL count of each required column, with the table's row count (one scan per table)."""
    parts = []
    for name, df in tables.items():
        required = schemas.required_columns(declared[name])
        counts = df.agg(F.count(F.lit(1)).alias("total_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        parts.append(counts.unpivot(["total_rows"], required, "column_name", "null_rows")
                     .select(F.lit(name).alias("table_name"), "column_name",
                             F.col("null_rows").cast("bigint"), "total_rows"))
    return _union_all(parts)


def key_presence(dim: DataFrame, key: str, prefix: str) -> DataFrame:
    """One row per dimension id: whether any of its rows is active."""
    return (dim.groupBy(key)
            .agg(F.bool_or(F.coalesce(F.col("is_active"), F.lit(False))).alias(f"{prefix}_active"))
            .withColumn(f"{prefix}_found", F.lit(True)))


def label_status(journal_entry: DataFrame, posting_type: DataFrame, cost_centre: DataFrame, *,
                 broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Kept entries (non-NULL amount) with the reason each dimension does or does not label them.

    Each dimension is first reduced to one row per id, so the lookups cannot
    fan out: every kept entry row appears exactly once.
    """
    entries = require_present(journal_entry, ["amount"]).select(
        "journal_entry_id", "journal_date", "posting_type_id", "cost_centre_id", "amount",
        "currency_code")
    out = enrich(entries, [
        Lookup(key_presence(dim, key, prefix), key, (f"{prefix}_found", f"{prefix}_active"), aggregated=True)
        for dim, key, prefix in ((posting_type, "posting_type_id", "pt"), (cost_centre, "cost_centre_id", "cc"))],
        broadcast_limit_bytes=broadcast_limit_bytes)
    pt_status = key_status(F.col("posting_type_id"), F.col("pt_found"), F.col("pt_active"))
    cc_status = key_status(F.col("cost_centre_id"), F.col("cc_found"), F.col("cc_active"))
    return out.select(*entries.columns, pt_status.alias("posting_type_status"),
                      cc_status.alias("cost_centre_status"))


def unmatched_entries(journal_entry: DataFrame, posting_type: DataFrame, cost_centre: DataFrame,
                      **join_options) -> DataFrame:
    """Kept entries that get no posting-type or no cost-centre label, with the reasons."""
    status = label_status(journal_entry, posting_type, cost_centre, **join_options)
    return status.where((F.col("posting_type_status") != MATCHED) | (F.col("cost_centre_status") != MATCHED))


def unmatched_summary(journal_entry: DataFrame, posting_type: DataFrame, cost_centre: DataFrame,
                      **join_options) -> DataFrame:
    """Entry rows and amount per (posting type status, cost centre status, currency)."""
    status = label_status(journal_entry, posting_type, cost_centre, **join_options)
    return status.groupBy("posting_type_status", "cost_centre_status", "currency_code").agg(
        F.count(F.lit(1)).alias("entry_rows"), F.sum("amount").alias("total_amount"))


def _active_duplicates(df: DataFrame, table: str, key: str) -> DataFrame:
    active = df.where(F.col("is_active"))
    copies = active.groupBy(*active.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (copies.groupBy(key)
            .agg(F.sum("__copies").cast("bigint").alias("active_rows"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("active_rows") >= 2)
            .select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("id"),
                    "active_rows", "distinct_rows"))


def dimension_key_duplicates(posting_type: DataFrame, cost_centre: DataFrame) -> DataFrame:
    """Dimension ids with two or more active rows, which multiply facts in the enriched view."""
    return (_active_duplicates(posting_type, "posting_type", "posting_type_id")
            .unionByName(_active_duplicates(cost_centre, "cost_centre", "cost_centre_id")))


def silver_gold_reconciliation(silver_entries: DataFrame, gold: DataFrame) -> DataFrame:
    """Per currency of the Silver entries: rows and amount in Silver and in Gold, and the row gap."""
    silver_side = silver_entries.select(
        "currency_code", F.lit(1).alias("s_rows"), F.col("amount").alias("s_amount"),
        F.lit(0).cast("bigint").alias("g_rows"), F.lit(None).cast("double").alias("g_amount"))
    gold_side = gold.select(
        "currency_code", F.lit(0).alias("s_rows"), F.lit(None).cast("double").alias("s_amount"),
        F.col("entry_count").alias("g_rows"), F.col("total_amount").alias("g_amount"))
    both = silver_side.unionByName(gold_side).groupBy("currency_code").agg(
        F.sum("s_rows").cast("bigint").alias("silver_rows"),
        F.sum("s_amount").alias("silver_total"),
        F.sum("g_rows").cast("bigint").alias("gold_entry_count"),
        F.coalesce(F.sum("g_amount"), F.lit(0.0)).alias("gold_total"))
    return (both.where(F.col("silver_rows") > 0)
            .withColumn("row_difference", F.col("gold_entry_count") - F.col("silver_rows")))


def journal_entry_duplicates(journal_entry: DataFrame) -> DataFrame:
    """Entry ids sent more than once: rows, distinct rows and distinct versions."""
    return duplicate_profile(journal_entry.select(*schemas.column_names(schemas.JOURNAL_ENTRY)),
                             "journal_entry_id")


def late_posted_entries(journal_entry: DataFrame, lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    """Rows keyed more than ``lag_days`` after their accounting date (UTC calendar days)."""
    lag = days_between_utc(F.col("journal_date"), F.col("created_date"))
    return (journal_entry
            .select("journal_entry_id", "journal_date", "created_date", "amount", "currency_code",
                    lag.alias("lag_days_actual"))
            .where(F.col("lag_days_actual") > F.lit(lag_days)))


# Accented letters and the plain letters they are shown as; comparing labels doesn't depend on them.
ACCENTED_LETTERS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
PLAIN_LETTERS = "aaaaaaceeeeiiiinoooooouuuuyyAAAAAACEEEEIIIINOOOOOOUUUUY"
LABEL_KINDS = ("department", "currency_code")


def single_spaced(label: Column) -> Column:
    """A label trimmed, with runs of white space of any kind made one space."""
    return F.trim(F.regexp_replace(label, r"[\s\p{Z}\x{85}]+", " "))


def folded_label(label: Column) -> Column:
    """How a label is shown beside its spellings: lower case, common accents folded."""
    return F.lower(F.translate(single_spaced(label), ACCENTED_LETTERS, PLAIN_LETTERS))


def label_variants(enriched: DataFrame, kinds: tuple[str, ...] = LABEL_KINDS) -> DataFrame:
    """Spellings of one label that differ only in case, spacing or accents.

    One pass over the enriched rows reduces them to one row per spelling of each
    label column (entry rows and amount), so the rest of the job only sees
    distinct spellings.  They are compared as Unicode compares text without case
    and accents.  Output: one row per spelling that has another; ``folded_label``
    is the same for all spellings of a label.
    """
    labels = F.explode(F.array(*[F.struct(F.lit(kind).alias("label_kind"), F.col(kind).alias("label"))
                                 for kind in kinds]))
    spellings = (enriched.select("amount", labels.alias("l")).select("l.*", "amount")
                 .where(F.col("label").isNotNull()).groupBy("label_kind", "label")
                 .agg(F.count(F.lit(1)).alias("entry_rows"), F.sum("amount").alias("total_amount")))
    same = Window.partitionBy("label_kind", F.collate(single_spaced(F.col("label")), "UNICODE_CI_AI"))
    return (spellings.withColumn("spellings", F.count(F.lit(1)).over(same))
            .withColumn("folded_label", F.min(folded_label(F.col("label"))).over(same))
            .where(F.col("spellings") >= 2)
            .select("label_kind", "folded_label", "label", "entry_rows", "total_amount"))


DRIFT_SCHEMA = "column_name string, status string, declared_type string, actual_type string"


def schema_drift(spark: SparkSession, actual: T.StructType,
                 declared: T.StructType = schemas.JOURNAL_ENTRY) -> DataFrame:
    """Columns missing from, extra to, or typed differently from the declared schema.

    This compares metadata only; names compare exactly, case included.
    """
    actual_types = {f.name: f.dataType.simpleString() for f in actual.fields}
    declared_types = {f.name: f.dataType.simpleString() for f in declared.fields}
    rows = []
    for name, dtype in declared_types.items():
        if name not in actual_types:
            rows.append((name, "missing", dtype, None))
        elif actual_types[name] != dtype:
            rows.append((name, "type_mismatch", dtype, actual_types[name]))
    for name, dtype in actual_types.items():
        if name not in declared_types:
            rows.append((name, "extra", None, dtype))
    return spark.createDataFrame(rows, DRIFT_SCHEMA)


# Check queries (DuckDB dialect) over views named after the raw tables.
SOURCE_FRESHNESS_SQL = """
WITH l AS (
  SELECT 'posting_type' AS table_name, max(modified_date) AS latest FROM posting_type
  UNION ALL SELECT 'cost_centre', max(modified_date) FROM cost_centre
  UNION ALL SELECT 'journal_entry', max(modified_date) FROM journal_entry),
a AS (
  SELECT table_name, latest,
         CAST(trunc((epoch_us(TIMESTAMPTZ '2026-12-31 00:00:00+00') - epoch_us(latest)) / 1000000.0)
              AS BIGINT) AS age_seconds
  FROM l)
SELECT table_name, latest, age_seconds,
       CASE WHEN latest IS NULL THEN 'error'
            WHEN age_seconds > 365 * 86400 THEN 'error'
            WHEN age_seconds > 30 * 86400 THEN 'warn'
            ELSE 'pass' END AS status
FROM a
"""

LAYER_ROW_AUDIT_SQL = """
SELECT 'posting_type' AS table_name, COUNT(*)::BIGINT AS bronze_rows,
       COUNT(*) FILTER (WHERE is_active)::BIGINT AS silver_rows,
       (COUNT(*) - COUNT(*) FILTER (WHERE is_active))::BIGINT AS excluded_rows FROM posting_type
UNION ALL
SELECT 'cost_centre', COUNT(*), COUNT(*) FILTER (WHERE is_active),
       COUNT(*) - COUNT(*) FILTER (WHERE is_active) FROM cost_centre
UNION ALL
SELECT 'journal_entry', COUNT(*), COUNT(amount), COUNT(*) - COUNT(amount) FROM journal_entry
"""

REQUIRED_FIELD_NULLS_SQL = """
SELECT 'posting_type' AS table_name, 'posting_type_id' AS column_name,
       COUNT(*) FILTER (WHERE posting_type_id IS NULL)::BIGINT AS null_rows, COUNT(*)::BIGINT AS total_rows
FROM posting_type
UNION ALL SELECT 'posting_type', 'posting_type_code', COUNT(*) FILTER (WHERE posting_type_code IS NULL), COUNT(*) FROM posting_type
UNION ALL SELECT 'posting_type', 'is_active', COUNT(*) FILTER (WHERE is_active IS NULL), COUNT(*) FROM posting_type
UNION ALL SELECT 'cost_centre', 'cost_centre_id', COUNT(*) FILTER (WHERE cost_centre_id IS NULL), COUNT(*) FROM cost_centre
UNION ALL SELECT 'cost_centre', 'cost_centre_code', COUNT(*) FILTER (WHERE cost_centre_code IS NULL), COUNT(*) FROM cost_centre
UNION ALL SELECT 'cost_centre', 'is_active', COUNT(*) FILTER (WHERE is_active IS NULL), COUNT(*) FROM cost_centre
UNION ALL SELECT 'journal_entry', 'journal_entry_id', COUNT(*) FILTER (WHERE journal_entry_id IS NULL), COUNT(*) FROM journal_entry
UNION ALL SELECT 'journal_entry', 'journal_date', COUNT(*) FILTER (WHERE journal_date IS NULL), COUNT(*) FROM journal_entry
"""

_LABEL_STATUS_SQL = """
WITH je AS (SELECT journal_entry_id, journal_date, posting_type_id, cost_centre_id, amount, currency_code
            FROM journal_entry WHERE amount IS NOT NULL),
pt AS (SELECT posting_type_id, bool_or(coalesce(is_active, false)) AS active FROM posting_type GROUP BY 1),
cc AS (SELECT cost_centre_id, bool_or(coalesce(is_active, false)) AS active FROM cost_centre GROUP BY 1),
s AS (
  SELECT je.*,
         CASE WHEN je.posting_type_id IS NULL THEN 'null_key' WHEN pt.posting_type_id IS NULL THEN 'unknown_key'
              WHEN pt.active THEN 'matched' ELSE 'inactive_key' END AS posting_type_status,
         CASE WHEN je.cost_centre_id IS NULL THEN 'null_key' WHEN cc.cost_centre_id IS NULL THEN 'unknown_key'
              WHEN cc.active THEN 'matched' ELSE 'inactive_key' END AS cost_centre_status
  FROM je LEFT JOIN pt ON je.posting_type_id = pt.posting_type_id
          LEFT JOIN cc ON je.cost_centre_id = cc.cost_centre_id)
"""

UNMATCHED_ENTRIES_SQL = _LABEL_STATUS_SQL + """
SELECT * FROM s WHERE posting_type_status <> 'matched' OR cost_centre_status <> 'matched'
"""

UNMATCHED_SUMMARY_SQL = _LABEL_STATUS_SQL + """
SELECT posting_type_status, cost_centre_status, currency_code,
       COUNT(*)::BIGINT AS entry_rows, SUM(amount) AS total_amount
FROM s GROUP BY posting_type_status, cost_centre_status, currency_code
"""

DIMENSION_KEY_DUPLICATES_SQL = """
WITH pd AS (SELECT posting_type_id AS id, COUNT(*)::BIGINT AS active_rows,
              COUNT(DISTINCT (posting_type_id, posting_type_code, posting_type_description, is_active,
                              created_date, modified_date))::BIGINT AS distinct_rows
       FROM posting_type WHERE is_active GROUP BY 1),
cd AS (SELECT cost_centre_id AS id, COUNT(*)::BIGINT AS active_rows,
              COUNT(DISTINCT (cost_centre_id, cost_centre_code, cost_centre_name, department, is_active,
                              created_date, modified_date))::BIGINT AS distinct_rows
       FROM cost_centre WHERE is_active GROUP BY 1)
SELECT 'posting_type' AS table_name, id, active_rows, distinct_rows FROM pd WHERE active_rows >= 2
UNION ALL
SELECT 'cost_centre', id, active_rows, distinct_rows FROM cd WHERE active_rows >= 2
"""

SILVER_GOLD_RECONCILIATION_SQL = f"""
WITH s AS (SELECT currency_code, COUNT(*)::BIGINT AS silver_rows, SUM(amount) AS silver_total
           FROM ({SILVER_JOURNAL_ENTRY_SQL}) j GROUP BY currency_code),
g AS (SELECT currency_code, SUM(entry_count)::BIGINT AS gold_entry_count, SUM(total_amount) AS gold_total
      FROM ({JOURNAL_SUMMARY_SQL}) x GROUP BY currency_code)
SELECT s.currency_code, s.silver_rows, s.silver_total,
       COALESCE(g.gold_entry_count, 0)::BIGINT AS gold_entry_count, COALESCE(g.gold_total, 0.0) AS gold_total,
       (COALESCE(g.gold_entry_count, 0) - s.silver_rows)::BIGINT AS row_difference
FROM s LEFT JOIN g ON s.currency_code IS NOT DISTINCT FROM g.currency_code
"""

JOURNAL_ENTRY_DUPLICATES_SQL = """
WITH d AS (SELECT journal_entry_id, journal_date, posting_type_id, cost_centre_id, amount, currency_code,
                  description, created_date, modified_date, COUNT(*) AS copies
           FROM journal_entry GROUP BY ALL)
SELECT journal_entry_id, SUM(copies)::BIGINT AS row_count, COUNT(*)::BIGINT AS distinct_rows,
       (COUNT(DISTINCT modified_date) + MAX(CASE WHEN modified_date IS NULL THEN 1 ELSE 0 END))::BIGINT AS versions
FROM d GROUP BY journal_entry_id HAVING SUM(copies) >= 2
"""

LABEL_VARIANTS_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (
  SELECT '{kind}' AS label_kind,
         lower(trim(regexp_replace(translate({kind}, '{ACCENTED_LETTERS}', '{PLAIN_LETTERS}'),
                                   '\\s+', ' ', 'g'))) AS folded_label,
         {kind} AS label, COUNT(*)::BIGINT AS entry_rows, SUM(amount) AS total_amount
  FROM ({JOURNAL_ENTRY_ENRICHED_SQL}) e WHERE {kind} IS NOT NULL GROUP BY {kind}) s
WHERE (label_kind, folded_label) IN (
  SELECT (label_kind, folded_label) FROM (
    SELECT '{kind}' AS label_kind,
           lower(trim(regexp_replace(translate({kind}, '{ACCENTED_LETTERS}', '{PLAIN_LETTERS}'),
                                     '\\s+', ' ', 'g'))) AS folded_label
    FROM ({JOURNAL_ENTRY_ENRICHED_SQL}) e WHERE {kind} IS NOT NULL GROUP BY {kind}) v
  GROUP BY label_kind, folded_label HAVING COUNT(*) >= 2)
""" for kind in LABEL_KINDS)

LATE_POSTED_ENTRIES_SQL = """
SELECT journal_entry_id, journal_date, created_date, amount, currency_code,
       CAST(CAST(timezone('UTC', created_date) AS DATE) - journal_date AS INTEGER) AS lag_days_actual
FROM journal_entry
WHERE CAST(timezone('UTC', created_date) AS DATE) - journal_date > 30
"""
