"""Versions of ledger rows: current dimension rows, latest journal versions and merges.

All of them apply the latest-version rule of ``ledgerlake.operators.versions``:
per id, the rows with the greatest ``modified_date`` win (NULL oldest), exact
copies collapse and distinct rows tied at the latest are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.dates import utc_date
from ledgerlake.operators.joins import lookup, lookup_as_of
from ledgerlake.operators.versions import latest_versions
from ledgerlake.plans.gold import journal_summary
from ledgerlake.plans.silver import (journal_entry_enriched, label_entries, silver_cost_centre,
                                     silver_journal_entry, silver_posting_type)

JOURNAL_COLUMNS = schemas.column_names(schemas.JOURNAL_ENTRY)
MERGED_COLUMNS = schemas.column_names(schemas.JOURNAL_ENTRY_WITH_SOURCE)


def cost_centre_current(cost_centre: DataFrame) -> DataFrame:
    """Latest row(s) of each cost centre, active or not; seven columns."""
    cols = schemas.column_names(schemas.COST_CENTRE)
    return latest_versions(cost_centre.select(*cols), "cost_centre_id")


def posting_type_current(posting_type: DataFrame) -> DataFrame:
    """Latest row(s) of each posting type, active or not; six columns.

    The lookup keeps older retired rows next to newer active ones; this is the
    version a report should show for each code.
    """
    cols = schemas.column_names(schemas.POSTING_TYPE)
    return latest_versions(posting_type.select(*cols), "posting_type_id")


def journal_entry_latest(journal_entry: DataFrame) -> DataFrame:
    """Latest version(s) of each journal entry, NULL amounts included; nine columns."""
    return latest_versions(journal_entry.select(*JOURNAL_COLUMNS), "journal_entry_id")


def suspected_double_postings(journal_entry: DataFrame) -> DataFrame:
    """Postings that look booked twice: one date, type, centre, currency and amount under several ids.

    Only latest versions with an amount other than zero count, so re-sent copies
    of one entry are no suspects.
    """
    same = ["journal_date", "posting_type_id", "cost_centre_id", "currency_code", "amount"]
    return (journal_entry_latest(journal_entry).where("amount <> 0").groupBy(*same)
            .agg(F.sort_array(F.collect_set("journal_entry_id")).alias("entry_ids"))
            .where(F.size("entry_ids") > 1)
            .select(*same, F.size("entry_ids").cast("long").alias("entry_count"), "entry_ids"))


def exact_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The median of ``value`` (above zero) for each group of ``keys``, NULL being a value: (keys, median).

    Values are counted per step of about one percent first, which tells the step that
    holds the middle.  Only the distinct values of that step are put in order, so no
    task holds a group.
    """
    step = F.when(F.col("value") < float("inf"), F.floor(F.log2("value") * 64)).otherwise(F.lit(1 << 20))
    counted = (values.groupBy(*keys, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
               .withColumn("step", step).checkpoint())
    in_group = Window.partitionBy(*keys)
    steps = (counted.groupBy(*keys, "step").agg(F.sum("n").alias("held"))
             .withColumn("to", F.sum("held").over(in_group.orderBy("step"))).withColumn("all", F.sum("held").over(in_group))
             .withColumn("before", F.expr("to - held"))
             # The middle one, or the middle two, counted from 1.
             .withColumn("low", F.expr("(all + 1) div 2")).withColumn("high", F.expr("all div 2 + 1"))
             .where("(low > before AND low <= to) OR (high > before AND high <= to)")
             .select(*[F.col(k).alias(f"{k}_of") for k in keys], F.col("step").alias("step_of"), "before", "low", "high"))
    same = F.col("step") == F.col("step_of")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"{key}_of"))
    to = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "step").orderBy("value"))
    return (counted.join(steps, same).withColumn("to", to).withColumn("from", F.expr("to - n"))
            .groupBy(*keys).agg((F.max(F.expr("CASE WHEN low > from AND low <= to THEN value END")) / 2
                                 + F.max(F.expr("CASE WHEN high > from AND high <= to THEN value END")) / 2).alias("median")))


def unusual_entries(journal_entry: DataFrame, factor: float = 100.0) -> DataFrame:
    """Entries over ``factor`` times the exact median absolute amount of their posting type and currency."""
    facts = journal_entry_latest(journal_entry).where("amount <> 0 AND NOT isnan(amount)")
    keys = ["posting_type_id", "currency_code"]
    typical = (exact_medians(facts.select(*keys, F.abs("amount").alias("size")), keys, "size")
               .withColumnsRenamed({"posting_type_id": "type_key", "currency_code": "currency_key",
                                    "median": "typical_amount"}))
    return (facts.join(typical, F.col("posting_type_id").eqNullSafe(F.col("type_key"))
                       & F.col("currency_code").eqNullSafe(F.col("currency_key")))
            .where(F.abs("amount") > F.lit(factor) * F.col("typical_amount"))
            .select("journal_entry_id", "journal_date", "posting_type_id", "cost_centre_id", "amount",
                    "currency_code", "typical_amount"))


def with_source_system(journal: DataFrame) -> DataFrame:
    """The ten merged-journal columns; rows without a sending system get NULL."""
    if "source_system" in journal.columns:
        return journal.select(*MERGED_COLUMNS)
    return journal.select(*JOURNAL_COLUMNS, F.lit(None).cast("string").alias("source_system"))


def merge_journal(target: DataFrame, changes: DataFrame, slots: int | None = None) -> DataFrame:
    """Merge corrections and new entries into the journal by id, newest version winning.

    Ids only in the target keep their latest rows, new ids are inserted and a
    change older than the target's latest row for its id loses.  The merge is
    idempotent and order independent: merging the same changes again, or in
    other batches, gives the same rows.

    With ``slots``, the rows are moved once: they are dealt to as many partitions by
    ``pmod(xxhash64(journal_entry_id), slots)``, and the result stays dealt so.  No id
    may have more rows than one task can hold.
    """
    union = with_source_system(target).unionByName(with_source_system(changes))
    if slots is None:
        return latest_versions(union, "journal_entry_id")
    slot = F.pmod(F.xxhash64("journal_entry_id"), F.lit(slots)).cast("int")
    dealt = union.withColumn("__slot", slot).repartitionById(slots, F.col("__slot"))
    return latest_versions(dealt, "journal_entry_id", dealt_by="__slot").drop("__slot")


def journal_summary_deduplicated(journal_entry: DataFrame, posting_type: DataFrame,
                                 cost_centre: DataFrame, **join_options) -> DataFrame:
    """Gold summary over the latest version of each entry, so re-sends count once."""
    latest = journal_entry_latest(journal_entry)
    return journal_summary(journal_entry_enriched(latest, posting_type, cost_centre, **join_options))


def journal_summary_current_labels(journal_entry: DataFrame, posting_type: DataFrame,
                                   cost_centre: DataFrame, **join_options) -> DataFrame:
    """Gold summary labelled from the current version of each posting type and cost centre.

    Only the latest row(s) of each dimension id label facts, and only when that
    current version is active; an id whose older rows are still active no
    longer multiplies its entries, and a centre retired by its latest row no
    longer labels history.
    """
    labelled = label_entries(silver_journal_entry(journal_entry),
                             silver_posting_type(posting_type_current(posting_type)),
                             silver_cost_centre(cost_centre_current(cost_centre)), **join_options)
    return journal_summary(labelled)


# Day number standing for "since the beginning" (a version without modified_date).
_EARLIEST_DAY = -1_000_000


def cost_centre_versions(cost_centre: DataFrame) -> DataFrame:
    """Each distinct cost-centre row with the date range in which it was in effect.

    A version takes effect on the UTC date of its ``modified_date``; the
    earliest version of an id (or one without ``modified_date``) is taken as
    in effect since the beginning (``valid_from`` NULL).  It stays in effect
    until the next later effective date of the same id (``valid_to``,
    exclusive; NULL = still current).  Versions sharing an effective date
    share the range.  Both bounds are window aggregates over the dimension's
    distinct rows partitioned by id, a handful of rows per id.
    """
    cols = schemas.column_names(schemas.COST_CENTRE)
    effective = utc_date(F.col("modified_date"))
    day = F.coalesce(F.unix_date(effective), F.lit(_EARLIEST_DAY))
    rows = cost_centre.select(*cols).dropDuplicates().withColumn("__day", day)
    later = Window.partitionBy("cost_centre_id").orderBy("__day").rangeBetween(1, Window.unboundedFollowing)
    per_id = Window.partitionBy("cost_centre_id")
    next_day = F.min("__day").over(later)
    first_day = F.min("__day").over(per_id)
    return rows.select(
        *cols,
        F.when(F.col("__day") == first_day, F.lit(None).cast("date"))
         .otherwise(F.date_from_unix_date(F.col("__day"))).alias("valid_from"),
        F.date_from_unix_date(next_day).alias("valid_to"))


def journal_entry_enriched_as_of(journal_entry: DataFrame, posting_type: DataFrame,
                                 cost_centre: DataFrame, **join_options) -> DataFrame:
    """Kept entries labelled with the cost-centre version in effect on their journal date.

    Unlike ``journal_entry_enriched``, a centre that was renamed, moved to
    another department or retired after an entry was posted keeps labelling
    that entry as it was then; an entry dated while its centre's version was
    retired gets NULL cost-centre labels.  Posting types are labelled from
    their active rows as usual.  Several versions in effect on the same date
    repeat the entry, as several active rows do.
    """
    entries = silver_journal_entry(journal_entry)
    with_pt = lookup(entries, silver_posting_type(posting_type).select(
        "posting_type_id", "posting_type_code", "posting_type_description"), "posting_type_id",
        ["posting_type_code", "posting_type_description"], **join_options)
    active_versions = cost_centre_versions(cost_centre).where(F.col("is_active"))
    labelled = lookup_as_of(with_pt, active_versions, "cost_centre_id", "journal_date",
                            ["cost_centre_code", "cost_centre_name", "department"], **join_options)
    return labelled.select(*schemas.ENRICHED_COLUMNS)


def _latest_sql(source: str, key: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT * FROM ({source}) s),
m AS (SELECT {key}, max(modified_date) AS latest_version FROM d GROUP BY {key})
SELECT d.* FROM d JOIN m ON d.{key} = m.{key}
WHERE d.modified_date IS NOT DISTINCT FROM m.latest_version
"""


# Check queries (DuckDB dialect) over views named after the raw tables.
COST_CENTRE_CURRENT_SQL = _latest_sql(
    "SELECT cost_centre_id, cost_centre_code, cost_centre_name, department, is_active, "
    "created_date, modified_date FROM cost_centre", "cost_centre_id")

POSTING_TYPE_CURRENT_SQL = _latest_sql(
    "SELECT posting_type_id, posting_type_code, posting_type_description, is_active, "
    "created_date, modified_date FROM posting_type", "posting_type_id")

JOURNAL_ENTRY_LATEST_SQL = _latest_sql(
    "SELECT journal_entry_id, journal_date, posting_type_id, cost_centre_id, amount, currency_code, "
    "description, created_date, modified_date FROM journal_entry", "journal_entry_id")

SUSPECTED_DOUBLE_POSTINGS_SQL = f"""
SELECT journal_date, posting_type_id, cost_centre_id, currency_code, amount,
       COUNT(DISTINCT journal_entry_id)::BIGINT AS entry_count,
       list_sort(list(DISTINCT journal_entry_id)) AS entry_ids
FROM ({JOURNAL_ENTRY_LATEST_SQL}) WHERE amount <> 0
GROUP BY ALL HAVING COUNT(DISTINCT journal_entry_id) > 1
"""

UNUSUAL_ENTRIES_SQL = f"""
SELECT journal_entry_id, journal_date, posting_type_id, cost_centre_id, amount, currency_code, typical_amount
FROM (SELECT *, median(abs(amount)) OVER (PARTITION BY posting_type_id, currency_code) AS typical_amount
      FROM ({JOURNAL_ENTRY_LATEST_SQL}) WHERE amount <> 0 AND NOT isnan(amount))
WHERE abs(amount) > 100 * typical_amount
"""

MERGED_JOURNAL_SQL = _latest_sql(
    "SELECT journal_entry_id, journal_date, posting_type_id, cost_centre_id, amount, currency_code, "
    "description, created_date, modified_date, CAST(NULL AS VARCHAR) AS source_system FROM journal_entry "
    "UNION ALL "
    "SELECT journal_entry_id, journal_date, posting_type_id, cost_centre_id, amount, currency_code, "
    "description, created_date, modified_date, source_system FROM journal_entry_update",
    "journal_entry_id")

JOURNAL_SUMMARY_DEDUPLICATED_SQL = f"""
WITH je AS ({JOURNAL_ENTRY_LATEST_SQL}),
k AS (SELECT * FROM je WHERE amount IS NOT NULL),
pt AS (SELECT * FROM posting_type WHERE is_active),
cc AS (SELECT * FROM cost_centre WHERE is_active)
SELECT cc.department, pt.posting_type_code, pt.posting_type_description, k.currency_code, k.journal_date,
       COUNT(*)::BIGINT AS entry_count, SUM(k.amount) AS total_amount, AVG(k.amount) AS avg_amount,
       MIN(k.amount) AS min_amount, MAX(k.amount) AS max_amount
FROM k LEFT JOIN pt ON k.posting_type_id = pt.posting_type_id
       LEFT JOIN cc ON k.cost_centre_id = cc.cost_centre_id
GROUP BY ALL
"""


def _summary_over(facts_sql: str, posting_type_sql: str = "SELECT * FROM posting_type",
                  cost_centre_sql: str = "SELECT * FROM cost_centre") -> str:
    return f"""
SELECT cc.department, pt.posting_type_code, pt.posting_type_description, k.currency_code, k.journal_date,
       COUNT(*)::BIGINT AS entry_count, SUM(k.amount) AS total_amount, AVG(k.amount) AS avg_amount,
       MIN(k.amount) AS min_amount, MAX(k.amount) AS max_amount
FROM (SELECT * FROM ({facts_sql}) f WHERE amount IS NOT NULL) k
LEFT JOIN (SELECT * FROM ({posting_type_sql}) p WHERE is_active) pt ON k.posting_type_id = pt.posting_type_id
LEFT JOIN (SELECT * FROM ({cost_centre_sql}) c WHERE is_active) cc ON k.cost_centre_id = cc.cost_centre_id
GROUP BY ALL
"""


# Gold over the merged journal (the later extract applied by entry id).
MERGED_JOURNAL_SUMMARY_SQL = _summary_over(MERGED_JOURNAL_SQL)

JOURNAL_SUMMARY_CHANGE_SQL = f"""
WITH b AS ({_summary_over("SELECT * FROM journal_entry")}),
a AS ({MERGED_JOURNAL_SUMMARY_SQL}),
t AS (SELECT department, posting_type_code, posting_type_description, currency_code, journal_date,
             entry_count, total_amount, 0 AS side FROM b
      UNION ALL
      SELECT department, posting_type_code, posting_type_description, currency_code, journal_date,
             entry_count, total_amount, 1 AS side FROM a)
SELECT department, posting_type_code, posting_type_description, currency_code, journal_date,
       COALESCE(SUM(CASE WHEN side = 0 THEN entry_count END), 0)::BIGINT AS count_before,
       COALESCE(SUM(CASE WHEN side = 1 THEN entry_count END), 0)::BIGINT AS count_after,
       SUM(CASE WHEN side = 0 THEN total_amount END) AS total_before,
       SUM(CASE WHEN side = 1 THEN total_amount END) AS total_after
FROM t GROUP BY department, posting_type_code, posting_type_description, currency_code, journal_date
"""

JOURNAL_SUMMARY_CURRENT_LABELS_SQL = _summary_over("SELECT * FROM journal_entry", POSTING_TYPE_CURRENT_SQL,
                                                   COST_CENTRE_CURRENT_SQL)

# Cost-centre versions with their validity ranges, and entries labelled as of their date.
COST_CENTRE_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT cost_centre_id, cost_centre_code, cost_centre_name, department, is_active,
                           created_date, modified_date FROM cost_centre),
d AS (SELECT *, COALESCE(date_diff('day', DATE '1970-01-01', CAST(timezone('UTC', modified_date) AS DATE)),
                         -1000000) AS day FROM v)
SELECT cost_centre_id, cost_centre_code, cost_centre_name, department, is_active, created_date, modified_date,
       CASE WHEN day = MIN(day) OVER (PARTITION BY cost_centre_id) THEN NULL
            ELSE DATE '1970-01-01' + CAST(day AS INTEGER) END AS valid_from,
       DATE '1970-01-01' + CAST(MIN(day) OVER (PARTITION BY cost_centre_id ORDER BY day
                                                RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
                                AS INTEGER) AS valid_to
FROM d
"""

JOURNAL_ENTRY_ENRICHED_AS_OF_SQL = f"""
SELECT je.journal_entry_id, je.journal_date, je.amount, je.currency_code, je.description,
       pt.posting_type_code, pt.posting_type_description,
       cc.cost_centre_code, cc.cost_centre_name, cc.department,
       je.created_date, je.modified_date
FROM (SELECT * FROM journal_entry WHERE amount IS NOT NULL) je
LEFT JOIN (SELECT * FROM posting_type WHERE is_active) pt ON je.posting_type_id = pt.posting_type_id
LEFT JOIN (SELECT * FROM ({COST_CENTRE_VERSIONS_SQL}) x WHERE is_active) cc
       ON je.cost_centre_id = cc.cost_centre_id
      AND (cc.valid_from IS NULL OR cc.valid_from <= je.journal_date)
      AND (cc.valid_to IS NULL OR je.journal_date < cc.valid_to)
"""
