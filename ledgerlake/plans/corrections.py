"""What corrections did to the ledger: restated months, audit trail, reversals and the fate of an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import MICROS_PER_DAY, month_start
from ledgerlake.operators.versions import version_steps
from ledgerlake.plans.history import (JOURNAL_COLUMNS, JOURNAL_ENTRY_LATEST_SQL, MERGED_COLUMNS,
                                      journal_entry_latest, with_source_system)


def period_restatement(journal_entry: DataFrame, close_days: int = 30) -> DataFrame:
    """Entries and net amount per month and currency, as known when the month closed and as known now.

    A month closes ``close_days`` days after its end (UTC).  A version counts at the
    close if it was known by then and its successor wasn't, so one pass over the
    versions serves both sides, however many months there are.
    """
    steps = version_steps(journal_entry, "journal_entry_id").select(
        F.col("journal_entry_id").alias("entry"), F.col("modified_date").alias("version"), "next")
    month = month_start(F.col("journal_date"))
    close = (F.unix_date(F.add_months(month, 1)) + F.lit(close_days)) * F.lit(MICROS_PER_DAY)
    now = F.col("next").isNull()
    known = F.col("modified_date").isNull() | (F.unix_micros("modified_date") < close)
    at_close = known & (now | (F.unix_micros("next") >= close))
    return (journal_entry.select(*JOURNAL_COLUMNS).dropDuplicates().where("amount IS NOT NULL")
            .join(steps, (F.col("journal_entry_id") == F.col("entry"))
                  & F.col("modified_date").eqNullSafe(F.col("version")))
            .groupBy(month.alias("journal_month"), "currency_code")
            .agg(F.count_if(at_close).alias("entries_at_close"),
                 F.sum(F.when(at_close, F.col("amount"))).alias("total_at_close"),
                 F.count_if(now).alias("entries_now"),
                 F.sum(F.when(now, F.col("amount"))).alias("total_now"))
            .where("entries_at_close + entries_now > 0"))


def journal_entry_audit_trail(journal_entry: DataFrame, changes: DataFrame) -> DataFrame:
    """Every changed version of an entry beside the version before it, with the columns that differ.

    Versions tied at one ``modified_date`` are each compared with each version tied
    at the date before.
    """
    key = "journal_entry_id"
    versions = (journal_entry.select(*JOURNAL_COLUMNS).unionByName(changes.select(*JOURNAL_COLUMNS))
                .dropDuplicates())
    steps = (version_steps(versions, key).where("nth > 1")
             .select(F.col(key).alias("entry"), F.col("modified_date").alias("version"), "previous"))
    before = versions.select(*[F.col(c).alias(f"{c}_before") for c in JOURNAL_COLUMNS])
    compared = [c for c in JOURNAL_COLUMNS if c not in (key, "modified_date")]
    differing = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"{c}_before")), F.lit(c)) for c in compared])
    return (versions
            .join(steps, (F.col(key) == F.col("entry")) & F.col("modified_date").eqNullSafe(F.col("version")))
            .join(before, (F.col(key) == F.col(f"{key}_before"))
                  & F.col("previous").eqNullSafe(F.col("modified_date_before")))
            .select(key, F.col("previous").alias("previous_modified_date"), "modified_date",
                    F.array_compact(differing).alias("changed_columns"), "amount_before",
                    F.col("amount").alias("amount_after")))


def reversal_matches(journal_entry: DataFrame, posting_type: DataFrame,
                     reversal_code: str = "REVERSE") -> DataFrame:
    """Each reversal with the earlier entry it cancels, or NULL where there is none.

    Reversals take, in order of date and id, the first free entry of the same cost
    centre and currency with the opposite amount that isn't dated later.  So the nth
    reversal that finds an entry gets the nth entry.  How many find one by each date
    follows from counts per day; rows are only numbered within a day.
    """
    types = (posting_type.where(F.col("posting_type_code") == reversal_code)
             .select(F.col("posting_type_id").alias("reversal_type")).distinct())
    facts = (journal_entry_latest(journal_entry).where("amount IS NOT NULL")
             .join(types, F.col("posting_type_id") == F.col("reversal_type"), "left")
             .select("journal_entry_id", "journal_date", "cost_centre_id", "currency_code", "amount",
                     F.col("reversal_type").isNotNull().alias("reverses"))
             .withColumn("cancelled", F.when(F.col("reverses"), -F.col("amount")).otherwise(F.col("amount"))))
    same = ["cost_centre_id", "currency_code", "cancelled"]
    matchable = facts.where("cost_centre_id IS NOT NULL AND currency_code IS NOT NULL "
                            "AND amount <> 0 AND NOT isnan(amount)")
    to_date = Window.partitionBy(*same).orderBy("journal_date")
    days = (matchable.groupBy(*same, "journal_date")
            .agg(F.count_if(~F.col("reverses")).alias("today"), F.count_if("reverses").alias("reversals"))
            .withColumn("entries", F.sum("today").over(to_date))
            .withColumn("reversals", F.sum("reversals").over(to_date))
            .withColumn("without", F.greatest(F.lit(0), F.max(F.expr("reversals - entries")).over(to_date)))
            .withColumn("matched", F.expr("reversals - without"))
            .withColumn("matched_before", F.lag("matched", 1, 0).over(to_date))
            .withColumn("ever_matched", F.max("matched").over(Window.partitionBy(*same))))
    nth_today = F.row_number().over(Window.partitionBy(*same, "journal_date").orderBy("journal_entry_id"))
    originals = (matchable.where("NOT reverses")
                 .join(days.where("ever_matched > 0"), [*same, "journal_date"])
                 .select(*same, (F.expr("entries - today") + nth_today).alias("place"),
                         F.col("journal_entry_id").alias("original_id"),
                         F.col("journal_date").alias("original_date")))
    place = F.col("matched_before") + nth_today
    return (facts.where("reverses").join(days, [*same, "journal_date"], "left")
            .withColumn("place", place).withColumn("place", F.expr("CASE WHEN place <= matched THEN place END"))
            .join(originals, [*same, "place"], "left")
            .select(F.col("journal_entry_id").alias("reversal_id"), F.col("journal_date").alias("reversal_date"),
                    "cost_centre_id", "currency_code", "amount", "original_id", "original_date"))


def extract_outcomes(journal_entry: DataFrame, changes: DataFrame) -> DataFrame:
    """What merging ``changes`` does with their rows, counted per source system.

    A row is 'repeated' if it is stored already or a further copy within the
    extract, else 'superseded' if its entry has a newer version, else 'corrected'
    if its entry is stored, else 'new'.
    """
    key = "journal_entry_id"
    sent = with_source_system(changes)
    stored = with_source_system(journal_entry).join(sent.select(key).distinct(), key, "left_semi")
    rows = (sent.withColumn("is_sent", F.lit(True))
            .unionByName(stored.select(*MERGED_COLUMNS).withColumn("is_sent", F.lit(False)))
            .groupBy(*MERGED_COLUMNS)
            .agg(F.count_if("is_sent").alias("copies"), F.count_if(~F.col("is_sent")).alias("stored")))
    entries = rows.groupBy(key).agg(F.max("modified_date").alias("latest"),
                                    (F.sum("stored") > 0).alias("is_stored"))
    first = (F.when(~F.col("modified_date").eqNullSafe(F.col("latest")), "superseded")
             .when(F.col("is_stored"), "corrected").otherwise("new"))
    repeats = F.expr("CASE WHEN stored > 0 THEN copies ELSE copies - 1 END")
    parts = F.array(F.struct(F.lit("repeated").alias("outcome"), repeats.alias("n")),
                    F.struct(first.alias("outcome"), (F.col("copies") - repeats).alias("n")))
    return (rows.where("copies > 0").join(entries, key)
            .select("source_system", "amount", F.inline(parts)).where("n > 0")
            .groupBy("source_system", "outcome")
            .agg(F.sum("n").alias("row_count"), F.sum(F.col("amount") * F.col("n")).alias("total_amount")))


# Check queries (DuckDB dialect) over views named after the raw tables.
_COLUMNS = ", ".join(JOURNAL_COLUMNS)

PERIOD_RESTATEMENT_SQL = f"""
WITH v AS (SELECT DISTINCT {_COLUMNS}, CAST(date_trunc('month', journal_date) AS DATE) AS month FROM journal_entry),
c AS (SELECT DISTINCT month AS closed, timezone('UTC', month + INTERVAL 1 MONTH + INTERVAL 30 DAY) AS close FROM v),
k AS (SELECT v.*, closed, max(modified_date) OVER (PARTITION BY closed, journal_entry_id) AS latest
      FROM v JOIN c ON modified_date IS NULL OR modified_date < close),
r AS (SELECT month, currency_code, amount, 1 AS at_close FROM k
      WHERE month = closed AND modified_date IS NOT DISTINCT FROM latest
      UNION ALL
      SELECT CAST(date_trunc('month', journal_date) AS DATE), currency_code, amount, 0
      FROM ({JOURNAL_ENTRY_LATEST_SQL}))
SELECT month AS journal_month, currency_code,
       COUNT(*) FILTER (WHERE at_close = 1) AS entries_at_close, SUM(amount) FILTER (WHERE at_close = 1) AS total_at_close,
       COUNT(*) FILTER (WHERE at_close = 0) AS entries_now, SUM(amount) FILTER (WHERE at_close = 0) AS total_now
FROM r WHERE amount IS NOT NULL GROUP BY ALL
"""

_CHANGED = " || ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN ['{c}'] ELSE [] END"
                       for c in JOURNAL_COLUMNS if c not in ("journal_entry_id", "modified_date"))

JOURNAL_ENTRY_AUDIT_TRAIL_SQL = f"""
WITH v AS (SELECT row_number() OVER () AS n, * FROM (
  SELECT {_COLUMNS} FROM journal_entry UNION SELECT {_COLUMNS} FROM journal_entry_update)),
p AS (SELECT b.journal_entry_id, a.modified_date AS previous_modified_date, b.modified_date,
             {_CHANGED} AS changed_columns, a.amount AS amount_before, b.amount AS amount_after,
             rank() OVER (PARTITION BY b.n ORDER BY a.modified_date DESC NULLS LAST) AS nearest
      FROM v b JOIN v a ON a.journal_entry_id = b.journal_entry_id
       AND (a.modified_date < b.modified_date OR (a.modified_date IS NULL AND b.modified_date IS NOT NULL)))
SELECT * EXCLUDE (nearest) FROM p WHERE nearest = 1
"""

EXTRACT_OUTCOMES_SQL = f"""
WITH r AS (SELECT {_COLUMNS}, CAST(NULL AS VARCHAR) AS source_system, true AS stored FROM journal_entry
           UNION ALL SELECT {_COLUMNS}, source_system, false FROM journal_entry_update),
w AS (SELECT *, bool_or(stored) OVER (PARTITION BY {_COLUMNS}, source_system) AS is_known,
             row_number() OVER (PARTITION BY {_COLUMNS}, source_system, stored) AS copy,
             max(modified_date) OVER (PARTITION BY journal_entry_id) AS latest,
             bool_or(stored) OVER (PARTITION BY journal_entry_id) AS is_stored FROM r)
SELECT source_system, CASE WHEN is_known OR copy > 1 THEN 'repeated'
                           WHEN modified_date IS DISTINCT FROM latest THEN 'superseded'
                           WHEN is_stored THEN 'corrected' ELSE 'new' END AS outcome,
       COUNT(*) AS row_count, SUM(amount) AS total_amount
FROM w WHERE NOT stored GROUP BY ALL
"""
