"""Gold layer: summaries of the enriched entries.

Each summary is one hash aggregate with map-side partial aggregation and a
single shuffle on its keys.  Currencies are never converted or mixed; NULL is
a key value of its own and strings compare exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.dates import month_start
from ledgerlake.functions.money import finite_or_null
from ledgerlake.operators.aggregates import summarise
from ledgerlake.plans.silver import JOURNAL_ENTRY_ENRICHED_SQL, SILVER_JOURNAL_ENTRY_SQL

# Rank accuracy of the approximate percentiles: the rank error is at most
# rows / accuracy (here 0.01 % of the group).
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counts (1 %).
DISTINCT_RSD = 0.01


def journal_summary(enriched: DataFrame, *, exact_cents: bool = False) -> DataFrame:
    """Count, total, mean, min and max of amount by department, posting type, currency and date."""
    return summarise(enriched, schemas.SUMMARY_KEYS, exact_cents=exact_cents)


def journal_summary_by_month(enriched: DataFrame) -> DataFrame:
    """The Gold summary with the date taken to the first day of its month."""
    keys = ("department", "posting_type_code", "posting_type_description", "currency_code",
            "journal_month")
    return summarise(enriched.withColumn("journal_month", month_start(F.col("journal_date"))), keys)


def journal_summary_for_period(gold: DataFrame, start_date: dt.date, end_date: dt.date,
                               currency: str) -> DataFrame:
    """Gold rows dated within [start_date, end_date] for one currency (exact match).

    Groups are formed before the filter, so each row keeps its full measures;
    the filter is on grouping keys, so Catalyst pushes it below the aggregate
    and into the scan.
    """
    return gold.where(F.col("journal_date").between(F.lit(start_date), F.lit(end_date))
                      & (F.col("currency_code") == F.lit(currency)))


def currency_control_totals(gold: DataFrame) -> DataFrame:
    """Per currency of the Gold summary: summed entry_count and total_amount."""
    return gold.groupBy("currency_code").agg(
        F.sum("entry_count").cast("bigint").alias("entry_count"),
        F.sum("total_amount").alias("total_amount"))


def department_currency_totals(enriched: DataFrame) -> DataFrame:
    """Entries, net amount and date range per department and currency over all dates."""
    return enriched.groupBy("department", "currency_code").agg(
        F.count(F.lit(1)).alias("entry_count"),
        F.sum("amount").alias("total_amount"),
        F.min("journal_date").alias("first_date"),
        F.max("journal_date").alias("last_date"))


def cost_centre_totals(enriched: DataFrame) -> DataFrame:
    """Entries, net amount and date range per cost centre and currency (unlabelled: NULL group)."""
    return enriched.groupBy("cost_centre_code", "cost_centre_name", "department", "currency_code").agg(
        F.count(F.lit(1)).alias("entry_count"),
        F.sum("amount").alias("total_amount"),
        F.min("journal_date").alias("first_date"),
        F.max("journal_date").alias("last_date"))


def posting_type_totals(enriched: DataFrame) -> DataFrame:
    """Entries, net amount, smallest and largest amount per posting type and currency."""
    return enriched.groupBy("posting_type_code", "posting_type_description", "currency_code").agg(
        F.count(F.lit(1)).alias("entry_count"),
        F.sum("amount").alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"))


def amount_quantiles(enriched: DataFrame, *, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of amount per department and currency.

    ``percentile_approx`` keeps a mergeable quantile summary per group, built on
    the map side and merged after the shuffle, so no group is ever sorted whole.
    NaN amounts are left out; the values returned are amounts of the group.
    """
    amount = finite_or_null(F.col("amount"))
    pct = F.percentile_approx(amount, [0.5, 0.95], accuracy)
    return (enriched.groupBy("department", "currency_code")
            .agg(F.count(amount).alias("row_count"), pct.alias("__pct"))
            .select("department", "currency_code", "row_count",
                    F.col("__pct")[0].alias("p50"), F.col("__pct")[1].alias("p95")))


def active_cost_centres_approx(enriched: DataFrame, *, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct cost centres posting per department and month (HyperLogLog++)."""
    return (enriched.withColumn("journal_month", month_start(F.col("journal_date")))
            .groupBy("department", "journal_month")
            .agg(F.approx_count_distinct("cost_centre_code", rsd).alias("centre_count"),
                 F.count(F.lit(1)).alias("row_count")))


def journal_balance_by_period(entries: DataFrame) -> DataFrame:
    """Net amount per currency and accounting month, with the running balance across months.

    The entries are pre-aggregated to one row per currency and month first, so
    the running-balance window only ever sees one row per month of a currency.
    Reversals are negative rows, so a fully reversed posting nets to zero.
    """
    monthly = (entries.withColumn("journal_month", month_start(F.col("journal_date")))
               .groupBy("currency_code", "journal_month")
               .agg(F.count(F.lit(1)).alias("entry_count"), F.sum("amount").alias("net_amount")))
    running = (Window.partitionBy("currency_code").orderBy("journal_month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("running_balance", F.sum("net_amount").over(running))


def month_movement(enriched: DataFrame, keys: list[str]) -> DataFrame:
    """Entries and net amount per ``keys`` and month, against the calendar month before.

    ``previous_*`` are the same group's figures for the calendar month just
    before (NULL when it had no entries); the changes count a missing month as
    zero.  The window runs over the monthly aggregate, one row per month of a
    group.
    """
    monthly = (enriched.withColumn("journal_month", month_start(F.col("journal_date")))
               .groupBy(*keys, "journal_month")
               .agg(F.count(F.lit(1)).alias("entry_count"), F.sum("amount").alias("net_amount")))
    order = Window.partitionBy(*keys).orderBy("journal_month")
    adjacent = F.lag("journal_month").over(order) == F.add_months(F.col("journal_month"), -1)
    prev_count = F.when(adjacent, F.lag("entry_count").over(order))
    prev_net = F.when(adjacent, F.lag("net_amount").over(order))
    return (monthly
            .withColumn("previous_entry_count", prev_count)
            .withColumn("previous_net_amount", prev_net)
            .withColumn("entry_count_change",
                        F.col("entry_count") - F.coalesce(F.col("previous_entry_count"), F.lit(0)))
            .withColumn("net_amount_change",
                        F.col("net_amount") - F.coalesce(F.col("previous_net_amount"), F.lit(0.0))))


DEPARTMENT_MOVEMENT_KEYS = ["department", "currency_code"]
POSTING_TYPE_MOVEMENT_KEYS = ["posting_type_code", "posting_type_description", "currency_code"]


def department_month_movement(enriched: DataFrame) -> DataFrame:
    """Each department's month-over-month movement per currency."""
    return month_movement(enriched, DEPARTMENT_MOVEMENT_KEYS)


def posting_type_month_movement(enriched: DataFrame) -> DataFrame:
    """Each posting type's month-over-month movement per currency (a skipped or doubled run shows)."""
    return month_movement(enriched, POSTING_TYPE_MOVEMENT_KEYS)


def journal_summary_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count and total of each Gold group before and after a change.

    The two summaries are tagged and unioned, then grouped once on the Gold
    keys; this handles NULL keys natively and needs no outer join.  A side
    where a group is absent gives count 0 and total NULL.
    """
    keys = list(schemas.SUMMARY_KEYS)
    tagged = (before.select(*keys, "entry_count", "total_amount", F.lit(0).alias("__side"))
              .unionByName(after.select(*keys, "entry_count", "total_amount", F.lit(1).alias("__side"))))
    side = F.col("__side")

    def count_on(s: int):
        return F.coalesce(F.sum(F.when(side == s, F.col("entry_count"))), F.lit(0)).cast("bigint")

    def total_on(s: int):
        return F.sum(F.when(side == s, F.col("total_amount")))

    return tagged.groupBy(*keys).agg(
        count_on(0).alias("count_before"), count_on(1).alias("count_after"),
        total_on(0).alias("total_before"), total_on(1).alias("total_after"))


# Check queries (DuckDB dialect) over views named after the raw tables.
JOURNAL_SUMMARY_SQL = f"""
SELECT department, posting_type_code, posting_type_description, currency_code, journal_date,
       COUNT(*)::BIGINT AS entry_count, SUM(amount) AS total_amount, AVG(amount) AS avg_amount,
       MIN(amount) AS min_amount, MAX(amount) AS max_amount
FROM ({JOURNAL_ENTRY_ENRICHED_SQL}) e
GROUP BY department, posting_type_code, posting_type_description, currency_code, journal_date
"""

JOURNAL_SUMMARY_CENTS_SQL = f"""
WITH c AS (
  SELECT department, posting_type_code, posting_type_description, currency_code, journal_date,
         CASE WHEN isnan(amount) THEN NULL
              ELSE CAST(CAST(amount AS VARCHAR) AS DECIMAL(28,2)) END AS cents
  FROM ({JOURNAL_ENTRY_ENRICHED_SQL}) e)
SELECT department, posting_type_code, posting_type_description, currency_code, journal_date,
       COUNT(*)::BIGINT AS entry_count, SUM(cents)::DOUBLE AS total_amount,
       SUM(cents)::DOUBLE / NULLIF(COUNT(cents), 0) AS avg_amount,
       MIN(cents)::DOUBLE AS min_amount, MAX(cents)::DOUBLE AS max_amount
FROM c
GROUP BY department, posting_type_code, posting_type_description, currency_code, journal_date
"""

JOURNAL_SUMMARY_BY_MONTH_SQL = f"""
SELECT department, posting_type_code, posting_type_description, currency_code,
       CAST(date_trunc('month', journal_date) AS DATE) AS journal_month,
       COUNT(*)::BIGINT AS entry_count, SUM(amount) AS total_amount, AVG(amount) AS avg_amount,
       MIN(amount) AS min_amount, MAX(amount) AS max_amount
FROM ({JOURNAL_ENTRY_ENRICHED_SQL}) e
GROUP BY ALL
"""

JOURNAL_BALANCE_BY_PERIOD_SQL = f"""
WITH m AS (
  SELECT currency_code, CAST(date_trunc('month', journal_date) AS DATE) AS journal_month,
         COUNT(*)::BIGINT AS entry_count, SUM(amount) AS net_amount
  FROM ({SILVER_JOURNAL_ENTRY_SQL}) j GROUP BY ALL)
SELECT currency_code, journal_month, entry_count, net_amount,
       SUM(net_amount) OVER (PARTITION BY currency_code ORDER BY journal_month
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_balance
FROM m
"""

def _month_movement_sql(keys: list[str]) -> str:
    cols = ", ".join(keys)
    same_group = " AND ".join(f"m.{k} IS NOT DISTINCT FROM p.{k}" for k in keys)
    return f"""
WITH m AS (
  SELECT {cols}, CAST(date_trunc('month', journal_date) AS DATE) AS journal_month,
         COUNT(*)::BIGINT AS entry_count, SUM(amount) AS net_amount
  FROM ({JOURNAL_ENTRY_ENRICHED_SQL}) e GROUP BY ALL)
SELECT {", ".join("m." + k for k in keys)}, m.journal_month, m.entry_count, m.net_amount,
       p.entry_count AS previous_entry_count, p.net_amount AS previous_net_amount,
       m.entry_count - COALESCE(p.entry_count, 0) AS entry_count_change,
       m.net_amount - COALESCE(p.net_amount, 0.0) AS net_amount_change
FROM m LEFT JOIN m p
  ON {same_group}
 AND p.journal_month = CAST(m.journal_month - INTERVAL 1 MONTH AS DATE)
"""


DEPARTMENT_MONTH_MOVEMENT_SQL = _month_movement_sql(DEPARTMENT_MOVEMENT_KEYS)
POSTING_TYPE_MONTH_MOVEMENT_SQL = _month_movement_sql(POSTING_TYPE_MOVEMENT_KEYS)

JOURNAL_SUMMARY_FOR_PERIOD_SQL = f"""
SELECT * FROM ({JOURNAL_SUMMARY_SQL}) g
WHERE journal_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' AND currency_code = 'GBP'
"""

CURRENCY_CONTROL_TOTALS_SQL = f"""
SELECT currency_code, SUM(entry_count)::BIGINT AS entry_count, SUM(total_amount) AS total_amount
FROM ({JOURNAL_SUMMARY_SQL}) g GROUP BY currency_code
"""

DEPARTMENT_CURRENCY_TOTALS_SQL = f"""
SELECT department, currency_code, COUNT(*)::BIGINT AS entry_count, SUM(amount) AS total_amount,
       MIN(journal_date) AS first_date, MAX(journal_date) AS last_date
FROM ({JOURNAL_ENTRY_ENRICHED_SQL}) e GROUP BY department, currency_code
"""

COST_CENTRE_TOTALS_SQL = f"""
SELECT cost_centre_code, cost_centre_name, department, currency_code,
       COUNT(*)::BIGINT AS entry_count, SUM(amount) AS total_amount,
       MIN(journal_date) AS first_date, MAX(journal_date) AS last_date
FROM ({JOURNAL_ENTRY_ENRICHED_SQL}) e
GROUP BY cost_centre_code, cost_centre_name, department, currency_code
"""

POSTING_TYPE_TOTALS_SQL = f"""
SELECT posting_type_code, posting_type_description, currency_code,
       COUNT(*)::BIGINT AS entry_count, SUM(amount) AS total_amount,
       MIN(amount) AS min_amount, MAX(amount) AS max_amount
FROM ({JOURNAL_ENTRY_ENRICHED_SQL}) e
GROUP BY posting_type_code, posting_type_description, currency_code
"""
