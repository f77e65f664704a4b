"""Row versions: the latest-version rule and duplicate profiles.

Latest rule per key: keep the rows with the greatest version timestamp, NULL
counting as older than any time (when every version is NULL, all rows are
latest); exact repeated rows collapse to one; distinct rows tied at the latest
version are all kept.  The rule is idempotent, and applying it to a union is
the same whatever order the parts arrive in, which is what makes merges and
streamed merges replay-safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LATEST = "__latest"
_COPIES = "__copies"
_ROWS = "__rows"


def latest_versions(df: DataFrame, key: str, version: str = "modified_date", *,
                    dealt_by: str | None = None) -> DataFrame:
    """Rows that carry the latest ``version`` of their ``key``, exact repeats collapsed.

    Exact copies are removed first by a hash aggregate whose map-side partial
    step collapses copies before the shuffle; the latest version per key is a
    second, pre-aggregated max; the two meet in an equi-join on the key (AQE
    splits a skewed key on the large side).

    ``dealt_by`` names a column that follows from the key and that the rows are
    partitioned by already.  Then no row is moved, and one task holds all rows of a key.
    """
    distinct = df.dropDuplicates()
    if dealt_by:
        newest = F.max(version).over(Window.partitionBy(dealt_by, key))
        return (distinct.withColumn(_LATEST, newest).where(F.col(version).eqNullSafe(F.col(_LATEST)))
                .select(*df.columns))
    latest = distinct.groupBy(key).agg(F.max(version).alias(_LATEST))
    kept = (distinct.join(latest, key)
            .where(F.col(version).eqNullSafe(F.col(_LATEST))))
    return kept.select(*df.columns)


def version_steps(df: DataFrame, key: str, version: str = "modified_date") -> DataFrame:
    """Each ``version`` of a ``key`` with its ``previous`` and ``next`` one, numbered from the oldest (``nth``).

    Only the distinct pairs are ordered, not the rows.  NULL is the oldest version;
    the latest has no ``next``.
    """
    order = Window.partitionBy(key).orderBy(F.col(version).asc_nulls_first())
    return (df.select(key, version).distinct()
            .select(key, version, F.lag(version).over(order).alias("previous"),
                    F.lead(version).over(order).alias("next"), F.row_number().over(order).alias("nth")))


def duplicate_profile(df: DataFrame, key: str, version: str = "modified_date") -> DataFrame:
    """Per key occurring in two or more rows: row_count, distinct_rows and versions.

    ``distinct_rows`` counts distinct rows over all columns (NULLs equal to each
    other) and ``versions`` distinct ``version`` values, NULL counted as one.
    Copies are collapsed with a pre-aggregated count first, so the later steps
    see one row per distinct row.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_COPIES))
    per_version = (copies.groupBy(key, version)
                   .agg(F.sum(_COPIES).alias(_ROWS), F.count(F.lit(1)).alias("distinct_rows")))
    return (per_version.groupBy(key)
            .agg(F.sum(_ROWS).cast("bigint").alias("row_count"),
                 F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
                 F.count(F.lit(1)).alias("versions"))
            .where(F.col("row_count") >= 2))
