"""Mix sources to target weights by systematic sampling.

Each source gets a share of all words by its weight.  Within a source the
documents' expected copies are summed in order, one offset is added, and a
document is emitted once for each whole number that the sum passes.  Documents
are ordered by size, so the words taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored

#: Parts of a copy; whole numbers keep the running sums exact and reruns equal.
TICK_BITS = 20
TICKS = 1 << TICK_BITS
#: Strata of equal size class hold this many parts, which bounds what one task sorts.
PARTS = 64


def ranked(df: DataFrame, col: str) -> DataFrame:
    """Number the rows from 0 in the order of ``col`` (NULL last) without a single sorting task."""
    spread = stored(df.repartitionByRange(F.col(col).asc_nulls_last())
                    .sortWithinPartitions(F.col(col).asc_nulls_last())
                    .withColumn("part", F.spark_partition_id())
                    .withColumn("at", F.monotonically_increasing_id() - F.shiftleft(F.col("part").cast("long"), 33)),
                    "ranked")
    before, begins = 0, []
    for part, rows in sorted(tuple(r) for r in spread.groupBy("part").count().collect()):
        begins.append(f"({part}, {before})")
        before += rows
    if not begins:
        return spread.select(*df.columns, F.col("at").alias("rank"))
    offsets = df.sparkSession.sql(f"SELECT * FROM VALUES {', '.join(begins)} AS t(part, begins)")
    return (spread.join(F.broadcast(offsets), "part")
            .select(*df.columns, (F.col("at") + F.col("begins")).cast("long").alias("rank")))


def with_targets(sources: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size).

    The sources in order weigh ``weights``, repeating; their targets share all
    words, none above ``most`` times the source's own size.  What a capped
    source leaves is shared among the others by weight.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    rows = stored(ranked(sources, "source").withColumn("weight", weight), "source-weights")
    limit = F.col("source_size") * float(most)
    per_weight, capped = 0.0, -1
    while True:
        free = limit > F.col("weight") * per_weight
        got = rows.agg(F.sum("source_size").alias("all"),
                       F.sum(F.when(free, F.col("weight"))).alias("weight"),
                       F.sum(F.when(~free, limit)).alias("used"),
                       F.count(F.when(~free, 1)).alias("capped")).first()
        if not got["weight"] or got["capped"] == capped:
            break
        capped, per_weight = got["capped"], (got["all"] - (got["used"] or 0.0)) / got["weight"]
    return rows.withColumn("target", F.least(limit, F.col("weight") * F.lit(per_weight)))


def mixed(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0, seed: int = 7,
          id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns the id, source, size (words; a NULL text has none), source_size,
    target and copies.  NULL sources form one source, the last.  Documents of a
    source without any word are taken once: they cost the mix nothing.  The
    offset comes from ``seed``, so reruns agree; repeated rows are each sampled.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    ), "document-sizes")
    sources = with_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    sources = sources.select(
        F.col("source").alias("name"), "rank", "source_size", "target",
        F.round(expected * TICKS).cast("long").alias("ticks"),
        F.pmod(F.xxhash64("rank", F.lit(seed)), F.lit(TICKS)).alias("offset"))

    # The running sum of a source is cut into strata of like size, so no task holds a whole source.
    stratum = ["rank", "class", "part"]
    rows = (sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")
            .withColumn("class", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
            .withColumn("part", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(PARTS)).cast("int")))
    earlier = (Window.partitionBy("rank").orderBy("class", "part")
               .rowsBetween(Window.unboundedPreceding, -1))
    begins = (rows.groupBy(*stratum).agg(F.sum("ticks").alias("held"))
              .select(*stratum, F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("begins")))
    so_far = (Window.partitionBy(*stratum).orderBy("size", "id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    to = F.col("offset") + F.col("begins") + F.col("sum")
    return (rows.withColumn("sum", F.sum("ticks").over(so_far)).join(begins, stratum)
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                    (F.shiftright(to, TICK_BITS) - F.shiftright(to - F.col("ticks"), TICK_BITS))
                    .cast("int").alias("copies")))


def emitted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
            **options) -> DataFrame:
    """Each row of ``docs`` as often as the mix takes it (``options`` are those of ``mixed``).

    Rows are told apart by id, text and source, so NULL and repeated ids do no harm.
    """
    keyed = docs.withColumn("_key", F.xxhash64(id_col, text_col, source_col))
    times = (mixed(keyed, id_col="_key", text_col=text_col, source_col=source_col, **options)
             .groupBy(F.col("_key").alias("_taken")).agg(F.sum("copies").cast("int").alias("_copies")).filter("_copies > 0"))
    return (keyed.dropDuplicates(["_key"]).join(times, F.col("_key") == F.col("_taken"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))
