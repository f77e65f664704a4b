"""Catalog operations: layer namespaces, table replacement, loads, views and inventories.

A stored table is a name that points to data: a view over the data table of its
current load.  A replacement writes the new rows to a data table of their own and
then points the name to it, which is one change in the catalog.  So a reader finds
the old or the new rows, wherever a replacement stops, and a job may read the table
it is replacing.  Earlier loads can be kept, read by number and restored.

Streams append to a second data table, with a partition for each batch, which the
view adds to the rows.  A batch that is written again replaces its partition.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.aggregates import row_count
from ledgerlake.session import checkpoint_dir, new_run_dir

DATA_MARK = "__data_"
# Properties of a name: its current load, the data table of each load that is kept, the table of appended
# batches, and the last batch of each writer that the current load contains already.
_LOAD, _DATA, _APPENDED, _FOLDED = (f"ledgerlake.{x}" for x in ("load", "data.", "appended", "folded."))
# Partition columns of appended batches.
_WRITER, _BATCH = "appended_by", "appended_batch"
# Table formats whose overwrite is a single atomic commit.
TRANSACTIONAL_FORMATS = ("delta",)


def quote(name: str) -> str:
    """Quote a possibly qualified identifier, part by part."""
    return ".".join(map(quote_part, name.split(".")))


def quote_part(name: str) -> str:
    """Quote one identifier, dots included."""
    return "`" + name.replace("`", "``") + "`"


def qualified(namespace: str, table: str) -> str:
    return f"{quote(namespace)}.{quote(table)}"


@dataclass(frozen=True)
class Layers:
    """The three namespaces of a deployment; dev and prod use different sets.

    ``location`` optionally roots the namespaces' data in a folder of their own
    (``<location>/<namespace>``); without it the catalog's warehouse is used.
    """

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    location: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, tag: str) -> "Layers":
        """A new, uniquely named set of layers.

        Their data goes under the session's shared folder when it names one,
        else into the catalog's warehouse.
        """
        suffix = uuid.uuid4().hex[:10]
        location = new_run_dir(spark, tag) if checkpoint_dir(spark) else None
        return cls(f"bronze_{suffix}", f"silver_{suffix}", f"gold_{suffix}", location=location)

    def names(self) -> tuple[str, str, str]:
        return (self.bronze, self.silver, self.gold)


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace when missing (an existing one is left as it is)."""
    if spark.catalog.databaseExists(namespace):
        return
    clause = f" LOCATION '{location.rstrip('/')}/{namespace}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}{clause}")


def ensure_layers(spark: SparkSession, layers: Layers) -> None:
    for ns in layers.names():
        ensure_namespace(spark, ns, layers.location)


def read_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """Read a stored table or published view; a missing one fails the job."""
    return spark.table(qualified(namespace, table))


def table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{table}")


@dataclass(frozen=True)
class Pointer:
    """What a table's name points to."""

    load: int = 0
    data: dict[int, str] = field(default_factory=dict)
    appended: str | None = None
    folded: dict[str, int] = field(default_factory=dict)

    def tables(self) -> set[str]:
        return {*self.data.values(), *([self.appended] if self.appended else [])}


def table_properties(spark: SparkSession, namespace: str, table: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(namespace, table)}").collect()
    return {r["key"]: r["value"] for r in rows}


def pointer(spark: SparkSession, namespace: str, table: str) -> Pointer | None:
    """Where the name points to; None for a missing table, a plain one or a view."""
    if not table_exists(spark, namespace, table):
        return None
    found = table_properties(spark, namespace, table)
    if _LOAD not in found:
        return None
    return Pointer(int(found[_LOAD]),
                   {int(k.removeprefix(_DATA)): v for k, v in found.items() if k.startswith(_DATA)}, found.get(_APPENDED),
                   {k.removeprefix(_FOLDED): int(v) for k, v in found.items() if k.startswith(_FOLDED)})


def data_table(spark: SparkSession, namespace: str, table: str) -> str:
    """Name of the data table that holds the current load, for writes to a part of it."""
    found = pointer(spark, namespace, table)
    return found.data[found.load] if found and found.load else table


def _point(spark: SparkSession, namespace: str, table: str, to: Pointer) -> None:
    """Point the name to its data in one change of the catalog, then drop data that nothing points to."""
    before = pointer(spark, namespace, table)
    if before is None and table_exists(spark, namespace, table):
        raise ValueError(f"{namespace}.{table} is not a table kept by this library; drop or rename it first")
    columns = read_table(spark, namespace, to.data[to.load] if to.load else to.appended).columns
    columns = [c for c in columns if c not in (_WRITER, _BATCH)]
    parts = []
    if to.load:
        parts.append(f"SELECT {', '.join(map(quote_part, columns))} FROM {qualified(namespace, to.data[to.load])}")
    if to.appended:
        held = read_table(spark, namespace, to.appended).columns
        listed = ", ".join(quote_part(c) if c in held else f"NULL AS {quote_part(c)}" for c in columns)
        known = "".join(f" AND NOT ({_WRITER} = '{writer}' AND {_BATCH} <= {batch})" for writer, batch in to.folded.items())
        parts.append(f"SELECT {listed} FROM {qualified(namespace, to.appended)} WHERE true{known}")
    properties = {_LOAD: to.load, **{f"{_DATA}{n}": name for n, name in to.data.items()},
                  **({_APPENDED: to.appended} if to.appended else {}),
                  **{f"{_FOLDED}{writer}": batch for writer, batch in to.folded.items()}}
    listed = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(namespace, table)} TBLPROPERTIES ({listed}) AS {' UNION ALL '.join(parts)}")
    for name in (before.tables() if before else set()) - to.tables():
        spark.sql(f"DROP TABLE IF EXISTS {qualified(namespace, name)}")


def write_staging(spark: SparkSession, df: DataFrame, namespace: str, table: str, *,
                  fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new, uniquely named data table beside ``table``; return its name.

    A failed write leaves no data table behind and the target untouched.
    """
    staging = f"{table}{DATA_MARK}{uuid.uuid4().hex[:10]}"
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.saveAsTable(qualified(namespace, staging))
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(namespace, staging)}")
        raise
    return staging


def promote_staging(spark: SparkSession, namespace: str, staging: str, table: str, *, keep_loads: bool = False,
                    folded: dict[str, int] | None = None) -> DataFrame:
    """Make the finished data table the current load of ``table``; return the stored table.

    ``keep_loads`` keeps the loads before it readable.  ``folded`` names the appended
    batches that the new rows contain (``appended_batches``); later ones stay appended.
    Without it, the new rows replace all appended ones.
    """
    before = pointer(spark, namespace, table) or Pointer()
    load = before.load + 1
    stays = folded is not None and before.appended
    _point(spark, namespace, table, Pointer(load, {**(before.data if keep_loads else {}), load: staging},
                                            before.appended if stays else None,
                                            {**before.folded, **folded} if stays else {}))
    if stays and folded:
        name = qualified(namespace, before.appended)
        known = [(writer, batch) for writer, batch in spark.table(name).select(_WRITER, _BATCH).distinct().collect()
                 if batch <= folded.get(writer, -1)]
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS "
                  + ", ".join(f"PARTITION ({_WRITER} = '{writer}', {_BATCH} = {batch})" for writer, batch in known))
    return read_table(spark, namespace, table)


def read_load(spark: SparkSession, namespace: str, table: str, load: int) -> DataFrame:
    """The rows and columns of a load that was kept, by its number (from 1)."""
    found = pointer(spark, namespace, table)
    if found is None or load not in found.data:
        raise ValueError(f"{namespace}.{table} has no load {load}")
    return read_table(spark, namespace, found.data[load])


def restore_load(spark: SparkSession, namespace: str, table: str, load: int) -> DataFrame:
    """Undo later loads: a further load with the data of an earlier one, which isn't copied."""
    found = pointer(spark, namespace, table)
    if found is None or load not in found.data:
        raise ValueError(f"{namespace}.{table} has no load {load}")
    _point(spark, namespace, table, Pointer(found.load + 1, {**found.data, found.load + 1: found.data[load]}))
    return read_table(spark, namespace, table)


_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def overwrite_partitions(spark: SparkSession, rows: DataFrame, target: str) -> None:
    """Replace exactly the partitions present in ``rows`` (dynamic partition overwrite).

    The mode is a session setting for catalog tables; it is switched on for
    this write only and restored afterwards.
    """
    previous = spark.conf.get(_OVERWRITE_MODE)
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        rows.write.insertInto(target, overwrite=True)
    finally:
        spark.conf.set(_OVERWRITE_MODE, previous)


def append_batch(spark: SparkSession, rows: DataFrame, namespace: str, table: str, writer: str, batch: int) -> None:
    """Append one numbered batch of a writer; writing it again replaces it, so it counts once.

    The table is created on first use, and may have been written by other jobs.
    A batch that a later load took over is not appended again.
    """
    found = pointer(spark, namespace, table) or Pointer()
    if batch <= found.folded.get(writer, -1):
        return
    marked = rows.withColumn(_WRITER, F.lit(writer)).withColumn(_BATCH, F.lit(batch).cast("bigint"))
    if found.appended:
        held = read_table(spark, namespace, found.appended)
        overwrite_partitions(spark, marked.select(*held.columns), qualified(namespace, found.appended))
        spark.catalog.refreshTable(qualified(namespace, found.appended))
    else:
        appended = write_staging(spark, marked, namespace, table, partition_by=[_WRITER, _BATCH])
        _point(spark, namespace, table, replace(found, appended=appended))


def appended_batches(spark: SparkSession, namespace: str, table: str) -> dict[str, int]:
    """The last appended batch of each writer, of those that the current load doesn't contain."""
    found = pointer(spark, namespace, table)
    if found is None or not found.appended:
        return {}
    last: dict[str, int] = {}
    for row in read_table(spark, namespace, found.appended).groupBy(_WRITER).agg(F.max(_BATCH)).collect():
        if row[1] > found.folded.get(row[0], -1):
            last[row[0]] = row[1]
    return last


def overwrite_table(spark: SparkSession, df: DataFrame, namespace: str, table: str, *,
                    fmt: str = "parquet", partition_by: list[str] | None = None,
                    keep_loads: bool = False) -> DataFrame:
    """Replace the rows and schema of ``namespace.table`` with ``df``; return the stored table.

    The name points to the new rows once they are written.  Rerunning with the
    same input gives the same table.  ``keep_loads`` keeps the earlier loads readable.

    A transactional table format (``fmt="delta"``, where the Delta package is
    installed) replaces rows and schema in one commit instead, so no second
    table is needed; that path is not exercised by this package's tests.
    """
    if fmt in TRANSACTIONAL_FORMATS:
        writer = df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(qualified(namespace, table))
        return spark.table(qualified(namespace, table))
    staging = write_staging(spark, df, namespace, table, fmt=fmt, partition_by=partition_by)
    return promote_staging(spark, namespace, staging, table, keep_loads=keep_loads)


def publish_view(spark: SparkSession, namespace: str, name: str, select_sql: str) -> None:
    """Create or replace a persistent view; it stores no rows and reads its sources on each use."""
    if pointer(spark, namespace, name) is not None:
        raise ValueError(f"{namespace}.{name} is a stored table")
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(namespace, name)} AS {select_sql}")


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Names of the tables and persistent views of a namespace (temporary views excluded).

    Data tables are listed by the name that points to them only.
    A missing namespace is an error.
    """
    if not spark.catalog.databaseExists(namespace):
        raise ValueError(f"namespace {namespace} does not exist")
    return sorted(t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary
                  and DATA_MARK not in t.name)


def table_inventory(spark: SparkSession, namespace: str) -> DataFrame:
    """One row per table of the namespace: ``(table_name, row_count)``.

    The counts of all tables run as one job (a union of per-table counts).
    An empty namespace gives no rows.
    """
    names = list_tables(spark, namespace)
    if not names:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    parts = [row_count(read_table(spark, namespace, n)).select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
