"""Typed ingest and projection.

``conform`` lands any DataFrame under a declared schema: it casts each declared
column to its type, keeps the declared order and guards the required columns,
so that a NULL there fails the write with an error naming the column.  The
guard runs inside the tasks that write the data, so it costs no extra pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """The input lacks declared columns."""


def required_guard(column: Column, table: str, name: str) -> Column:
    """The column's value, or a task failure naming the column when it is NULL."""
    message = f"NULL in required column {name} of {table}"
    return F.coalesce(column, F.raise_error(F.lit(message)))


def conform(df: DataFrame, schema: T.StructType, table: str, *,
            keep_extra: bool = False) -> DataFrame:
    """Cast ``df`` to the declared ``schema``, guarding the non-nullable fields.

    With ``keep_extra`` the input's further columns follow the declared ones in
    input order (a later extract that adds a column keeps it); otherwise they
    are dropped.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{table}: missing declared columns {missing}")
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        if not field.nullable:
            col = required_guard(col, table, field.name)
        cols.append(col.alias(field.name))
    if keep_extra:
        declared = {f.name for f in schema.fields}
        cols.extend(F.col(c) for c in df.columns if c not in declared)
    return df.select(*cols)


def check_input(df: DataFrame, schema: T.StructType, table: str) -> None:
    """Fail if declared columns are missing, have another type or hold NULLs where they are required.

    Unlike ``conform``, this reads the required columns now, so a job can check its
    input before it changes anything.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    wrong = [f.name for f in schema.fields if types.get(f.name) != f.dataType]
    if wrong:
        raise SchemaMismatch(f"{table}: missing or retyped columns {wrong}")
    required = [f.name for f in schema.fields if not f.nullable]
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first().asDict()
    if any(nulls.values()):
        raise ValueError(f"{table}: NULLs in required columns {[c for c in required if nulls[c]]}")


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep a fixed, ordered column list; later columns of the input are not passed on."""
    return df.select(*[F.col(c) for c in columns])
