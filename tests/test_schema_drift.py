"""Schema comparison of an incoming extract with the declared journal schema."""

from __future__ import annotations

from pyspark.sql import types as T

from conftest import data_dir
from ledgerlake import jobs, schemas
from ledgerlake.plans.quality import schema_drift


def test_update_extract_has_one_extra_column(spark):
    got = [tuple(r) for r in jobs.schema_drift(spark, data_dir("sf0.01")).collect()]
    assert got == [("source_system", "extra", None, "string")]


def test_missing_retyped_and_case_sensitive_columns(spark):
    fields = [f for f in schemas.JOURNAL_ENTRY.fields if f.name not in ("amount", "description")]
    fields = [T.StructField(f.name, T.IntegerType()) if f.name == "cost_centre_id" else f for f in fields]
    fields.append(T.StructField("Amount", T.DoubleType()))
    got = {r.column_name: (r.status, r.declared_type, r.actual_type)
           for r in schema_drift(spark, T.StructType(fields)).collect()}
    assert got == {
        "amount": ("missing", "double", None),
        "description": ("missing", "string", None),
        "cost_centre_id": ("type_mismatch", "bigint", "int"),
        "Amount": ("extra", None, "double"),
    }


def test_declared_schema_has_no_drift(spark):
    assert schema_drift(spark, schemas.JOURNAL_ENTRY).count() == 0
