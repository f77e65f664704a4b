"""Intermediate tables in the session's shared folder, which survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.session import new_run_dir


def stored(df: DataFrame, tag: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it from there."""
    spark = df.sparkSession
    path = new_run_dir(spark, tag)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
