"""Raw landing extracts: one Parquet file or folder per table, ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw extract as a batch DataFrame (schema from the Parquet footer)."""
    return spark.read.parquet(raw_path(source_dir, table))


class RawLedger:
    """The raw ledger extracts in one landing folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    @property
    def posting_type(self) -> DataFrame:
        return self.table("posting_type")

    @property
    def cost_centre(self) -> DataFrame:
        return self.table("cost_centre")

    @property
    def journal_entry(self) -> DataFrame:
        return self.table("journal_entry")

    @property
    def journal_entry_update(self) -> DataFrame:
        return self.table("journal_entry_update")

    def path(self, name: str) -> str:
        return raw_path(self.source_dir, name)
