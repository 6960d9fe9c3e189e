"""Reading the stored tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_postings")


def with_row_key(table: DataFrame) -> DataFrame:
    """A table just read from files, with ``row_key``, a hash of each row's place in its file."""
    return table.select("*", F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("row_key"))


def keyed_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw store with ``row_key``."""
    return with_row_key(raw_postings(spark, tables_dir))
