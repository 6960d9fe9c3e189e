"""Keep the five reports up to date from load to load, without rereading the raw store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobframe.operators import totals
from jobframe.session import stored
from jobframe.sources import landing, raw_store


def _save(rows: DataFrame, path: str) -> None:
    """Write totals, in place of those of the same files."""
    writer = rows.hint("rebalance", "source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("source_file").parquet(path)


def start_totals(spark: SparkSession, store: str, path: str) -> None:
    """Compute the totals of all files in the raw store once."""
    raw = raw_store.read_postings(spark, store)
    _save(totals.file_totals(raw, raw.selectExpr("source_file AS file_name")), path)


def update_reports(spark: SparkSession, lines: DataFrame, store: str, path: str) -> DataFrame:
    """Load or reload the files of ``lines``, renew their totals under ``path`` and return the five reports."""
    raw_store.reload(spark, lines, store)
    loaded = stored(landing.valid_postings(landing.classify_lines(lines)), "loaded-postings")
    _save(totals.file_totals(loaded, lines.select("file_name")), path)
    return totals.reports(spark.read.schema(totals.SCHEMA).parquet(path))
