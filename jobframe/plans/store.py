"""Queries about the raw store itself: dates, versions, repeats and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobframe.operators import dedupe, timeline
from jobframe.sources.tables import raw_postings


def postings_per_day_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.postings_per_day_by_site(raw_postings(spark, tables_dir))


def running_postings_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.running_postings_by_site(raw_postings(spark, tables_dir))


def new_companies_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.new_companies_per_day(raw_postings(spark, tables_dir))


def repost_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.repost_intervals(raw_postings(spark, tables_dir))


def file_landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.file_landing_lag(raw_postings(spark, tables_dir))


def dedupe_raw_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.dedupe_documents(raw_postings(spark, tables_dir))


def duplicate_url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.duplicate_url_report(raw_postings(spark, tables_dir))


def cross_board_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.cross_board_duplicates(raw_postings(spark, tables_dir))


def current_postings(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Latest stored version of each URL, written as a table keyed by job_url.

    The table is hash-partitioned and sorted by job_url, so point lookups and
    later joins on the URL read one clustered slice.
    """
    from jobframe.session import work_dir

    out_path = out_path or work_dir(spark, "current-postings")
    latest = dedupe.current_postings(raw_postings(spark, tables_dir))
    latest.repartition("job_url").sortWithinPartitions("job_url").write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
