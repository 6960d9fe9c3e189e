"""Landing-area and file-format queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobframe.operators import curate as cur
from jobframe.schema import CURATED_SCHEMA
from jobframe.session import work_dir
from jobframe.sources import landing, raw_store, scrape_csv
from jobframe.sources.tables import raw_postings, read_table


def posting_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posting_lines")


def validate_posting_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.validate_files(posting_lines(spark, tables_dir))


def landing_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which keys, with which kinds of value, the boards really send in each landing file."""
    return landing.schema_drift(posting_lines(spark, tables_dir))


def reconcile_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings lost, doubled or left half-loaded in landing, file by file."""
    log = read_table(spark, tables_dir, "batch_log")
    return landing.reconcile(posting_lines(spark, tables_dir), log, raw_postings(spark, tables_dir))


def land_posting_files(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Land every landing file into a raw store and return the rows this load wrote.

    ``store`` is the raw store folder; by default a new one under the shared
    checkpoint folder.
    """
    store = store or work_dir(spark, "raw-store")
    landed_at = raw_store.land(spark, posting_lines(spark, tables_dir), store)
    return raw_store.postings_view(raw_store.rows_of_load(spark, store, landed_at))


def read_scrape_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scrape_csv.decode_files(read_table(spark, tables_dir, "scrape_files"))


def export_postings_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the curated rows as scraper-dialect CSV and read the export back."""
    out_dir = out_dir or work_dir(spark, "curated-csv")
    curated = cur.curate(raw_postings(spark, tables_dir))
    scrape_csv.write_postings(curated, out_dir)
    return scrape_csv.read_postings(spark, out_dir, CURATED_SCHEMA)
