"""Repeated documents and posting versions in the raw store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobframe.schema import POSTING_WITH_SOURCE


def dedupe_documents(raw: DataFrame) -> DataFrame:
    """One row per distinct document (17 fields and source_file; landed_at ignored).

    Spark's grouping treats null as equal to null and normalises NaN, so
    ``dropDuplicates`` implements exactly "same document"; it shuffles on all
    18 columns, which spreads even a heavily repeated document's copies'
    partial aggregates across tasks.
    """
    return raw.select(*POSTING_WITH_SOURCE).dropDuplicates(list(POSTING_WITH_SOURCE))


def current_postings(raw: DataFrame) -> DataFrame:
    """Latest stored version of each URL, with the number of versions.

    ``max_by`` over a struct keeps all six values from one row with the
    greatest landed_at, and runs as a partial aggregate, so a URL stored many
    times never gathers its rows in one task.
    """
    latest = F.max_by(
        F.struct("title", "company", "date_posted", "min_amount", "max_amount", "is_remote"),
        F.col("landed_at"),
    )
    agg = raw.groupBy("job_url").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("landed_at").alias("last_landed_at"),
        latest.alias("v"),
    )
    return agg.select("job_url", "versions", "last_landed_at", "v.*")


def duplicate_url_report(raw: DataFrame) -> DataFrame:
    agg = raw.groupBy("job_url").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("source_file", "landed_at").alias("loads"),
        F.count_distinct("date_posted").alias("distinct_dates"),
    )
    return agg.filter(F.col("copies") >= 2)


def cross_board_duplicates(raw: DataFrame) -> DataFrame:
    """Jobs (normalised company, title, location) advertised on two or more sites."""

    def key(name: str):
        return F.lower(F.regexp_replace(name, "^\\s+|\\s+$", "")).alias(f"{name}_key")

    keyed = raw.filter(
        F.col("company").isNotNull() & F.col("title").isNotNull() & F.col("location").isNotNull()
    ).select(
        *map(key, ("company", "title", "location")),
        "site",
    )
    per_site = keyed.groupBy("company_key", "title_key", "location_key", "site").agg(F.count(F.lit(1)).alias("n"))
    agg = per_site.groupBy("company_key", "title_key", "location_key").agg(
        F.array_sort(F.collect_list("site")).alias("sites"),
        F.sum("n").cast("long").alias("postings"),
    )
    return agg.filter(F.size("sites") >= 2)
