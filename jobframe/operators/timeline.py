"""Posting-date and landing-time reports over the raw store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobframe.functions.dates import iso_date, utc_date


def with_day(raw: DataFrame) -> DataFrame:
    """Rows whose date_posted is a valid ISO date, with that date as ``day``."""
    return raw.withColumn("day", iso_date(F.col("date_posted"))).filter(F.col("day").isNotNull())


def postings_per_day_by_site(raw: DataFrame) -> DataFrame:
    return with_day(raw).groupBy("day", "site").agg(F.count(F.lit(1)).alias("postings"))


def running_postings_by_site(raw: DataFrame) -> DataFrame:
    """Daily and cumulative counts per site.

    The running sum is a window over the daily aggregate (one row per site and
    day), not over the postings themselves, so each window partition holds at
    most one row per calendar day however many postings a site has.
    """
    daily = postings_per_day_by_site(raw)
    w = Window.partitionBy("site").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("site", "day", "postings", F.sum("postings").over(w).cast("long").alias("cumulative"))


def new_companies_per_day(raw: DataFrame) -> DataFrame:
    first = (
        with_day(raw.filter(F.col("company").isNotNull()))
        .groupBy("company")
        .agg(F.min("day").alias("day"))
    )
    return first.groupBy("day").agg(F.count(F.lit(1)).alias("new_companies"))


def repost_intervals(raw: DataFrame) -> DataFrame:
    agg = with_day(raw).groupBy("job_url").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("dates"),
    )
    return agg.filter(F.col("dates") >= 2).select(
        "job_url",
        "first_day",
        "last_day",
        F.datediff("last_day", "first_day").alias("gap_days"),
        "dates",
    )


def file_landing_lag(raw: DataFrame) -> DataFrame:
    """Per load (source_file, landed_at): rows, dated rows, date range and staleness."""
    day = iso_date(F.col("date_posted"))
    agg = raw.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(day).alias("dated_rows"),
        F.min(day).alias("oldest_day"),
        F.max(day).alias("newest_day"),
    )
    return agg.withColumn("lag_days", F.datediff(utc_date(F.col("landed_at")), F.col("newest_day")))
