"""The totals behind the five reports, kept for each source file.

Counts and sums of different files add up, so a load only has to replace the
totals of its own files; the reports then come from this small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobframe.functions import relevance
from jobframe.functions.numbers import percent
from jobframe.functions.watchlist import WATCHLIST, matches
from jobframe.operators.curate import curate

REMOTE, RELEVANT = ("Remote Jobs", "Non-Remote Jobs"), ("Relevant Jobs", "Other Jobs")
SCHEMA = "source_file string, report string, label string, postings bigint, pay double"
TOP_COMPANIES = 20


def _flags() -> list[tuple[str, str, Column]]:
    """(report, label, whether a raw posting counts)."""
    remote = F.col("is_remote").eqNullSafe(True)
    relevant = relevance.is_relevant(F.col("job_type"), F.col("interval"), F.col("min_amount"))
    watched = [("watchlist_counts", label, matches(F.col("company"), names)) for label, names in WATCHLIST]
    shares = [("remote_split", REMOTE, remote), ("relevant_share", RELEVANT, relevant)]
    return [*watched, *((r, label, c) for r, labels, yes in shares for label, c in zip(labels, (yes, ~yes), strict=True))]


def file_totals(raw: DataFrame, files: DataFrame) -> DataFrame:
    """(source_file, report, label, postings, pay) of the raw postings of ``files`` (file_name).

    Each file has the totals of the count reports, 0 if it has no postings.
    """
    flags = _flags()
    counts = [F.count_if(F.coalesce(c, F.lit(False))).alias(f"n{i}") for i, (_, _, c) in enumerate(flags)]
    each = files.select(F.col("file_name").alias("source_file")).distinct()
    each = each.join(raw.groupBy("source_file").agg(*counts), "source_file", "left").fillna(0)
    rows = [
        F.struct(F.lit(r).alias("report"), F.lit(label).alias("label"), F.col(f"n{i}").alias("postings"))
        for i, (r, label, _) in enumerate(flags)
    ]
    found = each.select("source_file", F.inline(F.array(*rows))).withColumn("pay", F.lit(None).cast("double"))
    curated = curate(raw, keep=("source_file",))
    for report, key in (("salary_by_title", "title_category"), ("top_companies", "company")):
        grouped = curated.groupBy("source_file", F.lit(report).alias("report"), F.col(key).alias("label"))
        found = found.unionByName(grouped.agg(F.count(F.lit(1)).alias("postings"), F.sum("avg_salary_yearly").alias("pay")))
    return found


def reports(totals: DataFrame) -> DataFrame:
    """(report, label, postings, value) of all five reports."""
    sums = totals.groupBy("report", "label").agg(F.sum("postings").alias("postings"), F.sum("pay").alias("pay"))
    counted = sums.filter("pay IS NULL")
    whole = counted.groupBy("report").agg(F.sum("postings").alias("all"))
    share = F.when(F.col("report") != "watchlist_counts", percent(F.col("postings"), F.col("all")))
    counted = counted.join(whole, "report").select("report", "label", "postings", share.alias("value"))
    paid = sums.filter("pay IS NOT NULL").select(
        "report", "label", F.lit(None).cast("long").alias("postings"), (F.col("pay") / F.col("postings")).alias("value")
    )
    titles, companies = paid.filter("report = 'salary_by_title'"), paid.filter("report = 'top_companies'")
    return counted.unionByName(titles).unionByName(companies.orderBy(F.desc("value"), "label").limit(TOP_COMPANIES))
