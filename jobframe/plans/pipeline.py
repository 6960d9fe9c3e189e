"""The whole job in one call: land, curate, report, train.

``run_pipeline`` appends the landing files to the raw store, overwrites the
curated Parquet table, writes the five report tables, trains the linear and
forest models and writes their metric lines.  Reports read the stored tables
(the count reports the raw store, the salary reports the curated table), so
they scan only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobframe.operators import curate as cur
from jobframe.operators import models as m
from jobframe.operators import reports as rep
from jobframe.sources import raw_store
from jobframe.sources.tables import with_row_key

REPORT_SCHEMA = "report string, label string, postings bigint, value double"


def write_curated(curated: DataFrame, path: str) -> None:
    """Replace the curated table."""
    curated.write.mode("overwrite").parquet(path)


def run_pipeline(spark: SparkSession, lines: DataFrame, store: str, out_dir: str) -> DataFrame:
    """Run every step; return the five reports as (report, label, postings, value) rows."""
    out_dir = out_dir.rstrip("/")
    raw_store.land(spark, lines, store)
    raw = raw_store.read_postings(spark, store)

    # The row key splits the rows for the models without regard to their values.
    curated_path = f"{out_dir}/curated"
    write_curated(cur.curate(with_row_key(raw), keep=("row_key",)), curated_path)
    curated = spark.read.parquet(curated_path)

    reports = {
        "remote_split": rep.remote_split(raw).select(
            F.lit("remote_split").alias("report"), "label", "postings", F.col("percent").alias("value")
        ),
        "watchlist_counts": rep.watchlist_counts(raw).select(
            F.lit("watchlist_counts").alias("report"), "label", "postings", F.lit(None).cast("double").alias("value")
        ),
        "relevant_share": rep.relevant_share(raw).select(
            F.lit("relevant_share").alias("report"), "label", "postings", F.col("percent").alias("value")
        ),
        "salary_by_title": rep.salary_by_title(curated).select(
            F.lit("salary_by_title").alias("report"),
            F.col("title_category").alias("label"),
            F.lit(None).cast("long").alias("postings"),
            F.col("average_salary").alias("value"),
        ),
        "top_companies": rep.top_companies(curated).select(
            F.lit("top_companies").alias("report"),
            F.col("company").alias("label"),
            F.lit(None).cast("long").alias("postings"),
            F.col("average_salary").alias("value"),
        ),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/reports/{name}")

    fs = m.build_features(curated)
    for name, file_name in (("linear_regression", "slr_model_evaluation.txt"), ("random_forest", "rf_model_evaluation.txt")):
        line = m.evaluate(spark, name, fs).first().line
        m.write_metric_line(spark, line, f"{out_dir}/{file_name}")

    result = None
    for name in reports:
        part = spark.read.parquet(f"{out_dir}/reports/{name}")
        result = part if result is None else result.unionByName(part)
    return result
