"""Report queries over the raw store and the curated postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobframe.operators import curate as cur
from jobframe.operators import reports as rep
from jobframe.sources.tables import raw_postings


def curated(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Curated rows derived from the raw store (lazy; nothing is written)."""
    return cur.curate(raw_postings(spark, tables_dir), keep=keep)


def remote_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.remote_split(raw_postings(spark, tables_dir))


def watchlist_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.watchlist_counts(raw_postings(spark, tables_dir))


def relevant_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.relevant_share(raw_postings(spark, tables_dir))


def salary_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.salary_by_title(curated(spark, tables_dir))


def top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_companies(curated(spark, tables_dir))


def salary_by_modality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.salary_by_modality(curated(spark, tables_dir))


def salary_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.salary_by(curated(spark, tables_dir, keep=("site",)), "site")


def salary_by_title_and_seniority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.salary_by(curated(spark, tables_dir), "title_category", "is_senior")


def salary_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.salary_by(curated(spark, tables_dir), "location")


def salary_by_job_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.salary_by(curated(spark, tables_dir), "job_type")


def watchlist_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.watchlist_salary(curated(spark, tables_dir))


def relevant_share_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.relevant_share_by_site(raw_postings(spark, tables_dir))


def relevant_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.relevant_postings(raw_postings(spark, tables_dir))


def remote_split_by_title_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.remote_split_by_title_category(raw_postings(spark, tables_dir))


def company_posting_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.company_posting_counts(raw_postings(spark, tables_dir))


def classify_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.classify_titles(raw_postings(spark, tables_dir))


def senior_share_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.senior_share_by_company(curated(spark, tables_dir))


def remote_salary_gap_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.remote_salary_gap_by_category(curated(spark, tables_dir))


def salary_vs_category_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.salary_vs_category_mean(curated(spark, tables_dir))


def company_rank_within_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.company_rank_within_category(curated(spark, tables_dir))


def salary_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.salary_histogram(curated(spark, tables_dir))


def pay_coverage_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.pay_coverage_by_site(raw_postings(spark, tables_dir))


def hourly_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.hourly_rule_audit(raw_postings(spark, tables_dir))


def preview_postings(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A quick look at ``n`` curated rows (a bounded preview, not a report)."""
    return curated(spark, tables_dir).select("title", "company", "title_category", "avg_salary_yearly").limit(n)


def annualize_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = cur.with_curation_columns(raw_postings(spark, tables_dir))
    return df.select(
        "job_url", "interval", "min_amount", "max_amount", "is_hourly", "min_yearly", "max_yearly", "avg_salary_yearly"
    )


def curation_drop_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row's first failed curation rule, counted; all four reasons always appear."""
    df = cur.with_curation_columns(raw_postings(spark, tables_dir)).select(cur.drop_reason().alias("reason"))
    agg = df.agg(*[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in cur.DROP_REASONS])
    rows = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("postings")) for r in cur.DROP_REASONS])
    return agg.select(F.inline(rows))


def pay_range_width_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = cur.with_curation_columns(raw_postings(spark, tables_dir)).filter(cur.keep_condition())
    width = F.col("max_yearly") - F.col("min_yearly")
    return df.groupBy("title_category").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg(width).alias("mean_width"),
        F.min(width).alias("min_width"),
        F.max(width).alias("max_width"),
    )


def monthly_salary_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    from jobframe.functions.dates import iso_date

    df = curated(spark, tables_dir).filter(iso_date(F.col("date_posted")).isNotNull())
    return rep.salary_by(df.withColumn("month", F.substring("date_posted", 1, 7)), "month", "title_category")


def curate_postings(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the curated table as Parquet (replacing any previous one) and return it.

    ``out_path`` is the curated table's folder; by default a new one under the
    shared checkpoint folder.
    """
    from jobframe.plans.pipeline import write_curated
    from jobframe.session import work_dir

    out_path = out_path or work_dir(spark, "curated")
    write_curated(curated(spark, tables_dir), out_path)
    return spark.read.parquet(out_path)
