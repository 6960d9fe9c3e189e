"""Reports over the raw store and the curated table.

Count reports read the raw store (every landed row, repeats kept); salary
reports read curated rows.  Each report is one aggregate: counts come from
conditional aggregates in a single scan, and grouped means use Spark's
partial/final hash aggregation, which absorbs skewed group keys (a staffing
agency holding a tenth of the rows costs one partial row per task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobframe.functions import relevance, titles
from jobframe.functions.numbers import percent
from jobframe.functions.watchlist import WATCHLIST, matches


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _two_bucket_report(df: DataFrame, label_a: str, cond_a: Column, label_b: str) -> DataFrame:
    """Rows (label, postings, percent) for rows meeting ``cond_a`` and all others."""
    agg = df.agg(_count_if(cond_a).alias("a"), F.count(F.lit(1)).alias("total"))
    rows = agg.select(
        F.inline(
            F.array(
                F.struct(F.lit(label_a).alias("label"), F.col("a").alias("postings"), F.col("total").alias("total")),
                F.struct(
                    F.lit(label_b).alias("label"),
                    (F.col("total") - F.col("a")).alias("postings"),
                    F.col("total").alias("total"),
                ),
            )
        )
    )
    return rows.select("label", "postings", percent(F.col("postings"), F.col("total")).alias("percent"))


def remote_split(raw: DataFrame) -> DataFrame:
    """'Remote Jobs' (is_remote true) against 'Non-Remote Jobs' (false or null), with shares."""
    return _two_bucket_report(raw, "Remote Jobs", F.col("is_remote").eqNullSafe(True), "Non-Remote Jobs")


def relevant_share(raw: DataFrame) -> DataFrame:
    """'Relevant Jobs' against 'Other Jobs', with shares."""
    cond = relevance.is_relevant(F.col("job_type"), F.col("interval"), F.col("min_amount"))
    return _two_bucket_report(raw, "Relevant Jobs", cond, "Other Jobs")


def watchlist_counts(raw: DataFrame, watchlist=WATCHLIST) -> DataFrame:
    """One row per watched employer (position, label, postings), zero counts included."""
    aggs = [_count_if(matches(F.col("company"), pats)).alias(f"n{i}") for i, (_, pats) in enumerate(watchlist)]
    agg = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(label).alias("label"),
                F.col(f"n{i}").alias("postings"),
            )
            for i, (label, _) in enumerate(watchlist)
        ]
    )
    return agg.select(F.inline(rows))


def watchlist_salary(curated: DataFrame, watchlist=WATCHLIST) -> DataFrame:
    """Per watched employer: matching curated rows and their mean salary (null when none)."""
    aggs = []
    for i, (_, pats) in enumerate(watchlist):
        m = F.coalesce(matches(F.col("company"), pats), F.lit(False))
        aggs.append(F.count_if(m).alias(f"n{i}"))
        aggs.append(F.avg(F.when(m, F.col("avg_salary_yearly"))).alias(f"s{i}"))
    agg = curated.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(label).alias("label"),
                F.col(f"n{i}").alias("postings"),
                F.col(f"s{i}").alias("average_salary"),
            )
            for i, (label, _) in enumerate(watchlist)
        ]
    )
    return agg.select(F.inline(rows))


def salary_by(curated: DataFrame, *keys: str, with_count: bool = True) -> DataFrame:
    """Mean curated salary (and row count) per group of ``keys``."""
    aggs = []
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("postings"))
    aggs.append(F.avg("avg_salary_yearly").alias("average_salary"))
    return curated.groupBy(*keys).agg(*aggs)


def salary_by_title(curated: DataFrame) -> DataFrame:
    """Mean salary per title category, highest first."""
    return (
        salary_by(curated, "title_category", with_count=False)
        .orderBy(F.col("average_salary").desc(), F.col("title_category"))
    )


def top_companies(curated: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` companies with the highest mean salary (a bounded top-k)."""
    return (
        salary_by(curated, "company", with_count=False)
        .orderBy(F.col("average_salary").desc(), F.col("company"))
        .limit(k)
    )


def salary_by_modality(curated: DataFrame) -> DataFrame:
    return salary_by(curated, "is_remote").select("is_remote", "postings", "average_salary")


def relevant_postings(raw: DataFrame) -> DataFrame:
    cond = relevance.is_relevant(F.col("job_type"), F.col("interval"), F.col("min_amount"))
    return raw.filter(cond).select("job_url", "company", "title", "interval", "min_amount", "source_file")


def relevant_share_by_site(raw: DataFrame) -> DataFrame:
    cond = relevance.is_relevant(F.col("job_type"), F.col("interval"), F.col("min_amount"))
    agg = raw.groupBy("site").agg(F.count(F.lit(1)).alias("postings"), F.count_if(cond).alias("relevant"))
    return agg.withColumn("percent", percent(F.col("relevant"), F.col("postings")))


def remote_split_by_title_category(raw: DataFrame) -> DataFrame:
    remote = F.col("is_remote").eqNullSafe(True)
    agg = raw.groupBy(titles.title_category(F.col("title")).alias("title_category")).agg(
        F.count_if(remote).alias("remote"), F.count(F.lit(1)).alias("total")
    )
    return agg.select(
        "title_category",
        "remote",
        (F.col("total") - F.col("remote")).alias("non_remote"),
        percent(F.col("remote"), F.col("total")).alias("remote_percent"),
    )


def company_posting_counts(raw: DataFrame) -> DataFrame:
    """Rows and distinct URLs per company, with the company's share of all raw rows.

    The denominator is one number (the raw row count, answered from Parquet
    footers), passed to the grouped rows as a literal.
    """
    all_rows = raw.count()
    per = (
        raw.filter(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("postings"), F.count_distinct("job_url").alias("distinct_urls"))
    )
    return per.select(
        "company", "postings", "distinct_urls", (F.col("postings") / F.lit(float(all_rows))).alias("share")
    )


def classify_titles(raw: DataFrame) -> DataFrame:
    """One row per distinct raw title (nulls form one row) with its count and rules."""
    return raw.groupBy("title").agg(F.count(F.lit(1)).alias("postings")).select(
        "title",
        "postings",
        titles.is_senior(F.col("title")).alias("is_senior"),
        titles.title_category(F.col("title")).alias("title_category"),
    )


def senior_share_by_company(curated: DataFrame) -> DataFrame:
    return (
        curated.groupBy("company")
        .agg(F.count(F.lit(1)).alias("postings"), F.sum("is_senior").cast("long").alias("senior_postings"))
        .withColumn("senior_share", F.col("senior_postings") / F.col("postings"))
    )


def remote_salary_gap_by_category(curated: DataFrame) -> DataFrame:
    remote = F.col("is_remote")
    agg = curated.groupBy("title_category").agg(
        F.count_if(remote).alias("remote_postings"),
        F.avg(F.when(remote, F.col("avg_salary_yearly"))).alias("remote_mean"),
        F.count_if(~remote).alias("other_postings"),
        F.avg(F.when(~remote, F.col("avg_salary_yearly"))).alias("other_mean"),
    )
    return agg.withColumn("ratio", F.try_divide(F.col("remote_mean"), F.col("other_mean")))


def salary_vs_category_mean(curated: DataFrame) -> DataFrame:
    """Each curated row beside its category's mean.

    The category means are a grouped aggregate joined back on the category:
    the aggregate has one row per category, so the join is broadcast instead
    of sorting every posting of a large category into one window partition.
    """
    means = curated.groupBy("title_category").agg(F.avg("avg_salary_yearly").alias("category_mean"))
    return curated.join(F.broadcast(means), "title_category").select(
        "company",
        "title",
        "title_category",
        "avg_salary_yearly",
        "category_mean",
        (F.col("avg_salary_yearly") - F.col("category_mean")).alias("deviation"),
    )


def company_rank_within_category(curated: DataFrame, min_postings: int = 3, k: int = 5) -> DataFrame:
    """Top companies by mean salary within each category (rank with ties, rank <= k)."""
    agg = (
        curated.groupBy("title_category", "company")
        .agg(F.count(F.lit(1)).alias("postings"), F.avg("avg_salary_yearly").alias("average_salary"))
        .filter(F.col("postings") >= min_postings)
    )
    w = Window.partitionBy("title_category").orderBy(F.col("average_salary").desc())
    return agg.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)


def salary_histogram(curated: DataFrame, width: float = 10000.0) -> DataFrame:
    """Postings per range of salaries, named by its start; infinite salaries are counted under null."""
    finite = F.when(F.abs("avg_salary_yearly") < float("inf"), F.col("avg_salary_yearly"))
    bucket = (F.floor(finite / F.lit(width)) * F.lit(int(width))).cast("long")
    return curated.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("postings"))


def pay_coverage_by_site(raw: DataFrame) -> DataFrame:
    lo = F.col("min_amount").isNotNull() & ~F.isnan("min_amount")
    hi = F.col("max_amount").isNotNull() & ~F.isnan("max_amount")
    return raw.groupBy("site").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(lo & hi).alias("full_range"),
        F.count_if(lo != hi).alias("one_sided"),
        F.count_if(~lo & ~hi).alias("no_pay"),
    )


def hourly_rule_audit(raw: DataFrame, threshold: float = 1000.0) -> DataFrame:
    lo = F.nanvl(F.col("min_amount"), F.lit(None).cast("double"))
    hi = F.nanvl(F.col("max_amount"), F.lit(None).cast("double"))
    below = F.coalesce((lo < threshold) | (hi < threshold), F.lit(False))
    hourly_iv = F.coalesce(F.col("interval") == F.lit("hourly"), F.lit(False))
    return raw.groupBy("interval").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(lo.isNotNull() | hi.isNotNull()).alias("with_pay"),
        F.count_if(below | hourly_iv).alias("treated_hourly"),
        F.count_if(below & ~hourly_iv).alias("below_threshold"),
    )
