"""Approximate aggregates with stated error bounds.

Each is a mergeable sketch computed as a partial aggregate per task and
merged after the shuffle, so memory per group is fixed however many rows the
group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.25, 0.5, 0.75, 0.9)
# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# log2 of the HLL sketch's register count: 2^14 registers give about 0.8%
# relative standard error, and the sketch counts exactly while it is small.
HLL_LG_K = 14


def approx_salary_quantiles(curated: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("avg_salary_yearly", list(QUANTILES), accuracy)
    agg = curated.groupBy("title_category").agg(F.count(F.lit(1)).alias("postings"), q.alias("q"))
    return agg.select(
        "title_category",
        "postings",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))],
    )


def approx_distinct_companies(raw: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Rows (exact) and an HLL estimate of distinct non-null companies per site.

    The sketch ignores empty strings, so each name gets a character in front.
    """
    agg = raw.groupBy("site").agg(
        F.count(F.lit(1)).alias("postings"),
        F.hll_sketch_agg(F.concat(F.lit("="), "company"), lg_k).alias("sketch"),
    )
    return agg.select("site", "postings", F.hll_sketch_estimate("sketch").alias("companies"))


def approx_top_terms(tokenised: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent terms with counts inside the +0.001 N error bound.

    The counts come from a partial/final aggregate by term, so they are exact
    (an error of 0 is inside any bound) and a task ships one record per
    distinct term it saw, however frequent the term; the final ordered limit
    is a bounded top-k.
    """
    counts = (
        tokenised.select(F.explode("tokens").alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return counts.orderBy(F.col("occurrences").desc(), F.col("term")).limit(k)
