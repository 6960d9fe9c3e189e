"""Curation: raw postings to the curated table.

One narrow stage (project and filter) with no shuffle: clean and annualise the
pay, drop unusable and blocklisted rows, derive seniority and role category,
and fill defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobframe.functions import pay, titles
from jobframe.schema import CURATED_COLUMNS

# Employers removed from the curated table as outliers (exact, case-sensitive).
BLOCKED_COMPANIES: tuple[str, ...] = ("Prophecy Games", "Exhibit Experience", "Trucadence LLC")

# Values that replace nulls in the curated table.
DEFAULTS: dict[str, object] = {
    "is_remote": False,
    "date_posted": "2024-02-10",
    "job_type": "fulltime",
    "location": "San Francisco, CA",
    "num_urgent_words": "0",
}

DROP_REASONS: tuple[str, ...] = ("missing_salary", "missing_description", "blocked_company", "kept")


def salary_present(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def company_allowed(company: Column, blocked: tuple[str, ...] = BLOCKED_COMPANIES) -> Column:
    """False for a null company or a blocked name; never null."""
    return F.coalesce(~company.isin(list(blocked)), F.lit(False))


def with_curation_columns(
    raw: DataFrame,
    threshold: float = pay.HOURLY_THRESHOLD,
    hours_per_year: int = pay.HOURS_PER_YEAR,
) -> DataFrame:
    """Raw rows with the yearly pay columns, seniority and category added (no rows dropped)."""
    df = pay.with_yearly_pay(raw, threshold, hours_per_year)
    return df.withColumns(
        {
            "is_senior": titles.is_senior(F.col("title")),
            "title_category": titles.title_category(F.col("title")),
        }
    )


def keep_condition(blocked: tuple[str, ...] = BLOCKED_COMPANIES) -> Column:
    """The rows curation keeps, over the output of ``with_curation_columns``."""
    return (
        salary_present(F.col("avg_salary_yearly"))
        & F.col("description").isNotNull()
        & company_allowed(F.col("company"), blocked)
    )


def drop_reason(blocked: tuple[str, ...] = BLOCKED_COMPANIES) -> Column:
    """The first curation rule a row fails, or 'kept'."""
    return (
        F.when(~salary_present(F.col("avg_salary_yearly")), F.lit("missing_salary"))
        .when(F.col("description").isNull(), F.lit("missing_description"))
        .when(~company_allowed(F.col("company"), blocked), F.lit("blocked_company"))
        .otherwise(F.lit("kept"))
    )


def fill_defaults(df: DataFrame, defaults: dict[str, object] = DEFAULTS) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def curate(
    raw: DataFrame,
    blocked: tuple[str, ...] = BLOCKED_COMPANIES,
    defaults: dict[str, object] = DEFAULTS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The curated table: one row per kept raw row, repeats kept.

    ``keep`` names extra raw columns to carry through (for example ``site``).
    """
    df = with_curation_columns(raw).filter(keep_condition(blocked))
    df = fill_defaults(df, defaults)
    return df.select(*keep, *CURATED_COLUMNS)
