"""Title rules: seniority flag and role category."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substring that marks a senior role; 'Sr.' deliberately does not count.
SENIOR_KEYWORD = "senior"

# Role categories as (substring of the lower-cased title, category), tested in
# this order; the first hit wins, so 'Engineer / Scientist' is a Scientist.
TITLE_CATEGORIES: tuple[tuple[str, str], ...] = (
    ("scientist", "Scientist"),
    ("engineer", "Engineer"),
    ("developer", "Developer"),
    ("analyst", "Analyst"),
)
OTHER_CATEGORY = "Other"


def is_senior(title: Column, keyword: str = SENIOR_KEYWORD) -> Column:
    """1 if the lower-cased title contains the keyword, else 0 (null title gives 0)."""
    return F.when(F.lower(title).contains(keyword), F.lit(1)).otherwise(F.lit(0)).cast("int")


def title_category(
    title: Column,
    rules: tuple[tuple[str, str], ...] = TITLE_CATEGORIES,
    default: str = OTHER_CATEGORY,
) -> Column:
    """The first category whose keyword the lower-cased title contains, else ``default``."""
    low = F.lower(title)
    expr = None
    for keyword, label in rules:
        cond = low.contains(keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
