"""Pay rules: clean amounts, the hourly test and the yearly midpoint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working hours in a year (40 hours a week, 52 weeks) and the amount below
# which a pay bound is taken to be an hourly rate.
HOURS_PER_YEAR = 40 * 52
HOURLY_THRESHOLD = 1000.0


def clean_amount(c: Column | str) -> Column:
    """The amount as double, with NaN turned into null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def is_hourly(
    min_amount: Column,
    max_amount: Column,
    interval: Column,
    threshold: float = HOURLY_THRESHOLD,
) -> Column:
    """True when either bound is below the threshold or the interval is 'hourly'.

    The rule is deliberately crude: a low bound marks the whole range as hourly
    even when the interval says 'yearly'; monthly, weekly and daily pay is left
    as it is.  Null and NaN bounds never count as below the threshold, and the
    result is never null.
    """
    return F.coalesce(
        (min_amount < F.lit(threshold)) | (max_amount < F.lit(threshold)) | (interval == F.lit("hourly")),
        F.lit(False),
    )


def to_yearly(amount: Column, hourly: Column, hours_per_year: int = HOURS_PER_YEAR) -> Column:
    """The amount times the yearly hours when ``hourly``, else unchanged."""
    return F.when(hourly, amount * F.lit(float(hours_per_year))).otherwise(amount)


def midpoint(low: Column, high: Column) -> Column:
    """(low + high) / 2; null when either bound is null."""
    return (low + high) / F.lit(2.0)


def with_yearly_pay(
    df,
    threshold: float = HOURLY_THRESHOLD,
    hours_per_year: int = HOURS_PER_YEAR,
):
    """Add clean amounts, ``is_hourly``, ``min_yearly``, ``max_yearly`` and ``avg_salary_yearly``."""
    lo = clean_amount("min_amount")
    hi = clean_amount("max_amount")
    df = df.withColumns({"min_amount": lo, "max_amount": hi})
    df = df.withColumn("is_hourly", is_hourly(F.col("min_amount"), F.col("max_amount"), F.col("interval"), threshold))
    df = df.withColumns(
        {
            "min_yearly": to_yearly(F.col("min_amount"), F.col("is_hourly"), hours_per_year),
            "max_yearly": to_yearly(F.col("max_amount"), F.col("is_hourly"), hours_per_year),
        }
    )
    return df.withColumn("avg_salary_yearly", midpoint(F.col("min_yearly"), F.col("max_yearly")))


def has_value(c: Column) -> Column:
    """True for a non-null, non-NaN number."""
    return c.isNotNull() & ~F.isnan(c)
