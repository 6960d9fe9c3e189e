"""Relevance: full-time postings with high stated pay."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum stated pay per interval for a full-time posting to be relevant.
RELEVANT_JOB_TYPE = "fulltime"
RELEVANT_MINIMUMS: tuple[tuple[str, float], ...] = (("yearly", 100000.0), ("hourly", 50.0))


def is_relevant(
    job_type: Column,
    interval: Column,
    min_amount: Column,
    job_type_value: str = RELEVANT_JOB_TYPE,
    minimums=RELEVANT_MINIMUMS,
) -> Column:
    """Relevance by stated interval and raw lower bound; never null.

    Uses the raw amount, not converted pay.  Null or NaN amounts and null job
    types are never relevant.
    """
    amount = F.nanvl(min_amount, F.lit(None).cast("double"))
    pay = None
    for iv, low in minimums:
        c = (interval == F.lit(iv)) & (amount >= F.lit(low))
        pay = c if pay is None else (pay | c)
    return F.coalesce((job_type == F.lit(job_type_value)) & pay, F.lit(False))
