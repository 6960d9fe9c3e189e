"""The watchlist of large employers and company-name matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Watched employers as (label, substrings of the company name), in report order.
WATCHLIST: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Facebook/Meta", ("facebook", "meta")),
    ("Apple", ("apple",)),
    ("Amazon", ("amazon",)),
    ("Netflix", ("netflix",)),
    ("Google", ("google",)),
)


def matches(company: Column, patterns: tuple[str, ...]) -> Column:
    """True when any pattern occurs anywhere in the company name, ignoring case.

    Null company gives null, which filters and counts treat as no match.
    """
    low = F.lower(company)
    cond = None
    for p in patterns:
        c = low.contains(p.lower())
        cond = c if cond is None else (cond | c)
    return cond


def matched_labels(company: Column, watchlist=WATCHLIST) -> Column:
    """Array of the labels whose patterns the company matches, in watchlist order."""
    parts = [F.when(matches(company, pats), F.lit(label)) for label, pats in watchlist]
    return F.filter(F.array(*parts), lambda x: x.isNotNull())
