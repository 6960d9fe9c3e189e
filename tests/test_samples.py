"""Queries that return or use only some of the curated rows, which ones being open."""

from __future__ import annotations

from collections import Counter

import pytest

from jobframe.plans import reports

SHOWN = ("title", "company", "title_category", "avg_salary_yearly")


def test_preview_shows_curated_rows(spark, odd_dir):
    curated = Counter(tuple(r) for r in reports.curate_postings(spark, odd_dir).select(*SHOWN).collect())
    for n in (0, 5, 1_000_000):
        shown = Counter(tuple(r) for r in reports.preview_postings(spark, odd_dir, n).collect())
        assert shown.total() == min(n, curated.total()) and shown <= curated
