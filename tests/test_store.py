"""Raw-store queries whose result leaves a choice among tied rows."""

from __future__ import annotations

import math

from jobframe.plans import store
from tests.compare import duckdb_rows


def _k(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def test_current_postings_takes_one_latest_row(spark, odd_dir):
    got = {r.job_url: r for r in store.current_postings(spark, odd_dir).collect()}
    _, rows = duckdb_rows(
        "SELECT job_url, landed_at, title, company, date_posted, min_amount, max_amount, is_remote FROM raw_postings",
        odd_dir,
    )
    by_url: dict = {}
    for r in rows:
        by_url.setdefault(r[0], []).append(r)
    assert set(got) == set(by_url)
    for url, versions in by_url.items():
        g = got[url]
        assert g.versions == len(versions)
        latest = max(v[1] for v in versions).replace(tzinfo=None)
        assert g.last_landed_at == latest
        candidates = {
            tuple(_k(x) for x in v[2:]) for v in versions if v[1].replace(tzinfo=None) == latest
        }
        picked = tuple(_k(x) for x in (g.title, g.company, g.date_posted, g.min_amount, g.max_amount, g.is_remote))
        assert picked in candidates
