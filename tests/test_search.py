"""Saved searches, alias groups and the connected-components operator."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata

import pandas as pd

from jobframe.operators import search as srch
from jobframe.operators.components import component_roots

CANDIDATES_SQL = """
WITH req AS (
  SELECT request_id, unnest(list_distinct(sites)) AS site, lower(trim(search_term, ' \t\n\r')) AS term,
    location AS loc, results_wanted, hours_old,
    CASE WHEN hours_old IS NOT NULL
         THEN (timezone('UTC', as_of)::DATE - CAST(ceil(hours_old / 24.0) AS INTEGER)) END AS earliest
  FROM search_requests),
p AS (
  SELECT site, job_url, title, description, location,
    CASE WHEN regexp_full_match(date_posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(date_posted, '%Y-%m-%d')::DATE END AS day
  FROM raw_postings)
SELECT r.request_id, r.site, p.job_url, max(p.day) AS day, any_value(r.results_wanted) AS k
FROM req r JOIN p ON p.site = r.site
WHERE (contains(lower(p.title), r.term) OR contains(lower(p.description), r.term))
  AND (r.loc IS NULL OR p.location = r.loc)
  AND (r.earliest IS NULL OR p.day >= r.earliest)
GROUP BY 1, 2, 3
"""


def test_many_searches_find_what_each_finds_alone(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/raw_postings.parquet")
    texts = [t.lower() for r in raw.select("title", "description").limit(60).collect() for t in r if t]
    terms = {t[i : i + 3 + i % 9].strip() for t in texts for i in range(0, min(len(t), 400), 13)}
    terms |= {"", "no such words", "e", "en", "engineer", "İ", "日本"}
    known = spark.createDataFrame([(t,) for t in terms], "term string")
    posts = raw.selectExpr("job_url", "landed_at", "lower(title) AS _title", "lower(description) AS _description").distinct()
    odd = [("u1", "", None), ("u2", None, None), ("u3", "İx日本", "en"), ("u4", "engi", "neer")]
    posts = posts.unionByName(spark.createDataFrame(odd, "job_url string, _title string, _description string"), True)
    want = posts.join(known, (posts._title.contains(known.term) | posts._description.contains(known.term)))
    want = want.select("job_url", "landed_at", "term")
    assert len(terms) > 500 and want.count() > 10_000
    for at_once in (100_000, 300):
        got = srch.with_terms(posts, known, at_once)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert srch.with_terms(posts, known.limit(0)).isEmpty()


def _union_find_groups(raw: pd.DataFrame) -> dict[str, tuple[str, int, int]]:
    named = raw[raw.company.notna() & (raw.company != "")]
    names = sorted(set(named.company))
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_key: dict = {}
    for n in names:
        k = " ".join(unicodedata.normalize("NFC", n).split()).casefold()
        if k in first_by_key:
            union(n, first_by_key[k])
        else:
            first_by_key[k] = n
    first_by_url: dict = {}
    for n, u in zip(named.company, named.company_url):
        if u is None or (isinstance(u, float) and math.isnan(u)):
            continue
        if u in first_by_url:
            union(n, first_by_url[u])
        else:
            first_by_url[u] = n
    rows = named.company.value_counts().to_dict()
    comp: dict = {}
    for n in names:
        comp.setdefault(find(n), []).append(n)
    out = {}
    for members in comp.values():
        root = min(members)
        total = sum(rows[m] for m in members)
        for m in members:
            out[m] = (root, len(members), total)
    return out


def test_components_on_a_long_chain(spark):
    n = 200
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n)], "a string, b string")
    roots = {r.node: r.root for r in component_roots(edges).collect()}
    assert len(roots) == n + 1 and set(roots.values()) == {"n0000"}
