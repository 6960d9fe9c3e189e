"""Pay checks, percentages and landing rules on small rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from jobframe.functions.text import tokens
from jobframe.operators import approx, features, search
from jobframe.operators.curate import curate
from jobframe.schema import RAW_SCHEMA
from jobframe.sources.tables import keyed_postings


def postings(spark, *rows):
    """Made-up postings; fields that a row leaves out are null."""
    base = {"job_url": "u", "site": "indeed", "source_file": "f", "landed_at": dt.datetime(2024, 1, 1), "description": "d"}
    return spark.createDataFrame([tuple({**base, **r}.get(f.name) for f in RAW_SCHEMA) for r in rows], RAW_SCHEMA)


def test_tokens_keep_spaces_before_a_unicode_line_end(spark):
    df = spark.createDataFrame([("abc   \u2028",)], "t string")
    assert df.select(tokens(F.col("t"))).first()[0] == ["abc", "", "", "\u2028"]


def test_the_empty_company_is_counted(spark):
    df = postings(spark, {"company": ""}, {"company": "A"}, {"company": None})
    assert approx.approx_distinct_companies(df).first().companies == 2


def test_search_reports_an_invalid_date_as_it_is(spark):
    df = postings(spark, {"title": "Data", "date_posted": "soon"})
    wish = spark.createDataFrame(
        [(1, ["indeed"], "data", None, 5, None, dt.datetime(2024, 1, 2))],
        "request_id long, sites array<string>, search_term string, location string, results_wanted int, hours_old int, as_of timestamp",
    )
    assert search.search_postings(df, wish).first().date_posted == "soon"


def test_split_does_not_depend_on_partitions(spark, sf0001):
    rows = features.with_split(curate(keyed_postings(spark, sf0001), keep=("row_key",)))
    spread = features.with_split(curate(keyed_postings(spark, sf0001).repartition(7), keep=("row_key",)))
    key = lambda df: sorted((r.row_key, r.split) for r in df.select("row_key", "split").collect())
    assert key(rows) == key(spread)
