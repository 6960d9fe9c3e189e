"""Values that landing accepts and reports must take."""

from __future__ import annotations

from jobframe.operators.dedupe import cross_board_duplicates
from jobframe.operators.reports import salary_histogram


def test_infinite_salaries_have_a_bucket_of_their_own(spark):
    df = spark.createDataFrame([(float("inf"),), (float("-inf"),), (12_000.0,)], "avg_salary_yearly double")
    assert {tuple(r) for r in salary_histogram(df).collect()} == {(None, 2), (10_000, 1)}


def test_outer_white_space_does_not_tell_jobs_apart(spark):
    # Made-up postings of one job on two boards.
    rows = [("a", "Acme\t", " Data  Engineer", "X"), ("b", "acme", "data  engineer\n", "x ")]
    (row,) = cross_board_duplicates(spark.createDataFrame(rows, "site string, company string, title string, location string")).collect()
    assert row.sites == ["a", "b"] and row.company_key == "acme" and row.title_key == "data  engineer"
