"""Landing files, scraper CSV and the CSV export, checked against Python's own codecs."""

from __future__ import annotations

import csv
import io
import json
import math

import pandas as pd
from pyspark.sql import functions as F

from jobframe.plans import landing as plans
from jobframe.plans.reports import curated
from jobframe.schema import POSTING_FIELDS
from jobframe.sources import scrape_csv

AMOUNTS = ("min_amount", "max_amount")


def classify_line(text: str):
    """Classify one landing line independently, with Python's json module."""
    if text.strip(" \t\n\r\x0b\x0c") == "":
        return "blank", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad", None
    if not isinstance(obj, dict):
        return "bad", None
    row = {}
    for f in POSTING_FIELDS:
        v = obj.get(f)
        if v is None:
            row[f] = None
        elif f in AMOUNTS:
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                return "bad", None
            row[f] = float(v)
        elif f == "is_remote":
            if not isinstance(v, bool):
                return "bad", None
            row[f] = v
        else:
            row[f] = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return "valid", row


def _lines(tables_dir):
    return pd.read_parquet(f"{tables_dir}/posting_lines.parquet")


def test_validation_matches_python_json(spark, sf001):
    expected = {}
    for fn, ln, text in _lines(sf001).itertuples(index=False):
        status, _ = classify_line(text)
        e = expected.setdefault(fn, {"lines": 0, "blank": 0, "valid": 0, "bad": 0, "first_bad": None})
        e["lines"] += 1
        e[status] += 1
        if status == "bad" and (e["first_bad"] is None or ln < e["first_bad"]):
            e["first_bad"] = ln
    got = {r.file_name: r for r in plans.validate_posting_files(spark, sf001).collect()}
    assert set(got) == set(expected)
    for fn, e in expected.items():
        g = got[fn]
        assert (g.lines, g.blank_lines, g.valid_lines, g.bad_lines, g.first_bad_line) == (
            e["lines"], e["blank"], e["valid"], e["bad"], e["first_bad"]
        )
        assert g.verdict == ("accept" if e["bad"] == 0 else "reject")


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float) and math.isnan(v):
            out.append("NaN")
        else:
            out.append(v)
    return repr(out)


def test_landing_rows_match_python_json(spark, sf001):
    expected = []
    for fn, _, text in _lines(sf001).itertuples(index=False):
        status, row = classify_line(text)
        if status == "valid":
            expected.append([row[f] for f in POSTING_FIELDS] + [fn])
    got = [list(r) for r in plans.land_posting_files(spark, sf001).collect()]
    assert sorted(map(_key, got)) == sorted(map(_key, expected))


def _held(spark, store):
    """What any Parquet reader sees in the raw table."""
    return sorted((r.source_file, r.job_url) for r in spark.read.parquet(f"{store}/postings").collect())


def _python_csv(tables_dir):
    rows = []
    for fn, body in pd.read_parquet(f"{tables_dir}/scrape_files.parquet").itertuples(index=False):
        rd = csv.reader(io.StringIO(body, newline=""), quoting=csv.QUOTE_NOTNULL, escapechar="\\", doublequote=True)
        header = next(rd)
        for rec in rd:
            if not rec:
                continue
            d = dict(zip(header, rec))
            out = [fn]
            for f in POSTING_FIELDS:
                v = d.get(f)
                if f in AMOUNTS:
                    v = float(v) if v not in (None, "") else None
                elif f == "is_remote":
                    v = {"True": True, "False": False}.get(v)
                out.append(v)
            rows.append(out)
    return rows


def test_scrape_csv_matches_python_csv(spark, sf001):
    got = [list(r) for r in plans.read_scrape_csv(spark, sf001).collect()]
    assert sorted(map(_key, got)) == sorted(map(_key, _python_csv(sf001)))


def test_fixture_csv_dialect(spark):
    # A made-up two-record export in the scraper's dialect.
    body = '"description","min_amount","is_remote"\n"say ""hi""\nnext",1.5,True\n"a\\\\b","",False\n'
    df = spark.createDataFrame([("f", body)], "file_name string, body string")
    rows = scrape_csv.decode_files(df).select("description", "min_amount", "is_remote").collect()
    assert [tuple(r) for r in rows] == [('say "hi"\nnext', 1.5, True), ("a\\b", None, False)]


def test_export_round_trip(spark, sf001, tmp_path):
    back = plans.export_postings_csv(spark, sf001, str(tmp_path / "csv"))
    orig = curated(spark, sf001)
    assert back.columns == orig.columns
    assert back.dtypes == orig.dtypes
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in orig.dtypes]
    a = orig.select(*norm)
    b = back.select(*norm)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_exports_are_read_record_by_record(spark, tmp_path):
    # Values made up to hold everything that the dialect must keep apart.
    texts = ['a "b", c\n\nd', "\\", '\\"', "", None, " x ", "\r\ny\r", '"', ",", "é\x00z", "#n", "\\\\n"]
    schema = "title string, is_remote boolean, avg_salary_yearly double"
    rows = [(t, None if i % 3 == 0 else i % 2 == 0, None if t is None else i / 3) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schema)
    scrape_csv.write_postings(df.repartition(3), f"{tmp_path}/csv")
    back = scrape_csv.read_postings(spark, f"{tmp_path}/csv", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    scrape_csv.write_postings(df.limit(0), f"{tmp_path}/none")
    assert scrape_csv.read_postings(spark, f"{tmp_path}/none", df.schema).isEmpty()
