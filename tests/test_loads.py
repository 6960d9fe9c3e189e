"""What loads do to the raw store and to reports, against plain Python."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from jobframe.operators import reports
from jobframe.operators.curate import curate
from jobframe.plans import landing
from jobframe.schema import AMOUNT_FIELDS, POSTING_FIELDS
from tests.test_sources import _key, classify_line

KINDS = {str: "string", bool: "boolean", int: "number", float: "number", list: "array", dict: "object", type(None): "null"}


def accepted(field, kind):
    if field not in POSTING_FIELDS:
        return False
    wanted = "number" if field in AMOUNT_FIELDS else "boolean" if field == "is_remote" else kind
    return kind in (wanted, "null", "absent")


def plain_drift(lines):
    counts = Counter()
    for name, text_ in lines:
        try:
            row = json.loads(text_)
        except ValueError:
            continue
        if isinstance(row, dict):
            kinds = {f: KINDS[type(v)] for f, v in row.items()} | {f: "absent" for f in POSTING_FIELDS if f not in row}
            counts.update((name, f, k) for f, k in kinds.items())
    return {(*key, n, accepted(*key[1:])) for key, n in counts.items()}


def test_reconciled_files(spark, sf001):
    raw, lines, log = (pd.read_parquet(f"{sf001}/{t}.parquet") for t in ("raw_postings", "posting_lines", "batch_log"))
    given, held = defaultdict(Counter), defaultdict(Counter)
    for name, _, text_ in lines.itertuples(index=False):
        given[name]
        status, row = classify_line(text_)
        if status == "valid":
            given[name][_key([row[f] for f in POSTING_FIELDS])] += 1
    for row in spark.read.parquet(f"{sf001}/raw_postings.parquet").select("source_file", *POSTING_FIELDS).collect():
        held[row[0]][_key(row[1:])] += 1
    starts = {(r.file_name, r.started_at) for r in log.itertuples() if r.status == "committed"}
    want = set()
    for name in {*raw.source_file, *lines.file_name, *log.file_name}:
        stored = raw[raw.source_file == name]
        compared = (given[name].total(), (given[name] - held[name]).total(), (held[name] - given[name]).total()) if name in given else (None,) * 3
        open_rows = sum((name, t) not in starts for t in stored.landed_at)
        want.add((name, int(((log.file_name == name) & (log.status == "committed")).sum()), len(stored), open_rows, *compared))
    assert {tuple(r) for r in landing.reconcile_landed_files(spark, sf001).collect()} == want
