"""Search alerts against a plain run over all postings in order, with a restart in between."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from jobframe.schema import RAW_SCHEMA
from jobframe.sources.tables import read_table
from jobframe.streaming import alerts


def plain(raw, requests):
    last, found = {}, set()
    for p in sorted(raw, key=lambda p: p.landed_at):
        for r in requests:
            text = f"{(p.title or '').lower()}\0{(p.description or '').lower()}"
            if p.site not in r.sites or r.search_term.strip().lower() not in text or r.location not in (None, p.location):
                continue
            if r.hours_old is not None:
                try:
                    day = dt.date.fromisoformat(p.date_posted or "")
                except ValueError:
                    continue
                if day < p.landed_at.date() - dt.timedelta(days=-(-r.hours_old // 24)):
                    continue
            key = (r.request_id, p.job_url)
            if key not in last or p.landed_at - last[key] >= dt.timedelta(days=30):
                last[key] = p.landed_at
                found.add((*key, p.landed_at))
    return found


def test_each_match_is_reported_once(spark, sf0001, tmp_path):
    requests = read_table(spark, sf0001, "search_requests")
    raw = read_table(spark, sf0001, "raw_postings").select(*RAW_SCHEMA.fieldNames())
    # The same URLs land again after 29, 30 and 75 days.
    again = [raw.withColumn("landed_at", F.col("landed_at") + F.expr(f"INTERVAL {d} DAYS")) for d in (29, 30, 75)]
    raw = raw.unionByName(again[0]).unionByName(again[1]).unionByName(again[2]).unionByName(raw)
    rows = raw.collect()
    times = sorted({r.landed_at for r in rows})
    root, out, checkpoint = (f"{tmp_path}/{n}" for n in ("raw", "out", "checkpoint"))
    for part in range(3):
        low, high = times[len(times) * part // 3], times[len(times) * (part + 1) // 3 - 1]
        raw.filter(F.col("landed_at").between(low, high)).write.mode("append").parquet(root)
        for _ in range(2):
            alerts.search_alerts_stream(spark, root, requests, out, checkpoint)
    found = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows, requests.collect())


def test_searches_and_urls_share_states(spark, tmp_path):
    # Made-up postings that all match one search.
    posted = spark.range(1500).selectExpr(
        "'board' AS site", "'Data Analyst' AS title", "concat('u', id) AS job_url", "timestamp'2024-05-01 10:00:00' AS landed_at"
    )
    empty = {f.name: F.lit(None).cast(f.dataType) for f in RAW_SCHEMA if f.name not in posted.columns}
    posted.withColumns(empty).select(*RAW_SCHEMA.fieldNames()).write.parquet(f"{tmp_path}/raw")
    requests = spark.sql("SELECT 1L AS request_id, array('board') AS sites, 'analyst' AS search_term, "
                         "CAST(NULL AS STRING) AS location, CAST(NULL AS DOUBLE) AS hours_old")
    query = alerts.search_alerts_stream(spark, f"{tmp_path}/raw", requests, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert spark.read.parquet(f"{tmp_path}/out").distinct().count() == 1500
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= alerts.BUCKETS
