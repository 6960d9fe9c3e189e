"""Alert the owners of saved searches to matching postings as they land.

The state holds, for each search and posting URL, when its last alert was
given.  It is checkpointed, so a restart neither repeats nor loses an alert,
and an alert is dropped from it once a new one may be given again.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from jobframe.operators.search import search_terms
from jobframe.functions.dates import iso_date, utc_date
from jobframe.streaming.jobs import finish, raw_stream

QUIET = dt.timedelta(days=30) // dt.timedelta(microseconds=1)
LATENESS = "1 day"
# Searches and URLs share so many states, as a call for each of them takes far longer than its work.
# A checkpoint holds for this number only.
BUCKETS = 1024


def matches(postings: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, job_url, landed_at) for every posting and each saved search that it meets."""
    wanted = search_terms(requests).select("request_id", "site", "term", F.col("location").alias("place"), "days")
    found = postings.join(wanted, "site").filter(
        (F.col("place").isNull() | (F.col("location") == F.col("place")))
        & (F.col("days").isNull() | (iso_date(F.col("date_posted")) >= F.date_sub(utc_date(F.col("landed_at")), F.col("days"))))
        # The texts are searched last, and only where the rest fits.
        & (F.contains(F.lower("title"), "term") | F.contains(F.lower("description"), "term")).eqNullSafe(True)
    )
    return found.select("request_id", "job_url", "landed_at")


def _alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The alerts of one bucket of searches and URLs; times are microseconds."""
    last = {(request, url): time for request, url, time in json.loads(state.get[0])} if state.exists else {}
    given = []
    if not state.hasTimedOut:
        rows = {row for b in batches for row in zip(*(b[c].tolist() for c in ("landed", "request_id", "job_url")), strict=True)}
        for landed, *match in sorted(rows, key=lambda row: row[0]):
            if (before := last.get(tuple(match))) is None or landed - before >= QUIET:
                last[tuple(match)] = landed
                given.append((*match, landed))
    watermark = state.getCurrentWatermarkMs()
    last = {match: time for match, time in last.items() if time + QUIET > watermark * 1000}
    if last:
        state.update((json.dumps([(*match, time) for match, time in last.items()]),))
        state.setTimeoutTimestamp(max((min(last.values()) + QUIET) // 1000, watermark) + 1)
    elif state.exists:
        state.remove()
    if given:
        yield pd.DataFrame(given, columns=["request_id", "job_url", "landed"])


def search_alerts_stream(
    spark: SparkSession, raw_dir: str, requests: DataFrame, out_dir: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Write (request_id, job_url, alerted_at) for each alert.

    A search gets no second alert for a URL until 30 days after the last, by
    the time of landing.  Postings should land in order; those over a day
    older than the newest one seen are dropped.
    """
    found = matches(raw_stream(spark, raw_dir).withWatermark("landed_at", LATENESS), requests)
    bucket = F.pmod(F.xxhash64("request_id", "job_url"), F.lit(BUCKETS))
    found = found.withColumns({"bucket": bucket, "landed": F.unix_micros("landed_at")})
    alerts = found.groupBy("bucket").applyInPandasWithState(
        _alerts,
        "request_id bigint, job_url string, landed bigint",
        "alerts string",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    ).select("request_id", "job_url", F.timestamp_micros("landed").alias("alerted_at"))
    return finish(alerts.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint, once)
