"""Saved job searches over the raw store, capped per board.

A request names boards, a term, a location and a maximum age, and wants the
newest ``results_wanted`` postings per board.  One automaton holds the terms
of all searches and finds those in a text in a single pass, so the work grows
with the postings and the matches, not with postings times searches.  The cap
is applied without sorting a board's candidates in one task:

1. candidates are counted per (request, board, day, hash bucket), a small
   aggregate;
2. a running count over that aggregate, newest day first, finds the cell
   where the cap is reached;
3. every candidate before that cell is kept as it is, and only the rows of
   the one boundary cell (a 1/1024 slice of one day) are ranked to fill the
   remaining places.

Ties at the cut (same day) are filled in hash order, which the search rules
leave open.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobframe.functions.dates import iso_date, utc_date
from jobframe.session import stored

HASH_BUCKETS = 1024
TERMS_AT_ONCE = 100_000


def search_terms(requests: DataFrame) -> DataFrame:
    """Each request once for each of its boards, with the lower-cased ``term`` and the age limit in ``days``."""
    return requests.withColumns(
        {
            "site": F.explode(F.array_distinct("sites")),
            "term": F.lower(F.regexp_replace("search_term", "^\\s+|\\s+$", "")),
            "days": F.ceil(F.col("hours_old") / F.lit(24.0)).cast("int"),
        }
    )


def with_terms(postings: DataFrame, terms: DataFrame, at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """Each row once for every ``term`` that its ``_title`` or ``_description`` contains.

    The texts are read once for every ``at_once`` different terms, which
    bounds the memory of the driver and of each task.  An empty term is in every text.
    """
    terms = terms.select("term").filter("term IS NOT NULL").distinct()
    passes = max(1, -(-terms.count() // at_once))

    def one_pass(number: int) -> DataFrame:
        words = [r.term for r in terms.filter(F.pmod(F.xxhash64("term"), F.lit(passes)) == number).collect()]

        @F.pandas_udf("array<string>")
        def found(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            automaton = Automaton()
            for word in filter(None, words):
                automaton.add_word(word, word)
            automaton.make_automaton()
            always = {""} & set(words)
            for columns in batches:
                rows = []
                for pair in zip(*columns, strict=True):
                    texts = [text for text in pair if text is not None]
                    hits = set(always) if texts else set()
                    if len(automaton):
                        hits.update(word for text in texts for _, word in automaton.iter(text))
                    rows.append(list(hits))
                yield pd.Series(rows, dtype=object)

        return postings.withColumn("term", F.explode(found("_title", "_description"))).drop("_title", "_description")

    return reduce(DataFrame.unionByName, map(one_pass, range(passes)))


def candidates(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, site, job_url, day, date_posted) for every matching posting, each URL once."""
    req = search_terms(requests).select(
        "request_id",
        "site",
        "term",
        F.col("location").alias("_location"),
        "results_wanted",
        F.date_sub(utc_date(F.col("as_of")), F.col("days")).alias("_earliest"),
    )
    posts = raw.select(
        "site",
        "job_url",
        "date_posted",
        iso_date(F.col("date_posted")).alias("day"),
        F.lower(F.col("title")).alias("_title"),
        F.lower(F.col("description")).alias("_description"),
        F.col("location").alias("_post_location"),
    )
    # Spark broadcasts the requests if their measured size allows it.
    joined = with_terms(posts, req).join(req, ["site", "term"]).filter(
        (F.col("_location").isNull() | (F.col("_post_location") == F.col("_location")))
        & (F.col("_earliest").isNull() | (F.col("day") >= F.col("_earliest")))
    )
    # Each URL counts once per request and board; keep its newest date.
    return joined.groupBy("request_id", "site", "job_url").agg(
        F.max(F.struct("day", "date_posted")).alias("d"),
        F.first("results_wanted").alias("results_wanted"),
    ).select("request_id", "site", "job_url", "d.day", "d.date_posted", "results_wanted")


def newest_per_group(cands: DataFrame, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Keep the ``results_wanted`` newest candidates of each (request_id, site)."""
    keys = ["request_id", "site"]
    c = cands.withColumn("_b", F.pmod(F.xxhash64("job_url"), F.lit(buckets)))
    # Null days sort after every date; a request with an age limit has none.
    c = c.withColumn("_dayn", F.coalesce(F.unix_date("day"), F.lit(-(2**31))))
    cells = c.groupBy(*keys, "_dayn", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.first("results_wanted").alias("_k")
    )
    w = Window.partitionBy(*keys).orderBy(F.col("_dayn").desc(), F.col("_b")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cells = cells.withColumn("_through", F.sum("_n").over(w)).withColumn("_before", F.col("_through") - F.col("_n"))
    # Whole cells before the cap, and the single cell that crosses it.
    cells = cells.filter(F.col("_before") < F.col("_k")).withColumn(
        "_whole", F.col("_through") <= F.col("_k")
    ).select(*keys, "_dayn", "_b", "_whole", (F.col("_k") - F.col("_before")).alias("_room"))
    picked = c.join(cells, [*keys, "_dayn", "_b"])
    whole = picked.filter(F.col("_whole"))
    edge = picked.filter(~F.col("_whole"))
    wr = Window.partitionBy(*keys, "_dayn", "_b").orderBy("job_url")
    edge = edge.withColumn("_r", F.row_number().over(wr)).filter(F.col("_r") <= F.col("_room")).drop("_r")
    return whole.unionByName(edge).select("request_id", "site", "job_url", "date_posted")


def search_postings(raw: DataFrame, requests: DataFrame) -> DataFrame:
    return newest_per_group(stored(candidates(raw, requests), "search-candidates"))
