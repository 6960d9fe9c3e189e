"""Joins whose keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 1000


def join_facts(rows: DataFrame, facts: DataFrame, key: str, spread: str, shares: int = SHARES) -> DataFrame:
    """``rows`` with the columns of ``facts``, null where there is none, no task getting many rows of one key.

    ``facts`` has one row for each key, with ``key_rows``, the rows that have
    it.  A key with over one in ``shares`` of all rows is split by the hash of
    the column ``spread``, and its facts go to each part.  There are fewer than
    ``shares`` such keys, so their list is small enough to broadcast.
    """
    total = max(1, rows.count())
    parts = F.ceil(F.col("key_rows") * shares / total).cast("int")
    hot = facts.select(key, parts.alias("_parts")).filter("_parts > 1")
    # Rows without a key meet no facts, so any place will do for them.
    width = F.coalesce("_parts", F.when(F.col(key).isNull(), shares), F.lit(1))
    placed = rows.join(F.broadcast(hot), key, "left").withColumn("_part", F.pmod(F.hash(spread), width)).drop("_parts")
    copies = facts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
    return placed.join(copies, [key, "_part"], "left").drop("_part")
