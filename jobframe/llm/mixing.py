"""Mix the sources of a corpus to target weights by repeating documents at random.

A source that should make up more of the mix than it does of the corpus has
its documents repeated, one that should make up less loses some.  How often a
document appears follows a Poisson distribution whose mean is its source's
repetition rate, so each document is decided on its own, from a hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobframe.session import stored

TEMPERATURE = 0.7
_LARGEST_MEAN = 16.0


def tempered_weights(docs: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """(source, weight): each source's share of the text, raised to ``temperature`` to lift small sources."""
    sizes = docs.groupBy("source").agg(F.sum(F.octet_length("text") + F.lit(1)).alias("size"))
    return sizes.select("source", F.pow(F.coalesce("size", F.lit(1)), F.lit(temperature)).alias("weight"))


def _thresholds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each rate, how many equal Poisson draws make it up and the distribution function of one draw."""
    for rates in batches:
        draws, tables = [], []
        for rate in rates["rate"]:
            n = max(1, math.ceil(rate / _LARGEST_MEAN))
            mean, k = rate / n, 0
            term = total = math.exp(-mean)
            table = [total]
            while term > 1e-18 or k < mean:
                k += 1
                term *= mean / k
                total += term
                table.append(total)
            draws.append(n)
            tables.append(table)
        yield rates.assign(draws=draws, table=tables)


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the hashed values alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def mix(docs: DataFrame, weights: DataFrame, size: float = 1.0, seed: int = 0) -> DataFrame:
    """The documents repeated to the target weights, in random order over the cluster.

    ``weights`` has a row (source, weight) for each source; weights count
    relative to each other, by bytes of text.  ``size`` is the expected size of
    the mix relative to ``docs``.  Returns the columns of ``docs``, with
    ``copy`` (1, 2, ...) and ``rate`` (the mean number of copies of such a
    document); columns of ``docs`` with these names are replaced.  A null
    source is a source of its own; one that ``weights`` does not name, or names
    with null, zero or less, is left out.  Null and empty texts count as one
    byte.  Repeated rows repeat equally often.  An empty table gives an empty one.
    """
    names = [c for c in docs.columns if c not in ("copy", "rate")]
    # Other columns have plain names meanwhile, so that they clash with none of these.
    plain = [c if c in ("doc_id", "text", "source") else f"_{i}" for i, c in enumerate(names)]
    docs = docs.select(*[F.col(f"`{c}`") for c in names]).toDF(*plain)
    stats = docs.groupBy("source").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + F.lit(1)).alias("bytes")
    )
    wanted = weights.filter("weight > 0").select(F.col("source").alias("wanted"), "weight")
    found = stats.join(wanted, F.col("source").eqNullSafe(F.col("wanted")))
    totals = found.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    rates = found.crossJoin(F.broadcast(totals)).select(  # one row
        F.col("source").alias("_source"),
        (F.col("weight") / F.col("all_weight") * F.lit(size) * F.col("all_bytes") / F.col("bytes")).alias("rate"),
    )
    rates = rates.mapInPandas(_thresholds, "_source string, rate double, draws int, table array<double>")
    # One row for each source.  Once it is stored, Spark knows its size and, if that allows it, sends it to the documents.
    rates = stored(rates, "source-rates")

    # The Poisson distribution is inverted: as many copies as its function has values up to the hashed number.
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")),
        F.lit(0),
        lambda sum_, draw: sum_
        + F.size(F.filter("table", lambda p: p <= _uniform(F.lit(seed), F.col("doc_id"), F.col("text"), draw))),
    )
    kept = docs.join(rates, F.col("source").eqNullSafe(F.col("_source")))
    repeated = kept.withColumn("_copies", copies).filter("_copies > 0").select(
        *plain, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"), "rate"
    )
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "text", "copy")
    mixed = repeated.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order").drop("_order")
    return mixed.toDF(*names, "copy", "rate")
