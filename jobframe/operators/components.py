"""Connected components of an undirected graph held as an edge DataFrame.

Implements the alternating large-star / small-star algorithm of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014): each round
is a few grouped minimums and joins, the number of rounds grows with the
logarithm of the component size (not its diameter), and every node ends up
linked directly to the smallest node of its component.  Each round is stored,
so long runs do not rebuild old rounds.

The joins meet each node's edges with one row, its minimum; where a node has
very many edges, Spark's adaptive skew handling splits them over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobframe.session import stored

MAX_ROUNDS = 64


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    out = both.filter(F.col("b") > F.col("a")).join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.filter(F.col("a") != F.col("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    low = oriented.groupBy("hi").agg(F.min("lo").alias("m"))
    j = oriented.join(low, "hi")
    out = j.select(F.col("lo").alias("a"), F.col("m").alias("b")).unionByName(
        low.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    )
    return out.filter(F.col("a") != F.col("b")).distinct()


def _summary(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges: their number and the sum of their hashes."""
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).first())


def component_roots(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, root) for every node that has an edge; root is its component's smallest node.

    ``edges`` has columns ``a`` and ``b`` of one type that can be ordered.
    """
    current = stored(edges.select("a", "b").filter(F.col("a") != F.col("b")).distinct(), "edges")
    before = _summary(current)
    for _ in range(max_rounds):
        current = stored(_small_star(_large_star(current)), "edges")
        after = _summary(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    # The final graph is a set of stars: every node except the root links to it.
    leaves = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return leaves.unionByName(roots)
