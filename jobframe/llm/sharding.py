"""Shuffle a corpus that is larger than memory and deal it to shards.

Pass one scatters the rows over buckets by a seeded hash, so that each bucket
fits in memory.  Pass two shuffles each bucket (``shuffle`` swaps the elements
of an array as Fisher and Yates do), deals its rows to the shards in turn and
writes them there.
Every step is a Spark SQL function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET_BYTES = 8 << 20
MOST_TASKS = 20_000
ROW_BYTES = 8


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """All rows and columns of ``docs`` in random order, with ``size``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of ``text`` plus 8 bytes; a null text has
    none.  ``shard`` runs from 0 to ``shards`` - 1 and ``slot``, the place in
    the shard, from 0 without gaps; the numbers of rows differ by at most one.
    The order depends on the seed and the rows alone, not on the cluster or on
    how the rows are divided among tasks.  Rows with equal doc_id and text share
    a bucket.  An empty table gives an empty one.
    A column of ``docs`` named size, shard or slot is replaced.
    """
    names = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    total = docs.agg(F.coalesce(F.sum(size), F.lit(0)).alias("total")).first().total
    buckets = total // bucket_bytes + 1
    tasks = min(buckets, MOST_TASKS)

    def scattered(df: DataFrame) -> DataFrame:
        return df.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.crc32("text")), F.lit(buckets)))

    # Where each bucket starts in the shuffled corpus: one row for each bucket, in runs of 1,024.
    counts = scattered(docs).groupBy("_bucket").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("run", F.expr("_bucket div 1024"))
    runs = counts.groupBy("run").agg(F.sum("n").alias("total"))
    earlier = (Window.unboundedPreceding, -1)
    runs = runs.select(
        "run", F.coalesce(F.sum("total").over(Window.orderBy("run").rowsBetween(*earlier)), F.lit(0)).alias("before")
    )
    inside = F.coalesce(F.sum("n").over(Window.partitionBy("run").orderBy("_bucket").rowsBetween(*earlier)), F.lit(0))
    starts = counts.withColumn("inside", inside).join(runs, "run").selectExpr("_bucket", "before + inside AS start")

    row = F.struct(size.alias("size"), *[F.col(f"`{c}`") for c in names])
    shuffled = (
        scattered(docs)
        .select("_bucket", F.pmod("_bucket", F.lit(tasks)).cast("int").alias("_task"), row.alias("row"))
        # ``shuffle`` draws from a generator of its task.  So the bucket, not the session, says which task it
        # goes to, and tasks take buckets and rows in their order, not in that of their arrival.
        .repartitionById(tasks, "_task")
        .groupBy("_task", "_bucket")
        .agg(F.array_sort(F.collect_list("row")).alias("rows"))
        .sortWithinPartitions("_bucket")
        .select("_bucket", F.shuffle("rows", F.lit(seed)).alias("rows"))
        # One small row for each bucket, so the texts need not move again.
        .join(F.broadcast(starts), "_bucket")
        .select("start", F.posexplode("rows").alias("i", "row"))
    )
    place = F.col("start") + F.col("i")
    return shuffled.select(
        *[F.col(f"row.`{c}`") for c in names],
        F.col("row.size").alias("size"),
        (place % shards).cast("int").alias("shard"),
        F.floor(place / shards).cast("long").alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write one folder for each shard, with all columns, and return the rows read back from there.

    Each task writes the buckets it has shuffled, without another exchange.  The
    rows of a file are in slot order; ``slot`` gives their place in the shard.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    return written.select(*[F.col(f"`{c}`") for c in sharded.columns])
