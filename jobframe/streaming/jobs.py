"""Streaming jobs over the landing area and the raw store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobframe.functions.dates import iso_date
from jobframe.functions.numbers import percent
from jobframe.functions.watchlist import WATCHLIST, matches
from jobframe.operators import curate as cur
from jobframe.schema import RAW_SCHEMA
from jobframe.sources import landing, raw_store


def finish(writer, checkpoint: str, once: bool) -> StreamingQuery:
    """Start the stream; with ``once``, wait until it has worked through what is there."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


def raw_stream(spark: SparkSession, raw_dir: str, max_files: int | None = None) -> DataFrame:
    """Raw postings arriving as Parquet files under ``raw_dir``."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(raw_dir)


def land_files(
    spark: SparkSession, landing_dir: str, store: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Land JSON Lines files as they arrive under ``landing_dir``, each file whole.

    A file's name in the store is its path relative to ``landing_dir``.  Each
    micro-batch is landed with 'replace' semantics per file, so a batch that
    is replayed after a failure rewrites the same slices instead of adding
    copies; the checkpoint records which files were seen.
    """
    root = landing.qualified_path(spark, landing_dir)
    files = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .load(landing_dir)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
    prefix_len = len(root) + 2

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        named = batch.withColumn("path", F.expr(f"substring(path, {prefix_len})"))
        lines = landing.split_file_lines(named)
        raw_store.land(batch.sparkSession, lines, store, mode="replace")

    return finish(files.writeStream.foreachBatch(land_batch), checkpoint, once)


def curate_stream(
    spark: SparkSession, raw_dir: str, curated_dir: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Append curated rows as raw postings arrive (a stateless projection and filter)."""
    curated = cur.curate(raw_stream(spark, raw_dir))
    return finish(curated.writeStream.format("parquet").option("path", curated_dir).outputMode("append"), checkpoint, once)


def dedupe_stream(
    spark: SparkSession, raw_dir: str, out_dir: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Emit each posting URL once; seen URLs live in checkpointed state without expiry."""
    first = raw_stream(spark, raw_dir).select("job_url", "site", "title", "company", "date_posted").dropDuplicates(
        ["job_url"]
    )
    return finish(first.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint, once)


def _complete_table(
    agg: DataFrame, out_dir: str, checkpoint: str, result: Callable[[DataFrame], DataFrame], once: bool
) -> StreamingQuery:
    """Keep a small result table current: each batch's complete result replaces it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        result(batch).write.mode("overwrite").parquet(out_dir)

    return finish(agg.writeStream.outputMode("complete").foreachBatch(write), checkpoint, once)


def remote_split_stream(spark, raw_dir: str, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    agg = raw_stream(spark, raw_dir).agg(
        F.count_if(F.col("is_remote").eqNullSafe(True)).alias("a"), F.count(F.lit(1)).alias("total")
    )

    def result(batch: DataFrame) -> DataFrame:
        rows = F.array(
            F.struct(F.lit("Remote Jobs").alias("label"), F.col("a").alias("postings"), "total"),
            F.struct(F.lit("Non-Remote Jobs").alias("label"), (F.col("total") - F.col("a")).alias("postings"), "total"),
        )
        return batch.select(F.inline(rows)).select(
            "label", "postings", percent(F.col("postings"), F.col("total")).alias("percent")
        )

    return _complete_table(agg, out_dir, checkpoint, result, once)


def watchlist_stream(spark, raw_dir: str, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    aggs = [
        F.count_if(F.coalesce(matches(F.col("company"), pats), F.lit(False))).alias(f"n{i}")
        for i, (_, pats) in enumerate(WATCHLIST)
    ]
    agg = raw_stream(spark, raw_dir).agg(*aggs)

    def result(batch: DataFrame) -> DataFrame:
        rows = F.array(
            *[
                F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(label).alias("label"), F.col(f"n{i}").alias("postings"))
                for i, (label, _) in enumerate(WATCHLIST)
            ]
        )
        return batch.select(F.inline(rows))

    return _complete_table(agg, out_dir, checkpoint, result, once)


def salary_by_title_stream(spark, raw_dir: str, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    curated = cur.curate(raw_stream(spark, raw_dir))
    agg = curated.groupBy("title_category").agg(
        F.count(F.lit(1)).alias("postings"), F.avg("avg_salary_yearly").alias("average_salary")
    )
    return _complete_table(agg, out_dir, checkpoint, lambda b: b, once)


def postings_per_day_stream(spark, raw_dir: str, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Daily counts per board with no lateness limit: every late posting is still counted.

    The state holds one count per (day, board), which grows with the calendar,
    not with the postings.
    """
    days = raw_stream(spark, raw_dir).select(iso_date(F.col("date_posted")).alias("day"), "site")
    agg = days.filter(F.col("day").isNotNull()).groupBy("day", "site").agg(F.count(F.lit(1)).alias("postings"))
    return _complete_table(agg, out_dir, checkpoint, lambda b: b, once)


def postings_per_day_watermarked_stream(
    spark,
    raw_dir: str,
    out_dir: str,
    checkpoint: str,
    lateness: str = "7 days",
    once: bool = True,
) -> StreamingQuery:
    """Daily counts per board, emitted once the watermark closes the day; later rows are dropped.

    Event time is the posting date; the watermark trails the latest posting
    date seen by ``lateness``, so state is bounded by the open days.
    """
    s = raw_stream(spark, raw_dir).select(
        F.to_timestamp(iso_date(F.col("date_posted"))).alias("event_time"), "site"
    ).filter(F.col("event_time").isNotNull())
    agg = (
        s.withWatermark("event_time", lateness)
        .groupBy("event_time", "site")
        .agg(F.count(F.lit(1)).alias("postings"))
        .select(F.to_date("event_time").alias("day"), "site", "postings")
    )
    return finish(agg.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint, once)
