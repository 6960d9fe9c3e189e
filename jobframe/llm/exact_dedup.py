"""Find documents with equal texts through an extendible-hash index on shared files.

The index maps the hash of a text to its chain: the different texts with that
hash, each with the document to keep.  A directory leads from the first bits of
a hash to its bucket.  The directory doubles as long as a bucket is overfull,
and such buckets are split by the next bit.  The rows of a bucket go to its
owner task, which compares whole texts and chains those with equal hashes;
look-ups go the same way.  Every step is a Spark SQL function.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobframe.session import work_dir

BUCKET_BYTES = 64 << 20
# The directory starts with 2**10 buckets, so that many tasks share the work, and ends with 2**20,
# which bounds what is broadcast.  Buckets that are still overfull then only make their tasks longer.
FIRST_DEPTH, LAST_DEPTH = 10, 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # On pure ASCII the faster ``lower`` does the same.
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _slot(depth: int) -> Column:
    """The first ``depth`` bits of the hash."""
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def build_directory(hashes: DataFrame, path: str, bucket_bytes: int, first_depth: int) -> tuple[DataFrame, int]:
    """The directory (slot, bucket, parts) of an index, and its depth in bits.

    ``hashes`` has a row for each hash: text_bytes (its longest text),
    all_bytes and n (all rows with it).  A bucket is overfull if different
    texts of over ``bucket_bytes`` lie in it.  Buckets that are not keep their
    depth while others are split; several slots then lead to the same bucket.
    ``parts`` says among how many tasks the rows of a bucket are divided: more
    than one if copies give it far more than its share.
    """
    total = hashes.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("text_bytes", "all_bytes", "n")]).first()
    depth = min(LAST_DEPTH, max(first_depth, (total.text_bytes // bucket_bytes).bit_length()))
    buckets: list[DataFrame] = []
    while True:
        sums = [F.sum(c).alias(c) for c in ("text_bytes", "all_bytes", "n")]
        loads = hashes.groupBy(_slot(depth).alias("slot")).agg(F.count(F.lit(1)).alias("hashes"), *sums)
        loads = _stored(loads, f"{path}-{depth}")
        full = (F.col("text_bytes") > bucket_bytes) & (F.col("hashes") > 1) & F.lit(depth < LAST_DEPTH)
        buckets.append(loads.filter(~full).withColumn("depth", F.lit(depth)))
        overfull = loads.filter(full).select("slot")
        if overfull.isEmpty():
            break
        hashes = hashes.withColumn("slot", _slot(depth)).join(overfull, "slot", "left_semi").drop("slot")
        depth += 1
    found = reduce(DataFrame.unionByName, buckets)
    share = F.col("all_bytes") / max(1, total.all_bytes) + F.col("n") / max(1, total.n)
    tasks = max(1 << first_depth, total.all_bytes / bucket_bytes) / 4
    # A bucket that stopped k doublings ago owns 2**k neighbouring slots; the first one names it.
    first, behind = (F.expr(f"shiftleft({slot}, {depth} - depth)") for slot in ("slot", "slot + 1"))
    return found.select(
        F.explode(F.sequence(first, behind - 1)).alias("slot"),
        first.alias("bucket"),
        F.ceil(share * tasks).cast("int").alias("parts"),
    ), depth


def _routed(docs: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    """The rows with their normalised text, its hash, and the bucket and part of the task in charge."""
    rows = docs.withColumn("norm", normalised(F.col("text"))).withColumn("hash", F.xxhash64("norm"))
    rows = rows.withColumn("slot", _slot(depth)).join(F.broadcast(directory), "slot").drop("slot")
    return rows.withColumn("part", F.pmod(F.hash("doc_id"), "parts"))


def build_index(docs: DataFrame, directory: DataFrame, depth: int, path: str) -> DataFrame:
    """Write the index over the texts of ``docs`` to ``path`` and return its entries.

    One entry for each different text: bucket, parts, hash, chain (its place
    among the texts with that hash), text_sha256, keep_id (the largest doc_id)
    and group_size.  Whole texts are compared, so equal hashes alone never
    merge two documents.
    """
    owned = _routed(docs.select("doc_id", "text"), directory, depth).repartition("bucket", "part")
    texts = owned.groupBy("bucket", "part", "parts", "hash", "norm").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    # Where a bucket was divided, its parts may hold the same text, so they are compared in turn.
    again = F.when(F.col("parts") > 1, F.col("norm")).alias("again")
    entries = texts.select("bucket", "parts", "hash", F.sha2("norm", 256).alias("text_sha256"), again, "keep_id", "group_size")
    merged = entries.repartition("bucket").groupBy("bucket", "parts", "hash", "text_sha256", "again").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    chain = F.expr("row_number() OVER (PARTITION BY bucket, hash ORDER BY text_sha256)")
    return _stored(merged.drop("again").withColumn("chain", chain), path)


def find_copies(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, first_depth: int = FIRST_DEPTH) -> DataFrame:
    """Every row of ``docs`` with keep_id, group_size, kept and text_sha256.

    Texts are equal if they are identical after lower-casing A-Z; a null text
    counts as empty.  The row with the largest doc_id of a group is kept; if
    all its doc_ids are null, so is keep_id, and the rows are kept.  Rows that
    repeat the kept doc_id are all marked as kept.  An empty table gives an
    empty one.  Columns of ``docs`` with the names of results are replaced.
    """
    added = ("keep_id", "group_size", "kept", "text_sha256")
    names = [c for c in docs.columns if c not in added]
    # Other columns have plain names meanwhile, so that they clash with none of these.
    plain = [c if c in ("doc_id", "text") else f"_{i}" for i, c in enumerate(names)]
    docs = docs.select(*[F.col(f"`{c}`") for c in names]).toDF(*plain)
    path = work_dir(docs.sparkSession, "text-index")
    text = normalised(F.col("text"))
    sizes = docs.select(F.xxhash64(text).alias("hash"), F.octet_length(text).cast("long").alias("bytes"))
    hashes = sizes.groupBy("hash").agg(
        F.max("bytes").alias("text_bytes"), F.sum("bytes").alias("all_bytes"), F.count(F.lit(1)).alias("n")
    )
    directory, depth = build_directory(_stored(hashes, f"{path}/hashes"), f"{path}/directory", bucket_bytes, first_depth)
    index = build_index(docs, directory, depth, f"{path}/index")
    # Entries of a divided bucket go to each of its parts.
    index = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts", "chain")
    rows = _routed(docs, directory, depth).withColumn("text_sha256", F.sha2("norm", 256)).drop("norm", "parts")
    found = rows.join(index, ["bucket", "part", "hash", "text_sha256"])
    found = found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return found.select(*plain, *added).toDF(*names, *added)
