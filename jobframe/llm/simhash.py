"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Pairs are searched without comparing all with all.  Fingerprints that differ
in at most three bits agree in two of five blocks, so they meet in a bucket of
such a pair of blocks.  In a bucket, a table of the distances to reference
fingerprints (pivots) discards most pairs: by the triangle inequality, near
fingerprints have nearly the same distance to each pivot.  What is left is
compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobframe.operators.components import component_roots
from jobframe.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
BUCKET_LIMIT = 20_000
_SEED = 42
_PIVOTS = np.random.default_rng(0).integers(0, 1 << 64, size=12, dtype=np.uint64)
_CHUNK = 1 << 16


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half the XXH64 hashes of the text's word shingles.

    A-Z count as lower case; words end at ASCII white space.  A text with fewer
    than ``width`` words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()  # on bytes both know ASCII only
    if not words:
        return 0
    width = min(width, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    set_bits, count = np.zeros(64, dtype=np.int64), len(words) - width + 1
    digest = xxhash.xxh64_intdigest
    for low in range(0, count, _CHUNK):
        high = min(low + _CHUNK, count)
        spans = zip(starts[low:high].tolist(), ends[low + width - 1 : high + width - 1].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        set_bits += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) for every row, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                prints = np.array([fingerprint(t, width) for t in part["text"].to_pylist()], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _mask(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def first_masks(max_bits: int) -> list[int]:
    """Bit masks of every two of ``max_bits`` + 2 blocks: one of them covers no differing bit."""
    blocks = [list(range(k, 64, max_bits + 2)) for k in range(max_bits + 2)]
    return [_mask(a + b) for a, b in combinations(blocks, 2)]


def narrower_masks(mask: int, max_bits: int) -> list[int]:
    """Masks that add to ``mask`` one of ``max_bits`` + 1 parts of the bits it leaves open."""
    fixed = [b for b in range(64) if mask >> b & 1]
    free = [b for b in range(64) if not mask >> b & 1]
    parts = [free[k :: max_bits + 1] for k in range(max_bits + 1)]
    return [_mask(fixed + part) for part in parts if part]


def buckets(prints: DataFrame, max_bits: int, limit: int) -> DataFrame:
    """(mask, value, fingerprint): near fingerprints share at least one (mask, value).

    A bucket with over ``limit`` fingerprints is replaced by narrower ones that
    still bring all near pairs in it together, until none is too large.
    """

    def narrowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = lru_cache(1 << 16)(partial(narrower_masks, max_bits=max_bits))
        for batch in batches:
            found = [(f, m) for f, old in zip(*(c.to_pylist() for c in batch.columns), strict=True) for m in masks(old)]
            prints, new = np.array(found, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(prints), pa.array(new)], ["fingerprint", "mask"])

    def valued(df: DataFrame) -> DataFrame:
        return df.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))

    rows = valued(prints.select("fingerprint", F.explode(F.array(*map(F.lit, first_masks(max_bits)))).alias("mask")))
    done: list[DataFrame] = []
    while True:
        counts = rows.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n"))
        full = stored(counts.filter(F.col("n") > limit).select("mask", "value"), "full-buckets")
        if full.isEmpty():
            return reduce(DataFrame.unionByName, [*done, rows])
        done.append(rows.join(full, ["mask", "value"], "left_anti"))
        hot = rows.join(full, ["mask", "value"], "left_semi").select("fingerprint", "mask")
        rows = stored(valued(hot.mapInArrow(narrowed, "fingerprint long, mask long").distinct()), "narrower-buckets")


def near_pairs(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of near fingerprints in the same bucket, enough pairs to connect all that are near.

    ``bucket`` ascends.  Pairs already connected through earlier ones are left out.
    """
    table = np.bitwise_count(prints[:, None] ^ _PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], bucket))
    bucket, prints, table = bucket[order], prints[order], np.ascontiguousarray(table[order].T)
    group = np.arange(len(prints))
    left, right = [], []
    at, step = np.arange(len(prints)), 0
    while len(at):
        step += 1
        at = at[: np.searchsorted(at, len(prints) - step)]
        # Sorted by the first pivot's distance: beyond max_bits, no later row can be near either.
        at = at[(bucket[at] == bucket[at + step]) & (table[0, at + step] - table[0, at] <= max_bits)]
        near = at
        for distances in table[1:]:
            near = near[np.abs(distances[near] - distances[near + step]) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        near = near[group[near] != group[near + step]]
        if len(near):
            other, known = near + step, group.copy()
            np.minimum.at(group, near, known[other])
            np.minimum.at(group, other, known[near])
            left.append(order[near])
            right.append(order[other])
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def links(prints: DataFrame, max_bits: int = MAX_BITS, limit: int = BUCKET_LIMIT) -> DataFrame:
    """Edges (a, b) between distinct fingerprints that connect all those at most ``max_bits`` apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), dtype=np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                new = np.stack([batch[c].to_numpy() for c in ("mask", "value", "fingerprint")])
                held = np.concatenate([held, new], axis=1)
            if not held.shape[1]:
                continue
            changes = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(axis=0)) + 1
            # The last bucket may go on in the next batch.
            end = held.shape[1] if batch is None else (changes[-1] if len(changes) else 0)
            part, held = held[:, :end], held[:, end:]
            number = np.zeros(end, dtype=np.int64)
            number[changes[changes < end]] = 1
            a, b = near_pairs(np.cumsum(number), part[2].view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(part[2][a]), pa.array(part[2][b])], ["a", "b"])

    rows = buckets(prints, max_bits, limit).select("mask", "value", "fingerprint")
    return rows.repartition("mask", "value").sortWithinPartitions("mask", "value").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Every row of ``docs`` as doc_id, fingerprint and component_id.

    ``component_id`` is the smallest doc_id reachable over fingerprints that
    differ in at most ``max_bits`` bits, the row's own included.  Equal
    fingerprints are linked, that of texts without words (0) too.  A component
    without any doc_id has a null component_id.  Repeated rows stay.  An empty
    table gives an empty one.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, width), "fingerprints")
    different = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "different")
    roots = component_roots(links(different.select("fingerprint"), max_bits, limit))
    named = different.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    components = named.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
