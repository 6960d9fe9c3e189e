"""Find phrases whose words stand together far more often than their parts would by chance.

Words get ids by frequency.  Pairs of neighbouring ids are counted block by
block in square tiles of the table of all pairs: a tile with many pairs as a
dense array, where each pair has its own cell, the rest as sorted coordinates.
Frequent pairs get ids by frequency in turn, and phrases of three words are
counted in the same way, as neighbouring pairs that overlap.  No table of
words or pairs is sent to all tasks: each block asks for the ids of those that
it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobframe.llm.textblocks import text_blocks
from jobframe.llm.token_ids import in_order, with_place
from jobframe.session import stored

LEAST_COUNT = 10
PHRASES = 2000
ABSORBED_PERCENT = 50
BLOCK_BYTES = 2 << 20
TILE = 512
TOP_WORDS = 10_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STOP = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", dtype=np.uint8))
_GAP = _STOP | np.isin(np.arange(256), np.frombuffer(b" \t", dtype=np.uint8))


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The lower-cased words of some texts, the text of each, and whether each goes on a piece of its text."""
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = _GAP[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    starts = np.flatnonzero(~gap[1:-1] & (gap[:-2] | first[:-1]))
    ends = np.flatnonzero(~gap[1:-1] & (gap[2:] | first[1:])) + 1
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = _LOWER[data[~gap[1:-1]]]
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters))
    text = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.searchsorted(np.flatnonzero(_STOP[data]), starts)
    goes_on = np.zeros(len(starts), dtype=bool)
    goes_on[1:] = (np.diff(text) == 0) & (np.diff(piece) == 0)
    return words, text, goes_on


def word_blocks(docs: DataFrame) -> DataFrame:
    """Texts in blocks: the different words of each with language and count, and all words in order as codes.

    A code is the place of the word in the block's list, or -1 between two pieces.
    """
    word = pa.struct([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])
    schema = pa.schema([("block", pa.int64()), ("words", pa.list_(word)), ("codes", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for low, high, data, offsets in text_blocks(batch["text"], BLOCK_BYTES):
                words, text, goes_on = split_words(data, offsets)
                coded = words.dictionary_encode()
                lang = langs.indices.to_numpy()[low:high][text].astype(np.int64)
                keys, codes, n = np.unique(
                    lang * max(1, len(coded.dictionary)) + coded.indices.to_numpy(), return_inverse=True, return_counts=True
                )
                lang, word_of = np.divmod(keys, max(1, len(coded.dictionary)))
                fields = [langs.dictionary.take(pa.array(lang)), coded.dictionary.take(pa.array(word_of)).cast(pa.string()), pa.array(n)]
                words = pa.ListArray.from_arrays([0, len(keys)], pa.StructArray.from_arrays(fields, ["lang", "word", "n"]))
                codes = np.insert(codes, np.flatnonzero(~goes_on), -1).astype(np.int32)
                columns = [pa.array([next(number)]), words, pa.array([codes.tobytes()])]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    ddl = "block long, words array<struct<lang: string, word: string, n: bigint>>, codes binary"
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(run, ddl)


def ranked(df: DataFrame, total: str, *ties: str) -> DataFrame:
    """``df`` with ``id``: 0 for the row with the largest ``total``, 1 for the next, and so on."""
    rows = df.withColumns({"n": F.lit(1).cast("long"), "_order": -F.col(total)})
    ordered = stored(in_order(rows, "_order", *ties), "ranked")
    return with_place(ordered).select(*df.columns, F.col("place").alias("id"))


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs as left << 32 | right, and how often each occurs."""
    names, tile, sizes = np.unique((left // TILE) << 32 | right // TILE, return_inverse=True, return_counts=True)
    dense = sizes > TILE * TILE // 32
    order, ends = np.argsort(tile, kind="stable"), np.cumsum(sizes)
    rest = ~dense[tile]
    keys, n = np.unique(left[rest] << 32 | right[rest], return_counts=True)
    found, times = [keys], [n]
    for t in np.flatnonzero(dense):
        at = order[ends[t] - sizes[t] : ends[t]]
        top, side = (names[t] >> 32) * TILE, (names[t] & 0xFFFFFFFF) * TILE
        cells = np.bincount((left[at] - top) * TILE + right[at] - side)
        used = np.flatnonzero(cells)
        found.append((used // TILE + top) << 32 | (used % TILE + side))
        times.append(cells[used])
    return np.concatenate(found), np.concatenate(times)


def _neighbours(ids: pa.Buffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where two ids stand together, and both of them."""
    row = np.frombuffer(ids, dtype=np.int32).astype(np.int64)
    at = np.flatnonzero((row[:-1] >= 0) & (row[1:] >= 0))
    return at, row[at], row[at + 1]


def pair_rows(sequences: DataFrame) -> DataFrame:
    """(block, pair, f): how often two ids stand together in each block, the pair as left << 32 | right."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids in zip(batch["block"].to_pylist(), batch["ids"], strict=True):
                keys, n = count_pairs(*_neighbours(ids.as_buffer())[1:])
                columns = [np.full(len(keys), block), keys, n]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["block", "pair", "f"])

    return sequences.mapInArrow(run, "block long, pair long, f long")


def word_ids(blocks: DataFrame, known: DataFrame) -> DataFrame:
    """(block, ids): all words in order as ids of frequent words, -1 for others and between two pieces.

    ``known`` has (block, known), a row for each frequent word of a block: its place << 32 | its id.
    """

    def run(block: pa.Table, known: pa.Table) -> pa.Table:
        found = known["known"].to_numpy()
        out = []
        for codes, words in zip(block["codes"], block["words"].to_pylist(), strict=True):
            ids = np.full(words + 1, -1, dtype=np.int32)  # the last one is that of code -1
            ids[found >> 32] = found & 0xFFFFFFFF
            out.append(ids[np.frombuffer(codes.as_buffer(), dtype=np.int32)].tobytes())
        return pa.table({"block": block["block"], "ids": pa.array(out, pa.binary())})

    asked = blocks.select("block", "codes", F.size("words").alias("words"))
    return asked.groupBy("block").cogroup(known.withColumnRenamed("block", "owner").groupBy("owner")).applyInArrow(run, "block long, ids binary")


def pair_ids(sequences: DataFrame, found: DataFrame) -> DataFrame:
    """(block, ids): for each place the id of the frequent pair that begins there, or -1.

    ``found`` has (block, pair, id), a row for each frequent pair of a block.
    """

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        # A block without frequent pairs has no longer phrases either.
        if not found.num_rows:
            return pa.table({"block": pa.array([], pa.int64()), "ids": pa.array([], pa.binary())})
        keys, new = found["pair"].to_numpy(), found["id"].to_numpy()
        order = np.argsort(keys)
        keys, new = keys[order], new[order]
        out = []
        for ids in block["ids"]:
            at, a, b = _neighbours(ids.as_buffer())
            spot = np.minimum(np.searchsorted(keys, a << 32 | b), len(keys) - 1)
            pairs = np.full(len(ids.as_buffer()) // 4, -1, dtype=np.int32)
            pairs[at] = np.where(keys[spot] == a << 32 | b, new[spot], -1)
            out.append(pairs.tobytes())
        return pa.table({"block": block["block"], "ids": pa.array(out, pa.binary())})

    return sequences.groupBy("block").cogroup(found.withColumnRenamed("block", "owner").groupBy("owner")).applyInArrow(run, "block long, ids binary")


def with_word(pairs: DataFrame, words: DataFrame, side: str, names: dict[str, str]) -> DataFrame:
    """``pairs`` with columns of the word whose id is in the column ``side``.

    Only words of low id are in very many pairs, and there are ``TOP_WORDS`` of
    these, which are broadcast.
    """
    facts = words.select(F.col("id").alias(side), *[F.col(c).alias(new) for c, new in names.items()])
    top = F.col(side) < TOP_WORDS
    often = pairs.filter(top).join(F.broadcast(facts.filter(top)), side)
    return often.unionByName(pairs.filter(~top).join(facts.filter(~top), side))


def _cut(k: int, left: str, right: str) -> Column:
    """Score, place and parts of a cut.  Decimals of 38 digits hold the products exactly."""
    f, x, y = (f"CAST({c} AS DECIMAL(19, 0))" for c in ("f", left, right))
    return F.expr(f"struct(1000000 * {f} * {f} DIV ({x} * {y}) AS score, {k} AS k, {left} AS l, {right} AS r)")


def find_collocations(
    docs: DataFrame, least: int = LEAST_COUNT, phrases: int = PHRASES, absorbed: int = ABSORBED_PERCENT
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best phrases of two and three words of each language.

    A-Z count as lower case.  Phrases do not go across any of ``.,;:!?`` or a
    line end.  ``a`` is how often the phrase occurs, at least ``least`` times,
    ``l`` and ``r`` how often the two parts do at its weakest cut, ``n`` how many
    words the language has, and ``score`` is 1,000,000 a a / (l r), rounded down.
    A pair is left out if ``absorbed`` percent of its occurrences or more are in
    one phrase of three words.  Ties go to the more frequent phrase, then to the
    first in byte order.  A null language counts as ``und``, a null text as
    empty.  Repeated rows count each.  An empty table gives an empty one.  Other
    columns are ignored.
    """
    blocks = stored(word_blocks(docs), "word-blocks")
    held = blocks.select("block", F.posexplode("words").alias("place", "w")).select("block", "place", "w.*")
    sizes = held.groupBy("lang").agg(F.sum("n").alias("n"))

    counts = held.groupBy("lang", "word").agg(F.sum("n").alias("f")).filter(F.col("f") >= least)
    words = stored(ranked(counts, "f", "lang", "word"), "frequent-words")
    # Each block gets its ids as rows, so that a task holds those of one block at a time.
    known = held.drop("n").join(words.drop("f"), ["lang", "word"])
    known = known.select("block", (F.shiftleft(F.col("place").cast("long"), 32) + F.col("id")).alias("known"))
    sequences = stored(word_ids(blocks, known), "word-ids")

    rows = pair_rows(sequences)
    pairs = rows.groupBy("pair").agg(F.sum("f").alias("f")).filter(F.col("f") >= least)
    pairs = stored(ranked(pairs, "f", "pair"), "frequent-pairs")
    found = rows.drop("f").join(pairs.drop("f"), "pair")
    triples = pair_rows(pair_ids(sequences, found)).groupBy("pair").agg(F.sum("f").alias("f"))
    left, right = F.shiftright("pair", 32).alias("left"), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("right")
    triples = stored(triples.filter(F.col("f") >= least).select(left, right, "f"), "frequent-triples")
    pairs = pairs.select("id", left, right, "f")

    named = with_word(pairs, words, "left", {"lang": "lang", "word": "w1", "f": "f1"})
    named = stored(with_word(named, words, "right", {"word": "w2", "f": "f2"}), "named-pairs")
    first = named.select(F.col("id").alias("left"), "lang", "w1", "w2", "f1", F.col("f").alias("f12"))
    last = named.select(F.col("id").alias("right"), F.col("w2").alias("w3"), F.col("f2").alias("f3"), F.col("f").alias("f23"))
    threes = triples.join(first, "left").join(last, "right").select(
        "lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "f",
        F.array_min(F.array(_cut(1, "f1", "f23"), _cut(2, "f12", "f3"))).alias("cut"),
    )
    inside = triples.select(F.explode(F.array("left", "right")).alias("id"), F.col("f").alias("longer"))
    inside = inside.groupBy("id").agg(F.max("longer").alias("longer")).join(pairs, "id")
    twos = named.join(inside.filter(F.col("longer") * 100 >= F.col("f") * absorbed), "id", "left_anti").select(
        "lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "f", _cut(1, "f1", "f2").alias("cut")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("f"), "phrase")
    top = twos.unionByName(threes).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= phrases)
    return top.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score"
    )
