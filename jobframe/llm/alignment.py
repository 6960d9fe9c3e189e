"""Align the tokens of two tokenizers, and count which token ids go together.

Both token sequences of a text are cut where both have a token end, which
gives the smallest groups of tokens that cover the same bytes.  Two ids are
linked where they share a group.  Equal texts are aligned once: texts are
grouped by their whole content, counts take the number of copies into account,
and the measures are joined to the documents again.

Texts are aligned in blocks.  A block keeps the linked pairs of each of its
texts and sends each different pair once to be counted over the corpus, so that
a pair found in every text costs a row for each block, not for each text.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobframe.llm.hot_keys import join_facts
from jobframe.llm.sentence_pieces import SPACE, spaced_words
from jobframe.llm.textblocks import text_blocks
from jobframe.llm.token_ids import WordEncoder, look_up
from jobframe.session import stored

BLOCK_BYTES = 1 << 20
CACHED_WORDS = 200_000
# Pairs of ids and the number of a text in its block share 64 bits.
_ID_BITS = 20
_ID_MASK = (1 << _ID_BITS) - 1
MEASURES = ("n_a", "n_b", "n_groups", "n_links")
# What is known of a text once it is aligned, and once the pairs of the corpus are counted.
_ALIGNED = {"key": "binary", **dict.fromkeys(("key_rows", *MEASURES), "long"), "groups_sha256": "string"}
_MEASURED = {**_ALIGNED, "n_best": "long", "count_sum": "long"}
_ARROW = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
_PARTS = ("pairs", "weights", "bounds", "codes", "times")


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{c} {t}" for c, t in columns.items())


def _fields(columns: dict[str, str]) -> list[tuple[str, pa.DataType]]:
    return [(c, _ARROW[t]) for c, t in columns.items()]


def byte_level_surfaces(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary."""
    # Bytes with a visible Latin-1 character stand for themselves, the others for characters from 256 on.
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = count(256)
    byte = {chr(b if b in visible else next(hidden)): b for b in range(256)}
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [bytes(byte.get(c, 63) for c in t or "") for t in tokens]


def piece_surfaces(library: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece of a SentencePiece vocabulary."""
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    return [
        bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
    ]


def _ends(sizes: np.ndarray) -> np.ndarray:
    """0, and the sum of the sizes up to each of them."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _different(group: np.ndarray, ids: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids of each group, how often each occurs there, and where each group's ids begin."""
    keys, times = np.unique(group << _ID_BITS | ids, return_counts=True)
    return keys & _ID_MASK, times, np.searchsorted(keys >> _ID_BITS, np.arange(groups + 1))


class Aligner:
    """Tokenises texts both ways, remembering the ids of words, and aligns them in blocks."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.first = WordEncoder(tokenizer_json)
        self.first.tokenizer.encode_special_tokens = True  # in a text their strings are ordinary text
        self.library = SentencePieceProcessor(model_proto=model)
        self.pieces: dict[str, bytes] = {}
        surfaces = byte_level_surfaces(self.first.tokenizer), piece_surfaces(self.library)
        self.surfaces = [pa.array(s, pa.large_binary()) for s in surfaces]
        numbers = [[str(i).encode() for i in range(len(s))] for s in surfaces]
        # How each token is written inside of its half of a group and at the end of it.
        self.shown = pa.array([n + end for half, last in zip(numbers, (b"|", b";"), strict=True) for end in (b",", last) for n in half])

    def _learn(self, words: list[str]) -> None:
        # The library puts a space before each text, and nothing at all before an empty one.
        found = self.library.encode([w[1:] for w in words], num_threads=1)
        lone = [self.library.piece_to_id(SPACE)]
        self.pieces.update((w, array("I", x or lone).tobytes()) for w, x in zip(words, found, strict=True))

    def tokens(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For both tokenizers, the ids of all texts in a row, their lengths in bytes, and where each text's ids end.

        A text that one of them does not give back byte by byte has none.
        """
        for known in (self.first.known, self.pieces):
            if len(known) > CACHED_WORDS:
                known.clear()
        spaced = pc.replace_substring_regex(texts.cast(pa.large_string()), r"\A", " ")
        found = [self.first.ids(spaced), look_up(spaced_words(texts, f" {SPACE}"), self.pieces, self._learn)]
        whole, same = spaced.cast(pa.large_binary()).to_pylist(), np.ones(len(texts), dtype=bool)
        for ids, surfaces in zip(found, self.surfaces, strict=True):
            ends = _ends([len(x) for x in ids])
            _, offsets, data = surfaces.take(pa.array(np.concatenate(ids))).buffers()
            cuts, data = np.frombuffer(offsets, dtype=np.int64)[ends], memoryview(data or b"")
            same &= [bytes(data[a:b]) == t for a, b, t in zip(cuts[:-1], cuts[1:], whole, strict=True)]
        out = []
        for ids, surfaces in zip(found, self.surfaces, strict=True):
            kept = [x if s else x[:0] for x, s in zip(ids, same, strict=True)]
            flat = np.concatenate(kept).astype(np.int64)
            out.append((flat, pc.binary_length(surfaces).to_numpy()[flat], _ends([len(x) for x in kept])))
        return out

    def block(self, number: int, keys: pa.Array, copies: np.ndarray, texts: pa.Array) -> dict:
        """One row of the table of blocks, see ``align_texts``."""
        (a, a_sizes, a_texts), (b, b_sizes, b_texts) = self.tokens(texts)
        # Texts end alike for both, so all of them can be cut as if they were one.
        a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_last, b_last = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        n = len(cuts)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        a_many, b_many = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        text_groups = np.searchsorted(a_last, a_texts)
        links = _ends(a_many * b_many)
        measures = [np.diff(x) for x in (a_texts, b_texts, text_groups, links[text_groups])]

        # The groups in writing: the tokens of both in turns, each with the mark behind it.
        order = np.empty(len(a) + len(b), dtype=np.int64)
        marks = np.cumsum([0, *(len(s) for s in self.surfaces for _ in (0, 1))])
        order[np.arange(len(a)) + _ends(b_many)[a_group]] = a + marks[0] + np.isin(a_ends, cuts) * marks[1]
        order[np.arange(len(b)) + _ends(a_many)[b_group + 1]] = b + marks[2] + np.isin(b_ends, cuts) * (marks[3] - marks[2])
        _, offsets, data = self.shown.take(pa.array(order)).buffers()
        ends, data = np.frombuffer(offsets, dtype=np.int32)[a_texts + b_texts], memoryview(data or b"")
        digests = [hashlib.sha256(data[i : j - 1]).hexdigest() if i < j else "" for i, j in pairwise(ends.tolist())]

        # Every different first id of a group with every different second one, and how many links that stands for.
        xs, x_times, x_at = _different(a_group, a, n)
        ys, y_times, y_at = _different(b_group, b, n)
        x_group = np.repeat(np.arange(n), np.diff(x_at))
        width = np.diff(y_at)[x_group]
        x = np.repeat(np.arange(len(xs)), width)
        y = np.arange(len(x)) + np.repeat(y_at[x_group] - _ends(width)[:-1], width)
        text = np.repeat(np.arange(len(texts)), np.diff(text_groups))[x_group[x]]
        entry = text << 2 * _ID_BITS | xs[x] << _ID_BITS | ys[y]
        sort = np.argsort(entry, kind="stable")
        entry, times = entry[sort], (x_times[x] * y_times[y])[sort]
        start = np.flatnonzero(np.diff(entry, prepend=-1))
        entry, times = entry[start], np.add.reduceat(times, start) if len(start) else times
        text = entry >> 2 * _ID_BITS
        pairs, codes = np.unique(entry & ((1 << 2 * _ID_BITS) - 1), return_inverse=True)
        weights = np.bincount(codes, copies[text], len(pairs)).astype(np.int64)
        rows = zip(keys.to_pylist(), copies.tolist(), *(m.tolist() for m in measures), digests, strict=True)
        return {
            "block": number,
            "texts": [dict(zip(_ALIGNED, row, strict=True)) for row in rows],
            "pairs": pairs.tobytes(),
            "weights": weights.tobytes(),
            "bounds": np.searchsorted(text, np.arange(len(texts) + 1)).tobytes(),
            "codes": codes.astype(np.int32).tobytes(),
            "times": times.tobytes(),
        }


_aligners: dict[int, Aligner] = {}


def aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """One aligner for each worker process, kept from task to task."""
    key = hash((tokenizer_json, model))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(tokenizer_json, model)
    return _aligners[key]


def align_texts(texts: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """Blocks of aligned texts; ``texts`` has text, key and key_rows, the number of its copies.

    A block has its different pairs of linked ids with the number of documents
    that hold them, and for each text, between two ``bounds``, the ``codes`` of
    its pairs and how many times each occurs.
    """
    schema = pa.schema([("block", pa.int64()), ("texts", pa.list_(pa.struct(_fields(_ALIGNED)))), *((c, pa.binary()) for c in _PARTS)])
    ddl = f"block long, texts array<struct<{_ddl(_ALIGNED)}>>, {_ddl(dict.fromkeys(_PARTS, 'binary'))}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            copies = batch["key_rows"].to_numpy()
            for low, high, _, _ in text_blocks(batch["text"], BLOCK_BYTES):
                part = batch.slice(low, high - low)
                row = aligner(tokenizer_json, model).block(next(number), part["key"], copies[low:high], part["text"])
                yield pa.RecordBatch.from_pylist([row], schema)

    return texts.select("text", "key", "key_rows").mapInArrow(run, ddl)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(block, pair, weight): how many documents of a block hold each pair of linked ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, weights in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                columns = [np.frombuffer(x, dtype=np.int64) for x in (pairs, weights)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(columns[0]), block)), *map(pa.array, columns)], ["block", "pair", "weight"]
                )

    return blocks.select("block", "pairs", "weights").mapInArrow(run, "block long, pair long, weight long")


def _measured(rows: DataFrame) -> DataFrame:
    """One row for each text of the blocks, with the sums over its links."""
    schema = pa.schema(_fields(_MEASURED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {c: batch[c][row] for c in batch.schema.names}
                texts = one["texts"].as_py()
                bounds, times = (np.frombuffer(one[c].as_py(), dtype=np.int64) for c in ("bounds", "times"))
                codes = np.frombuffer(one["codes"].as_py(), dtype=np.int32)
                if len(codes):
                    found = one["found"].values.flatten()
                    documents, best = found[1].to_numpy(), found[2].to_numpy(zero_copy_only=False)
                    terms = np.stack([times * best[codes], times * documents[codes]])
                    sums = np.concatenate([np.zeros((2, 1), dtype=np.int64), np.cumsum(terms, axis=1)], axis=1)
                    n_best, count_sum = sums[:, bounds[1:]] - sums[:, bounds[:-1]]
                else:
                    n_best = count_sum = np.zeros(len(texts), dtype=np.int64)
                for text, n, total in zip(texts, n_best.tolist(), count_sum.tolist(), strict=True):
                    text.update(n_best=n, count_sum=total)
                yield pa.RecordBatch.from_pylist(texts, schema)

    return rows.mapInArrow(run, _ddl(_MEASURED))


def align(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of ``docs``.

    ``tokenizer_json`` is a byte-level BPE tokenizer, which gets the text with a
    space before it, and ``model`` a SentencePiece model, which puts it there
    itself.  Links are pairs of tokens of one group.  The count of a pair of ids
    is the number of documents that link them; ``count_sum`` adds it up over the
    links and ``n_best`` counts the links whose count is the highest of their
    first id.  The hash is that of the groups written as ``a1,a2|b1;a3|b2``.
    Texts that are null or empty, or that one of the tokenizers changes, have no
    tokens: their measures are 0 and their hash is empty.  Repeated rows count
    each.  An empty table gives an empty one.  Other columns are ignored.
    """
    rows = docs.select("doc_id", F.when(F.col("text") != "", F.col("text")).alias("text"))
    texts = rows.filter("text IS NOT NULL").groupBy("text").agg(F.count(F.lit(1)).alias("key_rows"))
    key = F.unhex(F.sha2("text", 256)).alias("key")
    blocks = stored(align_texts(texts.select("text", key, "key_rows"), tokenizer_json, model), "aligned-blocks")

    each = pair_counts(blocks)
    same_a = Window.partitionBy(F.shiftright("pair", _ID_BITS))
    counts = each.groupBy("pair").agg(F.sum("weight").alias("documents"))
    counts = counts.withColumn("best", F.col("documents") == F.max("documents").over(same_a))
    # A block's pairs are sorted, and so is what is found for them.
    found = each.join(counts, "pair").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("pair", "documents", "best"))).alias("found")
    )
    sums = stored(_measured(blocks.drop("pairs", "weights").join(found, "block", "left")), "aligned-texts")

    joined = join_facts(rows.select("doc_id", key), sums, "key", "doc_id")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in (*MEASURES, "n_best", "count_sum")]
    return joined.select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
