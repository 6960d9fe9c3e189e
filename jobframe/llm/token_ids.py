"""Token ids of whole texts, computed in Arrow batches and kept as compressed binary values.

``encode_texts`` turns a table of texts into a table of token ids; ``in_order``
sorts such a table over the cluster and numbers every id of the corpus.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from jobframe.llm.textblocks import text_blocks

OUT_BYTES = 8 << 20
BLOCK_BYTES = 4 << 20
CACHED_WORDS = 1_000_000

# The characters that Unicode calls white space.
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
# Texts with runs of white space or with white space at the end.
_RUNS = f"[{WHITE}](?:[ \n]|\\z)"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# A word of letters, and the punctuation after it.  An apostrophe may belong to the letters behind it.
_WORD = re.compile(f"( ?[{_LETTERS}]+)([!-&(-/:-@\\[-`{{-~]*)")
_BREAK = b"\xff"  # occurs in no UTF-8 text


def look_up(pieces: pa.ListArray, known: dict[str, bytes], learn: Callable[[list[str]], None]) -> list[np.ndarray]:
    """The ids of each row's pieces in a row, from ``known``, to which ``learn`` adds pieces not met before."""
    if len(known) > CACHED_WORDS:
        known.clear()
    coded = pieces.flatten().dictionary_encode()
    words = coded.dictionary.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
    known[""] = b""
    ids = list(map(known.get, words))
    new = [i for i, found in enumerate(ids) if found is None]
    if new:
        learn([words[i] for i in new])
        for i in new:
            ids[i] = known[words[i]]
    found = pa.array(ids, pa.large_binary()).take(coded.indices)
    _, ends, values = found.buffers()
    bounds = np.frombuffer(ends, dtype=np.int64)[pieces.offsets.to_numpy()] // 4
    values = np.frombuffer(values or b"", dtype="<u4", count=bounds[-1])
    return [values[a:b] for a, b in pairwise(bounds)]


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has seen.

    Fits byte-level BPE tokenizers, which never join characters across the
    start of white space: the ids of a text are then those of its words, each
    taken with the white space before it.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        # What the BPE model gets for each letter, and for the space before a word, which some tokenizers drop.
        letters = filter(re.compile(f"[{_LETTERS}]").match, map(chr, range(256)))
        self.model_text = {ord(c): self._model_text(c) for c in letters}
        self.model_text[ord(" ")] = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[-1][0][:-1]

    def _model_text(self, letter: str) -> str:
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(letter) if normalizer else letter
        return ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(text)[0][0]

    def _encode(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """As ``_encode``, for words of letters: each is a single piece for the BPE model."""
        pieces = "\n".join(words).translate(self.model_text).split("\n") if words else []
        merge, number = self.tokenizer.model.tokenize, attrgetter("id")
        ids, ends = array("I"), [0]
        for piece in pieces:
            ids.extend(map(number, merge(piece)))
            ends.append(4 * len(ids))
        blob = ids.tobytes()
        return [blob[a:b] for a, b in pairwise(ends)]

    def _learn(self, new: list[str]) -> None:
        # Punctuation after a letter is a piece of its own, so it and the word before it are looked up alone.
        # Dictionaries keep the order of the words, so that memory is read in order too.
        known, letters, others, cut = self.known, {}, {}, []
        for w in new:
            match = _WORD.fullmatch(w)
            if not match:
                others[w] = None
            elif match.end(1) == len(w):
                letters[w] = None
            else:
                word, end = match.groups()
                if word not in known:
                    letters[word] = None
                if end not in known:
                    others[end] = None
                cut.append((w, word, end))
        known.update(zip(letters, self._encode_letters(list(letters)), strict=True))
        known.update(zip(others, self._encode(list(others)), strict=True))
        for w, word, end in cut:
            known[w] = known[word] + known[end]

    def _pieces(self, texts: pa.Array) -> pa.ListArray:
        """Each text's words with the white space before them, and the white space at its end."""
        marked = texts.cast(pa.large_binary())
        for white in (b" ", b"\n"):
            marked = pc.replace_substring(marked, white, _BREAK + white)
        runs = pc.match_substring_regex(texts, _RUNS)
        if pc.any(runs).as_py():
            # Runs of white space belong together, which the quick marks above do not respect.
            joined = [_BREAK.join(p.encode() for p in _PIECE.findall(t)) for t in texts.filter(runs).to_pylist()]
            marked = pc.replace_with_mask(marked, runs, pa.array(joined, pa.large_binary()))
        return pc.split_pattern(marked, _BREAK)

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's ids.  A null text counts as empty."""
        pieces = self._pieces(pc.fill_null(texts.cast(pa.large_string()), ""))
        return look_up(pieces, self.known, self._learn)


_encoders: dict[int, WordEncoder] = {}


def encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each worker process, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def pack_ids(ids: np.ndarray, wide: bool, codec: zstandard.ZstdCompressor) -> bytes:
    return codec.compress(ids.astype("<u4" if wide else "<u2").tobytes())


def unpack_ids(blob: bytes, wide: bool, codec: zstandard.ZstdDecompressor) -> np.ndarray:
    return np.frombuffer(codec.decompress(blob), dtype="<u4" if wide else "<u2").astype("<u4")


def encode_texts(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    wide: bool,
    key: Callable[[list[np.ndarray]], np.ndarray] | None = None,
) -> DataFrame:
    """(doc_id, n, ids, key): each text's token ids with ``end_id`` appended.

    A null text counts as empty.  ``ids`` is compressed (see ``unpack_ids``);
    ``key`` computes one 64-bit column from the ids of a batch of texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, codec = encoder(tokenizer_json), zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for low, high, _, _ in text_blocks(batch["text"], BLOCK_BYTES):
                part = batch.slice(low, high - low)
                ids = [np.append(x, np.uint32(end_id)) for x in words.ids(part["text"])]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].cast(pa.int64()),
                        pa.array([len(x) for x in ids], pa.int64()),
                        pa.array([pack_ids(x, wide, codec) for x in ids], pa.binary()),
                        pa.array(key(ids) if key else np.zeros(len(ids), dtype=np.int64), pa.int64()),
                    ],
                    ["doc_id", "n", "ids", "key"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, ids binary, key long")


def vocabulary_size(tokenizer_json: str, end_id: int) -> int:
    return max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1)


def in_order(tokens: DataFrame, *order: str) -> DataFrame:
    """Rows sorted over the cluster, each with ``part`` and ``part_start``, the ids before it in its part.

    ``with_place`` adds the ids of earlier parts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = batch["n"].to_numpy()
            starts = before + np.cumsum(n) - n
            before += int(n.sum())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(n), part)), pa.array(starts)],
                [*batch.schema.names, "part", "part_start"],
            )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tokens.schema)
    ordered = tokens.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(run, f"{schema}, part long, part_start long")


def with_place(ordered: DataFrame) -> DataFrame:
    """Add ``place``, the ids of the whole corpus before the row.

    The broadcast table has one row for each part, that is for each task that wrote ``ordered``.
    """
    totals = ordered.groupBy("part").agg(F.sum("n").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    return ordered.join(F.broadcast(bases), "part").withColumn("place", F.col("base") + F.col("part_start"))


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text; tasks get it with their code, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
