"""Encode and decode texts with merge-type (BPE) SentencePiece vocabularies.

A word starts as single characters.  An agenda holds its adjacent pairs that
form a piece, best score first; the best pair is merged and its new neighbours
join the agenda, until no pair forms a piece.  No piece of such a vocabulary
goes on past the start of white space, so each distinct word is merged once
for each worker, and at that moment its ids are checked against the
sentencepiece library.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from jobframe.llm.textblocks import add_columns, text_blocks
from jobframe.llm.token_ids import look_up

SPACE = "▁"  # stands for a space in pieces
BLOCK_BYTES = 4 << 20
_BREAK = b"\xff"  # occurs in no UTF-8 text
codecs.register_error("replace-bytes", lambda e: ("\ufffd" * (e.end - e.start), e.end))


def spaced_words(texts: pa.Array, glue: str) -> pa.ListArray:
    """Each text with a space put before it, cut before every space that does not follow a character of ``glue``.

    A null or empty text has no words.
    """
    spaced = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), r"\A(?s:(.))", r" \1")
    marked = pc.replace_substring(spaced.cast(pa.large_binary()), b" ", _BREAK + b" ")
    glued = pc.match_substring_regex(spaced, f"[{glue}] ")
    if pc.any(glued).as_py():
        cut = re.compile(f"(?<=[^{glue}])(?= )")
        joined = [_BREAK.join(w.encode() for w in cut.split(t)) for t in spaced.filter(glued).to_pylist()]
        marked = pc.replace_with_mask(marked, glued, pa.array(joined, pa.large_binary()))
    return pc.split_pattern(marked, _BREAK)


class PieceCoder:
    """Encodes and decodes with one vocabulary, and remembers the ids of words it has seen."""

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.number: dict[str, int] = {}
        self.score: dict[str, float] = {}
        self.byte = array("I", [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        surface: list[bytes] = []
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                surface.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(i) or library.is_unknown(i):
                surface.append(b"" if library.is_control(i) else library.decode([i]).encode())
            else:
                surface.append(piece.replace(SPACE, " ").encode())
                self.number[piece] = i
                self.score[piece] = -library.get_score(i)
        if not all(map(library.is_byte, self.byte)) or any(SPACE in p.lstrip(SPACE) for p in self.number):
            raise ValueError("needs a vocabulary with byte pieces and without white space inside of words")
        self.surface = pa.array(surface, pa.large_binary())
        self.known: dict[str, bytes] = {}

    def merge(self, word: str) -> list[str]:
        """The word's pieces; characters that are in no piece stay alone."""
        score, parts = self.score, list(word)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        pairs = map(str.__add__, parts, parts[1:])
        agenda = [(score[p], i, i + 1, p) for i, p in enumerate(pairs) if p in score]
        heapify(agenda)
        while agenda:
            _, i, j, pair = heappop(agenda)
            # A merge of one of the two has made other pairs of them.
            if not parts[i] or not parts[j] or len(parts[i]) + len(parts[j]) != len(pair):
                continue
            parts[i], parts[j] = pair, ""
            h, k = before[i], after[j]
            after[i] = k
            if k < len(parts):
                before[k] = i
                joined = pair + parts[k]
                if joined in score:
                    heappush(agenda, (score[joined], i, k, joined))
            if h >= 0:
                joined = parts[h] + pair
                if joined in score:
                    heappush(agenda, (score[joined], h, i, joined))
        return [p for p in parts if p]

    def _learn(self, words: list[str]) -> None:
        number, byte = self.number, self.byte
        found = []
        for word in words:
            ids = array("I")
            for piece in self.merge(word.replace(" ", SPACE)):
                if piece in number:
                    ids.append(number[piece])
                else:
                    ids.extend(byte[b] for b in piece.encode())
            found.append(ids)
        # The library puts a space before each text, and nothing at all before an empty one.
        plain = self.library.encode([w.replace(SPACE, " ")[1:] for w in words], num_threads=1)
        for word, ids, want in zip(words, found, plain, strict=True):
            if ids.tolist() != (want or [number[SPACE]]):
                raise ValueError(f"the sentencepiece library splits {word!r} differently")
            self.known[word] = ids.tobytes()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's ids, with those for its begin and end.  A null text counts as empty."""
        ids = look_up(spaced_words(texts, f" {SPACE}"), self.known, self._learn)
        return [np.concatenate([[self.begin], x, [self.end]]).astype("<u4") for x in ids]

    def decode(self, rows: pa.BinaryArray) -> list[str]:
        """The text of each row of ids.  Every byte that is not part of UTF-8 gives a replacement character."""
        rows = rows.cast(pa.large_binary())
        ends = np.frombuffer(rows.buffers()[1], dtype=np.int64)[rows.offset : rows.offset + len(rows) + 1] // 4
        ids = np.frombuffer(rows.buffers()[2] or b"", dtype="<u4")[ends[0] : ends[-1]]
        _, offsets, data = self.surface.take(pa.array(ids)).buffers()
        offsets, data = np.frombuffer(offsets, dtype=np.int64), memoryview(data or b"")
        texts = []
        for a, b in pairwise(ends - ends[0]):
            text = str(data[offsets[a] : offsets[b]], "utf-8", "replace-bytes")
            # The space that encoding puts before a text goes again; one that is no part of a word piece stays.
            first = next((i for i in ids[a:b].tolist() if not self.library.is_control(i)), None)
            spaced = text[:1] == " " and self.library.id_to_piece(first) in self.number
            texts.append(text[1:] if spaced else text)
        return texts


_coders: dict[int, PieceCoder] = {}


def coder(model: bytes) -> PieceCoder:
    """One coder for each worker process, kept from task to task."""
    key = hash(model)
    if key not in _coders:
        _coders.clear()
        _coders[key] = PieceCoder(model)
    return _coders[key]


def read_model(path: str) -> bytes:
    """The vocabulary file's bytes; tasks get them with their code, so executors need no copy of the file."""
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """All columns of ``docs`` with ``n_tokens`` and ``ids`` of the whole text (little-endian, 32 bits each).

    The ids include those for begin and end; a null or empty text has only
    these.  Repeated rows get equal results; an empty table gives an empty one.
    Columns of ``docs`` named n_tokens or ids are replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, _, _ in text_blocks(batch["text"], BLOCK_BYTES):
                part = batch.slice(low, high - low)
                ids = coder(model).encode(part["text"])
                columns = [pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, "n_tokens", "ids"])

    return add_columns(docs.drop("n_tokens", "ids"), run, StructType().add("n_tokens", "long").add("ids", "binary"))


def decode(tokens: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded): the text of each row's ``ids``, as ``encode`` gives them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                texts = coder(model).decode(part["ids"])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    rows = tokens.select("doc_id", "n_tokens", "ids")
    return rows.mapInArrow(run, StructType([*rows.schema, *StructType().add("decoded", "string")]))
