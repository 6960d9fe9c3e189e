"""Find passwords, keys and other secrets in texts.

Fixed patterns find assignments, access keys and long hexadecimal strings.
Two Markov models of characters, one of random strings and one of ordinary
identifiers, then judge the remaining long words: a word that the first makes
much likelier than the second is reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from jobframe.llm.textblocks import add_columns

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
# Words that the Markov models judge.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
# Ordinary identifiers, to learn from.
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z_][A-Za-z0-9_]{5,}")

# Documents drawn to learn ordinary identifiers from, about.
SAMPLE_DOCUMENTS = 20_000
# Mean log-likelihood ratio for each character above which a word counts as random.
LEAST_RATIO = 1.0

# Characters are told apart by these classes; everything else is class 0.
_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_CLASS = np.zeros(128, dtype=np.int64)
_CLASS[[ord(c) for c in _ALPHABET]] = np.arange(1, len(_ALPHABET) + 1)
_STATES = len(_ALPHABET) + 1

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of the fixed patterns' matches, in code points."""
    found: list[Span] = []
    low = text.lower()
    if any(w in low for w in _ASSIGN_WORDS):  # most texts have none, and this test is fast
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return found


def steps(word: str) -> np.ndarray:
    """The word's transitions, each as one number, from a start state to its last character."""
    states = _CLASS[np.frombuffer(word.encode("ascii", "replace"), dtype=np.uint8)]
    return np.concatenate([[0], states[:-1]]) * _STATES + states


def labelled_samples(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(word, is_random): secrets of all texts and identifiers of about ``documents``, drawn by a hash of doc_id.

    The values that the fixed patterns find are labelled random, identifiers
    outside their matches ordinary.
    """
    total = docs.count()
    draw = F.shiftrightunsigned(F.xxhash64(F.coalesce("doc_id", F.lit(0))), 11) / F.lit(float(1 << 53))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, drawn in zip(batch["text"].to_pylist(), batch["drawn"].to_pylist(), strict=True):
                spans = pattern_spans(text)
                if not spans and not drawn:
                    continue
                secret = [re.split("[:=]", text[a:b])[-1].strip(" \"'") if k == "assign" else text[a:b] for a, b, k in spans]
                rest = text
                for a, b, _ in spans:
                    rest = rest[:a] + " " * (b - a) + rest[b:]
                plain = IDENTIFIER.findall(rest) if drawn else []
                labels = [True] * len(secret) + [False] * len(plain)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(secret + plain, pa.string()), pa.array(labels, pa.bool_())], ["word", "is_random"]
                )

    texts = docs.filter("text IS NOT NULL").select("text", (draw < documents / max(total, 1)).alias("drawn"))
    return texts.mapInArrow(run, "word string, is_random boolean")


def train(samples: DataFrame) -> np.ndarray | None:
    """The log-likelihood ratio of each transition between characters, random over ordinary.

    ``samples`` has columns word and is_random.  Each task sends its counts of
    at most 2 * 68 * 68 transitions.  Without random samples there is no model.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _STATES * _STATES), dtype=np.int64)
        for batch in batches:
            for kind in (0, 1):
                words = [w for w, r in zip(*(c.to_pylist() for c in batch.columns), strict=True) if w and r == kind]
                if words:
                    counts[kind] += np.bincount(np.concatenate([steps(w) for w in words]), minlength=counts.shape[1])
        kind, step = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(step), pa.array(counts[kind, step])], ["kind", "step", "n"])

    sums = samples.select("word", "is_random").mapInArrow(run, "kind long, step long, n long")
    counts = np.zeros((2, _STATES * _STATES))
    for row in sums.groupBy("kind", "step").agg(F.sum("n").alias("n")).collect():
        counts[row.kind, row.step] = row.n
    if not counts[1].any() or not counts[0].any():
        return None
    # Few secrets are known, so their model leans on how often each character occurs in them.
    counts = counts.reshape(2, _STATES, _STATES)
    single = counts.sum(axis=1) + 0.5
    prior = single / single.sum(axis=1, keepdims=True)
    strength = np.array([1.0, 50.0])[:, None, None]
    chance = (counts + strength * prior[:, None, :]) / (counts.sum(axis=2, keepdims=True) + strength)
    return (np.log(chance[1]) - np.log(chance[0])).ravel()


def all_spans(text: str, ratios: np.ndarray | None, least_ratio: float = LEAST_RATIO) -> list[Span]:
    """The fixed patterns' matches and random words outside them, by start and then by kind."""
    found = pattern_spans(text)
    if ratios is not None:
        taken = [(a, b) for a, b, _ in found]
        for m in CANDIDATE.finditer(text):
            a, b = m.span()
            if ratios[steps(m[0])].mean() > least_ratio and not any(a < y and x < b for x, y in taken):
                found.append((a, b, "random"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame, ratios: np.ndarray | None, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """All columns of ``docs`` with secrets: an array of (kind, start, end) in code points, end exclusive.

    A null or empty text has none.  Repeated rows get equal results; an empty
    table gives an empty one.  A column of ``docs`` named secrets is replaced.
    """
    rest = docs.drop("secrets")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1024):
                part = batch.slice(low, 1024)
                spans = [
                    [{"kind": k, "start": a, "end": b} for a, b, k in all_spans(t or "", ratios, least_ratio)]
                    for t in part["text"].to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(spans, kind)], [*part.schema.names, "secrets"])

    span = StructType().add("kind", "string").add("start", "long").add("end", "long")
    return add_columns(rest, run, StructType().add("secrets", ArrayType(span)))
