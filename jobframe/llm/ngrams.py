"""Linear classifiers on hashed word and character n-grams.

A text becomes a vector of 4,096 numbers: its n-grams are hashed to that many
places, counted, and the square roots of the counts scaled to length one.
Scoring multiplies the vectors of an Arrow batch with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobframe.llm.textblocks import mix, per_text, span_hashes, text_blocks, windows, words

SIZE_BITS = 12
SIZE = 1 << SIZE_BITS
_BLOCK = 1 << 18

# ASCII and Latin-1 capitals become small letters.
_SMALL = np.arange(256, dtype=np.uint32)
for _first, _last in ((0x41, 0x5A), (0xC0, 0xD6), (0xD8, 0xDE)):
    _SMALL[_first : _last + 1] += 32


@dataclass(frozen=True)
class Ngrams:
    """Which n-grams count: lengths in words and in characters, and whether case is ignored."""

    words: tuple[int, ...] = ()
    characters: tuple[int, ...] = ()
    ignore_case: bool = False

    def vectors(self, texts: pa.Array) -> np.ndarray:
        """One row for each text; a null, empty or very short one may have no n-gram and is all zeros."""
        out = [np.zeros((0, SIZE), dtype=np.float32)]
        for low, high, data, offsets in text_blocks(texts, _BLOCK):
            counts = np.zeros((high - low) * SIZE)
            if self.words:
                starts, ends, text = words(data, offsets)
                hashes = span_hashes(data, starts, ends)
                for width in self.words:
                    grams, first = windows(hashes, text, width)
                    self._add(counts, grams, text[first], width)
            if self.characters:
                self._add_characters(counts, data, offsets)
            rows = np.sqrt(counts.reshape(-1, SIZE)).astype(np.float32)
            out.append(rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9))
        return np.concatenate(out)

    @staticmethod
    def _add(counts: np.ndarray, grams: np.ndarray, text: np.ndarray, salt: int) -> None:
        place = ((grams * np.uint64(2 * salt + 1)) >> np.uint64(64 - SIZE_BITS)).astype(np.int64)
        counts += np.bincount(text * SIZE + place, minlength=len(counts))

    def _add_characters(self, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype="<u4")
        if self.ignore_case:
            points = np.where(points < 256, _SMALL[np.minimum(points, 255)], points)
        ends = np.cumsum(per_text((data & 0xC0) != 0x80, offsets))
        overlap = max(self.characters) - 1
        for low in range(0, len(points), _BLOCK):  # one text may be far longer than a block
            part = points[low : low + _BLOCK + overlap].astype(np.uint64)
            text = np.searchsorted(ends, np.arange(low, low + len(part)), side="right")
            part = mix(part + np.uint64(1))
            for width in self.characters:
                grams, first = windows(part, text, width)
                own = first < _BLOCK
                self._add(counts, grams[own], text[first[own]], 64 + width)


@dataclass
class LinearModel:
    """Weights of one or more two-class classifiers over the same vectors."""

    weights: np.ndarray
    bias: np.ndarray

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector and classifier the log odds of class 1."""
        return vectors @ self.weights + self.bias


def fit_logistic(
    vectors: np.ndarray, classes: np.ndarray, importance: np.ndarray, penalty: float = 1e-4, steps: int = 400
) -> LinearModel:
    """Logistic regression by accelerated gradient descent, one classifier for each column of ``classes``."""
    share = (importance / importance.sum()).astype(np.float32)[:, None]
    inputs = np.hstack([vectors, np.ones((len(vectors), 1), dtype=np.float32)])
    targets = classes.astype(np.float32)
    weights = ahead = np.zeros((inputs.shape[1], targets.shape[1]), dtype=np.float32)
    rate = 1 / (0.25 * 2 + penalty)  # rows have length at most sqrt(2)
    for step in range(steps):
        errors = 1 / (1 + np.exp(-(inputs @ ahead))) - targets
        nxt = ahead - rate * (inputs.T @ (share * errors) + penalty * ahead)
        ahead = nxt + step / (step + 3) * (nxt - weights)
        weights = nxt
    return LinearModel(weights[:-1], weights[-1])


def sample_vectors(sample: DataFrame, ngrams: Ngrams, label: str) -> tuple[np.ndarray, list]:
    """The vectors and labels of a bounded sample (text, label), computed on the executors.

    Each row sent to the driver takes 8 KB, however long its text is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = ngrams.vectors(batch["text"]).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [batch[label], pa.array([r.tobytes() for r in rows], pa.binary())], [label, "vector"]
            )

    kind = sample.schema[label].dataType.simpleString()
    # In a fixed order, so that the same sample gives the same model.
    rows = sample.select(label, "text").mapInArrow(run, f"{label} {kind}, vector binary").toArrow()
    pairs = sorted(zip(rows["vector"].to_pylist(), rows[label].to_pylist(), strict=True), key=lambda p: (p[0], str(p[1])))
    vectors = np.frombuffer(b"".join(v for v, _ in pairs), dtype=np.float16).reshape(-1, SIZE).astype(np.float32)
    return vectors, [k for _, k in pairs]
