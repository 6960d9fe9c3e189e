"""Keep documents of good quality: fixed rules on word counts, then a trained classifier.

The classifier is a logistic regression on hashed word and character n-grams,
trained on labelled documents.  Its probabilities are calibrated on labelled
documents that it was not trained on, and compared with a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobframe.llm import textblocks
from jobframe.llm.ngrams import LinearModel, Ngrams, fit_logistic, sample_vectors

# At most about so many labelled documents of each class are used for training.
SAMPLE_PER_CLASS = 2000
# A document is rejected if the chance that it is good is below this.
LEAST_CHANCE = 0.2
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

NGRAMS = Ngrams(words=(1, 2), characters=(2, 3))

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which 64-bit keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """For each text: words, code points in words, symbols, repeated lines and words in repeated windows.

    A line counts if it has a word and equals an earlier line of the text; a
    word counts if it lies in a window of three words that occurs at least
    twice in the text.
    """
    found: dict[str, list[np.ndarray]] = {m: [np.zeros(0, dtype=np.int64)] for m in MEASURES}
    for low, high, data, offsets in textblocks.text_blocks(texts):
        rows = high - low
        starts, ends, text = textblocks.words(data, offsets)
        salt = textblocks.mix(np.arange(1, rows + 1, dtype=np.uint64))  # keeps equal parts of different texts apart
        found["n_words"].append(np.bincount(text, minlength=rows))
        found["word_chars"].append(textblocks.per_text(~textblocks.SPACE[data] & ((data & 0xC0) != 0x80), offsets))
        found["n_symbols"].append(textblocks.per_text(_SYMBOL[data], offsets))

        breaks = np.flatnonzero(data == 0x0A)
        line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
        line_ends = np.append(line_starts[1:], len(data))
        line_ends = line_ends - (data[np.maximum(line_ends - 1, 0)] == 0x0A if len(data) else 0)
        filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends = line_starts[filled], line_ends[filled]
        line_text = np.searchsorted(offsets, line_starts, side="right") - 1
        lines = textblocks.span_hashes(data, line_starts, line_ends) ^ salt[line_text]
        _, first = np.unique(lines, return_index=True)
        found["n_dup_lines"].append(
            np.bincount(line_text, minlength=rows) - np.bincount(line_text[first], minlength=rows)
        )

        grams, at = textblocks.windows(textblocks.span_hashes(data, starts, ends), text, 3)
        again = at[_repeated(grams ^ salt[text[at]])]
        covered = np.zeros(len(starts), dtype=bool)
        for k in range(3):
            covered[again + k] = True
        found["n_repeat_words"].append(np.bincount(text[covered], minlength=rows))
    return {m: np.concatenate(parts) for m, parts in found.items()}


@dataclass
class QualityModel:
    """The classifier, and slope and offset that turn its log odds into a probability."""

    classifier: LinearModel
    slope: float
    offset: float

    def chances(self, texts: pa.Array) -> np.ndarray:
        margins = self.classifier.margins(NGRAMS.vectors(texts))[:, 0]
        return 1 / (1 + np.exp(-(self.slope * margins.astype(np.float64) + self.offset)))


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel | None:
    """Fit the classifier on about ``per_class`` documents labelled good (1) and bad (0) each.

    Labels are drawn by a hash of doc_id.  A quarter of them is held back to
    calibrate.  Without documents of both classes there is no model.
    """
    known = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
    sizes = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("quality") == 1, per_class / sizes[1]).otherwise(per_class / sizes[0])
    drawn = known.filter(F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53)) < share)
    # The drawn labels are about 2 * per_class rows, so they can be sent to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality")
    vectors, quality = sample_vectors(sample, NGRAMS, "quality")
    good = np.array(quality, dtype=np.float64)
    if not 0 < good.sum() < len(good):
        return None
    # Each class counts as much in training; calibration restores how frequent the classes are.
    balance = np.where(good == 1, 1 / good.sum(), 1 / (len(good) - good.sum()))
    held = np.random.default_rng(0).random(len(good)) < 0.25
    if len({*good[held]}) < 2 or len({*good[~held]}) < 2:
        held = np.zeros(len(good), dtype=bool)
    classifier = fit_logistic(vectors[~held], good[~held, None], balance[~held])
    check = held if held.any() else ~held
    margins = classifier.margins(vectors[check]).astype(np.float64)
    scale = max(np.abs(margins).max(), 1e-9)
    frequency = balance[check] * np.where(good[check] == 1, sizes[1], sizes[0])
    line = fit_logistic((margins / scale).astype(np.float32), good[check, None], frequency, penalty=1e-3)
    return QualityModel(classifier, float(line.weights[0, 0]) / scale, float(line.bias[0]))


def judge(docs: DataFrame, model: QualityModel | None, least_chance: float = LEAST_CHANCE) -> DataFrame:
    """All columns of ``docs`` with the measures, base_failed, chance and kept.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    windows; a null or empty text therefore fails.  ``kept``: passed, and the
    model's ``chance`` that the document is good is at least ``least_chance``.
    Without a model the chance is null and the base rules alone decide.
    Repeated rows are judged alike; an empty table gives an empty one.  Columns
    of ``docs`` with the names of results are replaced.
    """
    added = {**{m: pa.int64() for m in MEASURES}, "base_failed": pa.bool_(), "chance": pa.float64(), "kept": pa.bool_()}
    rest = docs.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1024):
                part = batch.slice(low, 1024)
                got = measure(part["text"])
                failed = (got["n_words"] < LEAST_WORDS) | (
                    100 * got["n_repeat_words"] > MOST_REPEATED_PERCENT * got["n_words"]
                )
                chance = model.chances(part["text"]) if model else np.full(len(part), np.nan)
                kept = ~failed & ~(chance < least_chance)
                results = [*(got[m] for m in MEASURES), failed, chance, kept]
                columns = [pa.array(v, k, from_pandas=True) for v, k in zip(results, added.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *added])

    kinds = {pa.int64(): "long", pa.bool_(): "boolean", pa.float64(): "double"}
    schema = StructType()
    for name, kind in added.items():
        schema.add(name, kinds[kind])
    return textblocks.add_columns(rest, run, schema)
