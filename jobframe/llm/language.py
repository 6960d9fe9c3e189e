"""Identify the language of texts with error-correcting output codes.

Each language has a codeword of bits.  One classifier for each bit, on hashed
character n-grams, says how likely it is set; the language whose codeword
loses least against all of them is chosen.  Where the runner-up loses hardly
more, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobframe.llm.ngrams import LinearModel, Ngrams, fit_logistic, sample_vectors
from jobframe.llm.textblocks import add_columns

# At most about so many texts of each language are used for training.
SAMPLE_PER_LANGUAGE = 1000
# Below this score a prediction counts as ambiguous.
AMBIGUOUS_BELOW = 0.6
UNKNOWN = "und"
NGRAMS = Ngrams(characters=(1, 2, 3), ignore_case=True)


def codewords(languages: int) -> np.ndarray:
    """A row of bits for each language.

    Up to five languages get every way to divide them in two; more get the
    random code, of 40 tried, whose closest codewords differ most.
    """
    if languages < 2:
        return np.zeros((languages, 0), dtype=np.int8)
    if languages <= 5:
        splits = [(1, *rest) for rest in product((0, 1), repeat=languages - 1) if not all(rest)]
        return np.array(splits, dtype=np.int8).T
    draw = np.random.default_rng(0)
    best, most = None, -1
    for _ in range(40):
        code = draw.integers(0, 2, (languages, 10 * int(np.ceil(np.log2(languages)))), dtype=np.int8)
        apart = (code[:, None] != code[None]).sum(axis=2) + 1000 * np.eye(languages, dtype=np.int64)
        both = (code.min(axis=0) != code.max(axis=0)).all()  # each bit must divide the languages
        if both and apart.min() > most:
            best, most = code, apart.min()
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords, the bits' classifiers and how far each bit can be trusted."""

    languages: list[str]
    code: np.ndarray
    bits: LinearModel | None
    trust: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """For each text and language a number from 0 to 1; they add up to 1."""
        if self.bits is None:
            return np.ones((len(texts), len(self.languages)))
        margins = self.bits.margins(NGRAMS.vectors(texts)).astype(np.float64)
        signs = 2.0 * self.code.T - 1
        # Logistic loss of each bit against each codeword, weighted by the bit's reliability.
        loss = np.stack([np.logaddexp(0, -margins * sign) @ self.trust for sign in signs.T], axis=1)
        likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return likely / likely.sum(axis=1, keepdims=True)


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` texts of each ``lang``, drawn by a hash of doc_id.

    Rows without a text or lang are not used.
    """
    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}  # one row for each language
    languages = sorted(sizes)
    code = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, code, None, np.zeros(0))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, per_language / sizes[k])])[F.col("lang")]
    draw = F.shiftrightunsigned(F.xxhash64(F.coalesce("doc_id", F.lit(0))), 11) / F.lit(float(1 << 53))
    vectors, langs = sample_vectors(known.filter(draw < share).select("text", "lang"), NGRAMS, "lang")
    number = np.searchsorted(languages, langs)
    classes = code[number]
    counts = np.bincount(number, minlength=len(languages))
    balance = 1 / counts[number]
    held = np.random.default_rng(0).random(len(number)) < 0.2
    if held.all() or not held.any():
        held[:] = False
    bits = fit_logistic(vectors[~held], classes[~held], balance[~held])
    check = held if held.any() else ~held
    right = ((bits.margins(vectors[check]) > 0) == classes[check]).mean(axis=0)
    trust = np.clip(2 * right - 1, 0.01, 1)
    return LanguageModel(languages, code, bits, trust / trust.mean())


def identify(docs: DataFrame, model: LanguageModel, ambiguous_below: float = AMBIGUOUS_BELOW) -> DataFrame:
    """All columns of ``docs`` with lang_pred, score and ambiguous.

    ``lang_pred`` is ``und``, with score 0, for a null text, one without any
    letter, and where the model knows no language; such rows are ambiguous.
    Only the text decides, so equal texts get equal results.  An empty table
    gives an empty one.  Columns of ``docs`` with the names of results are replaced.
    """
    rest = docs.drop("lang_pred", "score", "ambiguous")
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1024):
                part = batch.slice(low, 1024)
                letters = pc.fill_null(pc.match_substring_regex(part["text"], r"\pL"), False).to_numpy(zero_copy_only=False)
                best, score = np.full(len(part), len(model.languages)), np.zeros(len(part))
                if model.languages:
                    scores = model.scores(part["text"])
                    best = np.where(letters, scores.argmax(axis=1), best)
                    score = np.where(letters, scores.max(axis=1), 0.0)
                columns = [pa.array(names[best], pa.string()), pa.array(score), pa.array(score < ambiguous_below)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *columns], [*part.schema.names, "lang_pred", "score", "ambiguous"]
                )

    added = StructType().add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return add_columns(rest, run, added)
