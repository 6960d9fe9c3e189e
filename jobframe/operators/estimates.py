"""Likely yearly pay, with a range, for postings that do not state it.

A linear model learns pay from descriptions on one part of the training rows.
Its errors on the other part, which it has not seen, give the range: the
narrowest one that holds the wanted share of them (split conformal prediction).
Few postings state absurd pay, but they would pull the whole model, so in
fitting pay counts as at least the 5th and at most the 95th percentile.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobframe.operators import features
from jobframe.operators.models import LINEAR_PARAMS, FeatureSet

COVERAGE = 0.9
PENALTY = 1e5
# Rare words would only be learnt by heart, which makes the errors on other postings larger.
VOCABULARY_SIZE = 400
CALIBRATION_SHARE = 0.3
_STEPS = 20
_ACCURACY = 10_000


def _quantiles(rows: DataFrame, column: str, shares: list[float]) -> list[float] | None:
    return rows.agg(F.percentile_approx(column, shares, _ACCURACY)).first()[0]


def error_range(errors: DataFrame, coverage: float = COVERAGE) -> tuple[float, float]:
    """The narrowest range, out of ``_STEPS`` + 1, that holds ``coverage`` of the column ``error`` and 0."""
    n = errors.count()
    held = min(1.0, coverage * (1 + 1 / max(1, n)))
    starts = [k * (1 - held) / _STEPS for k in range(_STEPS + 1)]
    found = _quantiles(errors, "error", [*starts, *(min(1.0, s + held) for s in starts)])
    if found is None:
        raise ValueError("no postings with pay to learn from")
    low, high = min(zip(found, found[_STEPS + 1 :], strict=False), key=lambda r: r[1] - r[0])
    return min(low, 0.0), max(high, 0.0)


def estimate_pay(
    fs: FeatureSet, postings: DataFrame, coverage: float = COVERAGE, penalty: float = PENALTY, seed: int = 2
) -> DataFrame:
    """All columns of ``postings`` but the description, with ``low``, ``predicted_salary`` and ``high``.

    Only the training rows of ``fs`` are read.  Equal descriptions get equal
    estimates.
    """
    rows = fs.train().filter(F.abs("label") < float("inf"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_key"), 11) / F.lit(float(1 << 53))
    fitting, unseen = rows.filter(draw >= CALIBRATION_SHARE), rows.filter(draw < CALIBRATION_SHARE)
    lowest, highest = _quantiles(fitting, "label", [0.05, 0.95]) or (0.0, 0.0)
    clipped = fitting.withColumn("label", F.greatest(F.least("label", F.lit(highest)), F.lit(lowest)))
    model = LinearRegression(**{**LINEAR_PARAMS, "regParam": penalty}).fit(clipped)
    low, high = error_range(model.transform(unseen).select((F.col("label") - F.col("prediction")).alias("error")), coverage)

    names = [c for c in postings.columns if c != "description"]
    found = model.transform(fs.vectorizer.transform(features.with_tokens(postings)))
    predicted = F.col("prediction")
    return found.select(*names, (predicted + low).alias("low"), predicted.alias("predicted_salary"), (predicted + high).alias("high"))
