"""Choose the penalty of the linear salary model by cross-validation.

The training rows fall into folds that all penalties share.  Each row is
predicted by models that have not seen its fold, and the penalty with the
smallest error over all these predictions is fitted again on all training
rows.  The test rows are read only then.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobframe.operators.models import LINEAR_PARAMS, FeatureSet, rmse

FOLDS = 5
# From none to one so strong that little more than the mean salary is left.
PENALTIES = (0.0, 1e6, 1e7, 1e8, 1e12)
# Models fitted at a time; each keeps only its own weights on the driver.
PARALLEL = 8


def _fit(rows: DataFrame, penalty: float):
    return LinearRegression(featuresCol="features", labelCol="label", **{**LINEAR_PARAMS, "regParam": penalty}).fit(rows)


def tune(
    spark: SparkSession,
    fs: FeatureSet,
    penalties: tuple[float, ...] = PENALTIES,
    folds: int = FOLDS,
    seed: int = 1,
) -> DataFrame:
    """(penalty, train_rows, test_rows, cv_rmse, chosen, test_rmse), one row for each penalty.

    ``fs`` needs a ``row_key``, whose hash deals the training rows to the folds.
    ``test_rmse`` is null for penalties that are not chosen.
    """
    train = fs.train().withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), "row_key"), F.lit(folds)))

    def errors(task: tuple[float, int]) -> tuple[float, int, float]:
        penalty, fold = task
        fitted = _fit(train.filter(F.col("fold") != fold), penalty)
        found = fitted.transform(train.filter(F.col("fold") == fold))
        squares = F.sum(F.pow(F.col("label") - F.col("prediction"), 2))
        return penalty, *found.agg(F.count(F.lit(1)), F.coalesce(squares, F.lit(0.0))).first()

    with ThreadPool(PARALLEL) as pool:
        tasks = [(p, fold) for p in penalties for fold in range(folds)]
        parts = pool.map(inheritable_thread_target(spark)(errors), tasks, chunksize=1)
    rows = sum(n for p, n, _ in parts if p == penalties[0])
    cv = {p: (sum(e for q, _, e in parts if q == p) / rows) ** 0.5 for p in penalties}
    chosen = min(penalties, key=cv.get)
    test = rmse(_fit(fs.train(), chosen).transform(fs.test())).first()
    table = [(p, rows, test.rows, cv[p], p == chosen, test.rmse if p == chosen else None) for p in penalties]
    schema = "penalty double, train_rows bigint, test_rows bigint, cv_rmse double, chosen boolean, test_rmse double"
    return spark.createDataFrame(table, schema)
