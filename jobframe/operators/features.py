"""Text features for the salary models: tokens, vocabulary, bag of words, split.

The vocabulary is the only thing that leaves the executors, and its size is
bounded by the ``size`` parameter; every other step is a distributed
aggregate or a narrow projection.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobframe.functions.text import tokens

# The largest vocabulary the models use (the MLlib CountVectorizer default).
VOCABULARY_SIZE = 262_144
TRAIN_FRACTION = 0.8
SPLIT_SEED = 0


def with_tokens(df: DataFrame, text_col: str = "description", out: str = "tokens") -> DataFrame:
    return df.withColumn(out, tokens(F.col(text_col)))


def term_statistics(tokenised: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Per term: total occurrences and number of rows containing it.

    Each row's tokens are sorted, so that the first of a run of equal ones
    counts the row.  One aggregate gives both counts, and each task shrinks its
    rows to one record per distinct term before the shuffle.
    """
    ordered = tokenised.select(F.sort_array(F.col(tokens_col)).alias("_sorted"))
    # A plain posexplode would make Spark split each text again, to leave out rows without tokens beforehand.
    placed = ordered.select("_sorted", F.posexplode_outer("_sorted").alias("_place", "term")).filter("_place IS NOT NULL")
    repeated = F.get(F.col("_sorted"), F.col("_place") - 1) == F.col("term")
    return (
        placed.select("term", F.when(repeated, 0).otherwise(1).alias("first"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.sum("first").alias("documents"))
    )


def fit_vocabulary(tokenised: DataFrame, size: int = VOCABULARY_SIZE, tokens_col: str = "tokens") -> DataFrame:
    """The ``size`` most frequent terms (by total occurrences; ties by term), with 0-based ``term_index``.

    The ordered limit plans as a bounded top-k (at most ``size`` rows reach the
    final task), and the index is assigned over that bounded result.
    """
    stats = term_statistics(tokenised, tokens_col)
    top = stats.orderBy(F.col("occurrences").desc(), F.col("term")).limit(size)
    w = Window.orderBy(F.col("occurrences").desc(), F.col("term"))
    return top.select(
        "term", (F.row_number().over(w) - 1).cast("int").alias("term_index"), "occurrences", "documents"
    )


def vocabulary_terms(vocabulary: DataFrame) -> list[str]:
    """The vocabulary as a Python list in index order (bounded by the vocabulary size)."""
    rows = vocabulary.orderBy("term_index").select("term").collect()
    return [r.term for r in rows]


def vectorizer(terms: list[str]) -> CountVectorizerModel:
    """Turns ``tokens`` into ``features``, a sparse vector with 1 for each term that occurs."""
    # ``from_vocabulary`` hands over each term in a call of its own.  No term has a line break, so one text can hold them all.
    split = SparkContext.getOrCreate()._jvm.java.util.regex.Pattern.compile("\n").split("\n".join(terms), -1)
    model = CountVectorizerModel._create_from_java_class("org.apache.spark.ml.feature.CountVectorizerModel", split)
    return model.setInputCol("tokens").setOutputCol("features").setBinary(True)


def term_indices(features_col: str = "features") -> Column:
    """The vocabulary indices of the terms in a sparse vector, ascending."""
    return F.unwrap_udt(F.col(features_col))["indices"]


def present_terms(tokenised: DataFrame, vocabulary: DataFrame, keep: tuple[str, ...], tokens_col: str = "tokens") -> DataFrame:
    """Each row with ``terms``: its distinct vocabulary terms, sorted by code point.

    Every row is looked up in the vocabulary where it is, without a shuffle.
    The vocabulary goes to the tasks; its size is bounded by its parameter.
    """
    names = vocabulary_terms(vocabulary)
    by_index = np.array(names, dtype=object)

    @F.pandas_udf("array<string>")
    def terms_at(indices: pd.Series) -> pd.Series:
        return indices.map(lambda i: by_index[i])

    rows = vectorizer(names).transform(tokenised.withColumn("tokens", F.col(tokens_col))) if names else tokenised
    terms = F.array_sort(terms_at(term_indices())) if names else F.array().cast("array<string>")
    return rows.select(*keep, terms.alias("terms")).withColumn("n_terms", F.size("terms"))


def with_split(
    df: DataFrame, key: str = "row_key", seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add ``split`` = 'train' with probability ``train_fraction``, else 'test'.

    The draw hashes the row's key, so it is the same on any number of cores.
    With the row's place in its file as key (``keyed_postings``) it does not
    depend on the row's values, and repeated rows are split independently.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) / F.lit(float(1 << 53))
    return df.withColumn("split", F.when(draw < F.lit(train_fraction), "train").otherwise("test"))
