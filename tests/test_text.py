"""Tokens, vocabulary, bag of words, split and approximate aggregates."""

from __future__ import annotations

import math

from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from jobframe.functions.text import tokens
from jobframe.operators import features

TOKENS_SQL = """
CASE WHEN lower(description) = '' THEN ['']
     WHEN regexp_replace(lower(description), '[ \\t\\n\\x0B\\f\\r]+$', '') = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(lower(description), '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]') END
"""


def test_tokens_edge_cases(spark):
    cases = [
        (" A  b,\nC  ", ["", "a", "", "b,", "c"]),
        ("", [""]),
        ("  ", []),
        ("a b\u000bc", ["a b", "c"]),
        ("x\r\n\ty", ["x", "", "", "y"]),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "description string")
    got = [r.t for r in df.select(tokens(F.col("description")).alias("t")).collect()]
    assert got == [e for _, e in cases]


def test_tokens_agree_with_mllib_tokenizer(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/raw_postings.parquet").filter(F.col("description").isNotNull())
    ours = raw.select("description", tokens(F.col("description")).alias("ours"))
    theirs = Tokenizer(inputCol="description", outputCol="words").transform(ours)
    bad = theirs.filter(~F.equal_null(F.col("ours"), F.col("words"))).count()
    assert bad == 0


def _curated_sql() -> str:
    from importlib import resources

    base = resources.files("jobframe.plans.sql")
    annual = base.joinpath("annual.sql").read_text()
    curated = base.joinpath("curated.sql").read_text()
    return f"WITH annual AS ({annual}) {curated}"


def test_each_text_is_split_once(spark):
    expression = str(tokens(F.col("t")))
    assert [expression.count(name) for name in ("lower(", "split(")] == [1, 1]
    df = spark.createDataFrame([(t,) for t in ("", " \n", "A  b \t", " \x85", None)], "t string")
    assert [r[0] for r in df.select(tokens(F.col("t"))).collect()] == [[""], [], ["a", "", "b"], ["", "\x85"], None]


def test_repeated_and_missing_terms_are_counted(spark):
    df = spark.createDataFrame([(["b", "a", "b"],), (["b"],), ([],), (None,)], "tokens array<string>")
    assert sorted(map(tuple, features.term_statistics(df).collect())) == [("a", 1, 1), ("b", 3, 2)]
