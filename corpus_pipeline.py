"""Turn raw documents into packed training sequences, stage by stage.

Documents of poor quality go, then copies and near copies; the sources are
mixed and the rest is packed.  Each stage is written before the next reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobframe.llm import exact_dedup, mixing, packing, quality, simhash
from jobframe.llm.queries import tokenizer_file
from jobframe.session import stored
from jobframe.sources.tables import read_table

READ = ("doc_id", "text", "lang", "source")


def _shielded(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``stage`` returns, with the columns of ``docs`` as they were, whatever their names.

    Only the columns that stages read keep their names meanwhile, so that none
    is taken for a result or overwritten by one.
    """
    plain = [c if c in READ else f"own_{i}" for i, c in enumerate(docs.columns)]
    return stage(docs.toDF(*plain)).select(*plain).toDF(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the classifier trained on ``labels``.

    Null and empty texts do not pass.  Repeated rows are judged alike.
    """
    model = quality.train(docs.select("doc_id", "text"), read_table(spark, tables_dir, "labels"))
    return _shielded(docs, lambda rows: quality.judge(rows, model).filter("kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text: that with the largest doc_id, or any if none has one.

    A null text counts as empty.
    """
    return _shielded(docs, lambda rows: exact_dedup.find_copies(rows).filter("kept").dropDuplicates(["text_sha256"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near duplicates.

    A document without doc_id is known by the hash of its text and comes after
    those that have one.
    """
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 3) + F.lit(1 << 61)

    def stage(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("key", F.coalesce("doc_id", unnamed))
        found = simhash.near_duplicates(rows.select(F.col("key").alias("doc_id"), "text"))
        kept = found.filter("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
        return rows.join(kept, "key", "left_semi")

    return _shielded(docs, stage)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Small sources more often, large ones less; the corpus keeps its size.

    Documents without a source are a source of their own.
    """
    return _shielded(docs, lambda rows: mixing.mix(rows, mixing.tempered_weights(rows)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of the training sequences, with their token ids."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
