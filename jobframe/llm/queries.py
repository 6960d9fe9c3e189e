"""The operators applied to a folder of tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobframe.llm import (
    alignment,
    collocations,
    exact_dedup,
    language,
    license_scan,
    mixing,
    packing,
    quality,
    secret_scan,
    sentence_pieces,
    sharding,
    simhash,
    token_files,
    token_ids,
)
from jobframe.session import work_dir
from jobframe.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in the token files written from ``documents``."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json")
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line measures of every document, and whether it is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.train(docs, read_table(spark, tables_dir, "labels"))
    return quality.judge(docs.select("doc_id", "text"), model).drop("text")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of those with the same text is kept."""
    return exact_dedup.find_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with its small sources repeated more often and its large ones less."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix(docs, mixing.tempered_weights(docs))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in the files of 24 shuffled shards with equal numbers of rows."""
    shuffled = sharding.shuffle_into_shards(read_table(spark, tables_dir, "documents"), 24)
    return sharding.write_shards(shuffled, work_dir(spark, "shards")).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.filter(~held_out))
    found = language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place."""
    return license_scan.find_licenses(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each kind every document has, and where."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = secret_scan.train(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs, ratios)

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    patterns = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(patterns), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("random"),
    )


def sentence_piece_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text decoded from them."""
    model = sentence_pieces.read_model(tokenizer_file("piece_bpe_32k.model"))
    tokens = sentence_pieces.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return sentence_pieces.decode(tokens, model).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies go together in every document."""
    return alignment.align(
        read_table(spark, tables_dir, "documents"),
        token_ids.read_tokenizer(tokenizer_file("byte_bpe_50k.json")),
        sentence_pieces.read_model(tokenizer_file("piece_bpe_32k.model")),
    )


def collocations_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.find_collocations(read_table(spark, tables_dir, "documents"))
