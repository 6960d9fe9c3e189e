"""Token ids of a corpus in files that take little space and can be read from any point.

A folder of token files holds two Parquet tables: ``code`` (the length of each
id's Huffman code, from its count in the whole corpus) and ``blocks`` (runs of
whole documents with their coded ids, each readable without the others).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobframe.llm import token_ids
from jobframe.llm.huffman import Codebook, code_lengths
from jobframe.session import stored

END_ID = 1
BLOCK_IDS = 1 << 16
COUNTED_IDS = 1 << 20  # counted at once
_BLOCK = pa.schema(
    [
        ("part", pa.int64()),
        ("part_start", pa.int64()),
        ("n", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int64())),
        ("stretch_bits", pa.binary()),
        ("coded", pa.binary()),
    ]
)
_BLOCK_SQL = (
    "part long, part_start long, n long, doc_ids array<long>, doc_lengths array<long>, stretch_bits binary, coded binary"
)


def id_counts(tokens: DataFrame, vocabulary: int, wide: bool) -> np.ndarray:
    """How often each id occurs in the whole corpus.  Each task sends one row for each id it saw."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, counts = zstandard.ZstdDecompressor(), np.zeros(vocabulary, dtype=np.int64)
        held, size = [], 0
        for batch in batches:
            for blob in batch["ids"].to_pylist():
                held.append(token_ids.unpack_ids(blob, wide, codec))
                size += len(held[-1])
                if size >= COUNTED_IDS:
                    counts += np.bincount(np.concatenate(held), minlength=vocabulary)
                    held, size = [], 0
        if held:
            counts += np.bincount(np.concatenate(held), minlength=vocabulary)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    sums = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = sums.toArrow()
    counts = np.zeros(vocabulary, dtype=np.int64)
    counts[found["id"].to_numpy()] = found["n"].to_numpy()
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending doc_id order.

    A null text counts as empty and is stored as the end id alone.  Repeated
    rows are stored as often as they occur; a null doc_id comes first.  An
    empty table gives files without blocks.  Other columns are not stored.
    """
    text = token_ids.read_tokenizer(tokenizer_path)
    vocabulary = token_ids.vocabulary_size(text, end_id)
    wide = vocabulary > 1 << 16
    tokens = stored(token_ids.encode_texts(docs, text, end_id, wide), "tokens")
    lengths = code_lengths(id_counts(tokens, vocabulary, wide))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, book = zstandard.ZstdDecompressor(), Codebook(lengths)
        part, before = TaskContext.get().partitionId(), 0
        held: list[tuple[int | None, np.ndarray]] = []
        size = 0
        for batch in batches:
            for doc_id, blob in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                held.append((doc_id, token_ids.unpack_ids(blob, wide, codec)))
                size += len(held[-1][1])
                if size >= BLOCK_IDS:
                    yield _block(book, part, before, held)
                    held, size, before = [], 0, before + size
        if held:
            yield _block(book, part, before, held)

    ordered = tokens.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _BLOCK_SQL).write.parquet(f"{path}/blocks")
    spark = docs.sparkSession
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")


def _block(book: Codebook, part: int, before: int, held: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
    ids = np.concatenate([x for _, x in held])
    coded, bits = book.encode(ids)
    row = [part, before, len(ids), [d for d, _ in held], [len(x) for _, x in held], bits.tobytes(), coded]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BLOCK, strict=True)], schema=_BLOCK)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): every document's ids and how many ids of the corpus come before it.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(_BLOCK_SQL).parquet(f"{path}/blocks")
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first().lengths, dtype=np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                bits = np.frombuffer(row["stretch_bits"], dtype="<u2")
                ids = book.decode(row["coded"], bits, row["n"]).astype("<u4")
                sizes = np.array(row["doc_lengths"])
                ends = np.cumsum(sizes)
                starts = ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["place"]),
                        pa.array(sizes),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    placed = token_ids.with_place(blocks).select("place", "n", "doc_ids", "doc_lengths", "stretch_bits", "coded")
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
