"""Pack documents into training sequences so that neighbours in a sequence are alike.

Each document's token counts are hashed into a vector and projected to three
dimensions.  The Hilbert curve through that space gives every document a key;
documents sorted by it over the cluster form one long run of ids, which is cut
into sequences of equal length.  Only the last sequence has padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from jobframe.llm import token_ids
from jobframe.session import stored

SEQUENCE_LENGTH = 2048
END_ID = 1
DIMENSIONS = 3
BITS = 20
HASHED_TERMS = 4096


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place along the Hilbert curve of each point, given as rows of ``bits``-bit coordinates.

    Follows J. Skilling, "Programming the Hilbert curve" (2004), on all points at once.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> level) & 1)
    return key


def curve_keys(vocabulary: int, seed: int = 0):
    """A function from the ids of a batch of documents to their Hilbert keys.

    Each id is hashed to one of 4,096 terms, and each term has a random
    direction; a document lies at the mean of its terms' directions.
    """
    directions = np.random.default_rng(seed).standard_normal((HASHED_TERMS, DIMENSIONS)).astype(np.float32)
    terms = (np.arange(vocabulary, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
    table = directions[terms.astype(np.int64)]

    def keys(ids: list[np.ndarray]) -> np.ndarray:
        means = np.array([table[x].mean(axis=0, dtype=np.float64) for x in ids]).reshape(-1, DIMENSIONS)
        return hilbert_keys(np.clip((means + 4) / 8, 0, 1) * ((1 << BITS) - 1))

    return keys


def pack(
    docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID
) -> DataFrame:
    """Pieces of documents with their places in the sequences.

    Returns doc_id, start (ids of the document before the piece), length, ids
    (little-endian unsigned 32-bit integers), doc_tokens, sequence_id and
    offset (place in the sequence).  A document's ids end with ``end_id``; a
    null or empty text has that id alone.  Documents longer than what is left
    of a sequence go on in the next one.  Repeated rows are packed as often as
    they occur.  An empty table gives no pieces.  Other columns are ignored.
    """
    text = token_ids.read_tokenizer(tokenizer_path)
    vocabulary = token_ids.vocabulary_size(text, end_id)
    wide = vocabulary > 1 << 16
    encoded = token_ids.encode_texts(docs, text, end_id, wide, curve_keys(vocabulary))
    tokens = stored(encoded, "tokens")
    ordered = stored(token_ids.in_order(tokens, "key", "doc_id"), "curve")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdDecompressor()
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, blob, first in zip(
                *(batch[c].to_pylist() for c in ("doc_id", "ids", "place")), strict=True
            ):
                ids = token_ids.unpack_ids(blob, wide, codec)
                at = 0
                while at < len(ids):
                    sequence, offset = divmod(first + at, length)
                    size = min(length - offset, len(ids) - at)
                    rows.append((doc_id, at, size, ids[at : at + size].tobytes(), len(ids), sequence, offset))
                    at += size
                held += 4 * len(ids)
                if held > token_ids.OUT_BYTES:
                    yield _pieces(rows)
                    rows, held = [], 0
            if rows:
                yield _pieces(rows)

    return token_ids.with_place(ordered).select("doc_id", "ids", "place").mapInArrow(
        cut,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names)
