"""SentencePiece coding and token alignment against the libraries and a plain version.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobframe.llm import alignment, sentence_pieces, token_ids
from jobframe.llm.queries import tokenizer_file

ODD = [
    None, "", " ", "  ", "a ", "a  b", "▁", " ▁ b ▁▁", "<s> a</s><unk><0x41>", "\0x\x01", "é ü 漢字 😀 x", "x" * 3000,
    "\n\n a\t b", " " * 100, "a▁b", "<|endoftext|> the end", "The end.", "The end.", "the the", "don't  stop\n",
]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    mixed = ["".join(draw.choices("ab é.,'\n\t  \0Z9!s\x1c\x85▁漢😀eettthhnnio", k=draw.randint(1, 60))) for _ in range(300)]
    long = " ".join("".join(draw.choices("etaoinshr", k=draw.randint(1, 8))) for _ in range(40_000))
    return [*ODD, *mixed, long]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "own", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, `a.b` double").repartition(5)


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.read_model(tokenizer_file("piece_bpe_32k.model"))


def test_pieces_equal_those_of_the_library(docs, texts, model):
    library = SentencePieceProcessor(model_proto=model)
    want = library.encode([t or "" for t in texts], add_bos=True, add_eos=True)
    tokens = sentence_pieces.encode(docs, model)
    assert set(tokens.columns) == {*docs.columns, "n_tokens"}
    rows = sentence_pieces.decode(tokens, model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r.ids, dtype="<u4").tolist() == want[r.doc_id] and r.n_tokens == len(want[r.doc_id])
        assert r.decoded == library.decode(want[r.doc_id])
    assert sentence_pieces.decode(sentence_pieces.encode(docs.limit(0), model), model).isEmpty()


def test_any_ids_are_decoded_as_the_library_does(model):
    library, draw = SentencePieceProcessor(model_proto=model), random.Random(8)
    ids = [draw.choices(range(32_000), k=5) + draw.choices(range(259), k=draw.randint(0, 4)) for _ in range(500)]
    ids += [[], [1], [1, 2], [1, 35], [35, 1], [29871], [1, 29871, 29871]]
    rows = pa.array([np.array(x, dtype="<u4").tobytes() for x in ids])
    assert sentence_pieces.PieceCoder(model).decode(rows) == [library.decode(x) for x in ids]


def plain_alignment(texts, model):
    """Every measure, computed text by text from the libraries' own tokens of whole texts."""
    library, tokenizer = SentencePieceProcessor(model_proto=model), Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    in_a, in_b = alignment.byte_level_surfaces(tokenizer), alignment.piece_surfaces(library)
    found = []
    for text in texts:
        a, b = tokenizer.encode(f" {text or ''}", add_special_tokens=False).ids, library.encode(text or "")
        whole = f" {text}".encode()
        if not text or b"".join(in_a[i] for i in a) != whole or b"".join(in_b[i] for i in b) != whole:
            found.append(([], [], []))
            continue
        end_a, end_b = (np.cumsum([len(s[i]) for i in x]).tolist() for s, x in ((in_a, a), (in_b, b)))
        groups, i, j = [], 0, 0
        for end in sorted({*end_a} & {*end_b}):
            k, m = end_a.index(end, i) + 1, end_b.index(end, j) + 1
            groups.append((a[i:k], b[j:m]))
            i, j = k, m
        found.append((a, b, groups))
    links = [Counter((x, y) for xs, ys in g for x in xs for y in ys) for _, _, g in found]
    count = Counter(p for held in links for p in held)
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    for (a, b, groups), held in zip(found, links, strict=True):
        shown = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        yield (
            len(a), len(b), len(groups), held.total(), sum(n for p, n in held.items() if count[p] == best[p[0]]),
            sum(n * count[p] for p, n in held.items()), hashlib.sha256(shown.encode()).hexdigest() if shown else "",
        )


def test_alignment_equals_the_plain_version(docs, texts, model):
    tokenizer = token_ids.read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    rows = alignment.align(docs, tokenizer, model).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == dict(enumerate(plain_alignment(texts, model)))
    assert len(rows) == len(texts)
    assert alignment.align(docs.limit(0), tokenizer, model).isEmpty()


def test_hot_keys_join_every_row(spark):
    from jobframe.llm.hot_keys import join_facts

    rows = spark.range(3000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN string(id) END AS k")
    facts = rows.filter("k IS NOT NULL AND id % 2 = 0").groupBy("k").count().withColumnRenamed("count", "key_rows")
    joined = join_facts(rows, facts, "k", "id", shares=10)
    assert joined.count() == 3000 and joined.filter("key_rows IS NOT NULL").count() == 1000 + 500
