"""Collocations against a plain count, over texts made up for the tests and over the given documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from jobframe.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least=10, phrases=2000):
    """All results, from counts of every phrase in Python."""
    f, n = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                f.setdefault((lang, size), Counter()).update(zip(*(words[k:] for k in range(size)), strict=False))
    out = []
    for lang in n:
        count = {p: c for size in (1, 2, 3) for p, c in f[lang, size].items()}
        longer = defaultdict(list)
        for t in f[lang, 3]:
            longer[t[:2]].append(t)
            longer[t[1:]].append(t)
        kept = []
        for p, a in count.items():
            if len(p) == 1 or a < least:
                continue
            if len(p) == 2 and any(100 * count[t] >= 50 * a for t in longer[p] if count[t] >= least):
                continue
            cuts = [(1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, x, y, n[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(kept)[:phrases])]
    return sorted(out)


def test_phrases_equal_the_plain_count(spark):
    draw = random.Random(9)
    words = ["New", "york", "city", "a", "b", "é", "Éa", "x\x00y", "the", "\xa0"]
    rows = [
        (draw.choice(["en", "de", None]), "".join(draw.choice(words) + draw.choice([" ", "  ", "\t", " ", ", ", "\n", "!"]) for _ in range(draw.randint(0, 80))))
        for _ in range(400)
    ]
    rows += [("en", None), ("en", ""), ("fr", " ,\n"), ("en", "new york city " * 20_000), *rows[:20]]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, words int").repartition(4)
    for settings in ({}, {"least": 40, "phrases": 7}):
        found = collocations.find_collocations(df, **settings).collect()
        assert sorted(map(tuple, found)) == plain(rows, **settings)
    assert collocations.find_collocations(df.limit(0)).isEmpty()


def test_phrases_of_documents(spark, odd_dir, sf001):
    for folder in (odd_dir, sf001):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        rows = [tuple(r) for r in docs.select("lang", "text").collect()]
        assert sorted(map(tuple, collocations.find_collocations(docs).collect())) == plain(rows)


def test_tiles_count_every_pair():
    draw = np.random.default_rng(10)
    left, right = (np.minimum(draw.zipf(1.3, 60_000), 1 << 30) for _ in range(2))
    want = Counter(zip(left.tolist(), right.tolist(), strict=True))
    keys, n = collocations.count_pairs(left, right)
    assert {(k >> 32, k & 0xFFFFFFFF): c for k, c in zip(keys.tolist(), n.tolist(), strict=True)} == want


def test_each_block_is_given_its_own_ids(spark):
    codes = np.array([-1, 0, 1, 2, -1, 1], dtype=np.int32).tobytes()
    blocks = spark.createDataFrame([(7, bytearray(codes), ["a", "b", "c"]), (8, bytearray(codes), ["d", "e", "f"])], "block long, codes binary, words array<string>")
    known = spark.createDataFrame([(7, 1 << 32 | 5), (7, 0 << 32 | 9)], "block long, known long")
    ids = collocations.word_ids(blocks, known)
    assert {r.block: np.frombuffer(r.ids, np.int32).tolist() for r in ids.collect()} == {7: [-1, 9, 5, -1, -1, 5], 8: [-1] * 6}
    found = spark.createDataFrame([(7, 9 << 32 | 5, 3)], "block long, pair long, id long")
    pairs = collocations.pair_ids(ids, found).collect()
    assert [(r.block, np.frombuffer(r.ids, np.int32).tolist()) for r in pairs] == [(7, [-1, 3, -1, -1, -1, -1])]
