"""The corpus operators against plain versions, on small rows that include odd ones.

All texts, secrets and licence lines here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobframe.llm import (
    exact_dedup,
    language,
    license_scan,
    mixing,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    token_files,
    token_ids,
)
from jobframe.llm.huffman import STRETCH, Codebook, code_lengths
from jobframe.llm.queries import document_shards, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(draw: random.Random, words: int, alphabet: str = "abcdefgh") -> str:
    return " ".join("".join(draw.choices(alphabet, k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(1)
    plain = [sentence(draw, n) for n in (3, 60, 400)]
    odd = [None, "", " \n\t", "one", "a  b\n\n c   d ", "Ünï-cödé ñ, é!", "<|endoftext|>\0x", "x" * 5000]
    long = sentence(draw, 60_000)
    return [*plain, *odd, long, plain[1], plain[1].upper(), plain[1] + " end", "one\nline\none\nline two"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", 1) for i, t in enumerate(texts)]
    # Extra columns, some named like results.
    extra = {"kept": F.lit("own"), "size": F.lit(1), "score": F.lit("x"), "copy": F.lit(0), "a.b": F.lit(2)}
    extra |= {c: F.lit(3) for c in ("draws", "table", "_source", "_order", "_text", "_hash", "norm", "hash")}
    return spark.createDataFrame(rows, SCHEMA).withColumns(extra)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def encoded(name: str, texts) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], dtype="<u4") for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encoded_one_by_one_give_the_ids_of_whole_texts(name):
    draw = random.Random(3)
    texts = ["", None, " ", "\n\n", "a ", "a\x00b", "x  y", "É é ß İstanbul", "<|endoftext|> a", "a  <|endoftext|>b <|startoftext|>", " a, b. c,. 1.", "it's"]
    texts += ["".join(draw.choices("ab é.,'\n\t  \x00Z9!s \x1c\x85", k=draw.randint(1, 40))) for _ in range(1000)]
    found = token_ids.WordEncoder(token_ids.read_tokenizer(tokenizer_file(name))).ids(pa.array(texts, pa.string()))
    assert [x.tolist() for x in found] == [x[:-1].tolist() for x in encoded(name, texts)]


@pytest.mark.parametrize(("symbols", "limit"), [(1, 20), (2, 20), (300, 9), (3000, 16)])
def test_huffman_round_trip(symbols, limit):
    counts = (1e6 / np.arange(1, symbols + 1) ** 1.5).astype(np.int64) + 1
    lengths = code_lengths(counts, limit)
    assert lengths.max() <= limit and (2.0 ** -lengths.astype(float)).sum() <= 1
    ids = np.random.default_rng(0).integers(0, symbols, 5 * STRETCH + 1)
    book = Codebook(lengths)
    for n in (0, 1, STRETCH, len(ids)):
        assert (book.decode(*book.encode(ids[:n]), n) == ids[:n]).all()


def test_code_lengths_are_the_shortest_possible():
    assert sorted(code_lengths(np.array([1, 1, 2, 4, 0]), 20)) == [0, 1, 2, 3, 3]
    assert sorted(code_lengths(np.array([1, 1, 2, 4]), 2)) == [2, 2, 2, 2]


def test_token_files_give_back_every_id(spark, docs, empty, texts, tmp_path):
    token_files.write_token_files(docs.unionByName(docs.filter("doc_id = 1")), str(tmp_path / "a"), tokenizer_file("word_bpe_49k.json"))
    want = encoded("word_bpe_49k.json", texts)
    want.insert(2, want[1])  # the repeated row
    rows = token_files.read_token_files(spark, str(tmp_path / "a")).orderBy("start").collect()
    assert [bytes(r.ids) for r in rows] == [x.tobytes() for x in want]
    assert [r.start for r in rows] == [0, *np.cumsum([len(x) for x in want])[:-1]]
    token_files.write_token_files(empty, str(tmp_path / "b"), tokenizer_file("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, str(tmp_path / "b")).isEmpty()


def test_packing_places_each_id_once(docs, empty, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    want = encoded("byte_bpe_50k.json", texts)
    pieces = packing.pack(docs, path, length=100).collect()
    found = {i: b"" for i in range(len(texts))}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(found[p.doc_id]) == 4 * p.start and p.doc_tokens == len(want[p.doc_id])
        found[p.doc_id] += bytes(p.ids)
    assert found == {i: x.tobytes() for i, x in enumerate(want)}
    end = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.sequence_id * 100 + p.offset == end
        end += p.length
    assert packing.pack(empty, path).isEmpty()


def test_hilbert_neighbours_touch():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = grid[np.argsort(packing.hilbert_keys(grid, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_quality_measures(docs, empty, texts):
    rows = quality.judge(docs, None).collect()
    assert rows[0]["a.b"] == 2
    for r in rows:
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        grams = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(grams)
        repeated = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[m] for m in quality.MEASURES) == want
        assert r.kept == (not r.base_failed) == (len(words) >= 50 and 2 * len(repeated) <= len(words))
    assert quality.judge(empty, None).isEmpty()


def test_quality_classifier_on_held_out_rows(spark):
    draw = random.Random(2)
    rows = [(i, sentence(draw, 80) if i % 4 else sentence(draw, 80, "XYZ!"), 1 if i % 4 else 0) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(df.filter("doc_id < 300"), df.select("doc_id", "quality"))
    judged = quality.judge(df.filter("doc_id >= 300"), model)
    assert judged.filter("kept != (quality = 1)").count() == 0
    assert quality.train(df, df.filter("quality = 1")) is None


def test_languages(spark, docs, empty):
    draw = random.Random(3)
    letters = {"aa": "abcde", "bb": "efghi", "cc": "ijklm", "dd": "mnopq", "ee": "qrsta", "ff": "uvwxa"}
    rows = [(i, sentence(draw, 20, letters[k]), k) for i, k in enumerate(list(letters) * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for few in (df.filter("lang < 'cc'"), df):
        found = language.identify(few.filter("doc_id >= 180"), language.train(few.filter("doc_id < 180")))
        assert found.filter("lang != lang_pred").count() <= 0.02 * found.count()
    found = {r.doc_id: r for r in language.identify(docs, language.train(df)).collect()}
    assert [found[i].lang_pred for i in (3, 4, 5)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in found.values())
    assert language.identify(empty, language.train(empty)).isEmpty()


def test_exact_copies(spark, docs, empty, texts):
    low = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    plain = [(t or "").translate(low) for t in texts]
    for limits in ((), (100, 0), (1, 3)):
        rows = exact_dedup.find_copies(docs, *limits).collect()
        assert len(rows) == len(texts)
        for r in rows:
            same = [i for i, t in enumerate(plain) if t == plain[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
            assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
    assert exact_dedup.find_copies(empty).isEmpty()


def test_copies_are_found_through_the_directory(spark, tmp_path):
    texts = [f"text {i % 300}" for i in range(900)] + ["the most frequent text"] * 900
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hashes = df.groupBy(F.xxhash64("text").alias("hash")).agg(
        F.max(F.length("text").cast("long")).alias("text_bytes"), F.sum(F.length("text")).alias("all_bytes"), F.count("*").alias("n")
    )
    directory, depth = exact_dedup.build_directory(hashes, f"{tmp_path}/directory", 100, 2)
    slots = directory.collect()
    assert sorted(r.slot for r in slots) == list(range(1 << depth)) and len({r.bucket for r in slots}) < len(slots)
    assert max(r.parts for r in slots) > 10
    index = exact_dedup.build_index(df, directory, depth, f"{tmp_path}/index")
    assert {r.keep_id: r.group_size for r in index.collect()} == {**{i: 3 for i in range(600, 900)}, 1799: 900}
    # Without half of the directory, half of the texts cannot be found.
    part = exact_dedup.build_index(df, directory.filter(f"slot < {1 << depth - 1}"), depth, f"{tmp_path}/half")
    assert 100 < part.count() < 200


def test_near_pairs_connect_what_brute_force_connects(spark):
    draw = np.random.default_rng(4)
    centres = draw.integers(0, 1 << 64, 30, dtype=np.uint64)
    prints = np.unique([c ^ np.uint64(sum(1 << int(b) for b in draw.choice(64, k, replace=False))) for c in centres for k in range(6) for _ in range(4)])
    group = {int(x): int(x) for x in prints}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, x in enumerate(prints):
        for y in prints[i + 1 :][np.bitwise_count(prints[i + 1 :] ^ x) <= 3]:
            group[find(int(x))] = find(int(y))
    signed = prints.view(np.int64)
    df = spark.createDataFrame([(int(x),) for x in signed], "fingerprint long")
    want = len({find(int(x)) for x in prints})
    for limit in (20_000, 15):
        joined = {int(x): int(x) for x in signed}

        def root(x):
            while joined[x] != x:
                x = joined[x]
            return x

        for e in simhash.links(df, 3, limit).collect():
            assert int(np.bitwise_count(np.int64(e.a).astype(np.uint64) ^ np.int64(e.b).astype(np.uint64))) <= 3
            joined[root(e.a)] = root(e.b)
        assert len({root(int(x)) for x in signed}) == want


def test_near_duplicates_on_odd_rows(docs, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {found[i].component_id for i in (3, 4, 5)} == {3} and found[3].fingerprint == 0
    assert found[12].component_id == found[13].component_id == 1
    assert simhash.near_duplicates(empty).isEmpty()


def test_mixing_meets_the_weights(spark, docs, empty):
    df = spark.range(20_000).selectExpr("id AS doc_id", "'ten bytes!' AS text", "IF(id % 10 = 0, 'small', NULL) AS source")
    weights = spark.createDataFrame([("small", 1.0), (None, 1.0)], "source string, weight double")
    rows = mixing.mix(df, weights).groupBy("source").count().collect()
    assert all(abs(r["count"] - 10_000) < 500 for r in rows) and len(rows) == 2
    many = mixing.mix(df.filter("source = 'small'"), weights, size=50.0)
    assert abs(many.count() / 2000 - 50) < 1
    assert mixing.mix(docs, weights.limit(0)).isEmpty() and mixing.mix(empty, weights).isEmpty()
    assert set(mixing.mix(docs, mixing.tempered_weights(docs)).columns) == {*docs.columns, "rate"}


def test_shards_hold_every_row_once(docs, empty, texts):
    for bucket_bytes in (8 << 20, 1000):
        rows = sharding.shuffle_into_shards(docs, 4, bucket_bytes=bucket_bytes).collect()
        assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
        assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts))
        assert all(r.size == len((texts[r.doc_id] or "").encode()) + 8 for r in rows)
        assert sorted(4 * r.slot + r.shard for r in rows) == list(range(len(texts)))
    assert sharding.shuffle_into_shards(empty, 4).isEmpty()


def test_shards_do_not_depend_on_the_partitions(spark):
    df = spark.range(1000).selectExpr("id AS doc_id", "repeat(id, 20) AS text")

    def places(rows):
        return {r.doc_id: (r.shard, r.slot) for r in sharding.shuffle_into_shards(rows, 3, bucket_bytes=5000).collect()}

    before, setting = places(df), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    assert places(df.repartition(7, "text")) == before
    spark.conf.set("spark.sql.shuffle.partitions", setting)
    # Rows of a bucket do not stay together in their order.
    order = [i for i, _ in sorted(before.items(), key=lambda p: (p[1][1], p[1][0]))]
    assert sum(a < b for a, b in zip(order, order[1:], strict=False)) in range(400, 600)


def test_texts_move_only_once_on_their_way_to_the_shards(spark):
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled = sharding.shuffle_into_shards(spark.range(100).selectExpr("id AS doc_id", "string(id) AS text"), 3)
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    assert "SortMergeJoin [_bucket" not in plan and "BroadcastHashJoin [_bucket" in plan


def test_shards_are_written_with_all_columns(spark, docs, empty, odd_dir, tmp_path):
    shuffled = sharding.shuffle_into_shards(docs, 4, bucket_bytes=1000)
    written = sharding.write_shards(shuffled, f"{tmp_path}/shards")
    assert written.columns == shuffled.columns and sorted(written.collect(), key=str) == sorted(shuffled.collect(), key=str)
    assert {p.name for p in tmp_path.glob("shards/shard=*")} == {f"shard={i}" for i in range(4)}
    assert sharding.write_shards(sharding.shuffle_into_shards(empty, 4), f"{tmp_path}/none").isEmpty()
    found = document_shards(spark, odd_dir)
    assert found.inputFiles() and all("/shard=" in f for f in found.inputFiles())


def test_secrets(spark, docs, empty):
    draw = random.Random(5)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=32)) for _ in range(400)]
    names = [sentence(draw, 3, "aeiounrst").replace(" ", "_") for _ in range(400)]
    model = secret_scan.train(spark.createDataFrame([(w, w in keys[:200]) for w in keys[:200] + names[:200]], "word string, is_random boolean"))
    hits = lambda words: sum(bool(secret_scan.all_spans(w, model)) for w in words if len(w) >= 16)
    assert hits(keys[200:]) >= 190 and hits(names[200:]) <= 4
    text = 'é Token = "abcdefghijkl" toKen=abcdefghijkl AKIA12345678901234 secret: short 0123456789abcdef0'
    assert [text[a:b] for a, b, _ in secret_scan.all_spans(text, None)] == ['Token = "abcdefghijkl', "AKIA12345678901234", "0123456789abcdef0"]
    assert secret_scan.find_secrets(docs, None).filter("size(secrets) > 0").isEmpty()
    assert secret_scan.train(secret_scan.labelled_samples(empty)) is None


def test_one_secret_in_a_large_corpus_is_learnt_from(spark):
    text = "CASE WHEN id = 29999 THEN 'token = aB3dE5gH7jK9mN1p' ELSE 'an ordinary_identifier' END AS text"
    samples = secret_scan.labelled_samples(spark.range(30_000).selectExpr("id AS doc_id", text), documents=1000)
    assert samples.filter("is_random").count() == 1 and 1000 < samples.count() < 3000
    assert secret_scan.train(samples) is not None


def test_licences_are_found_where_they_stand(spark, docs, empty):
    draw = random.Random(6)
    notices = [(name, t) for name, wordings in license_scan.TEMPLATES.items() for t in wordings]
    rows = [(i, f"é{sentence(draw, i % 90 * 7)} {t.upper()}. {sentence(draw, 30)}") for i, (_, t) in enumerate(notices)]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(notices)]
    for r in found:
        assert r.contained == 1
        assert rows[r.doc_id][1][r.start : r.end] == notices[r.doc_id][1].upper().rstrip("./")
    assert license_scan.find_licenses(docs).isEmpty() and license_scan.find_licenses(empty).isEmpty()


def test_changed_licence_notices_are_found(spark):
    want = [
        ("MIT", "Licensed under the MIT License"),
        ("GPL-3.0", "This file is licensed under the GNU General Public License, version 3"),
        ("GPL", license_scan.TEMPLATES["GPL-3.0"][-2].replace("version 3", "version 4")),
        ("MIT", license_scan.TEMPLATES["MIT"][-2].replace("restriction", "limitation")),
    ]
    for name, wordings in license_scan.TEMPLATES.items():
        for words in (t.split() for t in wordings):
            if len(words) >= 33:
                # Any inner word but the version, which tells the licences apart.
                inner = [i for i in range(5, len(words) - 5) if not words[i][0].isdigit() and words[i] not in ("Lesser", "Affero")]
                want += [(name, " ".join([*words[:i], "changed", *words[i + 1 :]])) for i in inner]
    rows = [(i, f"one two {t} three four") for i, (_, t) in enumerate(want)]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(want)]


def test_licence_notices_in_a_row_are_told_apart(spark):
    draw = random.Random(8)
    rows, want = [], set()
    for name, wordings in license_scan.TEMPLATES.items():
        for notice in (wordings[0], wordings[-1].rstrip("./")):
            for before in (0, 1, 5, 13, 30, 64):
                for times, between in ((2, 0), (3, 0), (2, 3), (3, 4), (3, 40)):
                    text = sentence(draw, before) + " "
                    for _ in range(times):
                        want.add((len(rows), name, len(text), len(text) + len(notice)))
                        text += notice + " " + sentence(draw, between) + " "
                    rows.append((len(rows), text))
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.start, r.end) for r in found) == sorted(want)


def test_pipeline_on_odd_rows(spark, odd_dir):
    import corpus_pipeline

    before = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = before
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == before.columns
    packed = corpus_pipeline.pack_sequences(spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count() > 0


def test_pipeline_takes_any_column_and_keeps_documents_without_an_id(spark, odd_dir):
    import corpus_pipeline

    draw = random.Random(11)
    texts = [sentence(draw, 80, string.ascii_lowercase) for _ in range(12)]
    rows = [(i if i % 3 else None, t, None if i % 2 else "web", i) for i, t in enumerate([*texts, texts[1], texts[3]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n int")
    docs = docs.withColumns({c: F.col("n") for c in ("a.b", "kept", "key", "component_id", "copy", "draws", "hash")})
    assert corpus_pipeline.keep_good(spark, docs, odd_dir).columns == docs.columns
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        docs = stage(spark, docs, odd_dir)
        found = docs.collect()
        assert sorted(r.text for r in found) == sorted(texts) and all(r["a.b"] == r.kept == r.key == r.hash == r.n for r in found)
    mixed = corpus_pipeline.mix_sources(spark, docs, odd_dir)
    assert mixed.columns == docs.columns and mixed.filter("kept != n OR draws != n").isEmpty()


def test_crc_of_ids_is_that_of_their_bytes(spark):
    ids = np.array([1, 70000], dtype="<u4").tobytes()
    assert spark.createDataFrame([(ids,)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)
