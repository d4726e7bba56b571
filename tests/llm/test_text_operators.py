"""The text operators against brute force, exact round trips and held-out texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from starloader.llm import (attribution, byte_bpe, language, repetition, simhash, toxicity,
                            wavelet)
from starloader.llm.texts import with_text_columns

RANKS = byte_bpe.tokenizer_path("byte_bpe_multi_50k.tiktoken")
WORDS = byte_bpe.tokenizer_path("word_bpe_49k.json")
ODD = ["", " ", "a", "  two  blanks ", "line\n\nline\n", "\ttab\x0bfeed\x0c", "x" * 500, "日本語 です",
       "don't 123 \U0001f600!", "a\x1cb\x85c\xa0d", "same line\nsame line\nother", "É É",
       "one two three four five six " * 6]


def made_texts(n: int, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("ab 'sé\n\t1. Z漢") for _ in range(rng.randint(1, 90)))
            for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "kept", 1.5) for i, t in enumerate(ODD)] + [
        (None, "no id", None, None), (3, ODD[3], "again", 0.0), (90, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, `a.b` double")


def test_prefix_encoder_equals_rank_merging():
    ranks = byte_bpe.read_ranks(RANKS)
    coder = tiktoken.Encoding("ranks", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks,
                              special_tokens={})
    encoder = byte_bpe.PrefixEncoder(ranks)
    for text in ODD + made_texts(800):
        ids = encoder.encode(text)
        assert ids == coder.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()
    data = b"thereforehowever" * 12
    table = encoder.extend(data, [])
    longer = data + b"nevertheless"
    assert encoder.extend(longer, list(table)) == encoder.extend(longer, [])
    changed, edited = encoder.edited(data, table, 20, 23, b"XYZ!")
    assert changed == data[:20] + b"XYZ!" + data[23:]
    assert edited == encoder.extend(changed, [])


def test_round_trip_digests(odd_docs):
    for row in byte_bpe.round_trip(odd_docs, RANKS).collect():
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    assert byte_bpe.encode(odd_docs.limit(0), RANKS).count() == 0


def plain_fingerprint(text: str | None) -> int:
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in [None, *ODD, *made_texts(200)]:
        assert simhash.fingerprint(text) % 2 ** 64 == plain_fingerprint(text)


@pytest.mark.parametrize("bucket", [48, 2])
def test_components_equal_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = random.Random(3)
    prints = set()
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(12):  # a chain of near fingerprints
            prints.add(at)
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4])):
                at ^= 1 << bit
    values = sorted(p - 2 ** 64 if p >> 63 else p for p in prints)
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) % 2 ** 64).bit_count() <= 3:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    nodes = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {r.node: r.root for r in simhash.components(simhash.near_pairs(nodes)).collect()}
    assert {v: got.get(v, v) for v in values} == {v: root(v) for v in values}


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    ids = {r.doc_id: r.component_id for r in rows if r.fingerprint == 0}
    assert set(ids.values()) == {0} and 90 in ids
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_one_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(5, text), (7, text), (7, text), (2, "other words here"), (2, "other words here"),
            (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 0) for r in kept) == [2, 5]


def test_each_group_keeps_a_text_whatever_its_ids(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in ("red", "blue", "green"))
    rows = [(1, a), (2, a), (1, b), (3, b), (None, c), (None, c), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one_of_each(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, a), (1, b), (None, c)} and len(kept) == 3


def test_repetition_measures():
    for text in [None, *ODD, *made_texts(200)]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        got = repetition.measure(text)
        assert got[:5] == (len(words), sum(map(len, words)),
                           len(re.findall(r"[#*$%&|<>]", text or "")),
                           len(lines) - len(set(lines)), len(inside))
        assert got[5] == (len(words) < 10 or 100 * len(inside) > 20 * len(words))


def test_language_of_held_out_texts(spark, data_root, odd_docs):
    found = language.document_languages(spark, f"{data_root}/sf0.01")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    held = found.where("held_out").join(docs, "doc_id").where("lang is not null")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count()
    model = language.fit([("en", "the cat and the dog"), ("fr", "le chat et le chien")])
    rows = {r.text: r.lang_pred for r in language.identify(odd_docs, model).collect()}
    assert rows[None] == rows[""] == rows[" "] == "und" and rows["a"] in ("en", "fr")
    assert language.fit([]).predict(["word"]) == (["und"], [0.0])


def test_unlabelled_documents_stay(spark):
    rows = [(1, "plain words", None), (2, "été", None), (3, "12 + 3", None), (4, "", None),
            (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}
    long = docs.withColumn("lang", F.lit("en")).withColumn("text", F.repeat("text", 20_001))
    assert {r.doc_id for r in language.keep_identified(spark, long, "").collect()} == {1, 2}


def test_toxicity_of_held_out_texts(spark, data_root):
    found = toxicity.document_toxicity(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "toxic")
    rows = found.where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    hits = sum(r.toxic == r.predicted == 1 for r in rows)
    assert hits >= 0.7 * sum(r.toxic for r in rows)
    assert hits >= 0.7 * sum(r.predicted for r in rows)
    assert toxicity.fit([], ["plain"], 0.0).score([None])[1].tolist() == [0]


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(1).integers(0, 300, 5000) ** 2 % 49_000
    matrix = wavelet.WaveletMatrix.build(ids, 16)
    assert (matrix.tokens() == ids).all()
    for at in (0, 7, 511, 512, 513, 4999):
        token = int(ids[at])
        before = int((ids[:at] == token).sum())
        assert matrix.access(at) == token
        assert matrix.rank(token, at) == before and matrix.select(token, before) == at
    assert matrix.rank(48_999) == (ids == 48_999).sum() and matrix.select(1, 10_000) is None


def test_token_shards(spark, odd_docs, scratch, monkeypatch):
    monkeypatch.setattr(wavelet, "SHARD_TOKENS", 40)
    folder = os.path.join(scratch, "shards")
    wavelet.write_shards(odd_docs, WORDS, folder)
    tokenizer, start, want = Tokenizer.from_file(WORDS), 0, []
    rows = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        want.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = [tuple(r) for r in wavelet.read_documents(spark, folder).orderBy("start").collect()]
    assert got == want
    assert wavelet.occurrences(spark, folder, 2).agg(F.sum("n")).first()[0] == len(rows)


def test_section_tokens_add_up(odd_docs):
    coder = tiktoken.Encoding("ranks", pat_str=byte_bpe.PIECES, special_tokens={},
                              mergeable_ranks=byte_bpe.read_ranks(RANKS))
    for row in attribution.section_tokens(odd_docs, RANKS).collect():
        text = row.text or ""
        assert sum(row.tokens) == len(coder.encode_ordinary(text))
        assert len(row.tokens) == len(row.starts) == text.count("\n") + 1
    # The second token has one character in section 0 and two in section 1.
    assert attribution.allot(np.array([0, 2]), np.array([1, 4]), [0, 3]).tolist() == [1, 1]
    assert attribution.allot(np.array([0, 2]), np.array([1, 3]), [0, 3]).tolist() == [2, 0]


def test_long_runs_of_blanks(spark):
    docs = spark.createDataFrame([("a" + " " * 300_000 + "b\n c",)], "text string")
    row = attribution.section_tokens(docs, RANKS).first()
    encoder = byte_bpe.PrefixEncoder(byte_bpe.read_ranks(RANKS))
    assert row.starts == [0, 300_003]
    assert sum(row.tokens) == len(encoder.encode(docs.first().text))


def test_words_keep_their_ids_whatever_came_before():
    tokenizer = Tokenizer.from_file(WORDS)
    words = wavelet.WordTokenizer(tokenizer.to_str())
    coder = tiktoken.Encoding("ranks", pat_str=byte_bpe.PIECES, special_tokens={},
                              mergeable_ranks=byte_bpe.read_ranks(RANKS))
    encoder = byte_bpe.PrefixEncoder(byte_bpe.read_ranks(RANKS))
    texts = ["Well, it is. Well,, it's, x., A.B. ,a .", "É, é. İ, ǅ. ß,", *made_texts(300, 9)] * 2
    for text, ids in zip(texts, words.encode(texts)):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == coder.encode_ordinary(text)


def test_encoder_does_not_keep_words_that_do_not_return(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_CACHED_NEW_WORDS", 50, raising=False)
    ranks = byte_bpe.read_ranks(RANKS)
    coder = tiktoken.Encoding("ranks", pat_str=byte_bpe.PIECES, special_tokens={},
                              mergeable_ranks=ranks)
    encoder = byte_bpe.PrefixEncoder(ranks)
    for i in range(0, 3000, 10):
        text = "again and " + " ".join(f"once{j}é" for j in range(i, i + 10))
        assert encoder.encode(text) == coder.encode_ordinary(text)
    kept = [word for held in vars(encoder).values() if isinstance(held, dict)
            for word in held if isinstance(word, str)]
    assert "and" in kept and len(kept) < 60


def test_scorers_get_a_bounded_number_of_texts(spark):
    docs = spark.range(0, 5000, 1, 1).select(F.col("id").cast("string").alias("text"))
    fields = T.StructType([T.StructField("at_once", T.LongType())])
    found = with_text_columns(docs, "text", fields, lambda: lambda texts: [[len(texts)] * len(texts)])
    row = found.agg(F.count("*").alias("rows"), F.max("at_once").alias("most"),
                    F.countDistinct("text").alias("texts")).first()
    assert (row.rows, row.texts) == (5000, 5000) and row.most <= 1000
