"""Text digests: plain counting, edits, and rows of every odd kind. All texts are made up."""

from __future__ import annotations

import random

from starloader.llm import digests


def prose(rng: random.Random, words: int) -> str:
    parts = ["ka", "lo", "mi", "ser", "tun", "ve", "ra", "do", "pel", "in"]
    lexicon = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(60)]
    return " ".join(rng.choice(lexicon) for _ in range(words))


def test_counts_cover_every_triplet(monkeypatch):
    data = prose(random.Random(1), 900).encode()
    whole = digests.bucket_counts(data)
    assert whole.sum() == len(data) - 2
    monkeypatch.setattr(digests, "_BYTES_AT_ONCE", 101)
    assert (digests.bucket_counts(data) == whole).all()
    seen = sum(digests.bucket_counts(data[i:i + 3]) for i in range(len(data) - 2))
    assert (seen == whole).all()


def test_edited_texts_stay_nearer_than_others(spark):
    rng = random.Random(2)
    texts = [prose(rng, n) for n in (40, 300, 300, 2500, 9000)]
    rows = [(t, t[:len(t) * 4 // 5] + o[:len(t) // 5], o)
            for t, o in zip(texts, texts[1:] + texts[:1])]
    docs = spark.createDataFrame(rows, "text string, edited string, other string")
    for name in ("text", "edited", "other"):
        docs = digests.with_digest(docs, name, f"{name}_digest")
    found = docs.select(digests.likeness("text_digest", "edited_digest").alias("near"),
                        digests.likeness("text_digest", "other_digest").alias("far"),
                        digests.likeness("text_digest", "text_digest").alias("same")).collect()
    assert all(0 <= r.far < r.near < r.same == 1 for r in found)


def test_odd_rows(spark):
    long = "very long " * 300_000
    rows = [(1, "", "x"), (1, "", "x"), (None, None, None), (2, "ab", "x"), (3, "日本語", "x"),
            (4, long, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, fingerprint string")
    got = digests.with_digest(docs).collect()
    assert [(r.doc_id, r.text) for r in got] == [r[:2] for r in rows]
    assert [r.fingerprint for r in got] == [digests.digest(r[1]) for r in rows]
    assert got[0].fingerprint == got[2].fingerprint != got[3].fingerprint
    assert {len(r.fingerprint) for r in got} == {2 + digests.BUCKETS // 2}
    assert digests.with_digest(docs.limit(0)).count() == 0
    nothing = spark.createDataFrame([(None, "00")], "a string, b string")
    assert nothing.select(digests.likeness("a", "b")).first()[0] is None
