"""Pseudonyms, mixing, neighbour search and the pipeline on small made-up rows."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloader.llm import byte_bpe, language, mixing, neighbours, pseudonyms

# Invented personal data; the card number passes the Luhn check, the order number does not.
TEXTS = ["call +1 (578) 555-6437 or 578-555-6437 now", "card 4918187128635271.",
         "order 4918187128635272", "born 1984-02-29, not 2023-02-30", "host 78.184.71.136 up",
         "mail Ann.Lee@mail0.example.com please", "plain words", "", None]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0


def test_pseudonyms_keep_formats_and_links(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, key="k").collect()}
    a, b = re.fullmatch(r"call \+1 \((\d{3}\) \d{3}-\d{4}) or (\d{3}-\d{3}-\d{4}) now",
                        found[0]).groups()
    assert re.sub(r"\D", "", a) == re.sub(r"\D", "", b) != "5785556437"
    card = re.fullmatch(r"card (4\d{15})\.", found[1])[1]
    assert luhn(card) and card != "4918187128635271"
    assert found[2] == TEXTS[2] and found[3].endswith(", not 2023-02-30")
    assert re.match(r"born (19|20)\d\d-\d\d-\d\d,", found[3]) and "1984-02-29" not in found[3]
    assert re.fullmatch(r"host \d+\.\d+\.\d+\.\d+ up", found[4]) and found[4] != TEXTS[4]
    assert "Ann" not in found[5] and found[5].endswith(" please")
    assert [found[i] for i in (6, 7, 8)] == TEXTS[6:]
    other = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, key="other").collect()}
    assert other[1] != found[1]


def test_cards_next_to_other_numbers(spark):
    # Invented card numbers that pass the Luhn check, between other numbers.
    plain, spaced, short = "4918187128635271", "4918 1871 2863 5271", "3782-822463-10005"
    forms = ["{}", "{} 123", "{}-12", "7 {}", "12 {} 345", "1234 {}", "{} 2027 1234", "{} 12a",
             "12 34 56 78 {} 1", "{} 578-555-6437", "{} 10.20.30.40"]
    texts = [f.format(card) for f in forms for card in (plain, spaced, short)]
    texts += [f"{plain} {spaced}", f"{spaced} {spaced}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, key="k").collect()}
    alone = dict(zip((plain, spaced, short), (found[i] for i in range(3))))
    assert all(luhn(re.sub(r"\D", "", new)) and new != old for old, new in alone.items())
    for i, text in enumerate(texts):
        want = text
        for old, new in alone.items():
            want = want.replace(old, new)
        if "578-555" in text or "10.20" in text:  # the other value is replaced as well
            assert found[i].startswith(want.rsplit(" ", 1)[0] + " ") and found[i] != want
        else:
            assert found[i] == want
    rest = spark.createDataFrame([("1 2 3 " * 5000,)], "text string")
    assert len(pseudonyms.pseudonymise(rest).first().text) == 30_000


def test_the_network_is_a_permutation(spark):
    pairs = spark.range(17 * 43).select(F.floor(F.col("id") / 43).alias("x"),
                                        (F.col("id") % 43).alias("y"))
    moved = pairs.select(pseudonyms.permuted(F.col("x"), F.col("y"), 17, 43, "t", "k").alias("m"))
    assert moved.select("m.x", "m.y").distinct().count() == 17 * 43
    assert moved.where("m.x between 0 and 16 and m.y between 0 and 42").count() == 17 * 43


def test_rates_meet_targets(spark):
    rng = np.random.default_rng(5)
    p = rng.dirichlet([0.3, 0.3, 0.3], 400)
    rows = spark.createDataFrame([(float(n), [float(x) for x in q]) for n, q in
                                  zip(rng.integers(10, 900, 400), p)],
                                 "n_tokens double, posterior array<double>")
    total = rows.agg(F.sum("n_tokens")).first()[0]
    wanted = total * np.array([0.6, 0.3, 0.1])
    rate = mixing.fit_rates(rows, wanted).column()
    got = rows.withColumn("r", rate).agg(
        F.min("r"), *[F.sum(F.col("r") * F.col("n_tokens") * F.col("posterior")[k])
                      for k in range(3)]).first()
    assert got[0] >= 0 and np.allclose(got[1:], wanted, rtol=0.02)


def test_clean_documents_stay_in_every_language(spark, data_root):
    tables = f"{data_root}/sf0.1"
    docs, labels = mixing.documents(spark, tables), mixing.quality_domains(spark, tables)
    model = mixing.fit_domains(docs, labels.where("doc_id % 3 <> 1"))
    held = model.with_posteriors(docs.join(labels.where("doc_id % 3 = 1"), "doc_id"))
    best = F.array_position("posterior", F.array_max("posterior"))
    domains = F.array(*[F.lit(d) for d in model.domains])
    rows = held.select("lang", "domain", domains[(best - 1).cast("int")].alias("found")).collect()
    for lang in ("de", "en", "es", "fr"):
        good = [r.found == "good" for r in rows if r.lang == lang and r.domain == "good"]
        assert len(good) > 90 and sum(good) >= 0.95 * len(good)
    for domain in ("poor", "toxic"):
        found = [r.found == domain for r in rows if r.domain == domain]
        assert sum(found) >= 0.5 * len(found)


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 16))
    x = centres[rng.integers(0, 8, 900)] + 0.4 * rng.normal(size=(900, 16))
    x[10:40] = x[10]  # equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (None, x[0].tolist()),
             (9150, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, lambda i: i % 50 == 0, 5).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 900, 50):
        near = unit @ unit[q]
        near[q] = -2
        best = np.sort(near)[-5:][0]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(near[r.vec_id] - r.score) < 1e-9 for r in mine)
        hits += sum(r.score >= best - 1e-9 for r in mine)
    assert len(got) == 90 and hits >= 0.9 * 90
    assert neighbours.nearest(df.limit(0), lambda i: i % 50 == 0, 5).count() == 0


def test_documents_weigh_about_their_tokens(spark):
    coder = byte_bpe.PrefixEncoder(byte_bpe.read_ranks(byte_bpe.tokenizer_path(
        "byte_bpe_multi_50k.tiktoken")))
    texts = ["日本語の文章はこのように空白なしで書かれます。" * 20, "eins\nzwei\ndrei\nvier\n" * 30,
             "erthing onlist shalten " * 50, "a, b; c! " * 40]
    docs = spark.createDataFrame([(t,) for t in [*texts, "", None]], "text string")
    rows = mixing._measured(docs, mixing.DomainModel(["all"])).collect()
    assert [r.n_tokens for r in rows[4:]] == [0, 0]
    for row in rows[:4]:
        assert 0.5 < row.n_tokens / len(coder.encode(row.text)) < 2


def test_a_missing_language_is_filled_in(spark):
    # Made-up words; each language has its own.
    rows = [(f"{w} {w}n {w}s" * 5, lang, 1.0) for lang, words in
            (("xx", ["kalo", "kilo", "kelu"]), ("yy", ["derfta", "dorfte", "durft"])) for w in words]
    docs = spark.createDataFrame([*rows, ("kalon kilos", None, 2.0), ("123", "xx", 0.0)],
                                 "text string, lang string, score double")
    got = language.keep_identified(spark, docs, "")
    assert got.columns == docs.columns and got.count() == 7
    assert [tuple(r) for r in got.where("score = 2").collect()] == [("kalon kilos", "xx", 2.0)]


def test_repeated_vectors_are_neighbours_but_not_their_own(spark):
    ids = [50] * 7 + [7] * 2 + [3, 100]
    rows = [(i, [1.0, 0.0]) for i in ids] + [(8, [1.0, 1.0])] * 9 + [(9, [0.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, lambda i: i % 50 == 0, 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [
        *[(50, n, i) for n, i in enumerate([3, 7, 7, 100, 8], 1)],
        *[(100, n, i) for n, i in enumerate([3, 7, 7, 50, 50], 1)]]


def test_long_chains_of_names_and_numbers(spark):
    # Made-up texts that a matcher with a growing stack or a quadratic search can't finish.
    texts = ["a@b" + ".c" * 20_000, "12 345 6 " * 15_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r.text for r in pseudonyms.pseudonymise(docs, key="k").collect()]
    assert "@b" not in found[0] and len(found[1]) == len(texts[1])


@pytest.mark.parametrize("rows", ["documents", "odd"])
def test_pipeline_keeps_columns_and_order_of_stages(spark, data_root, rows):
    tables = f"{data_root}/{'odd' if rows == 'odd' else 'sf0.001'}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    out = corpus_pipeline.run(spark, tables)
    assert out.columns[:len(docs.columns)] == docs.columns or set(docs.columns) <= set(out.columns)
    assert 0 < out.count() < docs.count()
    assert out.where("n_tokens <> size(token_ids)").count() == 0
