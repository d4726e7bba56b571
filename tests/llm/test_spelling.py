"""Spelling variants against all pairs of small made-up vocabularies."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starloader.llm import spelling

SCHEMA = "word string, n long"


def all_pairs(words: dict[str, int]) -> dict:
    found = {}
    for w, n in words.items():
        near = [o for o in words if spelling.one_edit_apart(w, o)]
        best = min(near, key=lambda o: (-words[o], o), default=None)
        form = best if best and words[best] >= 2 * n else None
        found[w] = (len(near), form)
    return found


@pytest.mark.parametrize("subtree_words", [20_000, 60, 2])
def test_near_words_equal_all_pairs(spark, subtree_words):
    rng = random.Random(5)
    words = {"".join(rng.choice("aeéñtsz") for _ in range(rng.randint(4, 7))): rng.randint(3, 60)
             for _ in range(700)}
    # Words of equal letter counts share every node of the trie.
    words |= {"".join(rng.sample("stehlt", 6)): rng.randint(3, 9) for _ in range(60)}
    frame = spark.createDataFrame(list(words.items()), SCHEMA)
    got = {r.word: (r.n_near, r.form, r.form_n)
           for r in spelling.near_word_counts(frame, subtree_words).collect()}
    want = all_pairs(words)
    assert {w: v[0] for w, v in got.items()} == {w: v[0] for w, v in want.items() if v[0]}
    for w, (_, form) in want.items():
        assert form is None or got[w][1:] == (form, words[form])


def test_one_edit_apart():
    apart = [("word", "words"), ("word", "wood"), ("word", "ord"), ("aab", "aaab"), ("a", "")]
    assert all(spelling.one_edit_apart(a, b) and spelling.one_edit_apart(b, a) for a, b in apart)
    assert not any(spelling.one_edit_apart(a, b) for a, b in
                   [("word", "word"), ("word", "wodr"), ("word", "wo"), ("ab", "ba"), ("", "")])


def test_roots_follow_forms_and_odd_rows_have_a_place(spark):
    long = "x" * 5000
    rows = [("receive", 100), ("recieve", 3), ("receiv", 20), ("receivs", 5), ("receivst", 1),
            ("receive", 7), (None, 9), ("lonely", None), (long, 1), (long + "y", 2), ("", 4)]
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA))
           .collect()}
    assert set(got) == {"receive", "recieve", "receiv", "receivs", "receivst", long, long + "y", ""}
    assert got["receive"].n == 100 and got["receive"].form is None
    assert (got["receivst"].form, got["receivst"].root) == ("receivs", "receive")
    assert got["receivs"].form == "receive" and got["recieve"].n_near == 0
    assert got[long].root == long + "y"
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_are_whole_and_keep_chosen_columns(spark):
    docs = spark.createDataFrame([("Ébène-ÉCOLE x2abcde ÷", 1, "a"), (None, 2, "b"), ("", 3, "c")],
                                 "text string, run int, `a.b` string")
    rows = [tuple(r) for r in spelling.letter_runs(docs, keep=["run", "a.b"]).collect()]
    assert rows == [("a", "Ébène"), ("a", "École"), ("a", "abcde")]
    words = spelling.count_words(docs.select(F.explode(F.array(*[F.lit("seven")] * 3)).alias("run")))
    assert [tuple(r) for r in words.collect()] == [("seven", 9)]
