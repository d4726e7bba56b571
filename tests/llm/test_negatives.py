"""Exact scores and hard negatives against plain integer arithmetic on made-up vectors."""

from __future__ import annotations

import math

import numpy as np

from starloader.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def test_scores_are_exact():
    rng = np.random.default_rng(1)
    for size, largest in ((1, 1), (64, 200), (700, 3000), (300, 10**7), (5, 2 * 10**8)):
        a, b = (rng.integers(-largest, largest + 1, (n, size)) for n in (7, 9))
        want = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
        assert negatives.exact_scores(a, b).tolist() == want
    assert negatives.exact_scores(np.zeros((2, 0), int), np.zeros((3, 0), int)).shape == (2, 3)


def expected(rows, every, top, window):
    found = []
    for i, label, v in rows:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other)
                        for j, other, w in rows if len(w) == len(v))
        for p, j, _ in [s for s in scored if s[2] == label and s[1] != i][:top]:
            inside = [s for s in scored if s[2] != label
                      and -window[0] * p <= -100 * s[0] <= -window[1] * p]
            found += [(i, j, r, k, -p, -s) for r, (s, k, _) in enumerate(inside[:top], 1)]
    return sorted(found)


def test_negatives_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(0, 3)), (rng.integers(-3, 7, 4) / 8).tolist()) for i in range(300)]
    odd = [(900, None, [1.0] * 4), (901, 1, None), (902, 1, [1.0, None, 1.0, 1.0]),
           (903, 1, [math.nan] * 4), (904, 1, [math.inf] * 4), (None, 1, [1.0] * 4),
           (905, 1, [1e30] * 4), (910, 2, [0.5, 0.5]), (911, 2, [0.5, 0.25]), (912, 0, [0.5, 0.25]),
           (920, 1, [])]
    frame = spark.createDataFrame([(*r, "clash") for r in rows + odd], SCHEMA)
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in
              rows + [o for o in odd if o[0] in (910, 911, 912, 920)]]
    want = expected(usable, 10, 4, (70, 100))
    assert len(want) > 200 and any(w[0] == 910 for w in want)
    for cell in (4_000_000, 400):  # one cell, then many
        monkeypatch.setattr(negatives, "_CELL", cell)
        got = negatives.hard_negatives(negatives.quantised(frame), lambda i: i % 10 == 0, 4, 4,
                                       (70, 100))
        assert sorted(map(tuple, got.collect())) == want


def test_repeated_rows_and_empty_tables(spark):
    rows = [(0, 1, [1.0], "")] * 3 + [(1, 1, [1.0], "")] * 2 + [(2, 2, [1.0], "")] * 2
    got = negatives.hard_negatives(negatives.quantised(spark.createDataFrame(rows, SCHEMA)),
                                   lambda i: i == 0).collect()
    assert sorted((r.positive_id, r.rank, r.negative_id) for r in got) == \
        [(1, 1, 2), (1, 1, 2), (1, 2, 2), (1, 2, 2)]
    empty = negatives.quantised(spark.createDataFrame([], SCHEMA))
    assert negatives.hard_negatives(empty, lambda i: i == 0).count() == 0
