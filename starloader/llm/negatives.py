"""Hard negatives for training embeddings, from exact integer scores.

Vectors become integers. Their inner products are computed modulo a few small
primes, each with a matrix product in single precision whose sums stay below
2^24 and so are exact, and the Chinese remainder theorem gives back the signed
scores. For an anchor and one of its positives, the negatives wanted are the
best rows of other labels in a window of scores just below the positive's.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloader.session import materialize

SCALE = 256

# Remainders lie within half a prime of zero, so the products of this many
# columns add up to less than 2^24, up to which single precision counts.
_COLUMNS = 256
PRIMES = [509, 503, 499, 491, 487, 479, 467]
LARGEST_SCORE = reduce(int.__mul__, PRIMES) // 2

# A task compares a cell of rows with a cell of anchors: this many components
# of rows, a quarter of that for anchors, and scores of so many pairs at a time.
_CELL = 4_000_000
_PAIRS_AT_ONCE = 4_000_000


def _remainders(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders nearest to zero, in single precision."""
    rest = values % prime
    return np.where(rest > prime // 2, rest - prime, rest).astype(np.float32)


class Residues:
    """A matrix of integers, one row per vector, as remainders by several primes."""

    def __init__(self, values: np.ndarray, primes: list[int]):
        self.primes = primes
        self.parts = [_remainders(values, p) for p in primes]

    def scores(self, other: Residues) -> np.ndarray:
        """All inner products of rows of both, exact for less than half the primes' product."""
        digits: list[np.ndarray] = []
        for at, prime in enumerate(self.primes):
            a, b = self.parts[at], other.parts[at]
            rest = np.zeros((len(a), len(b)), np.int32)
            for c in range(0, a.shape[1], _COLUMNS):
                rest += (a[:, c:c + _COLUMNS] @ b[:, c:c + _COLUMNS].T).astype(np.int32) % prime
            # The next digit in the number system whose places are the primes' products.
            for digit, p in zip(digits, self.primes):
                rest = (rest - digit) % prime * pow(p, -1, prime)
            digits.append(rest % prime)
        found, place = np.zeros(digits[0].shape, np.int64), 1
        for digit, prime in zip(digits, self.primes):
            found += digit.astype(np.int64) * place
            place *= prime
        return np.where(found > place // 2, found - place, found)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two integer matrices, with as few primes as suffice."""
    largest = [int(np.abs(m).max(initial=0)) for m in (a, b)]
    bound, enough, size = a.shape[1] * largest[0] * largest[1], 1, 0
    while enough <= 2 * bound:
        enough *= PRIMES[size]
        size += 1
    primes = PRIMES[:max(size, 1)]
    return Residues(a, primes).scores(Residues(b, primes))


def _first(scores: np.ndarray, allowed: np.ndarray, n: int) -> np.ndarray:
    """Positions of the n largest allowed scores; of equal ones, the first."""
    at = np.flatnonzero(allowed)
    if len(at) > n:
        found = scores[at]
        last = np.partition(found, len(at) - n)[len(at) - n]
        above = at[found > last]
        at = np.concatenate([above, at[found == last][:n - len(above)]])
    return at[np.lexsort((at, -scores[at]))]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _walk(anchors: pa.Table, rows: pa.Table, pick: Callable) -> pa.Table:
    """Apply ``pick`` to every anchor of a cell and its scores against all its rows."""
    rows = rows.sort_by("vec_id")
    values, found = _matrix(rows["vector"]), []
    ids, labels = (rows[c].to_numpy() for c in ("vec_id", "label"))
    if len(ids):
        step = max(1, _PAIRS_AT_ONCE // len(ids))
        for at in range(0, len(anchors), step):
            part = anchors.slice(at, step)
            scores = exact_scores(_matrix(part["vector"]), values)
            for anchor, score in zip(part.drop_columns(["vector"]).to_pylist(), scores):
                found += pick(anchor, score, ids, labels)
    return found


def quantised(rows: DataFrame, vec_id: str = "vec_id", label: str = "label",
              vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) with whole numbers: each component times ``scale``, rounded down.

    Rows with a null id, label, vector or component, with a component that is
    not finite, or so large that a score could leave the 64-bit range, take no part.
    """
    v = F.col(vector).cast("array<double>")
    largest = F.sqrt(F.lit(float(LARGEST_SCORE)) / F.greatest(F.size(v), F.lit(1)))
    # NaN compares as greater than any number, so it does not fit either.
    fits = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) * scale + 1 < largest))
    return (rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull()
                       & F.coalesce(fits, F.lit(False)))
            .select(F.col(vec_id).cast("long").alias("vec_id"),
                    F.col(label).cast("long").alias("label"),
                    F.transform(v, lambda x: F.floor(x * scale)).alias("vector")))


def _ranked(rows: DataFrame, by: list[str], score: str, other: str, n: int) -> DataFrame:
    """The n best of each group with their rank; tasks drop the rest before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), F.col(other)))
    return rows.withColumn("rank", rank).where(F.col("rank") <= n)


def hard_negatives(rows: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5,
                   negatives: int = 5, window: tuple[int, int] = (80, 100)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has (vec_id, label, vector) as :func:`quantised` returns it. An
    anchor's positives are the rows of its label with the highest scores, its
    own id left out. A negative has another label and a score within ``window``,
    in percent of the positive's. Ties go to the smaller id. Vectors are compared
    with those of their length. A repeated row counts as often as it occurs, but
    an anchor id once, with its smallest label and vector.

    Rows and anchors are dealt into cells by their ids. Each pair of cells is one
    group of a shuffle, and returns only each anchor's best.
    """
    rows = materialize(rows.withColumn("dims", F.size("vector")))
    anchors = (rows.where(is_anchor(F.col("vec_id"))).groupBy("vec_id")
               .agg(F.min(F.struct("label", "vector", "dims")).alias("first"))
               .select("vec_id", "first.*"))
    n_rows, dims = rows.agg(F.count("*"), F.coalesce(F.max("dims"), F.lit(1))).first()
    each = max(1, _CELL // max(dims, 1))
    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, n_rows // 2048)
    row_cells = max(1, -(-n_rows // each), tasks)
    anchor_cells = -(-4 * anchors.count() // each) or 1

    def cells(side: DataFrame, own: str, n: int, others: str, n_others: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
                .withColumn(others, F.explode(F.sequence(F.lit(0), F.lit(n_others - 1)))))

    keys = ["dims", "row_cell", "anchor_cell"]
    right = cells(rows, "row_cell", row_cells, "anchor_cell", anchor_cells)

    def compared(anchors: DataFrame, pick: Callable, fields: pa.Schema, schema: str) -> DataFrame:
        def both(left: pa.Table, right: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(_walk(left, right, pick), schema=fields)

        left = cells(anchors, "anchor_cell", anchor_cells, "row_cell", row_cells)
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(both, schema)

    def nearest(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list:
        best = _first(scores, (labels == anchor["label"]) & (ids != anchor["vec_id"]), positives)
        return [{"anchor_id": anchor["vec_id"], "positive_id": i, "score": s}
                for i, s in zip(ids[best].tolist(), scores[best].tolist())]

    def in_window(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list:
        found, others = [], labels != anchor["label"]
        for positive in anchor["positives"]:
            low, high = (positive["score"] * w for w in window)
            inside = others & (scores >= -(-low // 100)) & (scores <= high // 100)
            best = _first(scores, inside, negatives)
            found += [{"anchor_id": anchor["vec_id"], "place": positive["rank"],
                       "positive_id": positive["positive_id"], "negative_id": i,
                       "positive_score": positive["score"], "negative_score": s}
                      for i, s in zip(ids[best].tolist(), scores[best].tolist())]
        return found

    long = pa.int64()
    near = compared(anchors, nearest, pa.schema([(c, long) for c in
                                                 ("anchor_id", "positive_id", "score")]),
                    "anchor_id long, positive_id long, score long")
    chosen = (_ranked(near, ["anchor_id"], "score", "positive_id", positives).groupBy("anchor_id")
              .agg(F.collect_list(F.struct("rank", "positive_id", "score")).alias("positives")))
    with_positives = materialize(
        anchors.join(chosen.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))
    columns = ["anchor_id", "place", "positive_id", "negative_id", "positive_score",
               "negative_score"]
    found = compared(with_positives, in_window, pa.schema([(c, long) for c in columns]),
                     ", ".join(f"{c} long" for c in columns))
    return _ranked(found, ["anchor_id", "place"], "negative_score", "negative_id", negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                "negative_score")
