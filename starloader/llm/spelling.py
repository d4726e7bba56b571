"""Groups of spelling variants: rare words next to frequent ones, one letter apart.

Words are arranged in a trie by how many letters they have: first in all, then of
each letter group, one group per level. One inserted, deleted or replaced letter
adds at most one to one group's count and takes at most one from another's. A
depth-first search over pairs of nodes spends this budget, a surplus and a deficit
of one each, and leaves out whatever exceeds it. The words of the leaves it reaches
are then compared.

The upper levels are shuffle keys, so that Spark deals out the trie's subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress, count
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloader.llm.texts import quoted
from starloader.session import materialize

LETTERS = "[A-Za-zÀ-ÿ]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A letter's group is its code point modulo 16. These are the groups in the order
# of the trie's levels, those with frequent letters first.
GROUPS = [5, 4, 14, 1, 3, 15, 9, 2, 8, 12, 7, 6, 13, 0, 10, 11]

SUBTREE_WORDS = 40_000
_KEY_LEVELS = 8

# A node of so few words is not divided; so many pairs of words are compared at once.
_NODE_WORDS = 32
_PAIRS_AT_ONCE = 4096


def letter_runs(docs: DataFrame, text: str = "text", keep: Sequence[str] = (),
                min_length: int = 5) -> DataFrame:
    """One row per whole run of Latin-1 letters in each text, as ``run``; A-Z are lower-cased.

    Null texts have none. The columns ``keep`` stay beside it.
    """
    lower = F.translate(quoted(text), _UPPER, _LOWER)
    runs = F.regexp_extract_all(lower, F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    return docs.select(*[quoted(c) for c in keep if c != "run"], F.explode(runs).alias("run"))


def count_words(runs: DataFrame, word: str = "run", min_length: int = 5,
                min_count: int = 3) -> DataFrame:
    """(word, n) of the words long and frequent enough; counted in each task first."""
    return (runs.where(F.length(word) >= min_length).groupBy(F.col(word).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced code point makes b of a."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next(compress(count(), map(ne, a, b)), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


class CountTrie:
    """Words in the order of their letter-group counts; a node is a range of them."""

    def __init__(self, words: list[str]):
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(words)), [*map(len, words)])
        counts = np.bincount(owner * 16 + codes % 16, minlength=16 * len(words))
        counts = counts.reshape(-1, 16)[:, GROUPS]
        counts = np.column_stack([counts.sum(axis=1), counts])
        order = np.lexsort(counts.T[::-1])
        self.counts, self.words = counts[order].astype(np.int32), [words[i] for i in order]
        self.order = order
        # With one edit, two words agree before or behind the middle of the shorter one.
        # A word is compared as the shorter (or equal) one, and as the longer one.
        self.short, self.long = (
            np.array([self._halves(w, len(w) - more) for w in self.words]).reshape(-1, 2).T.copy()
            for more in (0, 1))
        self._children: dict[tuple[int, int, int], list] = {}

    @staticmethod
    def _halves(word: str, size: int) -> tuple[int, int]:
        middle = size // 2
        return hash((size, word[:middle])), hash((word[len(word) - size + middle:], size))

    def children(self, level: int, start: int, end: int) -> list[tuple[int, int, int, int]]:
        """(lowest count, highest count, start, end) of the nodes below a node.

        A node of few words is not divided further; it stands for its range of counts.
        """
        key = (level, start, end)
        if key not in self._children:
            column = self.counts[start:end, level]
            if level and end - start <= _NODE_WORDS:
                found = [(int(column.min()), int(column.max()), start, end)]
            else:
                cuts = [*np.flatnonzero(np.diff(column, prepend=-1)).tolist(), end - start]
                found = [(int(column[a]), int(column[a]), start + a, start + b)
                         for a, b in zip(cuts, cuts[1:])]
            self._children[key] = found
        return self._children[key]


def _leaf_pairs(left: CountTrie, right: CountTrie) -> Iterator[tuple[int, int, int, int]]:
    """Depth-first search for pairs of leaves within a surplus and a deficit of one."""
    todo = [(1, a, b, c, d, int(size2 >= size), int(size2 <= size))
            for size, _, a, b in left.children(0, 0, len(left.words))
            for size2, _, c, d in right.children(0, 0, len(right.words))
            if abs(size - size2) <= 1]
    while todo:
        level, a, b, c, d, surplus, deficit = todo.pop()
        if left is right and c < a:
            continue
        if level > len(GROUPS) or (b - a) * (d - c) <= _PAIRS_AT_ONCE:
            yield a, b, c, d
            continue
        for low, high, start, end in left.children(level, a, b):
            for low2, high2, start2, end2 in right.children(level, c, d):
                more, less = max(0, low2 - high), max(0, low - high2)
                if more <= surplus and less <= deficit:
                    todo.append((level + 1, start, end, start2, end2, surplus - more,
                                 deficit - less))


def _candidates(left: CountTrie, right: CountTrie) -> Iterator[np.ndarray]:
    """Pairs of words within the budget that agree before or behind the middle."""
    for a, b, c, d in _leaf_pairs(left, right):
        longer = right.counts[c, 0] - left.counts[a, 0]
        one = (left.long if longer < 0 else left.short)[:, a:b, None]
        other = (right.long if longer > 0 else right.short)[:, None, c:d]
        i, j = np.nonzero((one[0] == other[0]) | (one[1] == other[1]))
        i, j = i + a, j + c
        change = np.abs(right.counts[j, 1:] - left.counts[i, 1:]).sum(axis=1)
        fits = change <= 2 - abs(longer)
        if left is right:
            fits &= i < j
        yield np.stack([i[fits], j[fits]])


def near_words(left: CountTrie, right: CountTrie) -> np.ndarray:
    """Positions in both tries of all pairs of words that are one edit apart.

    Within one trie, each pair comes once.
    """
    found = []
    for pairs in _candidates(left, right):
        apart = [one_edit_apart(left.words[i], right.words[j]) for i, j in pairs.T.tolist()]
        found.append(pairs[:, np.array(apart, bool)])
    return np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)


def _best_near(batch: pa.Table) -> pa.Table:
    """For the words of a subtree and its visitors: how many near words, and the best."""
    batch = batch.sort_by([("n", "descending"), ("word", "ascending")])
    words, n = batch["word"].to_pylist(), batch["n"].to_numpy()
    own = batch["own"].to_numpy(zero_copy_only=False)
    tries = []
    for chosen in (np.flatnonzero(own), np.flatnonzero(~own)):
        trie = CountTrie([words[i] for i in chosen])
        tries.append((trie, chosen[trie.order]))
    (home, at_home), (visitors, visiting) = tries
    (a, b), (c, d) = near_words(home, home), near_words(home, visitors)
    one = np.concatenate([at_home[a], at_home[c]])
    other = np.concatenate([at_home[b], visiting[d]])
    one, other = np.concatenate([one, other]), np.concatenate([other, one])
    # Rows are in order of preference, so a word's best near word is the first.
    count = np.bincount(one, minlength=len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, one, other)
    at = np.flatnonzero(count)
    return pa.table({"word": pa.array([words[i] for i in at], pa.string()),
                     "n_near": count[at],
                     "form": pa.array([words[i] for i in best[at]], pa.string()),
                     "form_n": n[best[at]]})


def _level(word: Column, level: int) -> Column:
    """A word's count on a level of the trie; letters beyond Latin-1 are in no group here."""
    if not level:
        return F.length(word)
    letters = "".join(chr(c) for c in range(33, 256) if c % 16 == GROUPS[level - 1])
    return F.length(word) - F.length(F.translate(word, letters, ""))


def _reach(levels: int) -> list[tuple[int, ...]]:
    """The changes of a node's counts that one edit can cause, up to the node itself.

    Of two different nodes only the one behind visits the other. A letter comes
    from or goes to a group of these levels, another group (0) or no word (None).
    """
    places = [None, *range(levels)] if levels else [0]
    changes = {tuple(((up is not None) - (down is not None) if not k else (k == up) - (k == down))
                     for k in range(levels)) for up in places for down in places}
    return sorted(c for c in changes if c <= (0,) * levels)


def near_word_counts(words: DataFrame, subtree_words: int = SUBTREE_WORDS) -> DataFrame:
    """(word, n_near, form, form_n): number of near words and the most frequent of them.

    ``words`` has each (word, n) once. Words without a near word are left out. As
    many levels of the trie are shuffle keys as it takes for subtrees of at most
    ``subtree_words``; what is still larger then is dealt out in parts, and its
    visitors go to each part.
    """
    counted = materialize(words.select("word", "n", F.array(*[
        _level(F.col("word"), k) for k in range(_KEY_LEVELS)]).alias("counts")))
    for levels in range(_KEY_LEVELS + 1):
        home = F.slice("counts", 1, levels)
        nodes = counted.groupBy(home.alias("node")).agg(
            F.ceil(F.count("*") / subtree_words).cast("int").alias("parts"))
        if nodes.where("parts > 1").isEmpty():
            break
    changes = F.array(*[F.array(*map(F.lit, c)).cast("array<int>") for c in _reach(levels)])
    visits = counted.select("word", "n", home.alias("home"), F.explode(changes).alias("change")) \
        .withColumn("node", F.zip_with("home", "change", lambda c, x: c + x)).join(nodes, "node")
    # In a node dealt out in parts, a word also visits the parts before its own.
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    last = F.when(F.col("node") == F.col("home"), own).otherwise(F.col("parts") - 1)
    placed = visits.select("node", "word", "n", F.explode(F.sequence(F.lit(0), last)).alias("part"),
                           ((F.col("node") == F.col("home")) & (F.col("part") == own)).alias("own"))
    found = placed.groupBy("node", "part").applyInArrow(
        _best_near, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n")))


def _with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``: the word that following forms from a word ends at.

    Each round doubles the steps taken. A form is at least twice as frequent as
    its word, so chains end and a few rounds do.
    """
    steps = materialize(words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = materialize(steps.join(further, "root", "left")
                             .select("word", F.coalesce("next", "root").alias("root"),
                                     F.col("next").isNotNull().alias("moved")))
        steps = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            break
    return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of ``words`` (word, n).

    Near words are one edit apart. A word's form is its most frequent near word,
    if at least ``times`` (2 or more) as frequent; ties go to the first in code-point
    order. Words that share a root are variants of one word. Rows with a null word
    or count take no part, and of repeated words the largest count holds.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    once = materialize(words.where("word is not null and n is not null").groupBy("word")
                       .agg(F.max("n").cast("long").alias("n")))
    near = once.join(near_word_counts(once), "word", "left")
    frequent = F.col("form_n") >= times * F.col("n")
    formed = materialize(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                     *[F.when(frequent, F.col(c)).alias(c)
                                       for c in ("form", "form_n")]))
    return _with_roots(formed).select("word", "form", "root", "n", "n_near", "form_n")
