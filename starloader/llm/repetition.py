"""Repetition rules: how much of a text lies inside repeated passages.

Words become 64-bit numbers, and a rolling polynomial over them gives the
hash of every window of n words in one numpy pass per length. A character is
covered when a word window around it, or its line, occurs twice or more.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloader.llm.texts import documents, with_text_columns

BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"

# Greatest share of characters that may lie inside repeated windows of so
# many words, first occurrences included, and inside repeated lines.
WINDOW_LIMITS = {5: 0.25, 7: 0.25, 10: 0.25}
LINE_LIMIT = 0.4

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

MEASURES = T.StructType(
    [T.StructField(n, T.LongType()) for n in
     ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]
    + [T.StructField(f"repeat_{n}_chars", T.LongType()) for n in WINDOW_LIMITS]
    + [T.StructField("repeat_line_chars", T.LongType())])


def repeated_words(hashes: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """For each window length, which words lie in a window found twice or more."""
    out, rolled = {}, hashes
    for n in range(1, max(lengths) + 1):
        if n > 1:
            rolled = rolled[:-1] * _MULTIPLIER + hashes[n - 1:]
        if n not in lengths:
            continue
        covered = np.zeros(len(hashes), bool)
        if len(rolled) > 1:
            ordered = np.sort(rolled)
            twice = ordered[1:][ordered[1:] == ordered[:-1]]
            if len(twice):
                starts = np.flatnonzero(np.isin(rolled, twice))
                edges = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + n, -1)
                covered = np.cumsum(edges[:-1]) > 0
        out[n] = covered
        if len(rolled) <= 1:
            rolled = hashes[:0]
    return out


def measure(text: str | None) -> tuple:
    """The values of ``MEASURES`` for one text; null counts as empty."""
    text = text or ""
    data = text.encode()
    words = data.split()
    solid = len(data.translate(None, BLANKS))
    word_chars = len(text) - (len(data) - solid)
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = Counter(line for line in text.split("\n") if line.strip(BLANKS.decode()))
    n_dup_lines = lines.total() - len(lines)
    line_chars = sum(n * len("".join(line.split())) for line, n in lines.items() if n > 1)
    n_repeat, window_chars = 0, dict.fromkeys(WINDOW_LIMITS, 0)
    if len(words) > min(WINDOW_LIMITS):
        hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        covered = repeated_words(hashes, sorted({5, *WINDOW_LIMITS}))
        n_repeat = int(covered[5].sum())
        if n_repeat:
            sizes = np.array([len(w.decode()) for w in words])
            window_chars = {n: int(sizes[covered[n]].sum()) for n in WINDOW_LIMITS}
    failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_PERCENT * len(words)
    kept = not failed and line_chars <= LINE_LIMIT * word_chars and all(
        window_chars[n] <= limit * word_chars for n, limit in WINDOW_LIMITS.items())
    return (len(words), word_chars, n_symbols, n_dup_lines, n_repeat, failed, kept,
            *window_chars.values(), line_chars)


def repetition(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the measures of repetition, the base rules' verdict and ``kept``.

    Words are runs of characters other than ASCII white space. ``base_failed``
    texts have under 10 words or over a fifth of them in repeated five-word
    windows. ``kept`` also asks that repeated windows and lines cover no more
    characters than the limits allow. Null texts count as empty and fail;
    repeated rows are measured alike, each by itself.
    """
    return with_text_columns(docs, text, MEASURES,
                             lambda: lambda texts: list(zip(*map(measure, texts))), keep)


def repetition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    return repetition(documents(spark, tables_dir), keep=["doc_id"])
