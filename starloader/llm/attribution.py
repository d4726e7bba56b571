"""Token counts for the parts of a text, from one encoding of the whole.

Encoding parts separately miscounts: tokens at the seams differ. Here a
document is encoded once, its tokens' character spans are joined with the
sections' spans (both sorted, so one merge suffices), and every token goes to
exactly one section: the one that holds most of its characters, the earlier
one if two hold as many. Section counts therefore add up to the document's.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloader.llm.byte_bpe import PIECES, PrefixEncoder, read_ranks, tokenizer_path
from starloader.llm.texts import documents, quoted, with_text_columns

SECTIONS = T.StructType([
    T.StructField("starts", T.ArrayType(T.LongType())),
    T.StructField("tokens", T.ArrayType(T.LongType()))])


def token_spans(text: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last character that each token touches, given token sizes in bytes."""
    ends = np.cumsum(sizes)
    starts = ends - sizes
    if text.isascii():
        return starts, ends - 1
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    return character[starts], character[ends - 1]


def allot(first: np.ndarray, last: np.ndarray, bounds: Sequence[int]) -> np.ndarray:
    """Tokens per section; section i covers characters from ``bounds[i]`` to the next bound."""
    edges = np.asarray(bounds)
    low = np.searchsorted(edges, first, "right") - 1
    high = np.searchsorted(edges, last, "right") - 1
    for i in np.flatnonzero(low < high):
        cuts = [int(first[i]), *edges[low[i] + 1:high[i] + 1].tolist(), int(last[i]) + 1]
        low[i] += int(np.argmax(np.diff(cuts)))
    return np.bincount(low, minlength=len(edges))


def line_starts(text: str) -> list[int]:
    """Where each line begins; its line break belongs to it."""
    starts, at = [0], text.find("\n") + 1
    while at:
        starts.append(at)
        at = text.find("\n", at) + 1
    return starts


# The library's pattern matcher gives up on white space much longer than this.
_LONG_BLANK = re.compile(r"\s{20000}")


def section_tokens(docs: DataFrame, ranks_path: str, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``starts`` and ``tokens``: where each line of a text begins, and its tokens.

    A null or empty text is one section without tokens. An empty last line
    (after a final line break) is a section too.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def scorer():
        coder = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks.value,
                                  special_tokens={})
        size_of = np.zeros(max(ranks.value.values()) + 1, np.int64)
        for token, i in ranks.value.items():
            size_of[i] = len(token)

        @cache
        def patient() -> PrefixEncoder:
            return PrefixEncoder(ranks.value)

        def encode(text: str) -> np.ndarray:
            if _LONG_BLANK.search(text):
                return np.array(patient().encode(text))
            return coder.encode_to_numpy(text, disallowed_special=())

        def sections(texts: list) -> list:
            starts, counts = [], []
            for one in texts:
                one = one or ""
                bounds = line_starts(one)
                spans = token_spans(one, size_of[encode(one)])
                starts.append(bounds)
                counts.append(allot(*spans, bounds))
            return [starts, counts]

        return sections

    return with_text_columns(docs, text, SECTIONS, scorer, keep)


def field_tokens(rows: DataFrame, fields: Sequence[str], ranks_path: str) -> DataFrame:
    """Add ``tokens``: the tokens of each text field when all are joined by line breaks.

    Line breaks inside a field count as blanks of it, so each field is one section.
    """
    joined = F.concat_ws("\n", *[F.translate(F.coalesce(quoted(f), F.lit("")), "\n", " ")
                                 for f in fields])
    found = section_tokens(rows.withColumn("__joined", joined), ranks_path, "__joined")
    return found.drop("__joined", "starts")


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, section, start, n_tokens) for every line of every document."""
    found = section_tokens(documents(spark, tables_dir),
                           tokenizer_path("byte_bpe_50k.tiktoken"), keep=["doc_id"])
    return found.select("doc_id", F.posexplode(F.arrays_zip("starts", "tokens"))).select(
        "doc_id", F.col("pos").alias("section"), F.col("col.starts").alias("start"),
        F.col("col.tokens").alias("n_tokens"))
