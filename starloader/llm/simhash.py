"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has a bit for each of 64 hash bits: the majority over a text's
word shingles. To find every pair of fingerprints within r bits, each bit
position gets a nonzero vector of r + 1 bits, and mask v keeps the positions
whose vector has an odd product with v. Any r positions span too little to
rule out every v, so some mask hides all bits in which a near pair differs:
the pair collides in that table for certain.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloader.llm.texts import documents, with_text_columns
from starloader.session import materialize

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3

# Buckets with more fingerprints than this are split again before pairing.
BUCKET = 48

_SHINGLES_AT_ONCE = 200_000


def fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed integer.

    ASCII letters are lower-cased, words are runs of characters other than
    ASCII white space, and each shingle of words, repeats included, votes with
    its XXH64 (seed 42). A shorter text is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - words_each + 1)
    ends = (ends[words_each - 1:] if len(words) >= words_each else ends[-1:]) - 1
    digest, votes = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    for at in range(0, n, _SHINGLES_AT_ONCE):
        part = slice(at, at + _SHINGLES_AT_ONCE)
        hashes = b"".join([digest(joined[a:b], 42) for a, b in
                           zip(starts[:n][part].tolist(), ends[part].tolist())])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8),
                               axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text: str = "text", words_each: int = SHINGLE_WORDS,
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (bigint) to every row."""
    fields = T.StructType([T.StructField("fingerprint", T.LongType())])
    return with_text_columns(
        docs, text, fields,
        lambda: lambda texts: [[fingerprint(t, words_each) for t in texts]], keep)


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Bit masks such that any ``radius`` of the positions are all outside one of them."""
    vectors = range(1, 2 ** (radius + 1))
    given = {p: vectors[i % len(vectors)] for i, p in enumerate(positions)}
    masks = {sum(1 << p for p, m in given.items() if (m & v).bit_count() % 2) for v in vectors}
    return sorted(masks)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask


def _tables(mask: Column, radius: int, level: int) -> Column:
    """For rows of a bucket keyed by ``mask`` bits: the masks of the next, finer tables."""
    outer = [0]
    options: dict[int, list[int]] = {}
    for _ in range(level + 1):
        options = {m: [m | extra for extra in covering_masks(
            [p for p in range(BITS) if not m >> p & 1], radius)] for m in outer}
        outer = sorted({x for found in options.values() for x in found})
    pairs = [x for m, found in options.items()
             for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(v)) for v in found]))]
    return F.create_map(*pairs)[mask] if level else pairs[1]


def near_pairs(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all within ``radius`` bits.

    ``nodes`` has each fingerprint once. Buckets of the covering tables hold
    fingerprints that agree on about half of all bits. A bucket with more than
    ``BUCKET`` members is covered again over the bits still free, and so on:
    each time about half of them get fixed, so buckets shrink to a handful
    whatever the data, and no pair within the radius is lost.
    """
    rows = nodes.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    found = []
    for level in range(3):
        keyed = (rows.select("fingerprint", F.explode(_tables(F.col("mask"), radius, level))
                             .alias("mask"))
                 .withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        if level:
            keyed = keyed.distinct()
        shared = (keyed.groupBy("mask", "bits").agg(F.count("*").alias("size"))
                  .where("size > 1"))
        members = materialize(keyed.join(shared, ["mask", "bits"]))
        last = level == 2
        small = members if last else members.where(F.col("size") <= BUCKET)
        found.append(_pairs_within(small, radius))
        rows = members.where(F.col("size") > BUCKET).select("fingerprint", "mask").distinct()
        if last or rows.isEmpty():
            break
    return reduce(DataFrame.union, found).distinct()


def _pairs_within(members: DataFrame, radius: int) -> DataFrame:
    other = members.select("mask", "bits", F.col("fingerprint").alias("b"))
    return (members.withColumnRenamed("fingerprint", "a").join(other, ["mask", "bits"])
            .where((F.col("a") < F.col("b"))
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))
            .select("a", "b"))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is its component's smallest.

    Alternates two rewirings until the edges are stars around the roots: each
    node links its larger neighbours to its smallest one, then its smaller
    neighbours likewise. Edges never multiply, and chains shorten fast. Each
    round is written to the shared checkpoint folder.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(edges.join(least.where("low = a"), "a", "left_semi"))
                 .where("a <> b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a")
                 .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
                         .alias("a"), F.col("low").alias("b")).distinct())
        edges = materialize(small)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(roots.select("node", F.col("node").alias("root"))))


def _with_roots(nodes: DataFrame, radius: int) -> DataFrame:
    """Add ``root``, equal for all fingerprints that links connect, to ``nodes``."""
    joined = components(near_pairs(nodes.select("fingerprint"), radius))
    return nodes.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words_each: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that links reach, the own included.
    Texts without words all have fingerprint 0. Repeated rows stay; a null id
    gets its component's smallest id, or null if there is none.
    """
    printed = materialize(fingerprints(docs, text, words_each, keep=[doc_id]))
    nodes = materialize(printed.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id")))
    linked = _with_roots(nodes, radius)
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = linked.join(smallest, "root").select("fingerprint", "component_id")
    return printed.join(classes, "fingerprint").select(doc_id, "fingerprint", "component_id")


def duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (as hex) and near-duplicate component of every document."""
    found = near_duplicates(documents(spark, tables_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents, the one with the smallest id.

    A document without an id stays only if its whole group has none. Rows are
    told apart by id and text, so unrelated texts may share an id; of rows that
    are equal in both, one stays.
    """
    keyed = docs.withColumn("__key", F.xxhash64("text"))
    rows = (fingerprints(keyed, keep=["doc_id", "__key"])
            .groupBy("fingerprint", "doc_id", "__key").agg(F.count("*").alias("__rows")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__key", "__rows"))
    nodes = materialize(rows.groupBy("fingerprint").agg(first.alias("first")))
    chosen = (_with_roots(nodes, RADIUS).groupBy("root").agg(F.min("first").alias("first"))
              .select(F.col("first.doc_id").alias("__id"),
                      F.col("first.__key").alias("__text"), "first.__rows"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__key") == F.col("__text"))
    kept = keyed.join(chosen, same)
    parts = [kept.where("__rows = 1"),
             kept.where("__rows > 1").dropDuplicates(["doc_id", "__key"])]
    return reduce(DataFrame.unionByName, [part.select(*docs.columns) for part in parts])
