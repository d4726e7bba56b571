"""Token ids stored as wavelet matrices: compressed shards that answer queries.

A wavelet matrix keeps one bit-plane per id bit, the highest first; each plane
reorders the ids for the next one, zeros before ones. With running counts of
the ones, a single shard gives the token at a position, the number of times a
token occurs before a position, and the position of its k-th occurrence, all
without unpacking. A shard is one row of a Parquet file.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer

from starloader.llm.byte_bpe import tokenizer_path
from starloader.llm.texts import documents, slices
from starloader.session import run_folder

END_ID = 2
SHARD_TOKENS = 1 << 21
_BLOCK = 64  # bytes of a plane between two running counts
_CACHED_WORDS = 2_000_000
_MARKS = {",", "."}

SHARDS = T.StructType([
    T.StructField("part", T.IntegerType()), T.StructField("first", T.LongType()),
    T.StructField("doc_ids", T.ArrayType(T.LongType())),
    T.StructField("sizes", T.ArrayType(T.LongType())),
    T.StructField("n_tokens", T.LongType()), T.StructField("n_bits", T.IntegerType()),
    T.StructField("zeros", T.ArrayType(T.LongType())), T.StructField("planes", T.BinaryType())])


@dataclass
class WaveletMatrix:
    """Bit-planes of ``size`` ids; ``zeros[k]`` counts the zeros of plane k."""

    size: int
    zeros: list[int]
    planes: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, n_bits: int) -> WaveletMatrix:
        ids = ids.astype(np.uint16 if n_bits <= 16 else np.uint32)
        zeros, planes = [], []
        for k in reversed(range(n_bits)):
            ones = (ids & ids.dtype.type(1 << k)) != 0
            planes.append(np.packbits(ones))
            # Positions are found and followed faster than a mask is applied.
            ids = np.concatenate([ids.take(np.flatnonzero(bits)) for bits in (~ones, ones)])
            zeros.append(int(len(ones) - np.count_nonzero(ones)))
        return cls.of(len(ids), zeros, np.concatenate(planes).tobytes())

    @classmethod
    def of(cls, size: int, zeros: list[int], planes: bytes) -> WaveletMatrix:
        """The matrix from its stored parts; running counts are derived."""
        table = np.frombuffer(planes, np.uint8).reshape(len(zeros), -1)
        ones = np.bitwise_count(np.pad(table, ((0, 0), (0, -table.shape[1] % _BLOCK))))
        blocks = ones.reshape(len(zeros), -1, _BLOCK).sum(axis=2, dtype=np.int64)
        return cls(size, zeros, table, np.pad(np.cumsum(blocks, axis=1), ((0, 0), (1, 0))))

    def tokens(self) -> np.ndarray:
        """All ids in order, rebuilt from the lowest plane up."""
        ids = np.zeros(self.size, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for k, (plane, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1])):
            ones = np.unpackbits(plane, count=self.size).astype(bool)
            before = np.empty_like(ids)
            before[np.flatnonzero(~ones)] = ids[:zeros]
            before[np.flatnonzero(ones)] = ids[zeros:] | ids.dtype.type(1 << k)
            ids = before
        return ids

    def _ones(self, plane: int, end: int) -> int:
        """Ones of a plane before a position."""
        block, bits = end // (8 * _BLOCK), end // 8
        row = self.planes[plane]
        rest = int(row[bits]) >> (8 - end % 8) if end % 8 else 0
        return int(self.counts[plane, block]
                   + np.bitwise_count(row[block * _BLOCK:bits]).sum(dtype=np.int64)
                   + rest.bit_count())

    def access(self, at: int) -> int:
        """The id at a position."""
        found = 0
        for k, zeros in enumerate(self.zeros):
            ones = self._ones(k, at)
            bit = self._ones(k, at + 1) - ones
            at = zeros + ones if bit else at - ones
            found = found << 1 | bit
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for k, zeros in enumerate(self.zeros):
            a, b = self._ones(k, start), self._ones(k, end)
            one = token >> (len(self.zeros) - 1 - k) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before a position (by default, at all)."""
        if token >> len(self.zeros):
            return 0
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def select(self, token: int, k: int) -> int | None:
        """The position of a token's k-th occurrence, counted from 0."""
        if not 0 <= k < self.rank(token):
            return None
        at = self._range(token, self.size)[0] + k
        for plane in reversed(range(len(self.zeros))):
            one = token >> (len(self.zeros) - 1 - plane) & 1
            wanted = at - self.zeros[plane] if one else at
            low, high = 0, self.size - 1
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(plane, middle + 1)
                if (ones if one else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at


class WordTokenizer:
    """Ids of whole texts under a tokenizer that lower-cases and drops white space.

    No token reaches over a space, so words are encoded once and remembered.
    """

    def __init__(self, definition: str):
        # Tasks share out the cores already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._words: dict[str, bytes] = {}

    def _encode_new(self, words: set[str]) -> None:
        """Remember the ids of words; those of a word with a mark behind it are put together."""
        # A comma or full stop after a letter is a token of its own, unless lower-casing
        # leaves an accent of its own behind the letter.
        marked = {w for w in words if w[-1:] in _MARKS and w[-2:-1].lower().isalpha()}
        plain = ({w[:-1] for w in marked} | _MARKS | words - marked).difference(self._words)
        # Lower-cased ASCII letters are one piece as they are, ready for merging.
        simple = [w for w in plain if w.isascii() and w.isalpha() and w.islower()]
        others = [*plain.difference(simple)]
        merged = map(self.tokenizer.model.tokenize, simple)
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        known, code = self._words, self.dtype().dtype.char
        known.update((w, array(code, [t.id for t in x]).tobytes())
                     for w, x in zip(simple, merged))
        known.update((w, array(code, x.ids).tobytes()) for w, x in zip(others, encoded))
        known.update((w, known[w[:-1]] + known[w[-1]]) for w in marked)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; words new to all of them are encoded together."""
        if len(self._words) > _CACHED_WORDS:
            self._words.clear()
        # Of texts in other scripts, some change their length when lower-cased.
        split = [(t.lower() if t.isascii() else t).replace("\n", " ").split(" ") for t in texts]
        found = []
        for words in split:
            try:
                ids = b"".join(map(self._words.__getitem__, words))
            except KeyError:
                # Unlike ``-`` with the keys, this doesn't go through all known words.
                self._encode_new({*chain.from_iterable(split[len(found):])}
                                 .difference(self._words))
                ids = b"".join(map(self._words.__getitem__, words))
            found.append(np.frombuffer(ids, self.dtype))
        return found


# The tokenizer of this worker process, by its definition: tasks that follow each
# other in a process share the words it remembers.
_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    if definition not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[definition] = WordTokenizer(definition)
    return _tokenizers[definition]


def write_shards(docs: DataFrame, tokenizer_file: str, folder: str, doc_id: str = "doc_id",
                 text: str = "text", end_id: int = END_ID) -> None:
    """Encode every document and write the ids, in ascending doc_id order, to ``folder``.

    Each document ends with ``end_id``; null texts count as empty. Rows are
    range-partitioned by id; a task closes a shard at ``SHARD_TOKENS`` tokens or
    when its rows end, so memory is bounded by a shard and its last document.
    """
    with open(tokenizer_file, encoding="utf-8") as lines:
        definition = lines.read()
    n_bits = max(end_id, Tokenizer.from_str(definition).get_vocab_size() - 1).bit_length()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    types = [to_arrow_type(f.dataType) for f in SHARDS]

    def encoded(tokenizer: WordTokenizer, batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = batch.column(0).to_pylist()
            for start, end in slices(texts):
                yield from zip(ids[start:end], tokenizer.encode(texts[start:end]))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, first = _tokenizer(shared.value), TaskContext.get().partitionId(), 0
        held, doc_ids, sizes, total = [], [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(held), n_bits)
            values = [part, first, doc_ids, sizes, total, n_bits, matrix.zeros,
                      matrix.planes.tobytes()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], type=t) for v, t in zip(values, types)], names=SHARDS.names)

        for one, ids in encoded(tokenizer, batches):
            held += [ids, np.array([end_id], ids.dtype)]
            doc_ids.append(one)
            sizes.append(len(ids) + 1)
            total += len(ids) + 1
            if total >= SHARD_TOKENS:
                yield shard()
                first, held, doc_ids, sizes, total = first + total, [], [], [], 0
        if doc_ids:
            yield shard()

    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(shards, SHARDS).write.option("compression", "zstd").parquet(folder))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the shards.

    ``start`` counts the ids of all documents before it. The checksum is taken
    over the decoded ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(folder)
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_crc32", T.LongType())])
    types = [to_arrow_type(f.dataType) for f in schema]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {n: batch.column(n)[at].as_py() for n in batch.schema.names}
                ids = WaveletMatrix.of(row["n_tokens"], row["zeros"], row["planes"]).tokens()
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes())
                        for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [np.full(len(ends), row["part"]), row["doc_ids"],
                           starts + row["first"], row["sizes"], sums]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(columns, types)], names=schema.names)

    # One row per partition of the writing job, so the running sum stays small.
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n"))
                           .alias("before"))
    return (shards.mapInArrow(read, schema).join(F.broadcast(before), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens",
                    "ids_crc32"))


def occurrences(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """(part, first, n) per shard: how often a token occurs, without unpacking any."""
    schema = "part int, first long, n long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            found = [WaveletMatrix.of(r["n_tokens"], r["zeros"], r["planes"]).rank(token)
                     for r in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("first"), pa.array(found, pa.int64())],
                names=["part", "first", "n"])

    return (spark.read.parquet(folder).select("part", "first", "n_tokens", "zeros", "planes")
            .mapInArrow(count, schema))


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as wavelet shards, read them back and describe each document."""
    folder = run_folder(spark, "token-shards")
    write_shards(documents(spark, tables_dir), tokenizer_path("word_bpe_49k.json"), folder)
    return read_documents(spark, folder)
