"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a piece has exactly one token that its encoding can end with:
the token that may stand after the prefix before it. Storing that token for
each prefix encodes a piece in linear time, extends an encoding by appended
bytes without looking back, and after an edit recomputes only the prefixes
whose last token changes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import sys
from itertools import chain

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloader.llm.texts import documents, with_text_columns

# Splits a text into the pieces that are encoded separately.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
          r"|\s+(?!\S)|\s+")

# No piece reaches over a single space between two other characters, so a
# word between two such spaces is encoded with its leading space, on its own.
_GAP = re.compile(r"(?<=\S) (?=\S)")

# A worker process remembers the ids of this many words that it met twice within a
# short time, and of fewer that it met once, and this many results each for prefixes
# and for pairs. It keeps them between tasks, so they have to be small.
_CACHED_WORDS = 200_000
_CACHED_NEW_WORDS = 100_000
_CACHED_PARTS = 300_000
_SHORT = 48


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file: base64 text and a number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def halves_of(ranks: dict[bytes, int]) -> dict[bytes, tuple[bytes, bytes]]:
    """The two parts whose merge makes each token.

    Single bytes map to nothing; tokens that merging never makes are left out.
    """
    found = {}
    for token in ranks:
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranked = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                      if a + b in ranks]
            if not ranked:
                break
            i = min(ranked)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) <= 2:
            found[token] = tuple(parts) if len(parts) == 2 else ()
    return found


class PrefixEncoder:
    """Encodes pieces with a rank table; ids equal those of plain rank merging."""

    def __init__(self, ranks: dict[bytes, int],
                 halves: dict[bytes, tuple[bytes, bytes]] | None = None):
        self.ranks = ranks
        self.halves = halves_of(ranks) if halves is None else halves
        self.bytes_of = {v: k for k, v in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self._pairs: dict[tuple[bytes, bytes], bool] = {}
        self._short: dict[bytes, bytes] = {}
        self._words: dict[str, tuple[int, ...]] = {}
        self._new_words: dict[str, tuple[int, ...]] = {}
        self._tokens = {token: token for token in self.halves}
        self._split = regex.compile(PIECES).findall

    def _may_follow(self, before: bytes, token: bytes) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together.

        Undoes the merges inside both, latest first, and looks each time
        whether the parts that then meet would have merged earlier.
        """
        left, right, until = before, token, len(self.ranks) * 2
        while True:
            if self.ranks.get(left + right, until) < until:
                return False
            if len(left) > 1 and (len(right) == 1 or self.ranks[left] > self.ranks[right]):
                until, left = self.ranks[left], self.halves[left][1]
            elif len(right) > 1:
                until, right = self.ranks[right] + 1, self.halves[right][0]
            else:
                return True

    def last_token(self, data: bytes, end: int, before) -> bytes:
        """The token that the encoding of ``data[:end]`` ends with.

        ``before(i)`` gives that token for the shorter prefix of i bytes.
        """
        for start in range(max(0, end - self.longest), end):
            # The table's own object, so that what is remembered holds no copies.
            token = self._tokens.get(data[start:end])
            if token is not None:
                if not start:
                    return token
                pair = (before(start), token)
                apart = self._pairs.get(pair)
                if apart is None:
                    apart = self._pairs[pair] = self._may_follow(*pair)
                if apart:
                    return token
        raise ValueError(f"the rank table lacks the byte {data[end - 1:end]!r}")

    def extend(self, data: bytes, lasts: list[bytes]) -> list[bytes]:
        """Complete the table of last tokens; ``lasts[i]`` is that of ``data[:i + 1]``.

        With the table of an earlier encoding it costs only the appended bytes.
        """
        for end in range(len(lasts) + 1, len(data) + 1):
            lasts.append(self.last_token(data, end, lambda i: lasts[i - 1]))
        return lasts

    def edited(self, data: bytes, lasts: list[bytes], start: int, end: int,
               replacement: bytes) -> tuple[bytes, list[bytes]]:
        """Replace ``data[start:end]`` and update its table of last tokens.

        Last tokens before the edit stay. Behind it, once as many in a row as
        the longest token has bytes are as before, so are all that follow.
        """
        changed = data[:start] + replacement + data[end:]
        table, same = lasts[:start], 0
        shift = len(changed) - len(data)
        for at in range(start + 1, len(changed) + 1):
            table.append(self.last_token(changed, at, lambda i: table[i - 1]))
            if at > start + len(replacement):
                same = same + 1 if table[-1] == lasts[at - 1 - shift] else 0
                if same >= self.longest:
                    return changed, table + lasts[at - shift:]
        return changed, table

    def _prefixes(self, piece: bytes) -> list[bytes]:
        """The table of last tokens of a short piece; such pieces share known prefixes."""
        short, pairs, token_of = self._short, self._pairs, self._tokens.get
        known = len(piece)
        while known and piece[:known] not in short:
            known -= 1
        lasts = [short[piece[:end]] for end in range(1, known + 1)]
        # As last_token does, without a call for each prefix.
        for end in range(known + 1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = token_of(piece[start:end])
                if token is None:
                    continue
                if not start:
                    break
                pair = (lasts[start - 1], token)
                apart = pairs.get(pair)
                if apart is None:
                    apart = pairs[pair] = self._may_follow(*pair)
                if apart:
                    break
            else:
                raise ValueError(f"the rank table lacks the byte {piece[end - 1:end]!r}")
            lasts.append(token)
            short[piece[:end]] = token
        return lasts

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        ids, end = [], len(piece)
        table = self._prefixes(piece) if end <= _SHORT else self.extend(piece, [])
        while end:
            ids.append(self.ranks[table[end - 1]])
            end -= len(table[end - 1])
        return ids[::-1]

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        return tuple(i for piece in self._split(chunk) for i in self.encode_piece(piece.encode()))

    def _encode_word(self, word: str) -> tuple[int, ...] | None:
        """The ids of a word and the space before it.

        None if white space at its ends may belong to a piece of its neighbours.
        """
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        ids = self._new_words.pop(word, None)
        if ids is not None:
            kept = self._words if len(self._words) < _CACHED_WORDS else self._new_words
            kept[word] = ids
            return ids
        if word[-1] in ",." and word[-2:-1].isalpha():
            # Such a mark is a piece of its own, so only the word before it may be new.
            before = self._words.get(word[:-1]) or self._encode_word(word[:-1])
            ids = (*before, self.ranks[word[-1].encode()])
        else:
            ids = self._encode_chunk(" " + word)
        if len(word) <= _SHORT:
            if len(self._new_words) >= _CACHED_NEW_WORDS:
                self._new_words.clear()
            self._new_words[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, split into pieces first."""
        for cache in (self._short, self._pairs):
            if len(cache) > _CACHED_PARTS:
                cache.clear()
        first, *words = text.split(" ")
        found = [*map(self._words.get, words)]
        for at in [i for i, ids in enumerate(found) if ids is None]:
            found[at] = self._words.get(words[at]) or self._encode_word(words[at])
            if found[at] is None:
                break
        else:
            if not words or not first[-1:].isspace():
                return [*self._encode_chunk(first), *chain.from_iterable(found)]
        first, *words = _GAP.split(text)
        return [*self._encode_chunk(first),
                *chain.from_iterable(self._words.get(w) or self._encode_word(w)
                                     or self._encode_chunk(" " + w) for w in words)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


# The encoder of this worker process, by the checksum of its ranks: tasks that follow
# each other in a process share what it remembers.
_encoders: dict[str, PrefixEncoder] = {}


def _shared_encoder(spark: SparkSession, ranks_path: str):
    """A function giving each task its encoder; the ranks are read once and broadcast."""
    ranks = read_ranks(ranks_path)
    shared = spark.sparkContext.broadcast((ranks, halves_of(ranks)))
    checksum = hashlib.sha256(b"".join(b"%d %b " % (i, t) for t, i in ranks.items())).hexdigest()

    def encoder() -> PrefixEncoder:
        # By its module, as Spark sends this function without the module's state.
        kept = sys.modules[PrefixEncoder.__module__]._encoders
        if checksum not in kept:
            kept.clear()
            kept[checksum] = PrefixEncoder(*shared.value)
        return kept[checksum]

    return encoder


def encode(docs: DataFrame, ranks_path: str, text: str = "text",
           keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``, the ids of each whole text; null texts count as empty."""
    encoder = _shared_encoder(docs.sparkSession, ranks_path)
    fields = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType()))])

    def scorer():
        one = encoder()
        return lambda texts: [[one.encode(t or "") for t in texts]]

    return with_text_columns(docs, text, fields, scorer, keep)


def round_trip(docs: DataFrame, ranks_path: str, text: str = "text",
               keep: list[str] | None = None) -> DataFrame:
    """Encode each whole text, decode the ids, and add a digest of both.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes). Null texts count as empty.
    """
    encoder = _shared_encoder(docs.sparkSession, ranks_path)
    fields = T.StructType([T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_sha256", T.StringType()),
                           T.StructField("decoded_sha256", T.StringType())])

    def scorer():
        one = encoder()

        def digests(texts: list) -> list:
            rows = []
            for text in texts:
                ids = one.encode(text or "")
                rows.append((len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(one.decode(ids)).hexdigest()))
            return list(zip(*rows))

        return digests

    return with_text_columns(docs, text, fields, scorer, keep)


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes per document."""
    return round_trip(documents(spark, tables_dir), tokenizer_path("byte_bpe_multi_50k.tiktoken"),
                      keep=["doc_id"])


def encode_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids and count, ready for training."""
    found = encode(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return found.withColumn("n_tokens", F.size("token_ids").cast("long"))
