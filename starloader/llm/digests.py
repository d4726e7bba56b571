"""Short digests of texts that stay alike when a text is edited.

Every three neighbouring bytes of a text fall into one of 512 buckets by hash.
A digest keeps the quartile that each bucket's count lies in, and the text's
length on a logarithmic scale. An edit moves few buckets to another quartile,
so the digests of two versions of a text differ little, whatever its length.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloader.llm.texts import with_text_columns

BUCKETS = 512
_SHIFT = np.uint32(32 - BUCKETS.bit_length() + 1)
_MIXERS = np.uint32(2654435761), np.uint32(2246822519)

# A length counts in eighths of a doubling. Four doublings apart is as unlike
# as lengths get, and weighs two fifths of what all the buckets do.
_STEPS, _FAR, _LENGTH_WEIGHT = 8, 32, 0.4

_BYTES_AT_ONCE = 1 << 20


def bucket_counts(data: bytes) -> np.ndarray:
    """How many byte triplets fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data) - 2, _BYTES_AT_ONCE):
        part = np.frombuffer(data[at:at + _BYTES_AT_ONCE + 2], np.uint8).astype(np.uint32)
        mixed = (part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)) * _MIXERS[0]
        mixed = (mixed ^ mixed >> np.uint32(15)) * _MIXERS[1]
        counts += np.bincount(mixed >> _SHIFT, minlength=BUCKETS)
    return counts


def digest(text: str | None) -> str:
    """The digest in hex: one byte for the length, then two bits per bucket.

    A null text counts as empty. Texts under three bytes have no triplets and
    differ by length only.
    """
    data = (text or "").encode()
    counts = bucket_counts(data)
    limits = np.sort(counts)[BUCKETS // 4 - 1:-1:BUCKETS // 4]
    quartiles = (counts[:, None] > limits).sum(axis=1)
    length = min(255, round(_STEPS * math.log2(len(data) + 1)))
    return bytes([length]).hex() + np.packbits([quartiles >> 1, quartiles & 1]).tobytes().hex()


def with_digest(docs: DataFrame, text: str = "text", name: str = "fingerprint",
                keep: list[str] | None = None) -> DataFrame:
    """Add each whole text's digest as the column ``name``.

    Repeated rows stay as they are; an existing column ``name`` is replaced.
    """
    fields = T.StructType([T.StructField(name, T.StringType())])
    return with_text_columns(docs, text, fields, lambda: lambda texts: [[*map(digest, texts)]],
                             keep)


def _parts(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    table = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    high, low = np.unpackbits(table[:, 1:], axis=1).reshape(-1, 2, BUCKETS).transpose(1, 0, 2)
    return table[:, 0].astype(int), (2 * high + low).astype(np.int8)


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """How alike two digests are, from 0 to 1 (equal digests); null if one is null."""
    found = pd.Series(np.nan, index=left.index)
    both = left.notna() & right.notna()
    if both.any():
        (length, quartiles), (length2, quartiles2) = _parts(left[both]), _parts(right[both])
        buckets = np.abs(quartiles - quartiles2).mean(axis=1) / 3
        lengths = np.minimum(np.abs(length - length2) / _FAR, 1)
        found[both] = 1 - (buckets + _LENGTH_WEIGHT * lengths) / (1 + _LENGTH_WEIGHT)
    return found
