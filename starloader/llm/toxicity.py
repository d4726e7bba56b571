"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, and one on toxic
text, which is that of toxic documents with what ordinary ones say just as
often left out. Every window of a text is compressed with the ordinary
dictionary and with both together. Bytes that the toxic one saves are evidence;
how many windows must save how much is calibrated on labelled texts that the
dictionaries did not see.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloader.llm.texts import documents, labelled_sample, texts_of, with_text_columns

WINDOW = 96
SAVINGS = (2, 4, 6)
TOXIC_BYTES = 8_192
ORDINARY_BYTES = 65_536
THRESHOLD = 0.3

SCORES = T.StructType([T.StructField("score", T.DoubleType()),
                       T.StructField("predicted", T.IntegerType())])


def without_copies(texts: Iterable[str]) -> list[str]:
    """Texts of which at most a quarter of the word triples occurred in earlier ones."""
    seen: set[int] = set()
    kept = []
    for text in texts:
        words = text.lower().split()
        triples = {hash(tuple(words[i:i + 3])) for i in range(max(1, len(words) - 2))}
        if 4 * len(triples & seen) <= len(triples):
            kept.append(text)
        seen |= triples
    return kept


def beginnings(word: str) -> list[str]:
    """A word and its beginnings of four letters or more, which inflected forms share."""
    return [word[:n] for n in range(min(4, len(word)), len(word) + 1)]


def telling_words(toxic: list[str], ordinary: list[str]) -> set[str]:
    """Words of toxic documents that have a beginning which ordinary ones hardly use."""
    found = [Counter(), Counter()]
    for counts, texts in zip(found, (toxic, ordinary)):
        for text in texts:
            counts.update({part for w in set(text.lower().split()) for part in beginnings(w)})
    ratio = (len(ordinary) + 1) / (len(toxic) + 1)
    least = max(4, len(toxic) // 200)
    telling = {w for w, n in found[0].items()
               if n >= least and ratio * (n + 0.5) / (found[1][w] + 0.5) >= 12}
    return {w for text in toxic for w in text.lower().split()
            if not telling.isdisjoint(beginnings(w))}


def _trained(samples: list[bytes], size: int) -> bytes:
    """A dictionary trained on the samples; they stand in themselves if too few."""
    try:
        return zstandard.train_dictionary(size, samples, k=32, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):
        return self.toxic, self.ordinary, self.weights

    def __setstate__(self, state):
        self.__init__(*state)

    def _compress(self):
        if self._compressors is None:
            options = zstandard.ZstdCompressionParameters(
                window_log=17, chain_log=16, hash_log=16, search_log=5, min_match=6,
                strategy=zstandard.STRATEGY_GREEDY, write_content_size=False,
                write_checksum=False, write_dict_id=False)
            made = []
            for content in (self.ordinary, self.toxic + self.ordinary):
                known = zstandard.ZstdCompressionDict(
                    content.ljust(8, b" "), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(compression_params=options)
                made.append(zstandard.ZstdCompressor(
                    compression_params=options, dict_data=known).compress)
            self._compressors = made
        return self._compressors

    def features(self, text: str | None) -> np.ndarray:
        """Counts (as logarithms) of windows by bytes saved, and of all windows."""
        plain, both = self._compress()
        data = (text or "").lower().encode()
        saved = [len(plain(part)) - len(both(part)) for part in
                 (data[i:i + WINDOW] for i in range(0, len(data), WINDOW))]
        counts = [sum(s >= least for s in saved) for least in SAVINGS]
        return np.log1p([*counts, len(saved), np.e - 1])

    def score(self, texts: list) -> list:
        """[scores, predictions] of the texts."""
        found = np.array([self.features(t) for t in texts]) @ self.weights
        scores = 1 / (1 + np.exp(-np.clip(found, -30, 30)))
        return [scores, (scores >= THRESHOLD).astype(np.int32)]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a slightly regularised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (weight * (y - p)) - 0.01 * w)
    return w


def fit(toxic: list[str], ordinary: list[str], toxic_share: float) -> ToxicityModel:
    """Dictionaries from two thirds of the samples, calibration on the rest.

    ``toxic_share`` is how much of all labelled documents is toxic; it makes
    scores probabilities although the sample holds as many of either kind.
    """
    toxic, ordinary = without_copies(toxic), without_copies(ordinary)
    if not toxic or not ordinary:
        only = np.zeros(len(SAVINGS) + 2)
        only[-1] = 30.0 if toxic else -30.0
        return ToxicityModel(b"", b"", only)
    learn = [[t for i, t in enumerate(texts) if i % 3] or texts for texts in (toxic, ordinary)]
    telling = telling_words(*learn)
    words = [w.encode() for t in learn[0] for w in t.lower().split() if w in telling]
    samples = [b" " + b" ".join(words[i:i + 8]) + b" " for i in range(0, len(words), 8)]
    lines = [data[i:i + 512] for data in (t.lower().encode() for t in learn[1])
             for i in range(0, len(data), 512)]
    model = ToxicityModel(_trained(samples, TOXIC_BYTES), _trained(lines, ORDINARY_BYTES),
                          np.zeros(len(SAVINGS) + 2))
    held = [texts[::3] for texts in (toxic, ordinary)]
    x = np.array([model.features(t) for texts in held for t in texts])
    y = np.repeat([1.0, 0.0], [len(t) for t in held])
    weight = np.where(y == 1, toxic_share / len(held[0]), (1 - toxic_share) / len(held[1])) * len(y)
    model.weights = _logistic(x, y, weight)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 toxic: str = "toxic", per_label: int = 3000,
                 max_chars: int = 20_000) -> ToxicityModel:
    """A model from a bounded sample of labelled documents.

    At most ``per_label`` distinct texts of each label, none longer than
    ``max_chars``, come to the driver. Scoring has no such bounds.
    """
    rows = docs.where(F.length(text) <= max_chars)
    keys = (rows.select(doc_id, F.xxhash64(text).alias("key"))
            .join(labels.where(F.col(toxic).isin(0, 1)).select(doc_id, F.col(toxic).alias("label")),
                  doc_id).select("label", "key"))
    shares = {r["label"]: r["count"] for r in keys.groupBy("label").count().collect()}
    chosen = labelled_sample(keys, "label", "key", per_label)
    found = texts_of(rows, text, chosen, "label", "key")
    return fit([t for label, t in found if label == 1], [t for label, t in found if label == 0],
               shares.get(1, 0) / max(1, sum(shares.values())))


def toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on) for whole texts.

    A null text counts as empty and scores what no evidence scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, text, SCORES, lambda: shared.value.score, keep)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones.

    A document whose CRC-32 of its id leaves 2 when divided by 4 is held out.
    """
    docs = documents(spark, tables_dir).withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_toxicity(docs.where(~F.col("held_out")), labels)
    return toxicity(docs, model, keep=["doc_id", "held_out"])
