"""Language identification with string kernels.

Two texts are as similar as the number of distinct byte n-grams (of several
lengths, blended) that they share, divided by the geometric mean of their own
numbers of n-grams. A few landmark texts per language span the kernel space
(Nyström's method); kernel ridge regression then learns one output per
language against the rest. The learned function is linear in the landmarks'
n-grams, so a batch of texts is scored by one product of its presence matrix
with a matrix of n-gram weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloader.llm.texts import (documents, labelled_sample, quoted, texts_of,
                                   with_text_columns)

UNDETERMINED = "und"
LENGTHS = (2, 3, 4)
PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

_LETTER = regex.compile(r"\p{L}")
_BLANKED = bytes(i if i >= 128 or chr(i).isalpha() else 32 for i in range(256))
_BATCH = 128


def grams(text: str) -> np.ndarray:
    """Distinct byte n-grams of a text as sorted integers.

    Letters are lower-cased and ASCII characters other than letters become
    spaces. No byte is zero, so n-grams of different lengths never coincide.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode().translate(_BLANKED), np.uint8)
    codes = codes.astype(np.uint32)
    first, found = codes, []
    for n in range(2, max(LENGTHS) + 1):
        codes = (codes[:-1] << 8) | first[n - 1:]
        if n in LENGTHS:
            found.append(codes)
    return np.unique(np.concatenate(found))


def presence(found: list[np.ndarray], vocabulary: np.ndarray) -> np.ndarray:
    """Rows of unit-norm kernel features: which n-grams of the vocabulary a text has."""
    out = np.zeros((len(found), len(vocabulary)), np.float32)
    for row, codes in zip(out, found):
        at = np.searchsorted(vocabulary, codes)
        at[at == len(vocabulary)] = 0
        row[at[vocabulary[at] == codes]] = 1 / np.sqrt(len(codes))
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list) -> tuple[list, list]:
        """(language, score) of each text; ``und`` and 0 without a letter."""
        lettered = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
        langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if not self.languages:
            return langs, scores
        for start in range(0, len(lettered), _BATCH):
            rows = lettered[start:start + _BATCH]
            outputs = presence([grams(texts[i]) for i in rows], self.vocabulary) @ self.weights
            best = outputs.argmax(axis=1)
            for i, k, output in zip(rows, best, outputs.max(axis=1)):
                langs[i] = self.languages[k]
                scores[i] = float(np.clip((1 + output) / 2, 0, 1))
        return langs, scores


def fit(samples: list[tuple[str, str]], landmarks: int = 48, ridge: float = 0.1) -> LanguageModel:
    """Kernel ridge regression on (language, text) samples.

    ``landmarks`` texts of each language carry the kernel. Outputs are trained
    towards 1 for a text's own language and -1 for others.
    """
    samples = [(lang, text) for lang, text in samples if _LETTER.search(text)]
    languages = sorted({lang for lang, _ in samples})
    found = [grams(text) for _, text in samples]
    taken, chosen = dict.fromkeys(languages, 0), []
    for i, (lang, _) in enumerate(samples):
        if taken[lang] < landmarks:
            taken[lang] += 1
            chosen.append(i)
    if not chosen:
        return LanguageModel([], np.zeros(0, np.uint32), np.zeros((0, 0), np.float32))
    vocabulary = np.unique(np.concatenate([found[i] for i in chosen]))
    marks = presence([found[i] for i in chosen], vocabulary)
    within = (marks @ marks.T).astype(float)
    across = np.concatenate([presence(found[i:i + _BATCH], vocabulary) @ marks.T
                             for i in range(0, len(found), _BATCH)]).astype(float)
    # Every language weighs the same, however many samples it has.
    labels = np.array([languages.index(lang) for lang, _ in samples])
    weight = (1 / np.bincount(labels))[labels][:, None]
    targets = np.where(labels[:, None] == np.arange(len(languages)), 1.0, -1.0)
    dual = np.linalg.solve(
        across.T @ (weight * across) + ridge / len(samples) * within
        + 1e-9 * np.eye(len(chosen)), across.T @ (weight * targets))
    return LanguageModel(languages, vocabulary, (marks.T @ dual).astype(np.float32))


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  per_language: int = 512, max_chars: int = 20_000) -> LanguageModel:
    """A model from a bounded sample of labelled texts.

    At most ``per_language`` distinct texts of each language, none longer than
    ``max_chars``, come to the driver. Scoring has no such bounds.
    """
    rows = labelled.where(F.col(lang).isNotNull() & (F.length(text) <= max_chars))
    keys = rows.select(F.col(lang).alias("label"), F.xxhash64(text).alias("key"))
    chosen = labelled_sample(keys, "label", "key", per_language)
    return fit(texts_of(rows, text, chosen, "label", "key"))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` (``und`` for a null text or one without letters) and ``score``.

    Repeated rows get equal results; columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, text, PREDICTION, lambda: shared.value.predict, keep)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    A document whose CRC-32 of its id leaves 1 when divided by 3 is held out
    from learning, so ``held_out`` rows measure the accuracy.
    """
    docs = documents(spark, tables_dir).withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify(docs, model, keep=["doc_id", "held_out"])


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which a language can be told, with ``lang`` filled in where it was null.

    Those without any letter go. If there are no labelled texts to learn
    languages from, all others stay as they are.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    given = docs.columns
    numbered = docs.select(*[quoted(c).alias(f"__{i}") for i, c in enumerate(given)],
                           F.col("text").alias("__text"))
    found = identify(numbered, model, "__text", keep=numbered.columns[:-1])
    known = {c: F.col(f"__{i}") for i, c in enumerate(given)}
    known["lang"] = F.coalesce(known["lang"], F.col("lang_pred"))
    return found.where(F.col("lang_pred") != UNDETERMINED).select(
        *[column.alias(c) for c, column in known.items()])
