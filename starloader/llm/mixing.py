"""Mixing a corpus to target weights when documents belong to domains only in part.

A classifier learned from a table of labels gives each document a probability
for every domain. Rates (how often a document is to be used) then solve a
least-squares problem: the expected tokens of every domain, summed over all
documents, should match the targets. Its gradient for a document depends only
on the document's probabilities and on one number per domain, so projected
gradient descent needs nothing but those sums from the cluster in each round,
and a rate is an expression over the probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.llm.texts import documents, labelled_sample, once, quoted
from starloader.session import materialize

WORDS = r"\p{L}+|[^\p{L}\s]+"
BEGINNINGS = (5, 7)
BUCKETS = 1 << 15
RIDGE = 3e-5
STEPS = 50
TARGETS = {"good": 0.92, "poor": 0.05, "toxic": 0.03}
ROUNDS = 30
CLOSE = 1e-3


def _with_features(docs: DataFrame, text: str, name: str, n_words: str) -> DataFrame:
    """Add ``name``, a unit vector of the hashed words that a text has, and their number.

    Words are runs of letters, in any language, or of other characters. Their
    beginnings, which inflected forms share, count too, and so does the share
    of distinct words. A null text counts as an empty one.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(quoted(text), F.lit(""))), F.lit(WORDS),
                                 F.lit(0))

    def described(found: Column) -> Column:
        features = once(F.array_distinct(found), lambda distinct: F.concat(
            distinct,
            *[F.transform(F.filter(distinct, lambda w: F.length(w) >= size), _beginning(size))
              for size in BEGINNINGS],
            F.array(F.concat(F.lit("distinct "), F.floor(
                10 * F.size(distinct) / F.greatest(F.size(found), F.lit(1))).cast("string")))))
        return F.struct(features.alias("features"), F.size(found).alias("n"))

    hashed = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="__words", outputCol="__hashed")
    unit = Normalizer(inputCol="__hashed", outputCol=name)
    found = docs.withColumn("__found", once(words, described)).withColumns(
        {"__words": F.col("__found.features"), n_words: F.col("__found.n")})
    return unit.transform(hashed.transform(found)).drop("__found", "__words", "__hashed")


def _beginning(size: int) -> Callable[[Column], Column]:
    return lambda word: F.concat(F.substring(word, 1, size), F.lit(" "))


@dataclass
class DomainModel:
    """Logistic regression over hashed words; without a classifier there is one domain."""

    domains: list[str]
    classifier: LogisticRegressionModel | None = None

    def with_posteriors(self, docs: DataFrame, text: str = "text", name: str = "posterior",
                        n_words: str = "n_words") -> DataFrame:
        """Add ``name``, the probability of each of ``domains``, as an array, and ``n_words``.

        Words never seen in learning are no evidence: a text of only such words
        gets about the domains' shares of all labelled documents.
        """
        if self.classifier is None:
            count = F.regexp_count(F.coalesce(quoted(text), F.lit("")), F.lit(WORDS))
            return docs.withColumns({name: F.array(F.lit(1.0)), n_words: count})
        found = self.classifier.transform(_with_features(docs, text, "__features", n_words))
        return (found.withColumn(name, vector_to_array("__probability"))
                .drop("__features", "__probability"))


def fit_domains(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                domain: str = "domain", per_domain: int = 2000) -> DomainModel:
    """Learn domains from a bounded sample: ``per_domain`` distinct texts of each.

    Samples are weighted so that each domain counts as often as it has labelled documents.
    """
    keyed = docs.select(doc_id, F.xxhash64(text).alias("key"))
    known = keyed.join(labels.where(F.col(domain).isNotNull())
                       .select(doc_id, F.col(domain).alias("label")), doc_id)
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    domains = sorted(sizes)
    if len(domains) < 2:
        return DomainModel(domains or ["unknown"])
    chosen = labelled_sample(known, "label", "key", per_domain)
    sample = (docs.select(F.xxhash64(text).alias("key"), F.col(text).alias("text"))
              .join(F.broadcast(chosen), "key").dropDuplicates(["label", "key"]))
    rows = materialize(_with_features(sample, "text", "__features", "__n").select("label", "__features"))
    taken = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    numbers = F.create_map(*[F.lit(x) for i, d in enumerate(domains) for x in (d, float(i))])
    weights = F.create_map(*[F.lit(x) for d in domains for x in (d, sizes[d] / taken[d])])
    learner = LogisticRegression(
        featuresCol="__features", labelCol="number", weightCol="weight", family="multinomial",
        regParam=RIDGE, standardization=False, maxIter=STEPS, probabilityCol="__probability",
        rawPredictionCol="", predictionCol="__prediction")
    model = learner.fit(rows.select("__features", numbers[F.col("label")].alias("number"),
                                    weights[F.col("label")].alias("weight"))
                        .coalesce(docs.sparkSession.sparkContext.defaultParallelism))
    return DomainModel(domains, model.setPredictionCol(""))


@dataclass
class Rates:
    """Document rates as the steps that led to them, one number per domain each.

    With ``spared``, the number of a domain, no document is repeated and those
    most likely of that domain keep rate 1: only others are thinned out.
    """

    steps: list[list[float]]
    spared: int | None = None

    def column(self, posterior: str = "posterior") -> Column:
        """The rate of a document: from 1, each step moves it and the bounds pull it back."""
        if not self.steps:
            return F.lit(1.0)
        steps = F.array(*[F.array(*[F.lit(g) for g in step]) for step in self.steps])

        def rate(p: Column) -> Column:
            def moved(r: Column, step: Column) -> Column:
                new = r - sum((p[k] * step[k] for k in range(len(self.steps[0]))), F.lit(0.0))
                new = F.greatest(F.lit(0.0), new)
                return new if self.spared is None else F.least(F.lit(1.0), new)

            found = F.aggregate(steps, F.lit(1.0), moved)
            return found if self.spared is None else F.when(
                p[self.spared] >= F.array_max(p), 1.0).otherwise(found)

        return once(F.col(posterior), rate)


def fit_rates(rows: DataFrame, wanted: np.ndarray, posterior: str = "posterior",
              tokens: str = "n_tokens", spared: int | None = None) -> Rates:
    """Nonnegative rates whose expected tokens per domain come closest to ``wanted``.

    Misses are weighed by the inverse of the domains' token products, which
    makes a step of 1 safe and, as long as no bound interferes, sufficient.
    """
    n = len(wanted)
    p = [F.col(posterior)[k] for k in range(n)]
    products = rows.agg(*[F.coalesce(F.sum(F.col(tokens) * p[i] * p[j]), F.lit(0.0))
                          for i in range(n) for j in range(n)]).first()
    metric = np.array(products, float).reshape(n, n)
    inverse = np.linalg.pinv(metric + 1e-9 * (np.trace(metric) + 1) * np.eye(n))
    rates, last = Rates([], spared), np.inf
    for _ in range(ROUNDS):
        sums = rows.withColumn("__rate", rates.column(posterior)).agg(*[
            F.coalesce(F.sum(F.col(tokens) * F.col("__rate") * x), F.lit(0.0)) for x in p]).first()
        miss = np.array(sums, float) - wanted
        error = float(miss @ inverse @ miss)
        if np.abs(miss).max() <= CLOSE * max(1.0, wanted.sum()) / n or error > 0.999 * last:
            break
        rates.steps.append((inverse @ miss).tolist())
        last = error
    return rates


def quality_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, domain) of labelled documents: toxic, else poor or good."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic")
                         .when(F.col("quality") == 0, "poor")
                         .when(F.col("quality") == 1, "good").alias("domain"))


def _measured(docs: DataFrame, model: DomainModel, posterior: str = "posterior",
              n_tokens: str = "n_tokens") -> DataFrame:
    """``docs`` with posteriors and about the number of tokens that each text makes.

    Words and runs of marks make two tokens each. Where they are not set apart,
    as in Japanese, every four bytes make one.
    """
    found = model.with_posteriors(docs, name=posterior, n_words="__n_words")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) / 4
    return (found.withColumn(n_tokens, F.greatest(2.0 * F.col("__n_words"), size))
            .drop("__n_words"))


def _weights(model: DomainModel, targets: Mapping[str, float]) -> np.ndarray:
    weights = np.array([targets.get(d, 0.0) for d in model.domains])
    return weights / weights.sum() if weights.sum() else np.ones(len(weights)) / len(weights)


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's domain probabilities and the rate at which to use it.

    Rates keep the corpus's number of tokens and bring its domains to ``TARGETS``.
    """
    docs = documents(spark, tables_dir)
    model = fit_domains(docs, quality_domains(spark, tables_dir))
    rows = materialize(_measured(docs, model).select("doc_id", "n_tokens", "posterior"))
    total = rows.agg(F.coalesce(F.sum("n_tokens"), F.lit(0.0))).first()[0]
    rates = fit_rates(rows, total * _weights(model, TARGETS))
    return rows.withColumn("rate", rates.column())


def thin_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Thin out poor and toxic documents until the domains have their target weights.

    Documents that are most likely good all stay, once. Of the others, each
    stays with the probability of its rate, decided by a hash of its text.
    """
    model = fit_domains(docs, quality_domains(spark, tables_dir))
    weights = _weights(model, TARGETS)
    good = model.domains.index("good") if "good" in model.domains else 0
    posterior, tokens = "__posterior", "__n_tokens"
    rows = materialize(_measured(docs, model, posterior, tokens))
    kept = rows.agg(F.coalesce(F.sum(F.col(tokens) * F.col(posterior)[good]), F.lit(0.0))).first()[0]
    rates = fit_rates(rows, kept / max(weights[good], 1e-9) * weights, posterior, tokens, good)
    chance = F.pmod(F.xxhash64("text", F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    return rows.where(chance < rates.column(posterior)).select(*map(quoted, docs.columns))
