"""A corpus pipeline: from raw documents to token ids for training.

Each stage is written as Parquet and read again before the next one, so a
stage that loses an executor repeats only its own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloader.llm import byte_bpe, language, mixing, pseudonyms, simhash
from starloader.llm.texts import documents
from starloader.session import run_folder

STAGES = [
    ("identify languages", language.keep_identified),
    ("remove near-duplicates", simhash.keep_one_of_each),
    ("replace personal data", pseudonyms.pseudonymise_corpus),
    ("mix to target weights", mixing.thin_to_targets),
    ("encode as tokens", byte_bpe.encode_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's rows."""
    folder = run_folder(spark, "corpus")
    docs = documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
