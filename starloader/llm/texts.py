"""Shared plumbing of the text operators: columns computed from whole texts in
Arrow batches, and bounded samples of labelled texts to fit models on."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Texts are handed to a scorer in slices of about this many characters, so a
# task's memory follows the slice (or one longer text), not the Arrow batch.
SLICE_CHARS = 4_000_000

# Rows of an Arrow batch whose texts are Python strings at the same time.
SLICE_ROWS = 1_000

Scorer = Callable[[list], Sequence[Sequence]]


def documents(spark, tables_dir: str) -> DataFrame:
    """The corpus table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def quoted(name: str):
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def once(value, use: Callable):
    """The expression ``use(value)`` with ``value`` evaluated once, wherever it ends up."""
    return F.transform(F.array(value), use)[0]


def slices(texts: list) -> Iterator[tuple[int, int]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= SLICE_CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def with_text_columns(df: DataFrame, text: str, fields: T.StructType,
                      make_scorer: Callable[[], Scorer],
                      keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` (or its columns ``keep``) plus ``fields`` computed from each row's text.

    ``make_scorer`` runs once per task and returns a function from a list of
    texts (None for null) to one sequence of values per new field. Rows are
    neither moved nor reordered. A new field replaces a column of its name.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c not in fields.names]
    source = df.select(*[quoted(c).alias(f"c{i}") for i, c in enumerate(kept)],
                       quoted(text).alias("text"))
    types = [to_arrow_type(f.dataType) for f in fields]
    names = [*kept, *fields.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = None
        for batch in (whole.slice(at, SLICE_ROWS) for whole in batches
                      for at in range(0, whole.num_rows, SLICE_ROWS)):
            scorer = scorer or make_scorer()
            texts = batch.column(len(kept)).to_pylist()
            for start, end in slices(texts):
                found = scorer(texts[start:end])
                rows = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:len(kept)],
                     *(pa.array(v, type=t) for v, t in zip(found, types))], names=names)

    schema = T.StructType([*(T.StructField(c, f.dataType) for c, f in
                             zip(kept, source.schema.fields)), *fields.fields])
    return source.mapInArrow(run, schema)


def labelled_sample(labelled: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """At most ``per_label`` distinct text keys of each label, spread by hash.

    ``key`` is a 64-bit hash of a text. Keys fall into ``per_label`` buckets and
    each bucket gives its smallest, so copies count once and one aggregation
    with map-side combining suffices. Returns (label, key).
    """
    return (labelled.where(F.col(label).isNotNull() & F.col(key).isNotNull())
            .groupBy(label, F.pmod(key, F.lit(per_label)).alias("__bucket"))
            .agg(F.min(key).alias(key)).drop("__bucket"))


def texts_of(docs: DataFrame, text: str, chosen: DataFrame, label: str, key: str) -> list:
    """The texts behind sampled keys, as (label, text) rows on the driver.

    ``chosen`` comes from :func:`labelled_sample`, so its size is bounded by the
    sample, and copies of a chosen text are dropped before they leave the executors.
    """
    hashed = docs.select(quoted(text).alias("text"), F.xxhash64(quoted(text)).alias(key))
    rows = (hashed.join(F.broadcast(chosen), key).dropDuplicates([label, key])
            .select(label, "text", key).collect())
    return [(r[0], r[1]) for r in sorted(rows, key=lambda r: (str(r[0]), r[2]))]
