"""Landing-folder readers: JSON array snapshots and CSV files whose headers drift.

One multi-file CSV read maps columns by position, so files with reordered or
different headers would silently misalign. ``read_csv_drifting`` first reads the
files' headers alone and checks each against the contract (after a union, a
missing column would look like NULLs). Then it reads all files in one pass, by
position, and gives each record the names of its own file's header.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.functions.csvtext import raw_fields, unquote
from starloader.functions.parsing import ntz
from starloader.session import materialize
from starloader.sources.headers import FirstLines

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """A landed file lacks required columns; names the files and the columns."""


def with_source_file(df: DataFrame, name: str = "source_file") -> DataFrame:
    """Record each row's file of origin."""
    return df.withColumn(name, F.col("_metadata.file_path"))


def with_lineage(df: DataFrame, run_id: str, ingestion_ts) -> DataFrame:
    """Stamp one run id and one load time on every row of a load."""
    return df.withColumns({"run_id": F.lit(run_id), "ingestion_ts": ntz(ingestion_ts)})


def read_json_array(spark: SparkSession, path: str, pattern: str | None = None,
                    schema=None) -> DataFrame:
    """Records of JSON files that each hold one array of (nested) objects.

    Without ``schema`` the reader infers it; JSON inference keeps dates as
    text and orders fields by name.
    """
    r = spark.read.option("multiLine", "true").option("recursiveFileLookup", "false")
    if pattern:
        r = r.option("pathGlobFilter", pattern)
    if schema is not None:
        r = r.schema(schema)
    return with_source_file(r.json(path))


def _plain_path(path: Column) -> Column:
    """A path without scheme and authority, as different readers write them differently."""
    return F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?/*", "/")


def file_headers(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """(file, names) per file matching ``pattern`` directly in ``folder``: its header's fields."""
    spark.dataSource.register(FirstLines)
    lines = spark.read.format("first_lines").option("pattern", pattern).load(folder)
    fields = F.transform(raw_fields(F.col("line")), unquote)
    return lines.select(_plain_path(F.col("path")).alias("file"), fields.alias("names"))


def _named(items: DataFrame) -> str:
    """``file: column, column`` for up to twenty files, for a message."""
    rows = items.orderBy("file").limit(20).collect()
    return "; ".join(f"{r.file}: {', '.join(r[1])}" for r in rows)


def read_csv_drifting(spark: SparkSession, folder: str, pattern: str,
                      required: Sequence[str], reject_files: bool = False,
                      multi_line: bool = False) -> DataFrame:
    """All CSV files matching ``pattern`` in ``folder``, aligned by column name.

    Raises ``MissingColumnsError`` naming files and the columns they lack, or with
    ``reject_files`` leaves those files out whole and logs them; logs a warning
    for extra columns. Values stay text, so one malformed value does not fail a
    load; empty fields are NULL. ``multi_line`` allows line breaks within quotes,
    and then one task reads each file. Returns the required columns, then all
    others that occur, with NULL where a file lacks one, and ``source_file``.
    """
    headers = materialize(file_headers(spark, folder, pattern))
    wanted = F.array(*map(F.lit, required))
    checked = headers.select("file", F.array_except(wanted, "names").alias("missing"),
                             F.array_except("names", wanted).alias("extra"))
    lacking = checked.where(F.size("missing") > 0).select("file", "missing")
    missing = _named(lacking)
    if missing and not reject_files:
        raise MissingColumnsError(f"files lack required columns: {missing}")
    if missing:
        log.warning("rejected files lacking required columns: %s", missing)
    accepted = headers.join(lacking, "file", "left_anti")
    extra = _named(checked.where((F.size("missing") == 0) & (F.size("extra") > 0))
                   .select("file", "extra"))
    if extra:
        log.warning("unexpected columns: %s", extra)

    # One row per distinct column name, and the widest header.
    others = sorted(r[0] for r in accepted.select(F.explode("names")).distinct().collect()
                    if r[0] and r[0] not in required)
    width = headers.agg(F.max(F.size("names"))).first()[0]
    if not width:
        return spark.createDataFrame(
            [], ", ".join(f"`{c}` string" for c in required) + ", source_file string")
    fields = [f"_c{i}" for i in range(width)]
    records = with_source_file(
        spark.read.schema(", ".join(f"{c} string" for c in fields)).option("header", "true")
        .option("escape", '"').option("multiLine", str(multi_line).lower())
        .option("pathGlobFilter", pattern).csv(folder))
    # Spark writes paths as URIs; a plus sign is not a blank there.
    file = _plain_path(F.url_decode(F.replace(F.col("source_file"), F.lit("+"), F.lit("%2B"))))
    named = records.withColumn("file", file).join(accepted, "file")
    values = F.array(*fields)

    def value(name: str) -> Column:
        at = F.array_position("names", F.lit(name)).cast("int")
        return F.nullif(F.when(at > 0, F.get(values, at - 1)), F.lit("")).alias(name)

    return named.select(*[value(c) for c in [*required, *others]], "source_file")
