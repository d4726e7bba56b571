"""Parquet tables: feed readers and a snapshot store for mutable tables.

Parquet has no transactions, so a mutable table is a directory of numbered
snapshots, ``<root>/<table>/v<n>/``. A write goes to the next number and is
visible once Spark's ``_SUCCESS`` marker exists; readers take the newest
complete snapshot. Appends add part files to the newest snapshot. One writer
per table is assumed (the job runs its steps in order).

A large table that changes little is merged on read instead: an upsert writes
only its own rows, as a numbered batch of changes ``<root>/<table>/c<n>/`` over
the snapshot. Readers put each key's newest change in the place of its stored
row, and ``compact`` writes the result as the next snapshot. Snapshots and
changes share their numbering, so a snapshot replaces all that came before it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloader.operators.dedup import latest_by


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


class Feeds:
    """Lazy access to the landed retail tables of one directory."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_feed(self.spark, self.dir, name)


_VERSION = re.compile(r"^([vc])(\d{6})$")
_BATCH = "__batch"
_KEY = "merge_key"  # column metadata that marks the keys of a batch of changes


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


class TableStore:
    """Named tables under one warehouse root, each a series of snapshots."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _listed(self, table: str, kinds: str = "vc") -> list[int]:
        """Numbers of snapshots (v) and changes (c) present, complete or not, newest first."""
        names = _list_dirs(self.spark, os.path.join(self.root, table))
        found = [m for m in map(_VERSION.match, names) if m and m.group(1) in kinds]
        return sorted((int(m.group(2)) for m in found), reverse=True)

    def _complete(self, table: str, kind: str, number: int) -> str | None:
        """The folder of a snapshot or batch, if its write has ended."""
        folder = os.path.join(self.root, table, f"{kind}{number:06d}")
        return folder if _exists(self.spark, os.path.join(folder, "_SUCCESS")) else None

    def _newest_complete(self, table: str) -> int | None:
        # Newest first: one marker check in the usual case, however many runs.
        return next((v for v in self._listed(table, "v") if self._complete(table, "v", v)), None)

    def changes(self, table: str) -> list[str]:
        """Folders of the batches of changes written since the newest snapshot, oldest first."""
        base = self._newest_complete(table) or 0
        found = [self._complete(table, "c", n) for n in self._listed(table, "c") if n > base]
        return [folder for folder in reversed(found) if folder]

    def exists(self, table: str) -> bool:
        return self._newest_complete(table) is not None

    def path(self, table: str) -> str | None:
        v = self._newest_complete(table)
        return os.path.join(self.root, table, f"v{v:06d}") if v is not None else None

    def read(self, table: str, schema: StructType | str | None = None,
             merge_schema: bool = False) -> DataFrame:
        """Newest snapshot; an empty typed DataFrame if absent and ``schema`` given.

        ``merge_schema`` is for append-only tables whose batches may add
        columns (older rows read NULL for them); it reads every file footer,
        so replaced tables, which have one schema, skip it.
        """
        p = self.path(table)
        if p is None:
            if schema is None:
                raise FileNotFoundError(f"table {table} does not exist under {self.root}")
            return self.spark.createDataFrame([], schema)
        base = self.spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(p)
        batches = self.changes(table)
        return self._merged(base, self.spark.read.parquet(*batches)) if batches else base

    def _merged(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """``base`` with each key's newest change in place of its row.

        Changes are few next to the base, which is therefore neither sorted nor,
        while Spark measures the changed keys as small, shuffled.
        """
        keys = [f.name for f in changes.schema if _KEY in f.metadata]
        key = "__key"
        newest = latest_by(changes.withColumn(key, F.struct(*keys)), key, [_BATCH])
        return (base.join(newest.select(*keys), keys, "left_anti").select(*base.columns)
                .unionByName(newest.drop(key, _BATCH)))

    def replace(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as the next snapshot (rows and schema replaced).

        The number follows every listed snapshot, complete or not, so a retry
        never writes into the folder of an interrupted attempt.
        """
        v = self._listed(table)
        nxt = (v[0] + 1) if v else 1
        target = os.path.join(self.root, table, f"v{nxt:06d}")
        df.write.mode("errorifexists").parquet(target)
        return target

    def upsert(self, table: str, df: DataFrame, keys: Sequence[str]) -> str:
        """Write ``df`` as a batch of changes: its rows replace those with equal ``keys``.

        Writes nothing but ``df``. Each key must occur once. An absent table is created.
        """
        if not self.exists(table):
            return self.replace(table, df)
        number = self._listed(table)[0] + 1
        marked = [F.col(c).alias(c, metadata={_KEY: True}) if c in keys else F.col(c)
                  for c in df.columns]
        target = os.path.join(self.root, table, f"c{number:06d}")
        df.select(*marked, F.lit(number).alias(_BATCH)).write.parquet(target)
        return target

    def compact(self, table: str, after: int = 0) -> bool:
        """Write the merged table as a snapshot if more than ``after`` batches wait; True if so."""
        if len(self.changes(table)) <= after:
            return False
        self.replace(table, self.read(table))
        return True

    def append(self, table: str, df: DataFrame) -> str:
        """Append ``df`` to the newest snapshot, creating the table if absent.

        Spark's append mode adds new uniquely named part files and never
        rewrites earlier ones; readers merge schemas across batches.
        """
        base = self.path(table)
        if base is None:
            return self.replace(table, df)
        df.write.mode("append").parquet(base)
        return base

    def create_if_absent(self, table: str, schema: StructType | str) -> bool:
        """Create an empty typed table unless one exists; True if created."""
        if self.exists(table):
            return False
        self.replace(table, self.spark.createDataFrame([], schema))
        return True

    def reset(self, tables: list[str]) -> list[str]:
        """Empty each existing table, keeping its schema; absent ones are skipped."""
        done = []
        for t in tables:
            if self.exists(t):
                df = self.read(t, merge_schema=True)
                self.replace(t, self.spark.createDataFrame([], df.schema))
                done.append(t)
        return done
