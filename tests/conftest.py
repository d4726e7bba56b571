"""Shared fixtures: one local Spark session and DuckDB views over test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")

FEEDS = ["order_feed", "order_file_lines", "customer_feed", "customer_updates", "product_feed",
         "run_log", "step_log", "mark_log"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="starloader-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    from starloader.session import builder

    s = (builder("local[4]", shuffle_partitions=8)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.driver.memory", "4g")
         .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows: Counter, sql_rows: Counter, limit: int = 5) -> None:
    """Equal multisets of rows; doubles may differ in the last bits of precision."""
    only_spark = list((spark_rows - sql_rows).elements())
    only_sql = list((sql_rows - spark_rows).elements())
    for row in list(only_spark):
        match = next((r for r in only_sql if _close(row, r)), None)
        if match is not None:
            only_spark.remove(row)
            only_sql.remove(match)
    if only_spark or only_sql:
        raise AssertionError(
            f"{sum(spark_rows.values())} Spark rows vs {sum(sql_rows.values())} SQL rows\n"
            f"only in Spark: {only_spark[:limit]}\nonly in SQL: {only_sql[:limit]}")
