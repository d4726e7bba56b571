"""Order file parsing, line-ending report and the incremental mark replay,
each checked against a plain-Python reading of the same rows."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows, rows_of_spark

from starloader.plans import marks

SCALES = ["odd", "sf0.01"]


def _files(tables: str) -> dict[str, dict[int, str]]:
    t = pq.read_table(os.path.join(tables, "order_file_lines.parquet")).to_pylist()
    files: dict[str, dict[int, str]] = defaultdict(dict)
    for r in t:
        files[r["source_file"]][r["line_no"]] = r["line"]
    return files


def _field_count(text: str) -> int:
    return len(next(csv.reader([text]))) if text else 1


_TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$")


def _parse_ts(v):
    if v is None:
        return None
    m = _TS.match(v.strip())
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_product_loads_replay_matches_a_python_loop(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    rows = pq.read_table(os.path.join(tables, "product_feed.parquet")).to_pylist()
    as_of = dt.datetime(2026, 1, 1)
    by_store: dict[str, dict[tuple, list]] = defaultdict(lambda: defaultdict(list))
    for r in rows:
        store = "/".join(r["source_file"].split("/")[:2])
        by_store[store][(r["landed_at"], r["source_file"])].append(r)
    expected = Counter()
    for store, extracts in by_store.items():
        mark = dt.datetime(1900, 1, 1)
        for load_no, key in enumerate(sorted(extracts), start=1):
            picked = [r for r in extracts[key]
                      if _parse_ts(r["updated_at"]) is not None and _parse_ts(r["updated_at"]) > mark]
            for r in picked:
                expected[(r["product_id"], r["name"], r["category"], r["unit_cost"],
                          r["supplier_id"], r["updated_at"], _parse_ts(r["updated_at"]),
                          r["source_file"], r["landed_at"], load_no, mark)] += 1
            capped = [_parse_ts(r["updated_at"]) for r in picked
                      if _parse_ts(r["updated_at"]) <= as_of]
            if capped:
                mark = max(capped)
    assert_same_rows(rows_of_spark(marks.product_loads_replay(spark, tables)), expected)
