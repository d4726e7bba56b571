"""Streams that wait: the same results however the rows arrive, with restarts between."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest

from starloader.streaming import timed

START = datetime(2025, 3, 1)
ORDERS = "order_id string, customer_id string, status string, source_file string, " \
         "file_line int, landed_at timestamp_ntz"


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def land(spark, rows, schema, folder) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def order(hours, order_id="a", status="pending", customer="c", store="s1", line=2):
    # Made-up order rows.
    return order_id, customer, status, f"orders/{store}/f{hours}.csv", line, at(hours)


@pytest.fixture
def base():
    return tempfile.mkdtemp(prefix="timed-")


def test_a_pause_of_exactly_the_gap_does_not_end_a_session(spark, base):
    tables = os.path.join(base, "tables")
    land(spark, [order(0), order(36)], ORDERS, os.path.join(tables, "order_feed.parquet"))
    assert [tuple(r) for r in timed.stream_delivery_sessions(spark, tables).collect()] == [
        ("s1", at(0), at(36), 2, 2)]


def test_overdue_periods():
    rows = [(0, "", "pending"), (3, "", "pending"), (9, "", "shipped"), (10, "", "pending")]
    assert timed.overdue(rows, None, False, 5, 12) == ([0], 10, False)
    assert timed.overdue([], 10, False, 5, 15) == ([10], 10, True)
    assert timed.overdue([(15, "", "shipped")], 10, False, 5, 20) == ([], None, False)
