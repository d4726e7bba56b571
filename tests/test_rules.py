"""Parsers and row rules on small made-up rows, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloader.functions.parsing import (parse_date, parse_decimal, parse_int, parse_mark,
                                          parse_timestamp_t)
from starloader.plans import silver as S


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_date_is_strict(spark):
    got = _one(spark, parse_date, ["2024-02-29", " 2025-06-01 ", "2025-02-30", "2025-6-1",
                                   "20250704", "07-11-2025", "yesterday", None, ""])
    assert got == [dt.date(2024, 2, 29), dt.date(2025, 6, 1)] + [None] * 7


def test_parse_int(spark):
    got = _one(spark, parse_int, ["3", " 2 ", "-1", "+4", "1.0", "1,000", "3 pcs", "NaN",
                                  "99999999999", None])
    assert got == [3, 2, -1, 4, None, None, None, None, None, None]


def test_parse_decimal_plain_only(spark):
    got = _one(spark, parse_decimal, ["19.99", " -4.5 ", "12.345", ".5", "1e3", "$19.99",
                                      "12,50", "1.2.3", "N/A", "--", None])
    assert got == [Decimal("19.99"), Decimal("-4.5"), Decimal("12.345"), Decimal("0.5")] + \
        [None] * 7


def test_timestamp_and_mark_parsers(spark):
    vals = ["2025-01-01T10:00:00", "2025-01-01 10:00:00", "2025-02-30T10:00:00",
            "2025-01-01T24:00:00", "None", None]
    assert _one(spark, parse_timestamp_t, vals) == [dt.datetime(2025, 1, 1, 10), None, None,
                                                    None, None, None]
    assert _one(spark, parse_mark, vals) == [dt.datetime(2025, 1, 1, 10),
                                             dt.datetime(2025, 1, 1, 10), None, None, None, None]


ORDER = ("order_id string, customer_id string, product_id string, order_date string, "
         "quantity string, unit_price string, status string, discount_code string, "
         "source_file string, file_line int, landed_at timestamp_ntz")
T = dt.datetime(2025, 5, 1)


def _order(**kw):
    base = dict(order_id="O1", customer_id="C1", product_id="P1", order_date="2025-01-01",
                quantity="2", unit_price="1.005", status="shipped", discount_code=None,
                source_file="f.csv", file_line=2, landed_at=T)
    base.update(kw)
    return tuple(base.values())


def test_order_rules_in_order_and_several_per_row(spark):
    # Made-up order rows, one per case.
    rows = [
        _order(),
        _order(order_id="O2", quantity="0", unit_price="-1", status="Shipped "),
        _order(order_id="O3", customer_id=None, order_date="2026-01-02", quantity="x"),
        _order(order_id="O4", order_date=None, unit_price=None, quantity=None, status=None),
        _order(order_id="O5", order_date="2025-13-01", unit_price="0"),
    ]
    tagged = S.silver_orders(spark.createDataFrame(rows, ORDER))
    got = {r.order_id: (r.quarantine_reason, r.total_amount) for r in tagged.collect()}
    assert got["O1"] == ("", Decimal("2.01"))  # 2 * 1.005 rounds half up
    assert got["O2"][0] == "invalid_quantity; negative_unit_price; invalid_status"
    assert got["O3"][0] == "missing_customer_id; future_order_date; malformed_quantity"
    assert got["O4"] == ("missing_order_date", None)
    assert got["O5"][0] == "malformed_order_date"


def test_dedup_keeps_latest_and_each_null_key_content_once(spark):
    rows = [
        _order(status="pending", landed_at=T),
        _order(status="shipped", landed_at=T, source_file="g.csv"),
        _order(status="delivered", landed_at=T - dt.timedelta(days=1)),
        _order(order_id=None, status="pending"),
        _order(order_id=None, status="pending", file_line=9),
        _order(order_id=None, status="shipped"),
        _order(order_id="o1"),
    ]
    got = S.latest_orders(spark.createDataFrame(rows, ORDER)).collect()
    by_id = {}
    for r in got:
        by_id.setdefault(r.order_id, []).append(r)
    assert [r.status for r in by_id["O1"]] == ["shipped"]
    assert sorted(r.status for r in by_id[None]) == ["pending", "shipped"]
    assert [r.file_line for r in by_id[None] if r.status == "pending"] == [9]
    assert len(by_id["o1"]) == 1


CUSTOMER = ("customer_id string, first_name string, last_name string, email string, "
            "address struct<city:string,country:string>, signup_date string, tier string, "
            "phone string, source_file string, record_no int, landed_at timestamp_ntz")


@pytest.mark.parametrize("email,ok", [
    ("a.b-c_d@shop.example", True), ("a@b.co\n", True), ("a+b@c.de", False),
    ("jürgen@x.de", False), ("a@b", False), ("a@b.co\n\n", False), ("a@@b.co", False),
    ("", False), (None, True)])
def test_email_rule(spark, email, ok):
    # Made-up customer record.
    row = ("C1", "F", "L", email, ("Paris", "FR"), "2020-01-01", "gold", None, "c.json", 1, T)
    reason = S.silver_customers(spark.createDataFrame([row], CUSTOMER)).first().quarantine_reason
    assert (reason == "") == ok, reason


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["O1", "O2", None]),
                          st.sampled_from(["pending", "shipped", "bogus", None]),
                          st.integers(0, 3)), min_size=1, max_size=12))
def test_valid_plus_quarantined_is_deduplicated_and_order_free(spark, items):
    rows = [_order(order_id=o, status=s, landed_at=T + dt.timedelta(days=d), file_line=i)
            for i, (o, s, d) in enumerate(items)]
    a = S.silver_orders(spark.createDataFrame(rows, ORDER)).collect()
    b = S.silver_orders(spark.createDataFrame(list(reversed(rows)), ORDER)).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    kept = S.latest_orders(spark.createDataFrame(rows, ORDER)).count()
    assert len(a) == kept
