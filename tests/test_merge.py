"""Upserts and type-2 history: unit cases and replays checked against loops."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from conftest import assert_same_rows, rows_of_spark
from pyspark.sql import functions as F

from starloader.operators.merge import (AsOfError, DuplicateKeyError, assert_unique_keys,
                                        check_as_of, fact_upsert, scd2_apply, scd2_initial,
                                        upsert)
from starloader.plans import gold as G
from starloader.plans import silver as S
from starloader.sources.tables import Feeds

T0, T1, T2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)
DIM = ("id string, a string, b string, extra string, effective_from timestamp_ntz, "
       "effective_to timestamp_ntz, is_current boolean")
SRC = "id string, a string, b string, extra string"


def test_scd2_apply_cases(spark):
    # Made-up rows: one key per case.
    src0 = spark.createDataFrame([("same", "x", "y", "e"), ("chg", "x", None, "e"),
                                  ("gone", "x", "y", "e"), ("sig", "x", "y", "e"),
                                  ("back", "x", "y", "e")], SRC)
    d1 = scd2_initial(src0, ["id", "a", "b", "extra"], T0)
    src1 = spark.createDataFrame([("same", "x", "y", "e"), ("chg", "x", "now", "e"),
                                  ("sig", "x", "y", "other"), ("new", "n", None, "e"),
                                  ("back", "z", "y", "e")], SRC)
    d2 = scd2_apply(d1, src1, ["id"], ["a", "b"], ["extra"], T1)
    src2 = spark.createDataFrame([("back", "x", "y", "e")], SRC)
    d3 = scd2_apply(d2, src2, ["id"], ["a", "b"], ["extra"], T2)
    got = {(r.id, r.a, r.b, r.extra, r.effective_from, r.effective_to, r.is_current)
           for r in d3.collect()}
    assert got == {
        ("same", "x", "y", "e", T0, None, True),
        ("chg", "x", None, "e", T0, T1, False),
        ("chg", "x", "now", "e", T1, None, True),
        ("gone", "x", "y", "e", T0, None, True),
        ("sig", "x", "y", "e", T0, None, True),
        ("new", "n", None, "e", T1, None, True),
        ("back", "x", "y", "e", T0, T1, False),
        ("back", "z", "y", "e", T1, T2, False),
        ("back", "x", "y", "e", T2, None, True),
    }


def test_scd2_apply_same_as_of_twice_changes_nothing(spark):
    src = spark.createDataFrame([("k", "x", None, "e")], SRC)
    d1 = scd2_initial(src, ["id", "a", "b", "extra"], T0)
    d2 = scd2_apply(d1, src, ["id"], ["a", "b"], ["extra"], T0)
    assert rows_of_spark(d1) == rows_of_spark(d2)


def test_check_as_of_rejects_earlier(spark):
    d = scd2_initial(spark.createDataFrame([("k", "x", "y", "e")], SRC),
                     ["id", "a", "b", "extra"], T1)
    check_as_of(d, T1)
    with pytest.raises(AsOfError):
        check_as_of(d, T0)


def test_duplicate_source_keys_rejected(spark):
    df = spark.createDataFrame([("k", "1", "2", "3"), ("k", "1", "2", "4")], SRC)
    with pytest.raises(DuplicateKeyError):
        assert_unique_keys(df, ["id"])


def test_upsert_overwrites_with_nulls_inserts_and_keeps(spark):
    target = spark.createDataFrame([("k1", "a", "b"), ("k2", "a", "b")], "id string, x string, y string")
    source = spark.createDataFrame([("k1", None, "z"), ("k3", "c", "d")], "id string, x string, y string")
    got = {tuple(r) for r in upsert(target, source, ["id"]).collect()}
    assert got == {("k1", None, "z"), ("k2", "a", "b"), ("k3", "c", "d")}
    partial = {tuple(r) for r in upsert(target, source, ["id"], ["y"]).collect()}
    assert partial == {("k1", "a", "z"), ("k2", "a", "b"), ("k3", None, "d")}


def test_fact_upsert_never_deletes_and_is_idempotent(spark):
    target = spark.createDataFrame([("o1", 1), ("o2", 2)], "order_id string, v int")
    source = spark.createDataFrame([("o2", 20), ("o3", 3)], "order_id string, v int")
    once = fact_upsert(target, source, ["order_id"])
    assert {tuple(r) for r in once.collect()} == {("o1", 1), ("o2", 20), ("o3", 3)}
    assert rows_of_spark(fact_upsert(once, source, ["order_id"])) == rows_of_spark(once)


def _loads(df):
    return sorted(r[0] for r in df.select("landed_at").distinct().collect())


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_customer_history_replay_equals_loop_of_loads(spark, data_root, scale):
    feed = Feeds(spark, os.path.join(data_root, scale)).customer_feed.cache()
    dim = None
    for t in _loads(feed):
        src = S.valid(S.silver_customers(feed.where(F.col("landed_at") <= F.lit(t)), t)) \
            .select("customer_id", *S.CUSTOMER_TRACKED, "signup_date")
        if dim is None:
            dim = scd2_initial(src, ["customer_id", *S.CUSTOMER_TRACKED, "signup_date"], t)
        else:
            dim = scd2_apply(dim, src, ["customer_id"], S.CUSTOMER_TRACKED, ["signup_date"], t)
        dim = dim.cache()
        dim.count()
    assert_same_rows(rows_of_spark(G.gold_dim_customer(feed)),
                     rows_of_spark(dim.select(*G.DIM_CUSTOMER_COLUMNS)))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_product_dimension_replay_equals_loop_of_upserts(spark, data_root, scale):
    feed = Feeds(spark, os.path.join(data_root, scale)).product_feed.cache()
    dim = spark.createDataFrame([], "product_id string, name string, category string, "
                                    "unit_cost decimal(18,4), supplier_id string, "
                                    "updated_at timestamp_ntz")
    for t in _loads(feed):
        src = S.valid(S.silver_products(feed.where(F.col("landed_at") <= F.lit(t)))) \
            .select(*G.DIM_PRODUCT_COLUMNS)
        dim = upsert(dim, src, ["product_id"]).cache()
        dim.count()
    assert_same_rows(rows_of_spark(G.gold_dim_product(feed)), rows_of_spark(dim))


def test_key_set_joins(spark):
    from starloader.operators.merge import changed_keys, new_keys, rows_for_keys
    cur = spark.createDataFrame([("k1", "a", None), ("k2", "b", "x")], "id string, a string, b string")
    src = spark.createDataFrame([("k1", "a", "y"), ("k2", "b", "x"), ("k3", "c", None)],
                                "id string, a string, b string")
    assert {r.id for r in new_keys(src, cur, ["id"]).collect()} == {"k3"}
    ch = changed_keys(src, cur, ["id"], ["a", "b"])
    assert {r.id for r in ch.collect()} == {"k1"}
    assert {r.id for r in rows_for_keys(src, ch, ["id"]).collect()} == {"k1"}


def test_flatten_nested_fields(spark):
    from starloader.operators.quality import flatten
    df = spark.createDataFrame([("c1", ("Paris", "FR"))],
                               "id string, address struct<city:string,country:string>")
    out = flatten(df, ["address.city", "address.country"])
    assert out.columns == ["id", "city", "country"] and tuple(out.first()) == ("c1", "Paris", "FR")


STATE = ("id string, a string, b string, extra string, t timestamp_ntz")


@settings(max_examples=12, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]),
                                   st.sampled_from(["x", "y", None]),
                                   st.sampled_from(["p", None]),
                                   st.sampled_from(["e1", "e2"])),
                         max_size=3, unique_by=lambda r: r[0]),
                min_size=1, max_size=4))
def test_type2_replay_equals_loop_for_random_loads(spark, loads):
    # Made-up loads: each is the set of present keys with their values.
    from starloader.operators.merge import scd2_replay
    from starloader.plans.history import scd2_violations
    times = [dt.datetime(2025, 1, 1) + dt.timedelta(days=i) for i in range(len(loads))]
    dim = spark.createDataFrame([], DIM)
    for t, rows in zip(times, loads):
        src = spark.createDataFrame(rows, SRC) if rows else spark.createDataFrame([], SRC)
        dim = scd2_apply(dim, src, ["id"], ["a", "b"], ["extra"], t)
    states = spark.createDataFrame([(*r, t) for t, rows in zip(times, loads) for r in rows],
                                   STATE)
    replay = scd2_replay(states, ["id"], ["a", "b"], ["extra"], "t")
    cols = ["id", "a", "b", "extra", "effective_from", "effective_to", "is_current"]
    assert rows_of_spark(replay.select(*cols)) == rows_of_spark(dim.select(*cols))
    assert scd2_violations(dim, ["id"], ["a", "b"]).count() == 0


@settings(max_examples=12, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]),
                                   st.sampled_from(["x", "y", None]),
                                   st.sampled_from(["p", None])),
                         max_size=3, unique_by=lambda r: r[0]),
                min_size=1, max_size=4))
def test_type1_replay_equals_loop_for_random_loads(spark, loads):
    # Made-up loads: each is the set of present keys with their values.
    from starloader.operators.merge import scd1_replay
    schema = "id string, a string, b string"
    times = [dt.datetime(2025, 1, 1) + dt.timedelta(days=i) for i in range(len(loads))]
    dim = spark.createDataFrame([], schema)
    for rows in loads:
        dim = upsert(dim, spark.createDataFrame(rows, schema), ["id"])
    states = spark.createDataFrame([(*r, t) for t, rows in zip(times, loads) for r in rows],
                                   schema + ", t timestamp_ntz")
    replay = scd1_replay(states, ["id"], "t").select("id", "a", "b")
    assert rows_of_spark(replay) == rows_of_spark(dim)
    again = upsert(dim, spark.createDataFrame(loads[-1], schema), ["id"])
    assert rows_of_spark(again) == rows_of_spark(dim)  # a repeated load changes nothing
