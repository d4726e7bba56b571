"""Jobs on made-up rows, with the results written out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starloader.operators.ranking import global_row_number
from starloader.operators.temporal import asof_join, overlap_join
from starloader.plans import audit, corrections, feed_quality, history, pipeline, reach
from starloader.sources.tables import TableStore

HEADER = "order_id,customer_id,product_id,order_date,quantity,unit_price,status"


def _day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, n)


def test_product_cost_history_counts_extracts(spark):
    schema = ("product_id string, name string, category string, supplier_id string, "
              "unit_cost string, updated_at string, source_file string, landed_at timestamp_ntz")
    costs = [(1, "5.0"), (1, "5.0"), (2, "5.00"), (3, "6"), (4, "5"), (4, "x")]
    rows = [("P", "n", "c", "s", cost, None, f"f{d}", _day(d)) for d, cost in costs]
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/product_feed.parquet")
    got = [(float(r.unit_cost), r.first_seen.day, r.last_seen.day, r.extracts) for r in
           feed_quality.product_cost_history(spark, folder).orderBy("first_seen").collect()]
    assert got == [(5.0, 1, 2, 2), (6.0, 3, 3, 1), (5.0, 4, 4, 1)]


def test_a_renamed_snapshot_is_not_a_new_one(spark):
    schema = ("customer_id string, first_name string, last_name string, email string, "
              "address struct<city: string, country: string>, signup_date string, tier string, "
              "phone string, source_file string, record_no int, landed_at timestamp_ntz")

    def row(tier: str, file: str, day: int):
        return ("C", "A", "B", "a@b.org", ("X", "FR"), "2024-01-01", tier, None, file, 1, _day(day))

    folder = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame([row("silver", "1.json", 1), row("gold", "2.json", 2),
                           row("gold", "3.json", 3)], schema) \
        .write.parquet(f"{folder}/customer_feed.parquet")
    got = history.customer_changes_between_snapshots(spark, folder).collect()
    assert [tuple(r) for r in got] == [("C", "changed", "tier")]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_global_ranks_are_complete(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(0, 3_000_000, 1, 8).select(
            F.xxhash64("id").alias("k"), "id", (F.col("id") % 7).alias("other"))
        ranked = global_row_number(rows, [F.col("k"), F.col("id")])
        found = ranked.agg(F.countDistinct("row_number"), F.min("row_number"),
                           F.max("row_number")).first()
        assert tuple(found) == (3_000_000, 1, 3_000_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_a_repeated_run_opens_no_versions(spark, data_root):
    store = tempfile.mkdtemp(prefix="warehouse-")
    for run in ("r1", "r2"):
        job = pipeline.StarJob(spark, os.path.join(data_root, "sf0.001"), store, run_id=run)
        job.run()
    steps = {(r.run_id, r.step_name): r for r in job.store.read(audit.STEPS_TABLE).collect()}
    assert steps["r2", "gold_dim_customer"].row_count_out == 0
    assert steps["r2", "gold_dim_customer"].row_count_in == job.store.read(
        "silver_customers").count()
    assert steps["r2", "gold_fact_orders"].row_count_in == job.store.read("silver_orders").count()


def test_change_feed_follows_corrections(spark):
    schema = ("order_id string, customer_id string, product_id string, order_date string, "
              "quantity string, unit_price string, status string, discount_code string, "
              "source_file string, file_line int, landed_at timestamp_ntz")
    # Quantities by landing; 0 is quarantined.
    loads = {"a": [(1, "2"), (2, "02"), (3, "3"), (4, "0"), (5, "x"), (6, "3")], "b": [(2, "0")],
             None: [(1, "1")]}
    rows = [(key, "c", "p", "2025-01-01", n, "1.5", "shipped", None, "f", 2, _day(d))
            for key, states in loads.items() for d, n in states]
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame(rows + rows[:1], schema).write.parquet(f"{folder}/order_feed.parquet")
    got = corrections.silver_orders_change_feed(spark, folder).orderBy("landed_at").collect()
    assert [(r.order_id, r.landed_at.day, r.change, r.quantity) for r in got] == [
        ("a", 1, "insert", 2), ("a", 3, "update", 3), ("a", 4, "delete", 3), ("a", 6, "insert", 3)]


def test_gold_steps_repeat_their_counts(spark, data_root):
    log = pipeline.gold_steps_rerun_log(spark, os.path.join(data_root, "sf0.001")).collect()
    steps = {(r.run_no, r.step_name): tuple(r)[2:] for r in log}
    assert len(log) == len(steps) == 8
    first = steps.pop((1, "gold_dim_customer"))
    assert first[0] == first[1] > 0
    assert steps.pop((2, "gold_dim_customer")) == (first[0], 0, 0)
    assert all(steps[1, name] == steps[2, name] for _, name in steps)


def test_asof_join_carries_the_last_row_forward(spark):
    tiers = [("a", _day(2), "silver"), ("a", _day(9), "gold"), ("a", _day(9), "basic"),
             ("b", _day(5), None), (None, _day(1), "x"), ("c", None, "x")]
    visits = [("a", _day(1), 1), ("a", _day(2), 2), ("a", _day(8), 3), ("a", _day(30), 4),
              ("b", _day(6), 5), ("c", _day(6), 6), (None, _day(6), 7), ("a", None, 8),
              ("a", _day(8), 3)]
    left = spark.createDataFrame(visits, "k string, t timestamp_ntz, n int")
    right = spark.createDataFrame(tiers, "k string, since timestamp_ntz, tier string")
    for days in (1, 3, 400):
        got = asof_join(left, right, "k", "t", "since", ["tier"], slice_days=days).collect()
        assert sorted((r.n, r.tier) for r in got) == [
            (1, None), (2, "silver"), (3, "silver"), (3, "silver"), (4, "gold"), (5, None),
            (6, None), (7, None), (8, None)], days


def test_overlap_join_finds_each_pair_once(spark):
    hours = {"a": (1, 5), "b": (4, 9), "c": (5, 6), "d": (8, 8), "e": (3, 2), "f": (0, 23)}
    rows = [("s", name, dt.datetime(2025, 1, 1, x), dt.datetime(2025, 1, 1, y))
            for name, (x, y) in hours.items()] + [("other", "g", _day(1), _day(2)),
                                                  ("s", "h", None, _day(2))]
    df = spark.createDataFrame(rows, "k string, name string, s timestamp_ntz, e timestamp_ntz")
    for seconds in (600, 7200, 10**6):
        got = overlap_join(df, df, ["k"], "s", "e", seconds).where("left.name < right.name")
        assert sorted((r.left.name, r.right.name, r.overlap_start.hour, r.overlap_end.hour)
                      for r in got.collect()) == [
            ("a", "b", 4, 5), ("a", "f", 1, 5), ("b", "c", 5, 6), ("b", "f", 4, 9),
            ("c", "f", 5, 6)], seconds


def _orders(spark, rows) -> str:
    """An order feed of (order_id, day landed, quantity, order date, file) in a fresh folder."""
    schema = ("order_id string, customer_id string, product_id string, order_date string, "
              "quantity string, unit_price string, status string, discount_code string, "
              "source_file string, file_line int, landed_at timestamp_ntz")
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame([(o, "c", "p", date, n, "2", "shipped", None, file, 2, _day(day))
                           for o, day, n, date, file in rows], schema) \
        .write.parquet(f"{folder}/order_feed.parquet")
    return folder


def test_daily_totals_take_old_values_back(spark):
    first, second = "2025-01-01", "2025-01-02"
    loads = [("a", 1, "1", first, "f"), ("b", 1, "2", first, "f"), ("a", 2, "1", second, "f"),
             ("b", 3, "2", first, "f"), ("b", 4, "0", first, "f"), ("c", 5, "3", second, "f")]
    want = [(1, 1, 2, 6, 2, 6), (2, 1, 1, 4, -1, -2), (2, 2, 1, 2, 1, 2), (4, 1, 0, 0, -1, -4),
            (5, 2, 2, 8, 1, 6)]
    warehouse, got = tempfile.mkdtemp(prefix="warehouse-"), []
    for upto in (1, 3, 3, 5):  # in several runs, one of them without news
        folder = _orders(spark, [r for r in loads if r[1] <= upto])
        got += corrections.daily_revenue_by_landing(spark, folder, warehouse=warehouse).collect()
    assert sorted((r.landed_at.day, r.order_date.day, *map(int, r[2:])) for r in got) == want
    totals = TableStore(spark, warehouse).read(corrections.DAILY_TOTALS).collect()
    assert sorted((r.order_date.day, r.orders, int(r.revenue)) for r in totals) == \
        [(1, 0, 0), (2, 2, 8)]


def test_redelivered_rows_are_counted(spark):
    day = "2025-01-01"
    rows = [("a", 1, "1", day, "f")] * 3 + [("b", 1, "1", day, "f"), ("a", 2, "1", day, "f"),
                                            ("b", 2, "2", day, "f"), ("z", 2, "1", day, "g")]
    got = corrections.redelivered_file_differences(spark, _orders(spark, rows)).collect()
    assert sorted((r.order_id, r.quantity, r.change, r.copies_before, r.copies_now) for r in got) \
        == [("a", "1", "removed", 3, 1), ("b", "1", "removed", 1, 0), ("b", "2", "added", 0, 1)]
    assert {(r.previous_landed_at.day, r.landed_at.day) for r in got} == {(1, 2)}


def test_stored_bitmaps_answer_any_period(spark):
    visits = [("a", 1), ("a", 2), ("b", 2), ("b", 2), ("c", 5), (None, 5), ("d", None)]
    df = spark.createDataFrame([(c, d and dt.date(2025, 1, d)) for c, d in visits],
                               "who string, day date")
    bitmaps, numbered = reach.customer_bitmaps(df, "who", "day")
    assert sorted(r.number for r in numbered.collect()) == [1, 2, 3]
    for first, last, n in ((1, 1, 1), (1, 2, 2), (2, 5, 3), (3, 4, 0), (1, 31, 3)):
        days = dt.date(2025, 1, first), dt.date(2025, 1, last)
        assert reach.customers_between(bitmaps, *days).first()[0] == n
