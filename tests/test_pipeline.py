"""The loading job end to end: reruns, audit rows, failures and backfill."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from conftest import rows_of_spark
from pyspark.sql import functions as F

from starloader.plans import gold as G
from starloader.plans import silver as S
from starloader.plans.pipeline import STEP_NAMES, StarJob
from starloader.plans.runs import run_rows
from starloader.sources.tables import Feeds, TableStore

AS_OF = dt.datetime(2026, 1, 1)
BUSINESS = [c for c in G.FACT_COLUMNS if c != "run_id"]


@pytest.fixture(scope="module")
def two_runs(spark, data_root):
    tables = os.path.join(data_root, "odd")
    wh = tempfile.mkdtemp(prefix="warehouse-")
    first = StarJob(spark, tables, wh, "run-1", AS_OF).run()
    first_rows = rows_of_spark(first.select(*BUSINESS))
    snap1 = {t: rows_of_spark(TableStore(spark, wh).read(t))
             for t in ("silver_orders", "silver_customers", "silver_products", "dim_date",
                       "dim_customer", "dim_product")}
    second = StarJob(spark, tables, wh, "run-2", AS_OF).run()
    return tables, wh, first_rows, snap1, second


def test_rerun_keeps_business_columns(spark, two_runs):
    _, wh, first_rows, snap1, second = two_runs
    assert rows_of_spark(second.select(*BUSINESS)) == first_rows
    assert {r.run_id for r in second.select("run_id").distinct().collect()} == {"run-2"}
    store = TableStore(spark, wh)
    for t, rows in snap1.items():
        assert rows_of_spark(store.read(t)) == rows, t


def test_audit_rows_and_bronze_growth(spark, two_runs):
    tables, wh, _, _, _ = two_runs
    store = TableStore(spark, wh)
    runs = {r.run_id: r for r in run_rows(store.read("pipeline_runs")).collect()}
    assert set(runs) == {"run-1", "run-2"}
    assert all(r.status == "SUCCESS" and r.completed_at >= r.started_at for r in runs.values())
    steps = store.read("pipeline_run_steps")
    per_run = {(r.run_id, r.step_name) for r in steps.collect()}
    assert per_run == {(run, s) for run in runs for s in STEP_NAMES}
    n_customers = Feeds(spark, tables).customer_feed.count()
    assert store.read("bronze_customers").count() == 2 * n_customers
    silver = steps.where((F.col("run_id") == "run-1") & (F.col("step_name") == "silver_orders")) \
        .first()
    kept = store.read("silver_orders_tagged").count()
    assert silver.row_count_out + silver.quarantined_count == kept
    landed = Feeds(spark, tables).order_feed.count()
    first_batch = store.read("bronze_orders").where(F.col("run_id") == "run-1").count()
    assert silver.row_count_in == landed + first_batch


def test_failure_is_recorded_and_raised(spark, data_root, monkeypatch):
    tables = os.path.join(data_root, "sf0.001")
    wh = tempfile.mkdtemp(prefix="warehouse-")

    def broken(self):
        with self.audit.step("gold_dim_date"):
            raise ValueError('bad "calendar" {x}')

    monkeypatch.setattr(StarJob, "dim_date", broken)
    with pytest.raises(ValueError):
        StarJob(spark, tables, wh, "run-f", AS_OF).run()
    store = TableStore(spark, wh)
    run = run_rows(store.read("pipeline_runs")).first()
    assert run.status == "FAILED" and 'bad "calendar" {x}' in run.error_message
    failed = store.read("pipeline_run_steps").where("status = 'FAILED'").collect()
    assert [r.step_name for r in failed] == ["gold_dim_date"]


def test_marks_advance_only_to_as_of(spark, two_runs):
    _, wh, _, _, _ = two_runs
    marks = TableStore(spark, wh).read("pipeline_watermarks").collect()
    assert marks, "a non-empty product batch appends a mark"
    assert all(dt.datetime.fromisoformat(m.last_watermark) <= AS_OF for m in marks)


def test_calendar_covers_every_fact_day(spark, two_runs):
    _, wh, _, _, _ = two_runs
    store = TableStore(spark, wh)
    missing = store.read("fact_orders").join(store.read("dim_date"), "date_sk", "left_anti")
    assert missing.count() == 0
    days = store.read("dim_date").agg(F.count("*"), F.min("full_date"), F.max("full_date")).first()
    assert days[0] == (days[2] - days[1]).days + 1


def test_silver_split_is_complete(spark, data_root):
    tables = os.path.join(data_root, "odd")
    tagged = S.silver_orders(Feeds(spark, tables).order_feed)
    valid, bad = S.valid(tagged).count(), tagged.where("quarantine_reason <> ''").count()
    assert valid + bad == tagged.count()


def test_skip_loaded_files_keeps_bronze_from_growing(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    wh = tempfile.mkdtemp(prefix="warehouse-")
    first = rows_of_spark(StarJob(spark, tables, wh, "r1", AS_OF, skip_loaded_files=True)
                          .run().select(*BUSINESS))
    store = TableStore(spark, wh)
    sizes = {t: store.read(t).count() for t in ("bronze_customers", "bronze_orders")}
    second = StarJob(spark, tables, wh, "r2", AS_OF, skip_loaded_files=True).run()
    assert rows_of_spark(second.select(*BUSINESS)) == first
    assert {t: store.read(t).count() for t in sizes} == sizes
