"""Queries built on the loading job and on incremental dimension loads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from conftest import assert_same_rows, rows_of_spark

from starloader.plans import gold as G
from starloader.plans import history, pipeline
from starloader.plans import silver as S
from starloader.plans.history import scd2_violations
from starloader.sources.tables import Feeds, TableStore

AS_OF = dt.datetime(2026, 1, 1)


def test_metadata_setup_creates_once_and_seeds_from_logs(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    wh = tempfile.mkdtemp(prefix="warehouse-")
    first = {r.table_name: r for r in pipeline.metadata_tables_setup(spark, tables, wh).collect()}
    assert all(r.created for r in first.values())
    assert first["pipeline_run_steps"].rows == Feeds(spark, tables).step_log.count()
    again = {r.table_name: r for r in pipeline.metadata_tables_setup(spark, tables, wh).collect()}
    assert not any(r.created for r in again.values())
    assert {k: r.rows for k, r in again.items()} == {k: r.rows for k, r in first.items()}
    schema = TableStore(spark, wh).read("pipeline_run_steps").schema.simpleString()
    assert "row_count_in:bigint" in schema and "completed_at:timestamp_ntz" in schema


def test_reset_empties_every_table_and_keeps_schemas(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    wh = tempfile.mkdtemp(prefix="warehouse-")
    out = {r.table_name: r for r in pipeline.reset_tables(spark, tables, wh).collect()}
    assert set(pipeline.ALL_TABLES) <= set(out) | {"bronze_products"}
    assert all(r.rows == 0 and r.columns > 0 for r in out.values())


def test_incremental_customer_load_keeps_type2_laws(spark, data_root):
    tables = os.path.join(data_root, "odd")
    dim = history.customer_dimension_incremental_load(spark, tables)
    assert scd2_violations(dim, ["customer_id"], S.CUSTOMER_TRACKED).count() == 0
    src = S.valid(S.silver_customers(Feeds(spark, tables).customer_feed))
    current = dim.where("is_current").select("customer_id", *S.CUSTOMER_TRACKED)
    # Every key of the load's source is current with the source's tracked values.
    assert src.select("customer_id", *S.CUSTOMER_TRACKED) \
        .exceptAll(current.join(src.select("customer_id"), "customer_id", "left_semi")) \
        .count() == 0


def test_incremental_product_load_sets_source_values(spark, data_root):
    tables = os.path.join(data_root, "odd")
    dim = history.product_dimension_incremental_load(spark, tables)
    src = S.valid(S.silver_products(Feeds(spark, tables).product_feed)) \
        .select(*G.DIM_PRODUCT_COLUMNS)
    assert dim.groupBy("product_id").count().where("count > 1").count() == 0
    assert_same_rows(rows_of_spark(dim.join(src.select("product_id"), "product_id", "left_semi")),
                     rows_of_spark(src))
