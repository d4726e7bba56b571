"""Physical plans keep the properties the jobs rely on at scale.

Each test runs a query (so adaptive execution settles its plan) and inspects
the executed plan: partial top-1 before deduplication shuffles, range
partitioning for global ranks, known-key sets broadcast at run time, and
scans that read only the columns a query needs.
"""

from __future__ import annotations

import os

import pytest

from starloader.operators import ranking
from starloader.plans import approx, runs, sales, star


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_dedup_limits_each_key_before_the_shuffle(spark, tables):
    plan = _executed_plan(star.latest_order_rows(spark, tables))
    assert plan.count("WindowGroupLimit") >= 2  # partial (map side) and final


def test_dimension_replay_reduces_per_load_before_the_shuffle(spark, tables):
    plan = _executed_plan(star.gold_dim_customer(spark, tables))
    assert plan.count("WindowGroupLimit") >= 2


def test_global_rank_is_range_partitioned(spark, tables, monkeypatch):
    # The numbered ranges are written first, so their plan is the one to look at.
    plans, write = [], ranking.materialize
    monkeypatch.setattr(ranking, "materialize",
                        lambda df: plans.append(_executed_plan(df)) or write(df))
    sales.rfm_segments(spark, tables)
    assert plans and all("rangepartitioning" in plan.lower() for plan in plans)


def test_known_keys_are_broadcast_when_small(spark, tables):
    plan = _executed_plan(star.gold_fact_orders(spark, tables))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_scans_read_only_needed_columns(spark, tables):
    plan = _executed_plan(approx.approx_email_domain_counts(spark, tables))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "customer_id" in schema and "email" in schema
    assert "first_name" not in schema and "address" not in schema
    plan = _executed_plan(runs.step_duration_stats(spark, tables))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "error_message" not in schema and "row_count_in" not in schema


def test_null_keys_are_filtered_at_the_scan(spark, tables):
    plan = _executed_plan(star.gold_fact_orders(spark, tables))
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert "PushedFilters: [IsNotNull(product_id)]" in plan
