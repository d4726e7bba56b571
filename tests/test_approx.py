"""Sketch-based queries stay inside their stated error bands; the sample is
reproducible and stratified."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starloader.plans import approx, reach, star
from starloader.sources.tables import Feeds

SCALES = ["odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_daily_distinct_customers_within_band(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    v = star.silver_orders(spark, tables).where("quarantine_reason = ''")
    exact = {r[0]: r[1] for r in v.groupBy("order_date")
             .agg(F.countDistinct("customer_id")).collect()}
    got = {r.order_date: r.approx_customers
           for r in approx.approx_daily_distinct_customers(spark, tables).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= max(0.05 * n, 2), (d, n, got[d])
        if n == 1:
            assert got[d] == 1


@pytest.mark.parametrize("scale", SCALES)
def test_email_domain_counts_within_band(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    c = Feeds(spark, tables).customer_feed.where(
        F.col("customer_id").isNotNull() & (F.size(F.split("email", "@", -1)) == 2))
    exact = {r[0]: r[1] for r in c.groupBy(F.lower(F.trim(F.split("email", "@", -1)[1])))
             .agg(F.countDistinct("customer_id")).collect()}
    got = {r.domain: r.approx_customers
           for r in approx.approx_email_domain_counts(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= max(0.05 * n, 2) for k, n in exact.items())


@pytest.mark.parametrize("scale", SCALES)
def test_reach_and_its_subtotals(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    orders = star.silver_orders(spark, tables).where("quarantine_reason = ''").select(
        F.split("source_file", "/")[1].alias("s"), F.trunc("order_date", "month").alias("m"),
        "customer_id").collect()
    exact = {}
    for s, m, customer in orders:
        for key in (("store_month", s, m), ("store", s, None), ("month", None, m),
                    ("all", None, None)):
            exact.setdefault(key, []).append(customer)
    got = {tuple(r)[:3]: r for r in reach.approx_customer_reach(spark, tables).collect()}
    assert set(got) == set(exact)
    for key, customers in exact.items():
        n = len(set(customers))
        assert got[key].orders == len(customers)
        assert abs(got[key].approx_customers - n) <= max(0.05 * n, 2)


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_rank_band(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    st = star.Star(spark, tables)
    f = st.fact_orders_detail.join(st.dim_product.select("product_id", "category"),
                                   "product_id")
    groups = {}
    for r in f.select("category", F.year("order_date").alias("y"),
                      F.month("order_date").alias("m"), "total_amount").collect():
        groups.setdefault((r.category, r.y, r.m), []).append(r.total_amount)
    got = {(r.category, r.year, r.month): r
           for r in approx.approx_order_value_quantiles(spark, tables).collect()}
    assert set(got) == set(groups)
    for key, vals in groups.items():
        assert got[key].orders == len(vals)
        xs = sorted(float(v) for v in vals if v is not None)
        if not xs:
            continue
        for q, est in ((0.5, got[key].p50), (0.95, got[key].p95)):
            lo = xs[max(0, min(len(xs) - 1, int((q - 0.01) * len(xs) + 0.999999) - 1))]
            hi = xs[max(0, min(len(xs) - 1, int((q + 0.01) * len(xs) + 0.999999) - 1))]
            assert lo - 1e-9 <= est <= hi + 1e-9, (key, q, est, lo, hi)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_band(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    o = Feeds(spark, tables).order_feed.where(F.col("product_id").isNotNull())
    total = o.count()
    exact = {r[0]: r[1] for r in o.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_rows
           for r in approx.approx_heavy_hitter_products(spark, tables).collect()}
    for p, n in exact.items():
        if n >= 0.001 * total:
            assert p in got
    for p, est in got.items():
        assert exact[p] >= (0.001 - 0.0002) * total
        assert abs(est - exact[p]) <= 0.0002 * total


def test_sample_is_reproducible_and_stratified(spark, data_root):
    tables = os.path.join(data_root, "odd")
    a = approx.sample_orders_for_audit(spark, tables).collect()
    b = approx.sample_orders_for_audit(spark, tables).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    per = {}
    for r in a:
        per.setdefault((r.store, r.month), []).append(r)
    assert all(len(v) <= 5 for v in per.values())
    valid = star.silver_orders(spark, tables).where("quarantine_reason = ''")
    strata = valid.select(F.split("source_file", "/").getItem(1).alias("s"),
                          F.trunc("order_date", "month").alias("m")).distinct().count()
    assert len(per) == strata
