"""Sketch-based summaries and reproducible sampling.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna sketch (``percentile_approx``); both merge partial
sketches per task, so their memory is bounded per group whatever the group
size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloader.plans import silver as S
from starloader.plans.star import Star
from starloader.sources.tables import Feeds

# Relative standard deviation of the distinct-count sketch: 1%, so the 5%
# dashboard tolerance is five standard deviations.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/10000 of the group.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str,
                                    as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Approximate distinct customers with valid orders per order date."""
    v = Star(spark, tables_dir, as_of).valid_orders
    return v.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_customers"))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                                 ) -> DataFrame:
    """Approximate median and 95th percentile of fact totals per category and month."""
    st = Star(spark, tables_dir, as_of)
    f = st.fact_orders_detail.select("product_id", "order_date", "total_amount") \
        .join(st.dim_product.select("product_id", "category"), "product_id")
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.95],
                            QUANTILE_ACCURACY)
    out = f.groupBy("category", F.year("order_date").alias("year"),
                    F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return out.select("category", "year", "month", "orders",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_heavy_hitter_products(spark: SparkSession, tables_dir: str, share: float = 0.001
                                 ) -> DataFrame:
    """Products in at least ``share`` of landed order rows.

    Counted exactly in one aggregation with map-side combining: each task
    ships one partial count per product it saw, so the shuffle is bounded by
    the number of distinct products, and the estimates carry no error.
    """
    o = Feeds(spark, tables_dir).order_feed.where(F.col("product_id").isNotNull())
    counts = o.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_rows"))
    # The total is a scalar subquery, evaluated once; no join is needed.
    total = counts.agg(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= F.lit(share) * total)


def approx_email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per email domain across all snapshots."""
    c = Feeds(spark, tables_dir).customer_feed.where(
        F.col("customer_id").isNotNull()
        & (F.size(F.split(F.col("email"), "@", -1)) == 2))
    domain = F.lower(F.trim(F.split(F.col("email"), "@", -1)[1]))
    return c.groupBy(domain.alias("domain")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_customers"))


def sample_orders_for_audit(spark: SparkSession, tables_dir: str, per_stratum: int = 5,
                            seed: int = 17, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """A reproducible sample of ``per_stratum`` valid orders per store and month.

    Orders are ranked within their stratum by a seeded hash of the order id,
    so the same input and seed always give the same sample, and the top-k
    filter runs partially in each task before the shuffle.
    """
    v = Star(spark, tables_dir, as_of).valid_orders.withColumns({
        "store": F.split(F.col("source_file"), "/").getItem(1),
        "month": F.trunc("order_date", "month")})
    w = Window.partitionBy("store", "month").orderBy(F.xxhash64(F.lit(seed), "order_id"),
                                                     "order_id")
    return v.withColumn("sample_rank", F.row_number().over(w)) \
        .where(F.col("sample_rank") <= per_stratum) \
        .select("store", "month", "sample_rank", "order_id", "customer_id", "product_id",
                "order_date", "quantity", "unit_price", "total_amount", "status",
                "source_file", "landed_at")
