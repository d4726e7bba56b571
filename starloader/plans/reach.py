"""Distinct customers of any period, store or month, from small stored daily summaries.

Distinct counts don't add up: a customer who orders on two days counts once in
the week. So each day keeps a summary that can be united with those of other days:
exact bitmaps of numbered customers, or sketches of a fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.operators.ranking import global_row_number
from starloader.plans import gold as G
from starloader.plans import silver as S
from starloader.plans.star import Star
from starloader.session import materialize, run_folder
from starloader.sources.tables import TableStore

DAILY_CUSTOMERS = "daily_customers"
DAILY_SKETCHES = "daily_customer_sketches"

# 2^14 registers: a standard error of 0.8 %, a sixth of the 5 % that reports allow.
SKETCH_BITS = 14


def customer_bitmaps(visits: DataFrame, customer: str, day: str) -> tuple[DataFrame, DataFrame]:
    """(day, bucket, customers) and (customer, first_day, number) of visits (customer, day).

    Customers are numbered by their id. A bucket covers 32,768 numbers, so no
    bitmap grows with the data. NULL customers and days take no part.
    """
    visits = materialize(visits.select(F.col(customer).alias("customer"), F.col(day).alias("day"))
                         .where("customer is not null and day is not null").distinct())
    firsts = visits.groupBy("customer").agg(F.min("day").alias("first_day"))
    numbered = materialize(global_row_number(firsts, [F.col("customer")], "number"))
    bitmaps = visits.join(numbered, "customer").groupBy(
        "day", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("customers"))
    return bitmaps, numbered


def customers_between(bitmaps: DataFrame, first, last) -> DataFrame:
    """The exact number of distinct customers from ``first`` to ``last``, both included."""
    united = bitmaps.where(F.col("day").between(first, last)).groupBy("bucket").agg(
        F.bitmap_or_agg("customers").alias("customers"))
    return united.agg(F.coalesce(F.sum(F.bitmap_count("customers")), F.lit(0)).alias("customers"))


def rolling_active_customers(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF,
                             warehouse: str | None = None) -> DataFrame:
    """Distinct customers with facts on each day and in the 7 and 30 days up to it.

    The daily bitmaps stay in ``warehouse`` (by default a fresh folder), where
    :func:`customers_between` answers any other period.
    """
    star = Star(spark, tables_dir, as_of, reuse=True)
    bitmaps, customers = customer_bitmaps(star.fact_orders_detail, "customer_id", "order_date")
    store = TableStore(spark, warehouse or run_folder(spark, "reach"))
    store.replace(DAILY_CUSTOMERS, bitmaps)

    # Every day's bitmap counts for the 30 days from it on.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(29))).alias("ahead")
    spread = store.read(DAILY_CUSTOMERS).select("day", "bucket", "customers", ahead)
    united = spread.groupBy(F.date_add("day", F.col("ahead")).alias("full_date"), "bucket").agg(
        *[F.bitmap_or_agg(F.when(F.col("ahead") < n, F.col("customers"))).alias(f"active_{n}d")
          for n in (1, 7, 30)])
    names = [f"active_{n}d" for n in (1, 7, 30)]
    counts = united.groupBy("full_date").agg(*[F.sum(F.bitmap_count(c)).alias(c) for c in names])
    new = customers.groupBy(F.col("first_day").alias("full_date")).agg(
        F.count("*").alias("new_customers"))
    days = star.dim_date.select("full_date").join(counts, "full_date", "left") \
        .join(new, "full_date", "left")
    return days.select("full_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                      for c in (*names, "new_customers")])


def approx_customer_reach(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF,
                          warehouse: str | None = None) -> DataFrame:
    """Orders and approximate distinct customers per store and month, with all subtotals.

    Each store and day keeps one sketch of its customers in ``warehouse`` (by default
    a fresh folder). All levels unite these sketches; orders are not read again.
    """
    orders = Star(spark, tables_dir, as_of).valid_orders
    daily = orders.groupBy(F.split("source_file", "/")[1].alias("store"), "order_date").agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))
    store = TableStore(spark, warehouse or run_folder(spark, "reach"))
    store.replace(DAILY_SKETCHES, daily)
    level = F.element_at(F.array(*map(F.lit, ("store_month", "store", "month", "all"))),
                         F.grouping_id().cast("int") + 1)
    return (store.read(DAILY_SKETCHES)
            .withColumn("month", F.trunc("order_date", "month")).cube("store", "month")
            .agg(level.alias("level"), F.sum("orders").alias("orders"),
                 F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"))
            .select("level", "store", "month", "orders", "approx_customers"))


# ---------------------------------------------------------------- reference SQL
# Standalone SQL (DuckDB dialect) over the landed tables, as_of 2026-01-01.

ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
WITH facts AS (
  SELECT customer_id, strptime(CAST(date_sk AS VARCHAR), '%Y%m%d')::DATE AS d
  FROM ({G.GOLD_FACT_ORDERS_SQL})),
visits AS (SELECT DISTINCT customer_id, d FROM facts),
firsts AS (SELECT customer_id, min(d) AS d FROM visits GROUP BY customer_id)
SELECT full_date,
       (SELECT count(DISTINCT customer_id) FROM visits WHERE d = full_date) AS active_1d,
       (SELECT count(DISTINCT customer_id) FROM visits
        WHERE d BETWEEN full_date - 6 AND full_date) AS active_7d,
       (SELECT count(DISTINCT customer_id) FROM visits
        WHERE d BETWEEN full_date - 29 AND full_date) AS active_30d,
       (SELECT count(*) FROM firsts WHERE d = full_date) AS new_customers
FROM ({G.GOLD_DIM_DATE_SQL})
"""
