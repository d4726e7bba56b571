"""Sales analytics over the star schema.

Every report is grouped aggregation over the fact table with small
dimension lookups; partial (map-side) aggregation runs before each shuffle,
so a hot customer or product adds rows to a task's hash map, not to a
single reducer's input.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloader.functions.calendar import week_start
from starloader.functions.parsing import ntz
from starloader.operators.ranking import global_row_number, ntile_from_rank
from starloader.operators.temporal import asof_join
from starloader.plans import gold as G
from starloader.plans import silver as S
from starloader.session import materialize
from starloader.plans.star import Star

GUEST_CUSTOMER = "CUST-000000001"
REVENUE = "decimal(38,2)"


def _revenue(col: str = "total_amount") -> F.Column:
    return F.sum(col).cast(REVENUE)


def _facts_with_dates(st: Star) -> DataFrame:
    """Facts plus their order_date, recovered from the integer date key."""
    return st.facts.withColumn(
        "order_date", F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd"))


def daily_revenue(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Revenue, order count and units per calendar day that has facts."""
    st = Star(spark, tables_dir, as_of, reuse=True)
    per_day = st.facts.groupBy("date_sk").agg(F.count(F.lit(1)).alias("orders"),
                                              _revenue().alias("revenue"),
                                              F.sum("quantity").cast("bigint").alias("units"))
    return per_day.join(st.dim_date.select("full_date", "date_sk", "day_of_week"), "date_sk") \
        .select("full_date", "date_sk", "day_of_week", "orders", "revenue", "units")


def rolling_7day_revenue(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                         ) -> DataFrame:
    """Trailing seven-day revenue per calendar day; days without orders count 0.

    The calendar is gapless, so the trailing window is a range frame over the
    day number. It is one ordered window over the whole calendar: its size is
    the number of days, not of orders.
    """
    st = Star(spark, tables_dir, as_of, reuse=True)
    per_day = st.facts.groupBy("date_sk").agg(_revenue().alias("day_revenue"))
    days = st.dim_date.select("full_date", "date_sk").join(per_day, "date_sk", "left") \
        .select("full_date", F.coalesce("day_revenue", F.lit(0).cast(REVENUE)).alias("revenue"))
    w = (Window.orderBy(F.unix_date("full_date")).rangeBetween(-6, 0))
    return days.select("full_date", "revenue",
                       F.sum("revenue").over(w).cast(REVENUE).alias("revenue_7d"))


def week_over_week_growth(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                          ) -> DataFrame:
    """Weekly revenue (weeks start Monday) and growth against the week before."""
    f = _facts_with_dates(Star(spark, tables_dir, as_of)).withColumn("week_start",
                                                                     week_start("order_date"))
    # One row per week, read twice (bounds and revenue): materialise once.
    weekly = materialize(f.groupBy("week_start").agg(_revenue().alias("wk_revenue")))
    bounds = weekly.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    weeks = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 7 days"))).alias("week_start"))
    full = weeks.join(weekly, "week_start", "left").select(
        "week_start", F.coalesce("wk_revenue", F.lit(0).cast(REVENUE)).alias("revenue"))
    w = Window.orderBy("week_start")
    prev = F.lag("revenue").over(w)
    return full.select("week_start", "revenue", prev.alias("prev_revenue")).withColumn(
        "growth", F.when(F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
                         (F.col("revenue") - F.col("prev_revenue")).cast("double")
                         / F.col("prev_revenue").cast("double")))


def monthly_cohort_retention(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                             ) -> DataFrame:
    """Active customers per first-order cohort month and months since (guest excluded)."""
    f = _facts_with_dates(Star(spark, tables_dir, as_of)) \
        .where(F.col("customer_id") != GUEST_CUSTOMER) \
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
    # Read twice (cohorts and activity): materialise the distinct pairs once.
    active = materialize(f.distinct())
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sized = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = active.join(cohort, "customer_id").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int"))
    out = j.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active"))
    return out.join(sized, "cohort_month").select(
        "cohort_month", "months_since", "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"))


def rfm_segments(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF,
                 reference_date=_dt.date(2026, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer with facts.

    Each measure ranks customers worst to best (ties by customer_id) with a
    distributed global row number, then cuts the ranks into five buckets of
    sizes differing by at most one, larger buckets first.
    """
    f = _facts_with_dates(Star(spark, tables_dir, as_of))
    per = f.groupBy("customer_id").agg(
        F.datediff(F.lit(reference_date), F.max("order_date")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"), _revenue().alias("monetary"))
    # Three rankings and a count read the per-customer table: materialise it
    # once (one row per customer) instead of recomputing the facts four times.
    per = materialize(per)
    # The customer count is a scalar subquery, evaluated once.
    total = per.agg(F.count(F.lit(1))).scalar()
    cid = F.col("customer_id").asc()
    scored = per
    for score, order in (("r_score", F.col("recency_days").desc()),
                         ("f_score", F.col("frequency").asc()),
                         ("m_score", F.col("monetary").asc())):
        ranked = global_row_number(per.select("customer_id", "recency_days", "frequency",
                                              "monetary"), [order, cid], "__rank")
        scored = scored.join(ranked.select("customer_id", F.col("__rank").alias(score)),
                             "customer_id")
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        *[ntile_from_rank(F.col(s), total, 5).alias(s)
          for s in ("r_score", "f_score", "m_score")])


def customer_lifetime_summary(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                              ) -> DataFrame:
    """First and last order, count, revenue and mean gap per customer with facts."""
    st = Star(spark, tables_dir, as_of)
    per = _facts_with_dates(st).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue"))
    cur = st.current_customers.select("customer_id", "tier", "country")
    return per.join(cur, "customer_id", "left").select(
        "customer_id", "tier", "country", "first_order", "last_order", "orders", "revenue",
        F.when(F.col("orders") > 1, (F.datediff("last_order", "first_order")
                                     / (F.col("orders") - 1)).cast("double"))
        .alias("mean_gap_days"))


def co_purchased_products(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF,
                          min_support: int = 3) -> DataFrame:
    """Product pairs bought together (same customer, same day) in >= min_support baskets.

    A-priori pruning keeps only products that themselves occur in at least
    ``min_support`` baskets before pairing, which is exact (a pair cannot be
    more frequent than either of its products). Pairs are formed by a
    self-join on the basket key; adaptive skew handling splits a hot basket
    across tasks. The guest-checkout account is excluded.
    """
    f = Star(spark, tables_dir, as_of).facts.where(F.col("customer_id") != GUEST_CUSTOMER)
    # Baskets are read three times (support, and both sides of the pairing):
    # materialise them once rather than recompute the facts per read.
    items = materialize(f.select("customer_id", "date_sk", "product_id").distinct())
    frequent = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= min_support).select("product_id")
    kept = items.join(frequent, "product_id", "left_semi")
    a = kept.select("customer_id", "date_sk", F.col("product_id").alias("product_a"))
    b = kept.select("customer_id", "date_sk", F.col("product_id").alias("product_b"))
    pairs = a.join(b, ["customer_id", "date_sk"]).where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")) \
        .where(F.col("baskets") >= min_support)


def discount_code_usage(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                        ) -> DataFrame:
    """Orders, revenue and first/last date per normalised discount code."""
    v = Star(spark, tables_dir, as_of).valid_orders.where(F.col("discount_code").isNotNull())
    return v.withColumn("code", F.upper(F.trim("discount_code"))).groupBy("code").agg(
        F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue"),
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))


def customers_by_country(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                         ) -> DataFrame:
    """Current customers, buyers and fact revenue per country and city."""
    st = Star(spark, tables_dir, as_of)
    per_cust = st.facts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"),
                                                   F.sum("total_amount").alias("rev"))
    cur = st.current_customers.select("customer_id", "country", "city")
    j = cur.join(per_cust, "customer_id", "left")
    # A fact's total may be NULL (NULL quantity or price pass the rules), so
    # buyers count customers with facts, not customers with revenue.
    return j.groupBy("country", "city").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.coalesce("n", F.lit(0)) > 0).alias("buyers"),
        F.coalesce(F.sum("rev"), F.lit(0)).cast(REVENUE).alias("revenue"))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF,
                             k: int = 100) -> DataFrame:
    """The k customers with most fact revenue, with their current tier."""
    st = Star(spark, tables_dir, as_of)
    per = st.facts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"),
                                              _revenue().alias("revenue"))
    # A global top-k: each task keeps its k best, the final merge sees k per task.
    top = per.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())).cast("int"))
    tiers = st.current_customers.select("customer_id", "tier")
    return ranked.join(tiers, "customer_id", "left").select("rank", "customer_id", "tier",
                                                            "orders", "revenue")


def top_products_per_category(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF,
                              k: int = 5) -> DataFrame:
    """Per category, the k products with most units sold, with revenue."""
    st = Star(spark, tables_dir, as_of)
    per = st.facts.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"),
                                             _revenue().alias("revenue"))
    j = per.join(st.dim_product.select("product_id", "category", "name"), "product_id")
    w = Window.partitionBy("category").orderBy(F.col("units").desc(), F.col("revenue").desc(),
                                               F.col("product_id").asc())
    return j.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select("category", "rank", "product_id", "name", "units", "revenue")


def order_status_mix(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                     ) -> DataFrame:
    """Share of fact orders per status within each calendar (year, ISO week)."""
    st = Star(spark, tables_dir, as_of, reuse=True)
    j = st.facts.join(st.dim_date.select("date_sk", "year", "week"), "date_sk")
    counts = j.groupBy("year", "week", "status").agg(F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("year", "week")
    return counts.withColumn("share", (F.col("orders") / F.sum("orders").over(w))
                             .cast("double"))


def refund_rate_by_product(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF,
                           min_orders: int = 20) -> DataFrame:
    """Refund rate per product with at least ``min_orders`` facts."""
    f = Star(spark, tables_dir, as_of).facts
    refunded = F.col("status") == "refunded"
    per = f.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(refunded).alias("refunded"),
        F.coalesce(F.sum(F.when(refunded, F.col("total_amount"))), F.lit(0))
        .cast(REVENUE).alias("refunded_amount"))
    return per.where(F.col("orders") >= min_orders).select(
        "product_id", "orders", "refunded",
        (F.col("refunded") / F.col("orders")).cast("double").alias("refund_rate"),
        "refunded_amount")


def supplier_margin(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                    ) -> DataFrame:
    """Revenue, cost and gross margin per supplier and month (refunds excluded)."""
    st = Star(spark, tables_dir, as_of)
    # NULL status passes validation; only facts whose status is 'refunded' are left out.
    f = _facts_with_dates(st).where(~F.col("status").eqNullSafe("refunded"))
    j = f.join(st.dim_product.select("product_id", "supplier_id", "unit_cost"), "product_id")
    cost = F.round(F.col("quantity").cast("decimal(10,0)")
                   * F.coalesce("unit_cost", F.lit(0).cast("decimal(18,4)")), 2)
    out = j.groupBy("supplier_id", F.year("order_date").alias("year"),
                    F.month("order_date").alias("month")).agg(
        _revenue().alias("revenue"), F.sum(cost).cast(REVENUE).alias("cost"))
    return out.withColumn("margin", (F.col("revenue") - F.col("cost")).cast(REVENUE))


def monthly_category_revenue(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                             ) -> DataFrame:
    """Revenue per month and category with each category's share of the month."""
    st = Star(spark, tables_dir, as_of)
    f = _facts_with_dates(st).join(st.dim_product.select("product_id", "category"),
                                   "product_id")
    per = f.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                    "category").agg(F.count(F.lit(1)).alias("orders"),
                                    _revenue().alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return per.withColumn("share", F.when(total != 0, F.col("revenue").cast("double")
                                          / total.cast("double")))


def signup_to_first_order(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                          ) -> DataFrame:
    """Days from signup to first fact order, summarised per current tier."""
    st = Star(spark, tables_dir, as_of)
    first = _facts_with_dates(st).groupBy("customer_id").agg(F.min("order_date").alias("first"))
    cur = st.current_customers.where(F.col("signup_date").isNotNull()) \
        .select("customer_id", "tier", "signup_date")
    j = first.join(cur, "customer_id").withColumn("gap", F.datediff("first", "signup_date"))
    return j.groupBy("tier").agg(F.count(F.lit(1)).alias("customers"),
                                 F.avg("gap").cast("double").alias("mean_gap"),
                                 F.count_if(F.col("gap") < 0).alias("negative_gaps"))


def price_deviation_from_list(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                              ) -> DataFrame:
    """Valid orders priced above twice or below half their product's lower median."""
    v = Star(spark, tables_dir, as_of, reuse=True).valid_orders.where(F.col("unit_price") > 0)
    # Lower median: the value at position ceil(n/2) in ascending order. Prices
    # are first counted per (product, price), so a best-selling product's
    # window sorts its distinct prices, not all of its orders.
    per_price = v.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("product_id").orderBy("unit_price")
    cum = per_price.select(
        "product_id", "unit_price",
        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        (F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("before"),
        F.sum("c").over(Window.partitionBy("product_id")).alias("n"))
    pos = F.ceil(F.col("n") / 2)
    typical = cum.where((F.coalesce("before", F.lit(0)) < pos) & (F.col("upto") >= pos)) \
        .select("product_id", F.col("unit_price").alias("typical"))
    j = v.select("order_id", "product_id", "unit_price").join(typical, "product_id")
    return j.where((F.col("unit_price") > 2 * F.col("typical"))
                   | (F.col("unit_price") < 0.5 * F.col("typical"))).select(
        "order_id", "product_id", "unit_price", "typical",
        (F.col("unit_price").cast("double") / F.col("typical").cast("double")).alias("ratio"))


def revenue_by_tier_at_order_time(spark: SparkSession, tables_dir: str,
                                  as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Fact revenue per month and the customer tier valid when the order landed.

    Orders landed before a customer's first version count for that version.
    Orders of a customer that landed together are added up first, so one row of
    each looks up its tier.
    """
    st = Star(spark, tables_dir, as_of)
    per_landing = materialize(st.fact_orders_detail.groupBy(
        "customer_id", "landed_at", F.year("order_date").alias("year"),
        F.month("order_date").alias("month")).agg(F.count(F.lit(1)).alias("n"),
                                                  _revenue().alias("amount")))
    first = F.lag("effective_from").over(
        Window.partitionBy("customer_id").orderBy("effective_from")).isNull()
    since = F.when(first, ntz("1900-01-01")).otherwise(F.col("effective_from"))
    tiers = materialize(st.dim_customer.select("customer_id", "tier", since.alias("since")))
    found = asof_join(per_landing, tiers, "customer_id", "landed_at", "since", ["tier"])
    return found.groupBy("year", "month", "tier").agg(
        F.sum("n").alias("orders"), F.sum("amount").cast("decimal(38,2)").alias("revenue"))


# ---------------------------------------------------------------- reference SQL
# Standalone SQL (DuckDB dialect) over the landed tables, as_of 2026-01-01.

_FACTS_SQL = f"facts AS ({G.GOLD_FACT_ORDERS_SQL}), dim_date AS ({G.GOLD_DIM_DATE_SQL})"

DAILY_REVENUE_SQL = f"""
WITH {_FACTS_SQL}
SELECT d.full_date, d.date_sk, d.day_of_week, count(*) AS orders,
       CAST(sum(f.total_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(f.quantity) AS BIGINT) AS units
FROM facts f JOIN dim_date d ON f.date_sk = d.date_sk
GROUP BY d.full_date, d.date_sk, d.day_of_week
"""

ROLLING_7DAY_REVENUE_SQL = f"""
WITH {_FACTS_SQL},
per_day AS (SELECT date_sk, sum(total_amount) AS r FROM facts GROUP BY date_sk),
days AS (SELECT d.full_date, CAST(coalesce(p.r, 0) AS DECIMAL(38,2)) AS revenue
         FROM dim_date d LEFT JOIN per_day p ON d.date_sk = p.date_sk)
SELECT full_date, revenue,
       CAST(sum(revenue) OVER (ORDER BY full_date
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS revenue_7d
FROM days
"""

DISCOUNT_CODE_USAGE_SQL = f"""
WITH so AS ({S.SILVER_ORDERS_SQL})
SELECT upper(trim(discount_code)) AS code, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM so WHERE quarantine_reason = '' AND discount_code IS NOT NULL
GROUP BY 1
"""

REFUND_RATE_BY_PRODUCT_SQL = f"""
WITH {_FACTS_SQL}
SELECT product_id, count(*) AS orders, count(*) FILTER (WHERE status = 'refunded') AS refunded,
       CAST(count(*) FILTER (WHERE status = 'refunded') AS DOUBLE) / count(*) AS refund_rate,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'refunded'), 0)
            AS DECIMAL(38,2)) AS refunded_amount
FROM facts GROUP BY product_id HAVING count(*) >= 20
"""



_STAR_SQL = f"""fd AS ({G.FACT_DETAIL_SQL}), dim_date AS ({G.GOLD_DIM_DATE_SQL}),
dim_product AS ({G.GOLD_DIM_PRODUCT_SQL}),
dim_customer AS ({G.GOLD_DIM_CUSTOMER_SQL}),
current_versions AS ({G.CURRENT_CUSTOMER_VERSIONS_SQL})"""

WEEK_OVER_WEEK_GROWTH_SQL = f"""
WITH {_STAR_SQL},
weekly AS (SELECT CAST(date_trunc('week', order_date) AS DATE) AS ws, sum(total_amount) AS r
           FROM fd GROUP BY 1),
bounds AS (SELECT min(ws) AS lo, max(ws) AS hi FROM weekly),
weeks AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS ws
          FROM bounds WHERE lo IS NOT NULL),
filled AS (SELECT w.ws AS week_start, CAST(coalesce(k.r, 0) AS DECIMAL(38,2)) AS revenue
           FROM weeks w LEFT JOIN weekly k ON w.ws = k.ws),
prev AS (SELECT *, lag(revenue) OVER (ORDER BY week_start) AS prev_revenue FROM filled)
SELECT week_start, revenue, prev_revenue,
       CASE WHEN prev_revenue IS NOT NULL AND prev_revenue <> 0
            THEN CAST(revenue - prev_revenue AS DOUBLE) / CAST(prev_revenue AS DOUBLE) END
         AS growth
FROM prev
"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH {_STAR_SQL},
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
           FROM fd WHERE customer_id <> '{GUEST_CUSTOMER}'),
cohort AS (SELECT customer_id, min(m) AS cm FROM active GROUP BY 1),
sized AS (SELECT cm, count(*) AS n FROM cohort GROUP BY 1)
SELECT c.cm AS cohort_month, CAST(date_diff('month', c.cm, a.m) AS INTEGER) AS months_since,
       count(*) AS active, s.n AS cohort_size, CAST(count(*) AS DOUBLE) / s.n AS retention
FROM active a JOIN cohort c USING (customer_id) JOIN sized s ON c.cm = s.cm
GROUP BY c.cm, a.m, s.n
"""

RFM_SEGMENTS_SQL = f"""
WITH {_STAR_SQL},
per AS (SELECT customer_id, CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS recency_days,
               count(*) AS frequency, CAST(sum(total_amount) AS DECIMAL(38,2)) AS monetary
        FROM fd GROUP BY 1)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_id) AS INTEGER)
         AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id) AS INTEGER)
         AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) AS INTEGER)
         AS m_score
FROM per
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH {_STAR_SQL},
per AS (SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
               count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
        FROM fd GROUP BY 1)
SELECT p.customer_id, c.tier, c.country, p.first_order, p.last_order, p.orders, p.revenue,
       CASE WHEN p.orders > 1
            THEN CAST(p.last_order - p.first_order AS DOUBLE) / (p.orders - 1) END
         AS mean_gap_days
FROM per p LEFT JOIN current_versions c USING (customer_id)
"""

CO_PURCHASED_PRODUCTS_SQL = f"""
WITH {_STAR_SQL},
items AS (SELECT DISTINCT customer_id, order_date, product_id FROM fd
          WHERE customer_id <> '{GUEST_CUSTOMER}')
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
FROM items a JOIN items b
  ON a.customer_id = b.customer_id AND a.order_date = b.order_date
 AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""

CUSTOMERS_BY_COUNTRY_SQL = f"""
WITH {_STAR_SQL},
per AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS rev FROM fd GROUP BY 1)
SELECT c.country, c.city, count(*) AS customers, count(*) FILTER (WHERE p.n > 0) AS buyers,
       CAST(coalesce(sum(p.rev), 0) AS DECIMAL(38,2)) AS revenue
FROM current_versions c LEFT JOIN per p USING (customer_id)
GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH {_STAR_SQL},
per AS (SELECT customer_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2))
               AS revenue FROM fd GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id) AS rk
           FROM per)
SELECT CAST(r.rk AS INTEGER) AS rank, r.customer_id, c.tier, r.orders, r.revenue
FROM ranked r LEFT JOIN current_versions c USING (customer_id)
WHERE r.rk <= 100
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {_STAR_SQL},
per AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units,
               CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue FROM fd GROUP BY 1),
ranked AS (
  SELECT p.*, d.category, d.name,
         row_number() OVER (PARTITION BY d.category ORDER BY p.units DESC NULLS LAST,
                            p.revenue DESC NULLS LAST, p.product_id) AS rk
  FROM per p JOIN dim_product d USING (product_id))
SELECT category, CAST(rk AS INTEGER) AS rank, product_id, name, units, revenue
FROM ranked WHERE rk <= 5
"""

ORDER_STATUS_MIX_SQL = f"""
WITH {_STAR_SQL},
counts AS (SELECT d.year, d.week, f.status, count(*) AS orders
           FROM fd f JOIN dim_date d USING (date_sk) GROUP BY ALL)
SELECT year, week, status, orders,
       CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY year, week) AS share
FROM counts
"""

SUPPLIER_MARGIN_SQL = f"""
WITH {_STAR_SQL},
j AS (SELECT f.*, d.supplier_id, d.unit_cost FROM fd f JOIN dim_product d USING (product_id)
      WHERE f.status IS DISTINCT FROM 'refunded'),
per AS (
  SELECT supplier_id, CAST(year(order_date) AS INTEGER) AS year,
         CAST(month(order_date) AS INTEGER) AS month,
         CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
         CAST(sum(round(CAST(quantity AS DECIMAL(10,0)) * coalesce(unit_cost, 0), 2))
              AS DECIMAL(38,2)) AS cost
  FROM j GROUP BY ALL)
SELECT supplier_id, year, month, revenue, cost, CAST(revenue - cost AS DECIMAL(38,2)) AS margin
FROM per
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH {_STAR_SQL},
per AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         d.category, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
  FROM fd f JOIN dim_product d USING (product_id) GROUP BY ALL),
tot AS (SELECT *, sum(revenue) OVER (PARTITION BY year, month) AS t FROM per)
SELECT year, month, category, orders, revenue,
       CASE WHEN t <> 0 THEN CAST(revenue AS DOUBLE) / CAST(t AS DOUBLE) END AS share
FROM tot
"""

SIGNUP_TO_FIRST_ORDER_SQL = f"""
WITH {_STAR_SQL},
firsts AS (SELECT customer_id, min(order_date) AS f FROM fd GROUP BY 1),
gaps AS (SELECT c.tier, f - c.signup_date AS gap
         FROM firsts JOIN current_versions c USING (customer_id)
         WHERE c.signup_date IS NOT NULL)
SELECT tier, count(*) AS customers, avg(gap) AS mean_gap,
       count(*) FILTER (WHERE gap < 0) AS negative_gaps
FROM gaps GROUP BY tier
"""

PRICE_DEVIATION_FROM_LIST_SQL = f"""
WITH so AS ({S.SILVER_ORDERS_SQL}),
v AS (SELECT * FROM so WHERE quarantine_reason = '' AND unit_price > 0),
ranked AS (SELECT product_id, unit_price,
                  row_number() OVER (PARTITION BY product_id ORDER BY unit_price) AS pos,
                  count(*) OVER (PARTITION BY product_id) AS n FROM v),
typical AS (SELECT product_id, unit_price AS typical FROM ranked
            WHERE pos = CAST(ceil(n / 2.0) AS BIGINT))
SELECT v.order_id, v.product_id, v.unit_price, t.typical,
       CAST(v.unit_price AS DOUBLE) / CAST(t.typical AS DOUBLE) AS ratio
FROM v JOIN typical t USING (product_id)
WHERE v.unit_price > 2 * t.typical OR v.unit_price < 0.5 * t.typical
"""

REVENUE_BY_TIER_AT_ORDER_TIME_SQL = f"""
WITH {_STAR_SQL},
j AS (SELECT f.order_id, f.order_date, f.total_amount, f.landed_at, v.tier, v.effective_from,
             v.effective_to
      FROM fd f LEFT JOIN dim_customer v USING (customer_id)),
r AS (SELECT *, row_number() OVER (
          PARTITION BY order_id
          ORDER BY CASE WHEN effective_from <= landed_at
                             AND (effective_to IS NULL OR landed_at < effective_to)
                        THEN 0 ELSE 1 END, effective_from) AS rk
      FROM j)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       tier, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM r WHERE rk = 1 GROUP BY ALL
"""


def fact_revenue_by_store(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                          ) -> DataFrame:
    """Fact orders and revenue per store folder and month, to compare stores."""
    f = Star(spark, tables_dir, as_of).fact_orders_detail
    return f.groupBy(F.split(F.col("source_file"), "/").getItem(1).alias("store"),
                     F.year("order_date").alias("year"), F.month("order_date").alias("month")) \
        .agg(F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue"))


FACT_REVENUE_BY_STORE_SQL = f"""
WITH fd AS ({G.FACT_DETAIL_SQL})
SELECT split_part(source_file, '/', 2) AS store, CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM fd GROUP BY ALL
"""
