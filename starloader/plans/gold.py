"""Silver to the star schema: calendar, dimensions, facts and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloader.functions.calendar import date_key
from starloader.functions.parsing import parse_date
from starloader.operators.calendar import date_dimension
from starloader.operators.dedup import first_per_time
from starloader.operators.merge import scd1_replay, scd2_replay
from starloader.operators.quality import known_only, orphans_all
from starloader.plans import silver as S

DEFAULT_RUN_ID = "adhoc"

FACT_COLUMNS = ["order_id", "customer_id", "product_id", "date_sk", "quantity", "unit_price",
                "total_amount", "status", "run_id"]
DIM_PRODUCT_COLUMNS = ["product_id", "name", "category", "unit_cost", "supplier_id",
                       "updated_at"]
DIM_CUSTOMER_COLUMNS = ["customer_id", *S.CUSTOMER_TRACKED, "signup_date",
                        "effective_from", "effective_to", "is_current"]
ORPHAN_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "quantity",
                  "unit_price", "status", "total_amount", "reason"]
CUSTOMER_NOT_FOUND = "customer_not_found_in_dimension"
PRODUCT_NOT_FOUND = "product_not_found_in_dimension"


def known_keys(tagged: DataFrame, key: str) -> DataFrame:
    """Keys whose latest silver row is valid."""
    return tagged.where((F.col("quarantine_reason") == "") & F.col(key).isNotNull()).select(key)


def orphan_orders(valid_orders: DataFrame, customers: DataFrame, products: DataFrame
                  ) -> DataFrame:
    """One row per valid order and failed reference check."""
    return orphans_all(valid_orders, [(customers, "customer_id", CUSTOMER_NOT_FOUND),
                                      (products, "product_id", PRODUCT_NOT_FOUND)]) \
        .select(*ORPHAN_COLUMNS)


def fact_rows(valid_orders: DataFrame, customers: DataFrame, products: DataFrame,
              run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """One fact per valid order whose customer and product are both known."""
    known = known_only(valid_orders, [(customers, "customer_id"), (products, "product_id")])
    return known.select("order_id", "customer_id", "product_id",
                        date_key("order_date").alias("date_sk"), "quantity", "unit_price",
                        "total_amount", "status", F.lit(run_id).alias("run_id"))


def star_inputs(order_history: DataFrame, customer_history: DataFrame,
                product_history: DataFrame, as_of=S.DEFAULT_AS_OF):
    """``(valid_orders, known_customers, known_products)`` over whole histories."""
    orders = S.valid(S.silver_orders(order_history, as_of))
    customers = known_keys(S.silver_customers(customer_history, as_of), "customer_id")
    products = known_keys(S.silver_products(product_history, as_of), "product_id")
    return orders, customers, products


def gold_fact_orders(order_history: DataFrame, customer_history: DataFrame,
                     product_history: DataFrame, as_of=S.DEFAULT_AS_OF,
                     run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    return fact_rows(*star_inputs(order_history, customer_history, product_history, as_of),
                     run_id=run_id)


def gold_dim_date(valid_orders: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Gapless calendar over valid order dates, also spanning stored facts."""
    return date_dimension(valid_orders, "order_date", extra_keys=facts)


def product_states(product_history: DataFrame, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Per product and load (landed_at): the silver row it had then, if valid."""
    at_load = first_per_time(product_history, "product_id", "landed_at", ["source_file"])
    return S.valid(S.tag_products(at_load, as_of))


def gold_dim_product(product_history: DataFrame, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Type-1 dimension after replaying every product load in landed_at order."""
    return scd1_replay(product_states(product_history, as_of), ["product_id"], "landed_at") \
        .select(*DIM_PRODUCT_COLUMNS)


def _first_loads(loads: DataFrame) -> DataFrame:
    """(day, at): the first load on or after each calendar day up to the last load."""
    per_day = loads.where(F.col("landed_at").isNotNull()).groupBy(
        F.col("landed_at").cast("date").alias("load_day")).agg(F.min("landed_at").alias("at"))
    before = F.lag("load_day").over(Window.orderBy("load_day"))
    since = F.coalesce(F.date_add(before, 1), F.col("load_day"))
    return per_day.withColumn("since", since).select(
        F.explode(F.sequence("since", "load_day")).alias("day"), "at")


def _when_due(at_load: DataFrame, loads: DataFrame) -> DataFrame:
    """Move records with a future signup date to the first load on or after that day.

    A record that a newer one replaces before its day never takes effect and goes.
    """
    newer = F.lead("landed_at").over(Window.partitionBy("customer_id").orderBy("landed_at"))
    signup = parse_date("signup_date")
    future = F.when(signup > F.col("landed_at").cast("date"), signup)
    # One row per calendar day, so the broadcast stays small at any scale.
    due = (at_load.withColumn("__newer", newer).withColumn("day", future)
           .join(F.broadcast(_first_loads(loads)), "day", "left")
           .withColumn("landed_at", F.coalesce("at", "landed_at")))
    late = F.coalesce(F.col("landed_at") >= F.col("__newer"), F.lit(False))
    return due.where(~late).select(*at_load.columns)


def customer_states(customer_history: DataFrame) -> DataFrame:
    """Per customer and load (landed_at): the silver row it had from then on, if valid.

    Loads judge all records landed so far, so one with a future signup date
    enters at the first load after it, even if nothing is delivered anew.
    """
    at_load = first_per_time(customer_history, "customer_id", "landed_at",
                             ["source_file", "record_no"])
    return S.valid(S.tag_customers(_when_due(at_load, customer_history),
                                   as_of_column="landed_at"))


def gold_dim_customer(customer_history: DataFrame) -> DataFrame:
    """Type-2 history after one load per distinct landed_at, as_of = landed_at."""
    return scd2_replay(customer_states(customer_history), ["customer_id"],
                       S.CUSTOMER_TRACKED, ["signup_date"], "landed_at") \
        .select(*DIM_CUSTOMER_COLUMNS)


def current_versions(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.where("is_current").select(
        "customer_id", *S.CUSTOMER_TRACKED, "signup_date", "effective_from")


# ---------------------------------------------------------------- reference SQL
# Standalone SQL (DuckDB dialect) over the landed tables, as_of 2026-01-01.

_STAR_INPUTS_SQL = f"""
so AS ({S.SILVER_ORDERS_SQL}),
sc AS ({S.SILVER_CUSTOMERS_SQL}),
sp AS ({S.SILVER_PRODUCTS_SQL}),
valid_orders AS (SELECT * FROM so WHERE quarantine_reason = ''),
known_customers AS (SELECT DISTINCT customer_id FROM sc
                    WHERE quarantine_reason = '' AND customer_id IS NOT NULL),
known_products AS (SELECT DISTINCT product_id FROM sp
                   WHERE quarantine_reason = '' AND product_id IS NOT NULL)
"""

GOLD_FACT_ORDERS_SQL = f"""
WITH {_STAR_INPUTS_SQL}
SELECT order_id, customer_id, product_id,
       CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER)
         AS date_sk,
       quantity, unit_price, total_amount, status, 'adhoc' AS run_id
FROM valid_orders
WHERE customer_id IN (SELECT customer_id FROM known_customers)
  AND product_id IN (SELECT product_id FROM known_products)
"""

ORPHAN_ORDER_REPORT_SQL = f"""
WITH {_STAR_INPUTS_SQL}
SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, status,
       total_amount, 'customer_not_found_in_dimension' AS reason
FROM valid_orders WHERE customer_id NOT IN (SELECT customer_id FROM known_customers)
UNION ALL
SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, status,
       total_amount, 'product_not_found_in_dimension' AS reason
FROM valid_orders WHERE product_id NOT IN (SELECT product_id FROM known_products)
"""

GOLD_DIM_DATE_SQL = f"""
WITH so AS ({S.SILVER_ORDERS_SQL}),
bounds AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM so
           WHERE quarantine_reason = ''),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date
         FROM bounds WHERE lo IS NOT NULL)
SELECT full_date,
       CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER)
         AS date_sk,
       CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(day(full_date) AS INTEGER) AS day, CAST(weekofyear(full_date) AS INTEGER) AS week,
       CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week
FROM days
"""

GOLD_DIM_PRODUCT_SQL = f"""
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_id, landed_at
        ORDER BY source_file DESC, {S.PRODUCT_TIEBREAK_SQL}) AS rn
    FROM product_feed WHERE product_id IS NOT NULL)
  WHERE rn = 1),
states AS (WITH {S.PRODUCT_TAGS_SQL}),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC) AS rn2
  FROM states WHERE quarantine_reason = '')
SELECT product_id, name, category, unit_cost, supplier_id, updated_at
FROM latest WHERE rn2 = 1
"""

GOLD_DIM_CUSTOMER_SQL = f"""
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, landed_at
                                 ORDER BY source_file DESC, record_no DESC) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL)
  WHERE rn = 1),
states AS (WITH {S.customer_tags_sql("CAST(landed_at AS DATE)")}),
valid AS (SELECT * FROM states WHERE quarantine_reason = ''),
marked AS (
  SELECT *, lag(struct_pack(first_name, last_name, email, city, country, tier))
              OVER (PARTITION BY customer_id ORDER BY landed_at) AS prev,
            row_number() OVER (PARTITION BY customer_id ORDER BY landed_at) AS pos
  FROM valid),
starts AS (
  SELECT * FROM marked
  WHERE pos = 1 OR prev IS DISTINCT FROM
        struct_pack(first_name, last_name, email, city, country, tier))
SELECT customer_id, first_name, last_name, email, city, country, tier, signup_date,
       landed_at AS effective_from,
       lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) AS effective_to,
       lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) IS NULL AS is_current
FROM starts
"""

CURRENT_CUSTOMER_VERSIONS_SQL = f"""
SELECT customer_id, first_name, last_name, email, city, country, tier, signup_date,
       effective_from
FROM ({GOLD_DIM_CUSTOMER_SQL}) WHERE is_current
"""

# Facts with the silver order columns they came from.
FACT_DETAIL_SQL = f"""
WITH {_STAR_INPUTS_SQL}
SELECT *, CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date)
               AS INTEGER) AS date_sk
FROM valid_orders
WHERE customer_id IN (SELECT customer_id FROM known_customers)
  AND product_id IN (SELECT product_id FROM known_products)
"""
