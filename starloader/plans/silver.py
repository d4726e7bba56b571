"""Bronze to silver: latest row per key, parsed, tagged and split.

Each silver job is one plan: a key-partitioned window keeps the latest landed
row, parsing and rule tagging are projections inside the same code-generated
stage, and the valid / quarantined outputs are two filters over it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloader.functions import rules as R
from starloader.functions.parsing import (malformed, money, ntz, parse_date, parse_decimal,
                                          parse_int, parse_timestamp_t)
from starloader.operators.dedup import latest_by
from starloader.operators.quality import tag

DEFAULT_AS_OF = _dt.datetime(2026, 1, 1)

ORDER_STATUSES = ["pending", "shipped", "delivered", "refunded"]
CUSTOMER_TIERS = ["standard", "silver", "gold"]
# Email must match in full; \w is ASCII letters, digits and underscore. One
# final line break is tolerated.
EMAIL_PATTERN = r"^[\w.-]+@[\w.-]+\.\w+\n?\z"

ORDER_FEED_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "quantity",
                      "unit_price", "status", "discount_code"]
CUSTOMER_FEED_COLUMNS = ["customer_id", "first_name", "last_name", "email", "address",
                         "signup_date", "tier", "phone"]
PRODUCT_FEED_COLUMNS = ["product_id", "name", "category", "unit_cost", "supplier_id",
                        "updated_at"]

SILVER_ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "quantity",
                        "unit_price", "status", "discount_code", "source_file", "landed_at",
                        "total_amount"]
SILVER_CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "city",
                           "country", "signup_date", "tier", "landed_at"]
SILVER_PRODUCT_COLUMNS = ["product_id", "name", "category", "unit_cost", "supplier_id",
                          "updated_at", "source_file", "landed_at"]
CUSTOMER_TRACKED = ["first_name", "last_name", "email", "city", "country", "tier"]


def _day(as_of) -> F.Column:
    return ntz(as_of).cast("date")


# ---------------------------------------------------------------- orders

def latest_orders(order_history: DataFrame) -> DataFrame:
    """Latest landed row per order_id (exact text); NULL-id rows per distinct
    content. Order: landed_at, then source_file, then file_line."""
    return latest_by(order_history, "order_id", ["landed_at", "source_file", "file_line"],
                     null_key_columns=ORDER_FEED_COLUMNS[1:])


def parse_orders(rows: DataFrame) -> DataFrame:
    """Typed order columns plus ``malformed_*`` flags, raw text kept aside."""
    return rows.select(
        "order_id", "customer_id", "product_id",
        F.col("order_date").alias("raw_order_date"),
        F.col("quantity").alias("raw_quantity"),
        F.col("unit_price").alias("raw_unit_price"),
        parse_date("order_date").alias("order_date"),
        parse_int("quantity").alias("quantity"),
        parse_decimal("unit_price").alias("unit_price"),
        "status", "discount_code", "source_file", "landed_at",
    ).withColumn("total_amount", money(F.col("quantity").cast("decimal(10,0)")
                                       * F.col("unit_price")))


def order_rules(as_of=DEFAULT_AS_OF) -> list[R.Rule]:
    return [
        R.not_null("order_id", "missing_order_id"),
        R.not_null("customer_id", "missing_customer_id"),
        R.not_null("product_id", "missing_product_id"),
        R.not_null("raw_order_date", "missing_order_date"),
        R.when_true(malformed("raw_order_date", F.col("order_date")), "malformed_order_date"),
        R.not_after("order_date", _day(as_of), "future_order_date"),
        R.when_true(malformed("raw_quantity", F.col("quantity")), "malformed_quantity"),
        R.at_least("quantity", 0, "invalid_quantity", inclusive=False),
        R.when_true(malformed("raw_unit_price", F.col("unit_price")), "malformed_unit_price"),
        R.at_least("unit_price", 0, "negative_unit_price"),
        R.allowed_values("status", ORDER_STATUSES, "invalid_status"),
    ]


def tag_orders(rows: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Parse and tag order rows (no deduplication); silver columns + reason."""
    return tag(parse_orders(rows), order_rules(as_of)).select(*SILVER_ORDER_COLUMNS,
                                                              "quarantine_reason")


def silver_orders(order_history: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Deduplicated, parsed and tagged orders; ``''`` reason means valid."""
    return tag_orders(latest_orders(order_history), as_of)


# ---------------------------------------------------------------- customers

def latest_customers(customer_history: DataFrame) -> DataFrame:
    return latest_by(customer_history, "customer_id",
                     ["landed_at", "source_file", "record_no"],
                     null_key_columns=[c for c in CUSTOMER_FEED_COLUMNS[1:]
                                       if c in customer_history.columns])


def customer_rules(as_of_day) -> list[R.Rule]:
    return [
        R.not_null("customer_id", "missing_customer_id"),
        R.not_null("first_name", "missing_first_name"),
        R.not_null("last_name", "missing_last_name"),
        R.not_null("city", "missing_city"),
        R.not_null("country", "missing_country"),
        R.allowed_values("tier", CUSTOMER_TIERS, "invalid_tier"),
        R.not_null("raw_signup_date", "missing_signup_date"),
        R.when_true(malformed("raw_signup_date", F.col("signup_date")), "malformed_signup_date"),
        R.not_after("signup_date", as_of_day, "future_signup_date"),
        R.matches("email", EMAIL_PATTERN, "invalid_email"),
    ]


def tag_customers(rows: DataFrame, as_of=DEFAULT_AS_OF, as_of_column: str | None = None
                  ) -> DataFrame:
    """Flatten the address, parse and tag customer rows.

    With ``as_of_column`` each row is judged at its own instant (a replay of
    loads judges a record when it arrives).
    """
    day = F.col(as_of_column).cast("date") if as_of_column else _day(as_of)
    flat = rows.select(
        "customer_id", "first_name", "last_name", "email",
        F.col("address.city").alias("city"), F.col("address.country").alias("country"),
        F.col("signup_date").alias("raw_signup_date"),
        parse_date("signup_date").alias("signup_date"),
        "tier", "landed_at", "source_file", "record_no",
    )
    return tag(flat, customer_rules(day))


def silver_customers(customer_history: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return tag_customers(latest_customers(customer_history), as_of) \
        .select(*SILVER_CUSTOMER_COLUMNS, "quarantine_reason")


# ---------------------------------------------------------------- products

def latest_products(product_history: DataFrame) -> DataFrame:
    return latest_by(product_history, "product_id", ["landed_at", "source_file"],
                     null_key_columns=PRODUCT_FEED_COLUMNS[1:])


def product_rules(as_of=DEFAULT_AS_OF) -> list[R.Rule]:
    return [
        R.not_null("product_id", "missing_product_id"),
        R.not_null("name", "missing_name"),
        R.not_null("category", "missing_category"),
        R.not_null("supplier_id", "missing_supplier_id"),
        R.when_true(malformed("raw_unit_cost", F.col("unit_cost")), "malformed_unit_cost"),
        R.at_least("unit_cost", 0, "negative_unit_cost"),
        R.when_true(malformed("raw_updated_at", F.col("updated_at")), "malformed_updated_at"),
        R.not_after("updated_at", ntz(as_of), "future_updated_at"),
    ]


def tag_products(rows: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    parsed = rows.select(
        "product_id", "name", "category",
        F.col("unit_cost").alias("raw_unit_cost"),
        parse_decimal("unit_cost").alias("unit_cost"),
        "supplier_id",
        F.col("updated_at").alias("raw_updated_at"),
        parse_timestamp_t("updated_at").alias("updated_at"),
        "source_file", "landed_at",
    )
    return tag(parsed, product_rules(as_of))


def silver_products(product_history: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return tag_products(latest_products(product_history), as_of) \
        .select(*SILVER_PRODUCT_COLUMNS, "quarantine_reason")


def valid(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("quarantine_reason") == "").drop("quarantine_reason")


# ---------------------------------------------------------------- reference SQL
# Standalone SQL (DuckDB dialect) over the landed tables, stating what each
# silver job returns; the tests compare the Spark jobs with it.

LATEST_ORDER_ROWS_SQL = """
SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, status,
       discount_code, source_file, file_line, landed_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY order_id,
        CASE WHEN order_id IS NULL THEN struct_pack(customer_id, product_id, order_date,
             quantity, unit_price, status, discount_code) END
      ORDER BY landed_at DESC, source_file DESC, file_line DESC) AS rn
  FROM order_feed)
WHERE rn = 1
"""

# Parses and tags rows of a relation ``kept`` with the order feed's columns.
ORDER_TAGS_SQL = """
parsed AS (
  SELECT order_id, customer_id, product_id,
         order_date AS raw_date, quantity AS raw_qty, unit_price AS raw_price,
         CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(order_date), '%Y-%m-%d') AS DATE) END AS d,
         CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(quantity) AS INTEGER) END AS q,
         CASE WHEN regexp_full_match(trim(unit_price), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(unit_price) AS DECIMAL(18,4)) END AS p,
         status, discount_code, source_file, landed_at
  FROM kept)
SELECT order_id, customer_id, product_id, d AS order_date, q AS quantity, p AS unit_price,
       status, discount_code, source_file, landed_at,
       CAST(round(CAST(q AS DECIMAL(10,0)) * p, 2) AS DECIMAL(18,2)) AS total_amount,
       concat_ws('; ',
         CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
         CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
         CASE WHEN product_id IS NULL THEN 'missing_product_id' END,
         CASE WHEN raw_date IS NULL THEN 'missing_order_date' END,
         CASE WHEN raw_date IS NOT NULL AND d IS NULL THEN 'malformed_order_date' END,
         CASE WHEN d > DATE '2026-01-01' THEN 'future_order_date' END,
         CASE WHEN raw_qty IS NOT NULL AND q IS NULL THEN 'malformed_quantity' END,
         CASE WHEN q <= 0 THEN 'invalid_quantity' END,
         CASE WHEN raw_price IS NOT NULL AND p IS NULL THEN 'malformed_unit_price' END,
         CASE WHEN p < 0 THEN 'negative_unit_price' END,
         CASE WHEN status NOT IN ('pending', 'shipped', 'delivered', 'refunded')
              THEN 'invalid_status' END) AS quarantine_reason
FROM parsed
"""

SILVER_ORDERS_SQL = f"""
WITH kept AS ({LATEST_ORDER_ROWS_SQL}),
{ORDER_TAGS_SQL}
"""


def customer_tags_sql(as_of_day: str) -> str:
    """Flattens, parses and tags rows of a relation ``kept`` with the customer
    feed's columns; ``as_of_day`` is the SQL date future signups are judged by."""
    return f"""
parsed AS (
  SELECT customer_id, first_name, last_name, email, address.city AS city,
         address.country AS country, signup_date AS raw_signup,
         CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(trim(signup_date), '%Y-%m-%d') AS DATE) END AS signup,
         tier, landed_at, {as_of_day} AS as_of_day
  FROM kept)
SELECT customer_id, first_name, last_name, email, city, country, signup AS signup_date, tier,
       landed_at,
       concat_ws('; ',
         CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
         CASE WHEN first_name IS NULL THEN 'missing_first_name' END,
         CASE WHEN last_name IS NULL THEN 'missing_last_name' END,
         CASE WHEN city IS NULL THEN 'missing_city' END,
         CASE WHEN country IS NULL THEN 'missing_country' END,
         CASE WHEN tier NOT IN ('standard', 'silver', 'gold') THEN 'invalid_tier' END,
         CASE WHEN raw_signup IS NULL THEN 'missing_signup_date' END,
         CASE WHEN raw_signup IS NOT NULL AND signup IS NULL THEN 'malformed_signup_date' END,
         CASE WHEN signup > as_of_day THEN 'future_signup_date' END,
         CASE WHEN NOT regexp_full_match(email,
              '[A-Za-z0-9_.-]+@[A-Za-z0-9_.-]+[.][A-Za-z0-9_]+\\n?')
              THEN 'invalid_email' END) AS quarantine_reason
FROM parsed
"""


SILVER_CUSTOMERS_SQL = f"""
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id,
          CASE WHEN customer_id IS NULL THEN struct_pack(first_name, last_name, email, address,
               signup_date, tier, phone) END
        ORDER BY landed_at DESC, source_file DESC, record_no DESC) AS rn
    FROM customer_feed)
  WHERE rn = 1),
{customer_tags_sql("DATE '2026-01-01'")}
"""

# Parses and tags rows of a relation ``kept`` with the product feed's columns.
PRODUCT_TAGS_SQL = """
parsed AS (
  SELECT product_id, name, category, unit_cost AS raw_cost,
         CASE WHEN regexp_full_match(trim(unit_cost), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(trim(unit_cost) AS DECIMAL(18,4)) END AS cost,
         supplier_id, updated_at AS raw_updated,
         CASE WHEN regexp_full_match(trim(updated_at),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(trim(updated_at), '%Y-%m-%dT%H:%M:%S') END AS updated,
         source_file, landed_at
  FROM kept)
SELECT product_id, name, category, cost AS unit_cost, supplier_id, updated AS updated_at,
       source_file, landed_at,
       concat_ws('; ',
         CASE WHEN product_id IS NULL THEN 'missing_product_id' END,
         CASE WHEN name IS NULL THEN 'missing_name' END,
         CASE WHEN category IS NULL THEN 'missing_category' END,
         CASE WHEN supplier_id IS NULL THEN 'missing_supplier_id' END,
         CASE WHEN raw_cost IS NOT NULL AND cost IS NULL THEN 'malformed_unit_cost' END,
         CASE WHEN cost < 0 THEN 'negative_unit_cost' END,
         CASE WHEN raw_updated IS NOT NULL AND updated IS NULL THEN 'malformed_updated_at' END,
         CASE WHEN updated > TIMESTAMP '2026-01-01 00:00:00' THEN 'future_updated_at' END
       ) AS quarantine_reason
FROM parsed
"""

# Ties left after landed_at and source_file fall to the remaining columns.
PRODUCT_TIEBREAK_SQL = """name DESC NULLS LAST, category DESC NULLS LAST,
                 unit_cost DESC NULLS LAST, supplier_id DESC NULLS LAST,
                 updated_at DESC NULLS LAST"""

SILVER_PRODUCTS_SQL = f"""
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_id,
          CASE WHEN product_id IS NULL THEN struct_pack(name, category, unit_cost, supplier_id,
               updated_at) END
        ORDER BY landed_at DESC, source_file DESC, {PRODUCT_TIEBREAK_SQL}) AS rn
    FROM product_feed)
  WHERE rn = 1),
{PRODUCT_TAGS_SQL}
"""
