"""Reports on the landed feeds themselves: rules, malformed values, repeats,
late and conflicting deliveries, and where each day's orders went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloader.functions.parsing import (malformed, parse_date, parse_decimal, parse_int,
                                          parse_timestamp_t)
from starloader.plans import gold as G
from starloader.plans import silver as S
from starloader.plans.star import Star, latest_order_rows
from starloader.sources.tables import Feeds

STATUS_RANK = {"pending": 1, "shipped": 2, "delivered": 3, "refunded": 4}


def rule_failure_counts(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                        ) -> DataFrame:
    """Deduplicated rows per feed and failed rule, plus a 'valid' count per feed."""
    st = Star(spark, tables_dir, as_of)

    def per_feed(feed: str, tagged: DataFrame) -> DataFrame:
        r = F.col("quarantine_reason")
        reasons = F.when(r == "", F.array(F.lit("valid"))).otherwise(F.split(r, "; "))
        return tagged.select(F.explode(reasons).alias("reason")) \
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(feed).alias("feed"), "reason", "rows")

    return (per_feed("orders", st.silver_orders)
            .unionByName(per_feed("customers", st.silver_customers))
            .unionByName(per_feed("products", st.silver_products)))


def quarantine_by_source_file(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                              ) -> DataFrame:
    """Kept and quarantined silver order rows per landed file."""
    so = Star(spark, tables_dir, as_of).silver_orders
    out = so.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.count_if(F.col("quarantine_reason") != "").alias("quarantined_rows"))
    return out.withColumn("bad_share", (F.col("quarantined_rows") / F.col("kept_rows"))
                          .cast("double"))


def _malformed_cells(feed: str, df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    cells = F.array(*[F.when(malformed(c, parsed),
                             F.struct(F.lit(c).alias("column_name"),
                                      F.col(c).alias("raw_value")))
                      for c, parsed in checks])
    return df.select(F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("cell"),
                     "source_file", "landed_at") \
        .select(F.lit(feed).alias("feed"), "cell.column_name", "cell.raw_value",
                "source_file", "landed_at")


def malformed_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-NULL feed value that does not parse into its type, per row."""
    f = Feeds(spark, tables_dir)
    return (_malformed_cells("orders", f.order_feed, [
        ("order_date", parse_date("order_date")), ("quantity", parse_int("quantity")),
        ("unit_price", parse_decimal("unit_price"))])
        .unionByName(_malformed_cells("customers", f.customer_feed, [
            ("signup_date", parse_date("signup_date"))]))
        .unionByName(_malformed_cells("products", f.product_feed, [
            ("unit_cost", parse_decimal("unit_cost")),
            ("updated_at", parse_timestamp_t("updated_at"))])))


_VERSION_COLUMNS = ["customer_id", "product_id", "order_date", "quantity", "unit_price",
                    "status"]


def conflicting_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders delivered with at least two distinct contents, and the winning file."""
    o = Feeds(spark, tables_dir).order_feed.where(F.col("order_id").isNotNull())
    recency = F.struct("landed_at", "source_file", "file_line")
    # Per order and content first (NULLs group together), then per order.
    per_version = o.groupBy("order_id", *_VERSION_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("lo"),
        F.max("landed_at").alias("hi"), F.max(recency).alias("latest"))
    per_order = per_version.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").alias("deliveries"),
        F.min("lo").alias("first_landed_at"), F.max("hi").alias("last_landed_at"),
        F.max("latest").alias("latest"))
    return per_order.where(F.col("versions") >= 2).select(
        "order_id", "versions", "deliveries", "first_landed_at", "last_landed_at",
        F.col("latest.source_file").alias("winning_file"))


def _whole_hours(start: Column, end: Column) -> Column:
    return F.floor(F.timestamp_diff("SECOND", start, end) / 3600).cast("bigint")


def late_order_report(spark: SparkSession, tables_dir: str, lag_days: int = 3) -> DataFrame:
    """Latest order rows that landed more than ``lag_days`` after their order date."""
    rows = latest_order_rows(spark, tables_dir).withColumn("d", parse_date("order_date"))
    midnight = F.col("d").cast("timestamp_ntz")
    late = rows.where(F.col("d").isNotNull()
                      & (F.col("landed_at") > midnight + F.make_dt_interval(F.lit(lag_days))))
    return late.select("order_id", F.col("d").alias("order_date"), "landed_at", "source_file",
                       _whole_hours(midnight, F.col("landed_at")).alias("lag_hours"))


def null_key_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order rows without a key, with their copy count and first landing."""
    o = Feeds(spark, tables_dir).order_feed.where(F.col("order_id").isNull())
    return o.groupBy(*S.ORDER_FEED_COLUMNS[1:]).agg(
        F.count(F.lit(1)).alias("copies"), F.min("landed_at").alias("first_landed_at"))


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes between successive deliveries of each order."""
    o = Feeds(spark, tables_dir).order_feed.where(F.col("order_id").isNotNull()).distinct()
    w = Window.partitionBy("order_id").orderBy("landed_at", "source_file", "file_line")
    moves = o.select(F.lag("status").over(w).alias("from_status"),
                     F.col("status").alias("to_status"),
                     (F.row_number().over(w) > 1).alias("has_prev"))
    moves = moves.where(F.col("has_prev") & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    counts = moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"))
    rank = F.create_map(*[x for k, v in STATUS_RANK.items() for x in (F.lit(k), F.lit(v))])
    a, b = rank[F.col("from_status")], rank[F.col("to_status")]
    return counts.withColumn("backwards", F.when(a.isNotNull() & b.isNotNull(), b < a))


def file_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order file delivery: its date, rows, delay in hours and delivery number."""
    o = Feeds(spark, tables_dir).order_feed
    per = o.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("rows"))
    file_date = F.try_to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1),
                              "yyyy-MM-dd")
    w = Window.partitionBy("source_file").orderBy("landed_at")
    return per.select(
        "source_file", "landed_at", file_date.alias("file_date"), "rows",
        _whole_hours(file_date.cast("timestamp_ntz"), F.col("landed_at")).alias("delay_hours"),
        F.row_number().over(w).cast("int").alias("delivery_no"))


_CUSTOMER_VALUE_COLUMNS = ["first_name", "last_name", "email", "address", "signup_date", "tier",
                           "phone"]


def customer_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer keys repeated in one snapshot file with disagreeing values."""
    c = Feeds(spark, tables_dir).customer_feed.where(F.col("customer_id").isNotNull())
    keys = ["source_file", "landed_at", "customer_id"]
    per_variant = c.groupBy(*keys, *_CUSTOMER_VALUE_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.max("record_no").alias("mx"))
    per_key = per_variant.groupBy(*keys).agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"),
        F.max("mx").alias("winner_record_no"))
    return per_key.where((F.col("copies") >= 2) & (F.col("variants") >= 2))


def product_cost_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of equal unit cost per product across extracts (gaps and islands).

    A product that an extract repeats counts once, with the row that the
    product dimension would take.
    """
    p = Feeds(spark, tables_dir).product_feed.where(F.col("product_id").isNotNull()) \
        .withColumn("cost", parse_decimal("unit_cost")).where(F.col("cost").isNotNull())
    once = Window.partitionBy("product_id", "landed_at").orderBy(*[
        F.desc_nulls_last(c) for c in ("source_file", "name", "category", "unit_cost",
                                       "supplier_id", "updated_at")])
    p = p.withColumn("__row", F.row_number().over(once)).where("__row = 1")
    w = Window.partitionBy("product_id").orderBy("landed_at")
    starts = p.withColumn("__new", (~F.lag("cost").over(w).eqNullSafe(F.col("cost")))
                          .cast("int"))
    runs = starts.withColumn("__run", F.sum("__new").over(w.rowsBetween(
        Window.unboundedPreceding, 0)))
    return runs.groupBy("product_id", "__run").agg(
        F.first("cost").alias("unit_cost"), F.min("landed_at").alias("first_seen"),
        F.max("landed_at").alias("last_seen"), F.count(F.lit(1)).alias("extracts")) \
        .drop("__run")


def layer_reconciliation(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                         ) -> DataFrame:
    """Per order date: bronze, kept, valid, quarantined, orphaned and fact rows.

    All layers are tagged by origin and unioned, then one aggregation groups
    them by date (NULL dates group together), so no join is needed.
    """
    st = Star(spark, tables_dir, as_of, reuse=True)
    zero = F.lit(0)

    def layer(df: DataFrame, date: Column, **flags: Column) -> DataFrame:
        cols = {k: flags.get(k, zero) for k in ("bronze_rows", "silver_kept", "valid",
                                                "quarantined", "orphaned", "facts")}
        return df.select(date.alias("order_date"), *[v.alias(k) for k, v in cols.items()])

    r = F.col("quarantine_reason")
    parts = [
        layer(st.order_history, parse_date("order_date"), bronze_rows=F.lit(1)),
        layer(st.silver_orders, F.col("order_date"), silver_kept=F.lit(1),
              valid=(r == "").cast("int"), quarantined=(r != "").cast("int")),
        layer(st.orphans.select("order_id", "order_date").distinct(), F.col("order_date"),
              orphaned=F.lit(1)),
        layer(st.fact_orders_detail, F.col("order_date"), facts=F.lit(1)),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    out = u.groupBy("order_date").agg(*[F.sum(c).cast("bigint").alias(c) for c in
                                        ("bronze_rows", "silver_kept", "valid", "quarantined",
                                         "orphaned", "facts")])
    return out.where(F.col("bronze_rows") > 0)


# ---------------------------------------------------------------- reference SQL
# Standalone SQL (DuckDB dialect) over the landed feeds, as_of 2026-01-01.

NULL_KEY_ORDERS_SQL = """
SELECT customer_id, product_id, order_date, quantity, unit_price, status, discount_code,
       count(*) AS copies, min(landed_at) AS first_landed_at
FROM order_feed WHERE order_id IS NULL
GROUP BY ALL
"""

CONFLICTING_ORDER_VERSIONS_SQL = """
WITH o AS (SELECT * FROM order_feed WHERE order_id IS NOT NULL),
versions AS (
  SELECT order_id, count(*) AS versions FROM (
    SELECT DISTINCT order_id, customer_id, product_id, order_date, quantity, unit_price, status
    FROM o) GROUP BY order_id),
winner AS (
  SELECT order_id, source_file AS winning_file FROM (
    SELECT order_id, source_file, row_number() OVER (
        PARTITION BY order_id ORDER BY landed_at DESC, source_file DESC, file_line DESC) AS rn
    FROM o) WHERE rn = 1),
per AS (SELECT order_id, count(*) AS deliveries, min(landed_at) AS first_landed_at,
               max(landed_at) AS last_landed_at FROM o GROUP BY order_id)
SELECT v.order_id, v.versions, p.deliveries, p.first_landed_at, p.last_landed_at,
       w.winning_file
FROM versions v JOIN per p USING (order_id) JOIN winner w USING (order_id)
WHERE v.versions >= 2
"""

ORDER_STATUS_TRANSITIONS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_feed WHERE order_id IS NOT NULL),
seq AS (
  SELECT lag(status) OVER w AS from_status, status AS to_status,
         row_number() OVER w AS pos
  FROM o WINDOW w AS (PARTITION BY order_id ORDER BY landed_at, source_file, file_line)),
moves AS (SELECT from_status, to_status, count(*) AS transitions FROM seq
          WHERE pos > 1 AND from_status IS DISTINCT FROM to_status GROUP BY ALL),
ranks(s, r) AS (VALUES ('pending', 1), ('shipped', 2), ('delivered', 3), ('refunded', 4))
SELECT m.from_status, m.to_status, m.transitions,
       CASE WHEN a.r IS NOT NULL AND b.r IS NOT NULL THEN b.r < a.r END AS backwards
FROM moves m LEFT JOIN ranks a ON m.from_status = a.s LEFT JOIN ranks b ON m.to_status = b.s
"""

FILE_ARRIVAL_DELAYS_SQL = """
WITH per AS (SELECT source_file, landed_at, count(*) AS rows FROM order_feed GROUP BY ALL),
dated AS (
  SELECT *, CAST(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1),
                              '%Y-%m-%d') AS DATE) AS file_date
  FROM per)
SELECT source_file, landed_at, file_date, rows,
       CAST(floor((epoch(landed_at) - epoch(CAST(file_date AS TIMESTAMP))) / 3600) AS BIGINT)
         AS delay_hours,
       CAST(row_number() OVER (PARTITION BY source_file ORDER BY landed_at) AS INTEGER)
         AS delivery_no
FROM dated
"""

CUSTOMER_KEY_CONFLICTS_SQL = """
WITH c AS (SELECT * FROM customer_feed WHERE customer_id IS NOT NULL),
per AS (
  SELECT source_file, landed_at, customer_id, count(*) AS copies,
         max(record_no) AS winner_record_no
  FROM c GROUP BY ALL),
variants AS (
  SELECT source_file, landed_at, customer_id, count(*) AS variants FROM (
    SELECT DISTINCT source_file, landed_at, customer_id, first_name, last_name, email, address,
           signup_date, tier, phone FROM c) GROUP BY ALL)
SELECT p.source_file, p.landed_at, p.customer_id, p.copies, v.variants, p.winner_record_no
FROM per p JOIN variants v USING (source_file, landed_at, customer_id)
WHERE p.copies >= 2 AND v.variants >= 2
"""

LATE_ORDER_REPORT_SQL = f"""
WITH latest AS ({S.LATEST_ORDER_ROWS_SQL}),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(trim(order_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 THEN CAST(try_strptime(trim(order_date), '%Y-%m-%d') AS DATE) END AS d
  FROM latest)
SELECT order_id, d AS order_date, landed_at, source_file,
       CAST(floor((epoch(landed_at) - epoch(CAST(d AS TIMESTAMP))) / 3600) AS BIGINT)
         AS lag_hours
FROM dated
WHERE d IS NOT NULL AND landed_at > CAST(d AS TIMESTAMP) + INTERVAL 3 DAY
"""

RULE_FAILURE_COUNTS_SQL = f"""
WITH so AS ({S.SILVER_ORDERS_SQL}), sc AS ({S.SILVER_CUSTOMERS_SQL}),
sp AS ({S.SILVER_PRODUCTS_SQL}),
reasons AS (
  SELECT 'orders' AS feed, quarantine_reason AS r FROM so
  UNION ALL SELECT 'customers', quarantine_reason FROM sc
  UNION ALL SELECT 'products', quarantine_reason FROM sp)
SELECT feed, reason, count(*) AS rows FROM (
  SELECT feed, CASE WHEN r = '' THEN ['valid'] ELSE string_split(r, '; ') END AS rs
  FROM reasons), unnest(rs) AS t(reason)
GROUP BY ALL
"""

QUARANTINE_BY_SOURCE_FILE_SQL = f"""
WITH so AS ({S.SILVER_ORDERS_SQL})
SELECT source_file, count(*) AS kept_rows,
       count(*) FILTER (WHERE quarantine_reason <> '') AS quarantined_rows,
       CAST(count(*) FILTER (WHERE quarantine_reason <> '') AS DOUBLE) / count(*) AS bad_share
FROM so GROUP BY source_file
"""

LAYER_ROW_COUNTS_SQL = f"""
WITH so AS ({S.SILVER_ORDERS_SQL}), sc AS ({S.SILVER_CUSTOMERS_SQL}),
sp AS ({S.SILVER_PRODUCTS_SQL})
SELECT 'orders' AS feed, (SELECT count(*) FROM order_feed) AS rows_in, count(*) AS deduplicated,
       count(*) FILTER (WHERE quarantine_reason = '') AS valid,
       count(*) FILTER (WHERE quarantine_reason <> '') AS quarantined FROM so
UNION ALL
SELECT 'customers', (SELECT count(*) FROM customer_feed), count(*),
       count(*) FILTER (WHERE quarantine_reason = ''),
       count(*) FILTER (WHERE quarantine_reason <> '') FROM sc
UNION ALL
SELECT 'products', (SELECT count(*) FROM product_feed), count(*),
       count(*) FILTER (WHERE quarantine_reason = ''),
       count(*) FILTER (WHERE quarantine_reason <> '') FROM sp
"""

_PLAIN_DECIMAL_SQL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
_DATE_SQL = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"

MALFORMED_VALUE_REPORT_SQL = f"""
SELECT 'orders' AS feed, 'order_date' AS column_name, order_date AS raw_value, source_file,
       landed_at FROM order_feed
WHERE order_date IS NOT NULL AND NOT (regexp_full_match(trim(order_date), {_DATE_SQL})
      AND try_strptime(trim(order_date), '%Y-%m-%d') IS NOT NULL)
UNION ALL
SELECT 'orders', 'quantity', quantity, source_file, landed_at FROM order_feed
WHERE quantity IS NOT NULL AND NOT (regexp_full_match(trim(quantity), '[+-]?[0-9]+')
      AND TRY_CAST(trim(quantity) AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'orders', 'unit_price', unit_price, source_file, landed_at FROM order_feed
WHERE unit_price IS NOT NULL AND NOT (regexp_full_match(trim(unit_price), {_PLAIN_DECIMAL_SQL})
      AND TRY_CAST(trim(unit_price) AS DECIMAL(18,4)) IS NOT NULL)
UNION ALL
SELECT 'customers', 'signup_date', signup_date, source_file, landed_at FROM customer_feed
WHERE signup_date IS NOT NULL AND NOT (regexp_full_match(trim(signup_date), {_DATE_SQL})
      AND try_strptime(trim(signup_date), '%Y-%m-%d') IS NOT NULL)
UNION ALL
SELECT 'products', 'unit_cost', unit_cost, source_file, landed_at FROM product_feed
WHERE unit_cost IS NOT NULL AND NOT (regexp_full_match(trim(unit_cost), {_PLAIN_DECIMAL_SQL})
      AND TRY_CAST(trim(unit_cost) AS DECIMAL(18,4)) IS NOT NULL)
UNION ALL
SELECT 'products', 'updated_at', updated_at, source_file, landed_at FROM product_feed
WHERE updated_at IS NOT NULL AND NOT (regexp_full_match(trim(updated_at),
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND try_strptime(trim(updated_at), '%Y-%m-%dT%H:%M:%S') IS NOT NULL)
"""

PRODUCT_COST_HISTORY_SQL = f"""
WITH p AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(unit_cost), {_PLAIN_DECIMAL_SQL})
              THEN TRY_CAST(trim(unit_cost) AS DECIMAL(18,4)) END AS cost
  FROM product_feed WHERE product_id IS NOT NULL),
c AS (SELECT * FROM p WHERE cost IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY product_id, landed_at
                                 ORDER BY source_file DESC NULLS LAST, {S.PRODUCT_TIEBREAK_SQL}) = 1),
marked AS (SELECT *, CASE WHEN lag(cost) OVER w IS NOT DISTINCT FROM cost THEN 0 ELSE 1 END AS s
           FROM c WINDOW w AS (PARTITION BY product_id ORDER BY landed_at)),
runs AS (SELECT *, sum(s) OVER (PARTITION BY product_id ORDER BY landed_at
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
         FROM marked)
SELECT product_id, min(cost) AS unit_cost, min(landed_at) AS first_seen,
       max(landed_at) AS last_seen, count(*) AS extracts
FROM runs GROUP BY product_id, run
"""

LAYER_RECONCILIATION_SQL = f"""
WITH so AS ({S.SILVER_ORDERS_SQL}), orph AS ({G.ORPHAN_ORDER_REPORT_SQL}),
fd AS ({G.FACT_DETAIL_SQL}),
u AS (
  SELECT CASE WHEN regexp_full_match(trim(order_date), {_DATE_SQL})
              THEN CAST(try_strptime(trim(order_date), '%Y-%m-%d') AS DATE) END AS order_date,
         1 AS b, 0 AS k, 0 AS v, 0 AS q, 0 AS o, 0 AS f FROM order_feed
  UNION ALL SELECT order_date, 0, 1, CASE WHEN quarantine_reason = '' THEN 1 ELSE 0 END,
                   CASE WHEN quarantine_reason <> '' THEN 1 ELSE 0 END, 0, 0 FROM so
  UNION ALL SELECT order_date, 0, 0, 0, 0, 1, 0 FROM (SELECT DISTINCT order_id, order_date
                                                     FROM orph)
  UNION ALL SELECT order_date, 0, 0, 0, 0, 0, 1 FROM fd)
SELECT order_date, CAST(sum(b) AS BIGINT) AS bronze_rows, CAST(sum(k) AS BIGINT) AS silver_kept,
       CAST(sum(v) AS BIGINT) AS valid, CAST(sum(q) AS BIGINT) AS quarantined,
       CAST(sum(o) AS BIGINT) AS orphaned, CAST(sum(f) AS BIGINT) AS facts
FROM u GROUP BY order_date HAVING sum(b) > 0
"""


def quarantine_reason_trend(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                            ) -> DataFrame:
    """Kept order rows per landing week (Monday) and quarantine reason, 'valid' for clean
    rows, to see whether feed quality improves."""
    so = Star(spark, tables_dir, as_of).silver_orders
    r = F.col("quarantine_reason")
    reasons = F.when(r == "", F.array(F.lit("valid"))).otherwise(F.split(r, "; "))
    return so.select(F.date_trunc("week", "landed_at").cast("date").alias("landing_week"),
                     F.explode(reasons).alias("reason")) \
        .groupBy("landing_week", "reason").agg(F.count(F.lit(1)).alias("rows"))


QUARANTINE_REASON_TREND_SQL = f"""
WITH so AS ({S.SILVER_ORDERS_SQL})
SELECT CAST(date_trunc('week', landed_at) AS DATE) AS landing_week, reason, count(*) AS rows
FROM (SELECT landed_at, CASE WHEN quarantine_reason = '' THEN ['valid']
                             ELSE string_split(quarantine_reason, '; ') END AS rs FROM so),
     unnest(rs) AS t(reason)
GROUP BY ALL
"""
