"""What late files, corrections and withdrawn loads change in the orders."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloader.functions.parsing import ntz
from starloader.operators.dedup import first_per_time
from starloader.plans import gold as G
from starloader.plans import silver as S
from starloader.plans.star import Star
from starloader.session import materialize, run_folder
from starloader.sources.tables import Feeds, TableStore

_RECENCY = ["source_file", "file_line"]
_FOLLOWED = ["customer_id", "product_id", "order_date", "quantity", "unit_price", "status",
             "discount_code", "total_amount"]
_VALID = "quarantine_reason = ''"


def order_states(order_feed: DataFrame, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """The silver row that each order had after every landing that delivered it."""
    return S.tag_orders(first_per_time(order_feed, "order_id", "landed_at", _RECENCY), as_of)


def _moves(order_feed: DataFrame, as_of) -> DataFrame:
    """(order_id, landed_at, now, before): what each landing changed in the valid orders."""
    landed = order_feed.where(F.col("landed_at").isNotNull())
    w = Window.partitionBy("order_id").orderBy("landed_at")
    row = F.when(F.expr(_VALID), F.struct(*_FOLLOWED))
    return (order_states(landed, as_of).select("order_id", "landed_at", row.alias("now"))
            .withColumn("before", F.lag("now").over(w))
            .where(~F.col("now").eqNullSafe(F.col("before"))))


def silver_orders_change_feed(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                              ) -> DataFrame:
    """Insertions, updates and deletions that each landing causes in the valid silver orders.

    Downstream systems follow the table by applying them in landing order. A
    quarantined correction deletes the order's row; equal values change nothing.
    """
    now, before = F.col("now"), F.col("before")
    change = (F.when(before.isNull(), "insert").when(now.isNull(), "delete").otherwise("update"))
    return (_moves(Feeds(spark, tables_dir).order_feed, as_of)
            .select("order_id", "landed_at", change.alias("change"),
                    F.coalesce(now, before).alias("row"))
            .select("order_id", "landed_at", "change", "row.*"))


DAILY_TOTALS = "daily_revenue_totals"
_TOTALS_SCHEMA = "order_date date, orders bigint, revenue decimal(38,2), landed_at timestamp_ntz"


def daily_changes(order_feed: DataFrame, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """(landed_at, order_date, orders_change, revenue_change) that differ from zero.

    A changed order takes back its old value on its old day and adds the new one.
    """
    def entry(side: str, sign: int) -> Column:
        amount = F.coalesce(f"{side}.total_amount", F.lit(0)).cast("decimal(38,2)") * sign
        return F.when(F.col(side).isNotNull(), F.struct(
            F.col(f"{side}.order_date").alias("order_date"), F.lit(sign).alias("n"),
            amount.cast("decimal(38,2)").alias("amount")))

    entries = F.filter(F.array(entry("before", -1), entry("now", 1)), lambda e: e.isNotNull())
    return (_moves(order_feed, as_of).select("landed_at", F.inline(entries))
            .groupBy("landed_at", "order_date")
            .agg(F.sum("n").alias("orders_change"),
                 F.sum("amount").cast("decimal(38,2)").alias("revenue_change"))
            .where("orders_change <> 0 or revenue_change <> 0"))


def add_to_daily_totals(store: TableStore, changes: DataFrame) -> DataFrame:
    """Bring the stored daily totals up to date and return each total a landing changed.

    ``changes`` come from :func:`daily_changes`, for landings later than those
    added before. Only the days they touch are read from the stored table and
    written, as a batch of changes over it.
    """
    stored = store.read(DAILY_TOTALS, _TOTALS_SCHEMA)
    w = Window.partitionBy("order_date").orderBy("landed_at") \
        .rowsBetween(Window.unboundedPreceding, 0)
    old = stored.select("order_date", F.col("orders").alias("__orders"),
                        F.col("revenue").alias("__revenue"))
    history = materialize(changes.join(old, "order_date", "left").select(
        "landed_at", "order_date",
        (F.coalesce("__orders", F.lit(0)) + F.sum("orders_change").over(w)).alias("orders"),
        (F.coalesce("__revenue", F.lit(0)) + F.sum("revenue_change").over(w))
        .cast("decimal(38,2)").alias("revenue"), "orders_change", "revenue_change"))
    last = F.max_by(F.struct("orders", "revenue"), "landed_at")
    newest = history.groupBy("order_date").agg(last.alias("last"), F.max("landed_at")
                                               .alias("landed_at"))
    store.upsert(DAILY_TOTALS, newest.select("order_date", "last.*", "landed_at"), ["order_date"])
    return history


def daily_revenue_by_landing(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF,
                             warehouse: str | None = None) -> DataFrame:
    """Every daily total of orders and revenue that a landing changed, with the change.

    The totals themselves are kept in ``daily_revenue_totals`` of ``warehouse``
    (by default a fresh folder); landings already added to them are left out.
    """
    store = TableStore(spark, warehouse or run_folder(spark, "daily-totals"))
    changes = daily_changes(Feeds(spark, tables_dir).order_feed, as_of)
    added = store.read(DAILY_TOTALS, _TOTALS_SCHEMA).agg(F.max("landed_at")).first()[0]
    if added is not None:
        changes = changes.where(F.col("landed_at") > ntz(added))
    return add_to_daily_totals(store, changes)


_DELIVERED = ["order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price",
              "status", "discount_code"]


def redelivered_file_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that a repeated delivery of an order file added or removed, repeats counted.

    Rows are counted per delivery. Each count goes to its own delivery's comparison,
    and as the earlier count to that of the file's next delivery.
    """
    feed = Feeds(spark, tables_dir).order_feed.where("landed_at is not null")
    of_file = Window.partitionBy("source_file").orderBy("landed_at")
    deliveries = feed.select("source_file", "landed_at").distinct().select(
        "source_file", "landed_at", F.lag("landed_at").over(of_file).alias("previous"),
        F.lead("landed_at").over(of_file).alias("next"))
    repeated = deliveries.where("previous is not null or next is not null")
    counts = feed.groupBy("source_file", "landed_at", *_DELIVERED).agg(F.count("*").alias("n")) \
        .join(repeated, ["source_file", "landed_at"])
    none = F.lit(0).cast("long")
    now = F.when(F.col("previous").isNotNull(), F.struct(
        F.col("landed_at").alias("at"), "previous", none.alias("before"), F.col("n").alias("now")))
    then = F.when(F.col("next").isNotNull(), F.struct(
        F.col("next").alias("at"), F.col("landed_at").alias("previous"), F.col("n").alias("before"),
        none.alias("now")))
    sides = F.filter(F.array(now, then), lambda x: x.isNotNull())
    compared = (counts.select("source_file", *_DELIVERED, F.explode(sides).alias("side"))
                .groupBy("source_file", F.col("side.at").alias("landed_at"),
                         F.col("side.previous").alias("previous_landed_at"), *_DELIVERED)
                .agg(F.sum("side.before").alias("copies_before"),
                     F.sum("side.now").alias("copies_now"))
                .where("copies_before <> copies_now"))
    change = F.when(F.col("copies_now") > F.col("copies_before"), "added").otherwise("removed")
    return compared.select("source_file", "landed_at", "previous_landed_at", *_DELIVERED,
                           change.alias("change"), "copies_before", "copies_now")


def monthly_revenue_restatement(spark: SparkSession, tables_dir: str, close_days: int = 5,
                                as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Each month's orders and revenue when its books closed and now.

    A month closes ``close_days`` days after it ends. Every state of an order
    lasts until its next delivery, so one pass over the states tells which of
    them stood at the closing of their month and which stand today.
    """
    w = Window.partitionBy("order_id").orderBy(F.col("landed_at").asc_nulls_first())
    states = order_states(Feeds(spark, tables_dir).order_feed, as_of) \
        .withColumn("until", F.lead("landed_at").over(w)).where(_VALID) \
        .withColumn("month", F.trunc("order_date", "MM"))
    closing = F.date_add(F.add_months("month", 1), close_days).cast("timestamp_ntz")
    closed = (F.col("landed_at") < closing) & (F.col("until").isNull()
                                               | (F.col("until") >= closing))
    amount = F.coalesce("total_amount", F.lit(0).cast("decimal(18,2)"))
    per_order = (states.select("order_id", "month", amount.alias("amount"),
                               F.coalesce(closed, F.lit(False)).alias("closed"),
                               F.col("until").isNull().alias("current"))
                 .where("closed or current").groupBy("order_id", "month")
                 .agg(*[F.max(s).alias(s) for s in ("closed", "current")],
                      *[F.sum(F.when(F.col(s), F.col("amount"))).alias(f"{s}_amount")
                        for s in ("closed", "current")]))

    def revenue(state: str) -> Column:
        total = F.coalesce(F.sum(f"{state}_amount"), F.lit(0))
        return total.cast("decimal(38,2)").alias(f"{state}_revenue")

    return per_order.groupBy("month").agg(
        F.count_if("closed").alias("closed_orders"), revenue("closed"),
        F.count_if("current").alias("current_orders"), revenue("current"),
        F.count_if(F.col("current") & ~F.col("closed")).alias("added_orders"),
        F.count_if(F.col("closed") & ~F.col("current")).alias("dropped_orders"))


def undo_order_loads(spark: SparkSession, tables_dir: str, start=_dt.datetime(2025, 6, 1),
                     stop=_dt.datetime(2025, 7, 1), as_of=S.DEFAULT_AS_OF,
                     warehouse: str | None = None) -> DataFrame:
    """Withdraw the order rows landed in ``[start, stop)`` and report each order's outcome.

    Affected orders return to their previous delivery, or go if there is none.
    The withdrawn rows move to ``withdrawn_orders``; ``silver_orders`` and
    ``quarantine_orders`` are rewritten from the rows that remain.
    """
    feed = Feeds(spark, tables_dir).order_feed
    landed = F.col("landed_at")
    withdrawn = F.coalesce((landed >= ntz(start)) & (landed < ntz(stop)), F.lit(False))
    store = TableStore(spark, warehouse or run_folder(spark, "undo"))
    store.append("withdrawn_orders",
                 feed.where(withdrawn).withColumn("reason", F.lit("load_withdrawn")))
    remaining = materialize(S.silver_orders(feed.where(~withdrawn), as_of))
    store.replace("silver_orders", S.valid(remaining))
    store.replace("quarantine_orders", remaining.where("quarantine_reason <> ''"))

    newest = first_per_time(store.read("withdrawn_orders").drop("reason"), "order_id",
                            "order_id", ["landed_at", *_RECENCY])
    kept = ["order_id", "landed_at", "source_file", "quarantine_reason",
            F.when(F.expr(_VALID), F.col("total_amount")).alias("amount")]
    old = S.tag_orders(newest, as_of).select(*kept).alias("old")
    new = remaining.select(*kept).alias("new")
    zero = F.lit(0).cast("decimal(18,2)")
    restored = F.col("new.order_id").isNotNull()
    return (old.join(new, F.col("old.order_id") == F.col("new.order_id"), "left")
            .where(F.col("new.landed_at").isNull()
                   | (F.col("old.landed_at") > F.col("new.landed_at")))
            .select("old.order_id", F.when(restored, "restored").otherwise("removed")
                    .alias("outcome"),
                    F.col("old.source_file").alias("old_file"),
                    F.col("new.source_file").alias("new_file"),
                    F.col("old.quarantine_reason").alias("old_reason"),
                    F.col("new.quarantine_reason").alias("new_reason"),
                    (F.coalesce("new.amount", zero) - F.coalesce("old.amount", zero))
                    .cast("decimal(38,2)").alias("amount_change")))


def _plain(key: str) -> Column:
    """A key without white space around it and with ASCII letters in one case."""
    return F.translate(F.regexp_replace(key, r"^[ \t\r\n]+|[ \t\r\n]+\z", ""),
                       "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def orphan_key_repairs(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Orphan orders whose unknown key equals a known one but for case or outer white space.

    ``loadable`` orders have exactly one such known key for every key that failed.
    """
    star = Star(spark, tables_dir, as_of)
    orphans = materialize(star.orphans.select("order_id", "customer_id", "product_id", "reason"))
    found = []
    for known, key, reason in ((star.known_customers, "customer_id", G.CUSTOMER_NOT_FOUND),
                               (star.known_products, "product_id", G.PRODUCT_NOT_FOUND)):
        matches = known.distinct().groupBy(_plain(key).alias("plain")).agg(
            F.count("*").alias("matches"), F.min(key).alias("known_key"))
        found.append(orphans.where(F.col("reason") == reason)
                     .select("order_id", "reason", F.col(key).alias("bad_key"),
                             _plain(key).alias("plain")).join(matches, "plain", "left"))
    one = F.coalesce(F.col("matches") == 1, F.lit(False))
    return (found[0].unionByName(found[1])
            .withColumn("loadable", F.min(one).over(Window.partitionBy("order_id")))
            .where("matches > 0")
            .select("order_id", "reason", "bad_key", "matches",
                    F.when(one, F.col("known_key")).alias("known_key"), "loadable"))


# ---------------------------------------------------------------- reference SQL
# Standalone SQL (DuckDB dialect) over the landed tables, as_of 2026-01-01.


def _orders_at_sql(instants: str) -> str:
    """Valid silver orders anew at every ``instant`` of a relation, which becomes landed_at."""
    return f"""
SELECT * FROM (
  WITH kept AS (
    SELECT * EXCLUDE (landed_at, instant, rn), instant AS landed_at
    FROM (SELECT f.*, i.instant, row_number() OVER (PARTITION BY i.instant, order_id
              ORDER BY landed_at DESC, source_file DESC, file_line DESC) AS rn
          FROM ({instants}) i JOIN order_feed f ON f.landed_at < i.instant
          WHERE order_id IS NOT NULL)
    WHERE rn = 1),
  {S.ORDER_TAGS_SQL})
WHERE quarantine_reason = ''"""


MONTHLY_REVENUE_RESTATEMENT_SQL = f"""
WITH months AS (
  SELECT DATE '2024-01-01' + to_months(CAST(n AS INTEGER)) AS month FROM range(25) t(n)),
closed AS (
  SELECT order_id, total_amount, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM ({_orders_at_sql("SELECT month + INTERVAL 1 MONTH + INTERVAL 5 DAY AS instant FROM months")})
  WHERE date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY = landed_at),
now AS (
  SELECT order_id, total_amount, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM ({S.SILVER_ORDERS_SQL}) WHERE quarantine_reason = '')
SELECT coalesce(c.month, n.month) AS month, count(c.order_id) AS closed_orders,
       CAST(coalesce(sum(c.total_amount), 0) AS DECIMAL(38,2)) AS closed_revenue,
       count(n.order_id) AS current_orders,
       CAST(coalesce(sum(n.total_amount), 0) AS DECIMAL(38,2)) AS current_revenue,
       count(*) FILTER (WHERE c.order_id IS NULL) AS added_orders,
       count(*) FILTER (WHERE n.order_id IS NULL) AS dropped_orders
FROM closed c FULL JOIN now n ON c.order_id = n.order_id AND c.month = n.month
GROUP BY ALL
"""

UNDO_ORDER_LOADS_SQL = f"""
WITH old AS ({S.SILVER_ORDERS_SQL}),
remaining AS (SELECT * FROM order_feed
              WHERE NOT (landed_at >= TIMESTAMP '2025-06-01' AND landed_at < TIMESTAMP '2025-07-01')),
new AS ({S.SILVER_ORDERS_SQL.replace("FROM order_feed", "FROM remaining")})
SELECT o.order_id, CASE WHEN n.order_id IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
       o.source_file AS old_file, n.source_file AS new_file,
       o.quarantine_reason AS old_reason, n.quarantine_reason AS new_reason,
       CAST(coalesce(CASE WHEN n.quarantine_reason = '' THEN n.total_amount END, 0)
            - coalesce(CASE WHEN o.quarantine_reason = '' THEN o.total_amount END, 0)
            AS DECIMAL(38,2)) AS amount_change
FROM old o LEFT JOIN new n ON o.order_id = n.order_id
WHERE o.order_id IS NOT NULL
  AND o.landed_at >= TIMESTAMP '2025-06-01' AND o.landed_at < TIMESTAMP '2025-07-01'
"""

ORPHAN_KEY_REPAIRS_SQL = f"""
WITH orphans AS (
  SELECT order_id, reason, CASE WHEN reason LIKE 'customer%' THEN customer_id
                                ELSE product_id END AS bad_key
  FROM ({G.ORPHAN_ORDER_REPORT_SQL})),
known AS (
  SELECT DISTINCT 'customer_not_found_in_dimension' AS reason, customer_id AS key
  FROM ({S.SILVER_CUSTOMERS_SQL}) WHERE quarantine_reason = ''
  UNION SELECT 'product_not_found_in_dimension', product_id
  FROM ({S.SILVER_PRODUCTS_SQL}) WHERE quarantine_reason = ''),
found AS (
  SELECT o.order_id, o.reason, o.bad_key, count(k.key) AS matches, min(k.key) AS known_key
  FROM orphans o LEFT JOIN known k ON o.reason = k.reason
   AND upper(trim(o.bad_key, ' ' || chr(9) || chr(10) || chr(13)))
       = upper(trim(k.key, ' ' || chr(9) || chr(10) || chr(13)))
  GROUP BY ALL)
SELECT order_id, reason, bad_key, matches, CASE WHEN matches = 1 THEN known_key END AS known_key,
       (SELECT bool_and(g.matches = 1) FROM found g WHERE g.order_id = f.order_id) AS loadable
FROM found f WHERE matches > 0
"""

REDELIVERED_FILE_DIFFERENCES_SQL = """
WITH d AS (
  SELECT source_file, landed_at, lag(landed_at) OVER (PARTITION BY source_file ORDER BY landed_at) AS p
  FROM (SELECT DISTINCT source_file, landed_at FROM order_feed)),
n AS (SELECT source_file, landed_at,
             struct_pack(order_id, customer_id, product_id, order_date, quantity, unit_price, status,
                         discount_code) AS v, count(*) AS copies
      FROM order_feed GROUP BY ALL),
c AS (
  SELECT d.source_file, d.landed_at, d.p, n.v, 0 AS b, n.copies AS a
  FROM d JOIN n ON n.source_file = d.source_file AND n.landed_at = d.landed_at WHERE d.p IS NOT NULL
  UNION ALL
  SELECT d.source_file, d.landed_at, d.p, n.v, n.copies, 0
  FROM d JOIN n ON n.source_file = d.source_file AND n.landed_at = d.p)
SELECT source_file, landed_at, p AS previous_landed_at, v.order_id, v.customer_id, v.product_id,
       v.order_date, v.quantity, v.unit_price, v.status, v.discount_code,
       CASE WHEN sum(a) > sum(b) THEN 'added' ELSE 'removed' END AS change,
       CAST(sum(b) AS BIGINT) AS copies_before, CAST(sum(a) AS BIGINT) AS copies_now
FROM c GROUP BY source_file, landed_at, p, v HAVING sum(a) <> sum(b)
"""

# Totals anew after every landing, and the days where they differ from before it.
DAILY_REVENUE_BY_LANDING_SQL = f"""
WITH loads AS (SELECT DISTINCT landed_at + INTERVAL 1 MICROSECOND AS load FROM order_feed),
totals AS (
  SELECT landed_at AS load, order_date AS d, count(*) AS n, coalesce(sum(total_amount), 0) AS r
  FROM ({_orders_at_sql("SELECT DISTINCT landed_at + INTERVAL 1 MICROSECOND AS instant FROM order_feed")})
  GROUP BY ALL),
grid AS (
  SELECT l.load, x.d, coalesce(t.n, 0) AS n, coalesce(t.r, 0) AS r
  FROM loads l CROSS JOIN (SELECT DISTINCT d FROM totals) x
  LEFT JOIN totals t ON t.load = l.load AND t.d = x.d),
steps AS (SELECT *, n - coalesce(lag(n) OVER w, 0) AS dn, r - coalesce(lag(r) OVER w, 0) AS dr
          FROM grid WINDOW w AS (PARTITION BY d ORDER BY load))
SELECT load - INTERVAL 1 MICROSECOND AS landed_at, d AS order_date, n AS orders,
       CAST(r AS DECIMAL(38,2)) AS revenue, dn AS orders_change,
       CAST(dr AS DECIMAL(38,2)) AS revenue_change
FROM steps WHERE dn <> 0 OR dr <> 0
"""
