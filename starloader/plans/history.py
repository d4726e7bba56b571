"""Reports over dimension history and over successive loads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloader.functions.parsing import ntz
from starloader.operators.merge import changed, scd2_apply, upsert
from starloader.plans import gold as G
from starloader.plans import silver as S
from starloader.plans.star import Star
from starloader.sources.tables import Feeds

DEFAULT_CUTOFF = _dt.datetime(2025, 6, 1)


def tier_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier moves between consecutive type-2 versions, per (from, to)."""
    d = Star(spark, tables_dir).dim_customer
    w = Window.partitionBy("customer_id").orderBy("effective_from")
    pairs = d.select(F.lag("tier").over(w).alias("from_tier"), F.col("tier").alias("to_tier"),
                     (F.row_number().over(w) > 1).alias("has_prev"))
    return pairs.where(F.col("has_prev") & ~F.col("from_tier").eqNullSafe(F.col("to_tier"))) \
        .groupBy("from_tier", "to_tier").agg(F.count(F.lit(1)).alias("moves"))


def customer_dimension_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 customer history from deliveries that hold only changes.

    Customers registered ahead enter at the first load on or after their signup
    date. Of several changes in one delivery, the one with the greatest number counts.
    """
    changes = Feeds(spark, tables_dir).customer_updates
    return G.gold_dim_customer(changes.withColumnRenamed("change_id", "record_no")
                               .withColumn("source_file", F.lit(None).cast("string")))


def scd2_violations(dim: DataFrame, keys: list[str], tracked: list[str]) -> DataFrame:
    """One row per key and violated type-2 law (none for a correct history)."""
    w = Window.partitionBy(*keys).orderBy("effective_from")
    per_row = dim.select(
        *keys, *tracked, "effective_from", "effective_to", "is_current",
        F.lead("effective_from").over(w).alias("next_from"),
        F.lag(F.struct(*tracked)).over(w).alias("prev_sig"),
        (F.row_number().over(w) > 1).alias("has_prev"),
        F.count_if("is_current").over(Window.partitionBy(*keys)).alias("n_current"))
    sig = F.struct(*tracked)
    checks = [
        ("current_count", F.col("n_current") != 1),
        ("open_not_current", F.col("effective_to").isNull() != F.col("is_current")),
        ("reversed", F.col("effective_to") <= F.col("effective_from")),
        ("gap_or_overlap", F.col("next_from").isNotNull()
         & ~F.col("effective_to").eqNullSafe(F.col("next_from"))),
        ("no_change", F.col("has_prev") & F.col("prev_sig").eqNullSafe(sig)),
    ]
    found = F.array(*[F.when(c, F.lit(name)) for name, c in checks])
    return per_row.select(*keys, F.explode(F.filter(found, lambda x: x.isNotNull()))
                          .alias("violation")).distinct()


def scd2_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the type-2 laws in the customer dimension."""
    return scd2_violations(Star(spark, tables_dir).dim_customer, ["customer_id"],
                           S.CUSTOMER_TRACKED)


def customer_dimension_as_of(spark: SparkSession, tables_dir: str,
                             at=_dt.datetime(2025, 1, 1)) -> DataFrame:
    """The customer dimension as it stood at instant ``at``."""
    d = Star(spark, tables_dir).dim_customer
    t = ntz(at)
    return d.where((F.col("effective_from") <= t)
                   & (F.col("effective_to").isNull() | (t < F.col("effective_to")))) \
        .select("customer_id", *S.CUSTOMER_TRACKED, "signup_date", "effective_from")


def _delivery_fingerprints(feed: DataFrame) -> DataFrame:
    """Per landed_at, an order-independent fingerprint of the delivered customers.

    File names and record positions don't count: the same customers under
    another name are the same content.
    """
    content = [c for c in feed.columns if c not in ("source_file", "record_no", "landed_at")]
    h = F.xxhash64(*[F.col(c) for c in content])
    return feed.groupBy("landed_at").agg(F.sum(h.cast("decimal(38,0)")).alias("h"),
                                         F.count(F.lit(1)).alias("n"))


def customer_changes_between_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify customer keys between the two newest distinct customer loads."""
    feed = Star(spark, tables_dir).customer_history
    fp = _delivery_fingerprints(feed)
    # t2, its fingerprint and t1 are scalar subqueries over one row per delivery.
    t2 = fp.agg(F.max("landed_at")).scalar()
    h2 = fp.where(F.col("landed_at") == t2).select("h").scalar()
    n2 = fp.where(F.col("landed_at") == t2).select("n").scalar()
    t1 = fp.where((F.col("landed_at") < t2) & ((F.col("h") != h2) | (F.col("n") != n2))) \
        .agg(F.max("landed_at")).scalar()
    old_rows = feed.where(F.col("landed_at") <= t1)
    old = S.valid(S.silver_customers(old_rows)).alias("o")
    new = S.valid(S.silver_customers(feed)).alias("n")
    both = old.join(new, "customer_id", "full_outer")
    diffs = F.concat_ws(",", *[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c))
                               for c in S.CUSTOMER_TRACKED])
    in_old, in_new = F.col("o.landed_at").isNotNull(), F.col("n.landed_at").isNotNull()
    change = (F.when(~in_old, "new").when(~in_new, "absent")
              .when(changed("o", "n", S.CUSTOMER_TRACKED), "changed").otherwise("unchanged"))
    return both.select("customer_id", change.alias("change"),
                       F.when(in_old & in_new, diffs).otherwise(F.lit("")).alias("changed_columns"))


def orphan_retry(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF,
                 as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Orphan orders of an earlier reference state that later loads resolved."""
    full = Star(spark, tables_dir, as_of, reuse=True)
    early_c = G.known_keys(S.silver_customers(
        full.customer_history.where(F.col("landed_at") < ntz(cutoff)), as_of), "customer_id")
    early_p = G.known_keys(S.silver_products(
        full.product_history.where(F.col("landed_at") < ntz(cutoff)), as_of), "product_id")
    before = G.orphan_orders(full.valid_orders, early_c, early_p)
    after = full.orphans.select("order_id").distinct()
    failed = before.groupBy("order_id").agg(
        F.max((F.col("reason") == G.CUSTOMER_NOT_FOUND).cast("int")).alias("c"),
        F.max((F.col("reason") == G.PRODUCT_NOT_FOUND).cast("int")).alias("p"))
    resolved = failed.join(after, "order_id", "left_anti")
    return resolved.select("order_id", F.when((F.col("c") == 1) & (F.col("p") == 1), "both")
                           .when(F.col("c") == 1, "customer").otherwise("product")
                           .alias("resolved_by"))


def fact_orders_two_runs(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF,
                         as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Facts after an early load then a full load: upserted, never deleted."""
    run1 = Star(spark, tables_dir, as_of, landed_before=cutoff).facts
    run2 = Star(spark, tables_dir, as_of).facts
    cols = [c for c in G.FACT_COLUMNS if c != "run_id"]
    kept = run1.join(run2.select("order_id"), "order_id", "left_anti")
    return run2.select(*cols, F.lit("run2").alias("origin")) \
        .unionByName(kept.select(*cols, F.lit("run1_only").alias("origin")))


def customer_dimension_incremental_load(spark: SparkSession, tables_dir: str,
                                        cutoff=DEFAULT_CUTOFF, as_of=S.DEFAULT_AS_OF
                                        ) -> DataFrame:
    """One type-2 load at ``as_of`` on top of the dimension as loads before ``cutoff`` left it.

    The earlier dimension is the replay of loads landed before ``cutoff``; the
    load's source is every valid customer over the whole feed. This is the
    step the loading job runs on each new delivery.
    """
    st = Star(spark, tables_dir, as_of)
    before = G.gold_dim_customer(st.customer_history.where(F.col("landed_at") < ntz(cutoff)))
    src = S.valid(st.silver_customers).select("customer_id", *S.CUSTOMER_TRACKED, "signup_date")
    return scd2_apply(before, src, ["customer_id"], S.CUSTOMER_TRACKED, ["signup_date"], as_of)


def product_dimension_incremental_load(spark: SparkSession, tables_dir: str,
                                       cutoff=DEFAULT_CUTOFF, as_of=S.DEFAULT_AS_OF
                                       ) -> DataFrame:
    """One type-1 load of all valid products onto the dimension loads before ``cutoff`` left."""
    st = Star(spark, tables_dir, as_of)
    before = G.gold_dim_product(st.product_history.where(F.col("landed_at") < ntz(cutoff)),
                                as_of)
    src = S.valid(st.silver_products).select(*G.DIM_PRODUCT_COLUMNS)
    return upsert(before, src, ["product_id"])


# ---------------------------------------------------------------- reference SQL
# Standalone SQL (DuckDB dialect) over the landed tables.

# Judges every customer's newest record anew at every load.
CUSTOMER_DIMENSION_FROM_CHANGES_SQL = f"""
WITH kept AS (
  SELECT * EXCLUDE (landed_at, load_time, rn), load_time AS landed_at FROM (
    SELECT u.*, load_time, row_number() OVER (PARTITION BY load_time, customer_id
                                              ORDER BY u.landed_at DESC, change_id DESC) AS rn
    FROM (SELECT DISTINCT landed_at AS load_time FROM customer_updates) l
    JOIN customer_updates u ON u.landed_at <= load_time WHERE customer_id IS NOT NULL)
  WHERE rn = 1),
states AS (WITH {S.customer_tags_sql("CAST(landed_at AS DATE)")}),
marked AS (
  SELECT *, struct_pack(first_name, last_name, email, city, country, tier) AS now,
         lag(now) OVER w AS prev, row_number() OVER w AS pos
  FROM states WHERE quarantine_reason = ''
  WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at))
SELECT customer_id, first_name, last_name, email, city, country, tier, signup_date,
       landed_at AS effective_from, lead(landed_at) OVER v AS effective_to,
       lead(landed_at) OVER v IS NULL AS is_current
FROM marked WHERE pos = 1 OR prev IS DISTINCT FROM now
WINDOW v AS (PARTITION BY customer_id ORDER BY landed_at)
"""

TIER_TRANSITIONS_SQL = f"""
WITH d AS ({G.GOLD_DIM_CUSTOMER_SQL}),
seq AS (SELECT lag(tier) OVER w AS from_tier, tier AS to_tier, row_number() OVER w AS pos
        FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY effective_from))
SELECT from_tier, to_tier, count(*) AS moves FROM seq
WHERE pos > 1 AND from_tier IS DISTINCT FROM to_tier GROUP BY ALL
"""

CUSTOMER_DIMENSION_AS_OF_SQL = f"""
SELECT customer_id, first_name, last_name, email, city, country, tier, signup_date,
       effective_from
FROM ({G.GOLD_DIM_CUSTOMER_SQL})
WHERE effective_from <= TIMESTAMP '2025-01-01 00:00:00'
  AND (effective_to IS NULL OR TIMESTAMP '2025-01-01 00:00:00' < effective_to)
"""

SCD2_INTEGRITY_CHECK_SQL = f"""
WITH d AS ({G.GOLD_DIM_CUSTOMER_SQL}),
r AS (SELECT *, lead(effective_from) OVER w AS next_from,
             lag(struct_pack(first_name, last_name, email, city, country, tier)) OVER w AS prev,
             row_number() OVER w AS pos,
             count(*) FILTER (WHERE is_current) OVER (PARTITION BY customer_id) AS n_current
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY effective_from))
SELECT DISTINCT customer_id, violation FROM (
  SELECT customer_id, 'current_count' AS violation FROM r WHERE n_current <> 1
  UNION ALL SELECT customer_id, 'open_not_current' FROM r
            WHERE (effective_to IS NULL) <> is_current
  UNION ALL SELECT customer_id, 'reversed' FROM r WHERE effective_to <= effective_from
  UNION ALL SELECT customer_id, 'gap_or_overlap' FROM r
            WHERE next_from IS NOT NULL AND effective_to IS DISTINCT FROM next_from
  UNION ALL SELECT customer_id, 'no_change' FROM r
            WHERE pos > 1 AND prev IS NOT DISTINCT FROM
                  struct_pack(first_name, last_name, email, city, country, tier))
"""

def _landed_before_sql(sql: str, cutoff: str) -> str:
    """The same SQL over only the feed rows landed before ``cutoff``."""
    for feed in ("order_feed", "customer_feed", "product_feed"):
        sql = sql.replace(f"FROM {feed}",
                          f"FROM (SELECT * FROM {feed} WHERE landed_at < TIMESTAMP '{cutoff}')")
    return sql


FACT_ORDERS_TWO_RUNS_SQL = f"""
WITH run2 AS ({G.GOLD_FACT_ORDERS_SQL}),
run1 AS ({_landed_before_sql(G.GOLD_FACT_ORDERS_SQL, "2025-06-01 00:00:00")})
SELECT order_id, customer_id, product_id, date_sk, quantity, unit_price, total_amount, status,
       'run2' AS origin FROM run2
UNION ALL
SELECT order_id, customer_id, product_id, date_sk, quantity, unit_price, total_amount, status,
       'run1_only' FROM run1 WHERE order_id NOT IN (SELECT order_id FROM run2)
"""

CUSTOMER_CHANGES_BETWEEN_SNAPSHOTS_SQL = f"""
WITH fp AS (
  SELECT landed_at, sum(hash(customer_id, first_name, last_name, email, address, signup_date,
                             tier, phone)) AS h, count(*) AS n
  FROM customer_feed GROUP BY landed_at),
newest AS (SELECT * FROM fp ORDER BY landed_at DESC LIMIT 1),
t1c AS (SELECT max(f.landed_at) AS t1 FROM fp f, newest x
        WHERE f.landed_at < x.landed_at AND (f.h <> x.h OR f.n <> x.n)),
old AS ({S.SILVER_CUSTOMERS_SQL.replace(
    "FROM customer_feed",
    "FROM (SELECT * FROM customer_feed WHERE landed_at <= (SELECT t1 FROM t1c))")}),
new AS ({S.SILVER_CUSTOMERS_SQL}),
o AS (SELECT * FROM old WHERE quarantine_reason = ''),
n AS (SELECT * FROM new WHERE quarantine_reason = '')
SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'new' WHEN n.customer_id IS NULL THEN 'absent'
            WHEN o.first_name IS DISTINCT FROM n.first_name
              OR o.last_name IS DISTINCT FROM n.last_name OR o.email IS DISTINCT FROM n.email
              OR o.city IS DISTINCT FROM n.city OR o.country IS DISTINCT FROM n.country
              OR o.tier IS DISTINCT FROM n.tier THEN 'changed'
            ELSE 'unchanged' END AS change,
       CASE WHEN o.customer_id IS NOT NULL AND n.customer_id IS NOT NULL THEN concat_ws(',',
            CASE WHEN o.first_name IS DISTINCT FROM n.first_name THEN 'first_name' END,
            CASE WHEN o.last_name IS DISTINCT FROM n.last_name THEN 'last_name' END,
            CASE WHEN o.email IS DISTINCT FROM n.email THEN 'email' END,
            CASE WHEN o.city IS DISTINCT FROM n.city THEN 'city' END,
            CASE WHEN o.country IS DISTINCT FROM n.country THEN 'country' END,
            CASE WHEN o.tier IS DISTINCT FROM n.tier THEN 'tier' END) ELSE '' END
         AS changed_columns
FROM o FULL OUTER JOIN n ON o.customer_id = n.customer_id
"""


def _references_before_sql(sql: str, cutoff: str) -> str:
    """The same SQL with customer and product rows landed before ``cutoff`` only."""
    for feed in ("customer_feed", "product_feed"):
        sql = sql.replace(f"FROM {feed}",
                          f"FROM (SELECT * FROM {feed} WHERE landed_at < TIMESTAMP '{cutoff}')")
    return sql


ORPHAN_RETRY_SQL = f"""
WITH before AS ({_references_before_sql(G.ORPHAN_ORDER_REPORT_SQL, "2025-06-01 00:00:00")}),
after AS ({G.ORPHAN_ORDER_REPORT_SQL}),
f AS (SELECT order_id,
             max(CASE WHEN reason = 'customer_not_found_in_dimension' THEN 1 ELSE 0 END) AS c,
             max(CASE WHEN reason = 'product_not_found_in_dimension' THEN 1 ELSE 0 END) AS p
      FROM before GROUP BY order_id)
SELECT order_id, CASE WHEN c = 1 AND p = 1 THEN 'both' WHEN c = 1 THEN 'customer'
                      ELSE 'product' END AS resolved_by
FROM f WHERE order_id NOT IN (SELECT order_id FROM after)
"""
