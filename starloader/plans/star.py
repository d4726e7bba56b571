"""Query entry points for the silver and gold layers over landed tables.

Every function here takes ``(spark, tables_dir, ...)`` and returns a lazy
DataFrame; nothing is collected. ``Star`` builds the shared plans (silver
tables, dimensions, facts) for one directory and ``as_of``.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.functions.parsing import ntz
from starloader.operators.merge import scd2_initial
from starloader.plans import gold as G
from starloader.plans import silver as S
from starloader.session import materialize
from starloader.sources.tables import Feeds


class Star:
    """Lazily built silver and gold DataFrames over one set of landed tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF,
                 run_id: str = G.DEFAULT_RUN_ID, landed_before=None, reuse: bool = False):
        """``reuse`` materialises the tagged silver orders once (a reliable
        checkpoint in the session's checkpoint folder) for reports that read
        them more than once, so the order feed is scanned and deduplicated
        once instead of once per use."""
        self.spark = spark
        self.feeds = Feeds(spark, tables_dir)
        self.as_of = as_of
        self.run_id = run_id
        self.landed_before = landed_before
        self.reuse = reuse

    def _cut(self, df: DataFrame) -> DataFrame:
        if self.landed_before is None:
            return df
        return df.where(F.col("landed_at") < ntz(self.landed_before))

    @cached_property
    def order_history(self) -> DataFrame:
        return self._cut(self.feeds.order_feed)

    @cached_property
    def customer_history(self) -> DataFrame:
        return self._cut(self.feeds.customer_feed)

    @cached_property
    def product_history(self) -> DataFrame:
        return self._cut(self.feeds.product_feed)

    @cached_property
    def silver_orders(self) -> DataFrame:
        tagged = S.silver_orders(self.order_history, self.as_of)
        return materialize(tagged) if self.reuse else tagged

    @cached_property
    def silver_customers(self) -> DataFrame:
        return S.silver_customers(self.customer_history, self.as_of)

    @cached_property
    def silver_products(self) -> DataFrame:
        return S.silver_products(self.product_history, self.as_of)

    @cached_property
    def valid_orders(self) -> DataFrame:
        return S.valid(self.silver_orders)

    @cached_property
    def known_customers(self) -> DataFrame:
        return G.known_keys(self.silver_customers, "customer_id")

    @cached_property
    def known_products(self) -> DataFrame:
        return G.known_keys(self.silver_products, "product_id")

    @cached_property
    def facts(self) -> DataFrame:
        return G.fact_rows(self.valid_orders, self.known_customers, self.known_products,
                           self.run_id)

    @cached_property
    def fact_orders_detail(self) -> DataFrame:
        """Facts with the silver order columns they came from (date, landed_at)."""
        known = G.known_only(self.valid_orders, [(self.known_customers, "customer_id"),
                                                 (self.known_products, "product_id")])
        return known.withColumn("date_sk", G.date_key("order_date"))

    @cached_property
    def orphans(self) -> DataFrame:
        return G.orphan_orders(self.valid_orders, self.known_customers, self.known_products)

    @cached_property
    def dim_date(self) -> DataFrame:
        return G.gold_dim_date(self.valid_orders)

    @cached_property
    def dim_product(self) -> DataFrame:
        return G.gold_dim_product(self.product_history, self.as_of)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return G.gold_dim_customer(self.customer_history)

    @cached_property
    def current_customers(self) -> DataFrame:
        return G.current_versions(self.dim_customer)


# ---------------------------------------------------------------- entry points

def silver_orders(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Latest row per order, parsed, priced and tagged; '' reason means valid."""
    return Star(spark, tables_dir, as_of).silver_orders


def silver_customers(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                     ) -> DataFrame:
    """Latest record per customer, address flattened, tagged."""
    return Star(spark, tables_dir, as_of).silver_customers


def silver_products(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                    ) -> DataFrame:
    """Latest row per product, cost and change time parsed, tagged."""
    return Star(spark, tables_dir, as_of).silver_products


def latest_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed order history reduced to the latest row per order key."""
    return S.latest_orders(Feeds(spark, tables_dir).order_feed)


def gold_dim_date(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Gapless calendar over the valid orders' date range."""
    return Star(spark, tables_dir, as_of).dim_date


def gold_dim_product(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                     ) -> DataFrame:
    """Type-1 product dimension after every product load."""
    return Star(spark, tables_dir, as_of).dim_product


def gold_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 customer dimension after one load per customer delivery."""
    return Star(spark, tables_dir).dim_customer


def gold_fact_orders(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF,
                     run_id: str = G.DEFAULT_RUN_ID) -> DataFrame:
    """One fact per valid order whose customer and product are known."""
    return Star(spark, tables_dir, as_of, run_id).facts


def orphan_order_report(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                        ) -> DataFrame:
    """Valid orders referencing an unknown customer or product, per failed check."""
    return Star(spark, tables_dir, as_of).orphans


def current_customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current type-2 version of every customer."""
    return Star(spark, tables_dir).current_customers


def initial_customer_dimension(spark: SparkSession, tables_dir: str,
                               as_of=_dt.datetime(2026, 1, 1)) -> DataFrame:
    """First versions of every valid customer for a dimension that does not exist yet."""
    src = S.valid(Star(spark, tables_dir, as_of).silver_customers)
    return scd2_initial(src, ["customer_id", *S.CUSTOMER_TRACKED, "signup_date"], as_of)


def order_date_bounds(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                      ) -> DataFrame:
    """Earliest and latest valid order date, distinct order days and the span."""
    v = Star(spark, tables_dir, as_of).valid_orders
    return v.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"),
                  F.countDistinct("order_date").alias("days_with_orders")) \
        .withColumn("span_days", (F.datediff("max_date", "min_date") + 1).cast("int"))


def layer_row_counts(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                     ) -> DataFrame:
    """Rows in, kept, valid and quarantined per silver feed."""
    st = Star(spark, tables_dir, as_of)

    def counts(feed: str, raw: DataFrame, tagged: DataFrame) -> DataFrame:
        # One aggregate over both inputs tagged by origin: no join needed.
        marks = raw.select(F.lit(True).alias("raw"), F.lit(None).cast("string").alias("r")) \
            .unionByName(tagged.select(F.lit(False).alias("raw"),
                                       F.col("quarantine_reason").alias("r")))
        return marks.agg(
            F.count_if("raw").alias("rows_in"),
            F.count_if(~F.col("raw")).alias("deduplicated"),
            F.count_if(~F.col("raw") & (F.col("r") == "")).alias("valid"),
            F.count_if(~F.col("raw") & (F.col("r") != "")).alias("quarantined"),
        ).select(F.lit(feed).alias("feed"), "rows_in", "deduplicated", "valid", "quarantined")

    return (counts("orders", st.order_history, st.silver_orders)
            .unionByName(counts("customers", st.customer_history, st.silver_customers))
            .unionByName(counts("products", st.product_history, st.silver_products)))


def fact_calendar_check(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF
                        ) -> DataFrame:
    """Fact date keys missing from the rebuilt calendar (none in a correct build)."""
    st = Star(spark, tables_dir, as_of, reuse=True)
    missing = st.facts.join(st.dim_date.select("date_sk"), "date_sk", "left_anti")
    return missing.groupBy("date_sk").agg(F.count(F.lit(1)).alias("count")) \
        .select(F.lit("fact_without_day").alias("kind"), "date_sk", "count")


# ---------------------------------------------------------------- reference SQL
# Standalone SQL (DuckDB dialect) over the landed tables, as_of 2026-01-01.

INITIAL_CUSTOMER_DIMENSION_SQL = f"""
SELECT customer_id, first_name, last_name, email, city, country, tier, signup_date,
       TIMESTAMP '2026-01-01 00:00:00' AS effective_from,
       CAST(NULL AS TIMESTAMP) AS effective_to, true AS is_current
FROM ({S.SILVER_CUSTOMERS_SQL}) WHERE quarantine_reason = ''
"""

ORDER_DATE_BOUNDS_SQL = f"""
SELECT min(order_date) AS min_date, max(order_date) AS max_date,
       count(DISTINCT order_date) AS days_with_orders,
       CAST(max(order_date) - min(order_date) + 1 AS INTEGER) AS span_days
FROM ({S.SILVER_ORDERS_SQL}) WHERE quarantine_reason = ''
"""

FACT_CALENDAR_CHECK_SQL = f"""
SELECT 'fact_without_day' AS kind, date_sk, count(*) AS count
FROM ({G.GOLD_FACT_ORDERS_SQL})
WHERE date_sk NOT IN (SELECT date_sk FROM ({G.GOLD_DIM_DATE_SQL}))
GROUP BY date_sk
"""
