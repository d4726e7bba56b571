"""The loading job: landing feeds to the star schema under one run id.

Steps run in order, each a Spark plan ending in one write:

1. bronze: append customer records, incoming order file records and the
   product rows newer than each store's mark (then advance the mark);
2. silver: deduplicate, parse and tag each feed once into a staging table,
   then write valid and quarantined rows as two filters over it;
3. gold: rebuild the calendar, apply one type-2 customer load and one
   type-1 product load, write orphan quarantine, upsert the facts.

Every mutable table is a new snapshot in a ``TableStore``, except the facts:
a run writes only its own, and readers merge them. Writing each stage cuts lineage, so a lost executor recomputes at most one stage. The
run is logged RUNNING, then SUCCESS, or FAILED with the error, which is
re-raised.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloader.functions.parsing import ntz
from starloader.operators.merge import (assert_unique_keys, changed_rows, check_as_of, scd2_apply,
                                        scd2_initial, upsert)
from starloader.plans import gold as G
from starloader.plans import silver as S
from starloader.plans.audit import MARKS_TABLE, RunAudit, counted, now, setup_metadata
from starloader.plans.ingest import (bronze_customer_rows, bronze_order_rows, checked_products,
                                     order_records)
from starloader.plans.marks import incremental_batch, latest_marks, next_marks
from starloader.session import run_folder
from starloader.sources.tables import Feeds, TableStore

BRONZE_TABLES = ["bronze_customers", "bronze_orders", "bronze_products"]
SILVER_TABLES = ["silver_orders", "silver_customers", "silver_products", "quarantine_orders",
                 "quarantine_customers", "quarantine_products"]
GOLD_TABLES = ["dim_date", "dim_customer", "dim_product", "fact_orders",
               "quarantine_fact_orders"]
STEP_NAMES = ["bronze_customers", "bronze_orders", "bronze_products", "silver_orders",
              "silver_customers", "silver_products", "gold_dim_date", "gold_dim_customer",
              "gold_dim_product", "gold_fact_orders"]
ALL_TABLES = BRONZE_TABLES + SILVER_TABLES + GOLD_TABLES + [
    "pipeline_watermarks", "pipeline_runs", "pipeline_run_steps"]

FACT_SCHEMA = ("order_id string, customer_id string, product_id string, date_sk int, "
               "quantity int, unit_price decimal(18,4), total_amount decimal(18,2), "
               "status string, run_id string")


class StarJob:
    """One run of the loading job over a landing folder into a warehouse."""

    def __init__(self, spark: SparkSession, landing_dir: str, warehouse: str,
                 run_id: str | None = None, as_of=S.DEFAULT_AS_OF,
                 skip_loaded_files: bool = False, only_changed_facts: bool = False,
                 compact_after: int = 8):
        """``skip_loaded_files`` lands only deliveries not yet in bronze (customer
        snapshots by file and arrival, order files by file), so reruns do not grow
        bronze; by default every run appends everything, as a full reload.
        ``only_changed_facts`` writes new and changed facts alone, so ``run_id`` names
        the run that last changed a fact. Stored facts are compacted once more than
        ``compact_after`` runs have written changes over them."""
        self.skip_loaded_files = skip_loaded_files
        self.only_changed_facts = only_changed_facts
        self.compact_after = compact_after
        self.spark = spark
        self.feeds = Feeds(spark, landing_dir)
        self.store = TableStore(spark, warehouse)
        self.run_id = run_id or str(uuid.uuid4())
        self.as_of = as_of
        self.audit = RunAudit(self.store, self.run_id)

    # ------------------------------------------------------------ helpers
    def _write(self, table: str, df: DataFrame, replace: bool = True, **metrics) -> dict:
        obs_df, obs = counted(df, table, **metrics)
        if replace:
            self.store.replace(table, obs_df)
        else:
            self.store.append(table, obs_df)
        return obs.get

    # ------------------------------------------------------------ bronze
    def _not_loaded(self, rows: DataFrame, table: str, keys: list[str]) -> DataFrame:
        if not (self.skip_loaded_files and self.store.exists(table)):
            return rows
        loaded = self.store.read(table, merge_schema=True).select(*keys).distinct()
        return rows.join(loaded, keys, "left_anti")

    def bronze_customers(self) -> None:
        with self.audit.step("bronze_customers") as c:
            rows = bronze_customer_rows(self.feeds.customer_feed, self.run_id, self.as_of)
            rows = self._not_loaded(rows, "bronze_customers", ["source_file", "landed_at"])
            m = self._write("bronze_customers", rows, replace=False)
            c.update(row_count_in=m["rows"], row_count_out=m["rows"])

    def bronze_orders(self) -> None:
        with self.audit.step("bronze_orders") as c:
            lines = self._not_loaded(self.feeds.order_file_lines, "bronze_orders",
                                     ["source_file"])
            rows = bronze_order_rows(lines, self.run_id, self.as_of)
            m = self._write("bronze_orders", rows, replace=False)
            c.update(row_count_in=order_records(lines).count(), row_count_out=m["rows"])

    def bronze_products(self) -> None:
        with self.audit.step("bronze_products") as c:
            marks_log = self.feeds.mark_log.unionByName(self.store.read(MARKS_TABLE))
            batch = incremental_batch(checked_products(self.feeds.product_feed),
                                      latest_marks(marks_log))
            rows = batch.select(*[c_ for c_ in self.feeds.product_feed.columns], "updated_ts",
                                F.lit(self.run_id).alias("run_id"),
                                ntz(self.as_of).alias("ingestion_ts"))
            staged = self._write("bronze_products_batch", rows)
            if staged["rows"] > 0:
                loaded = self.store.read("bronze_products_batch")
                self._write("bronze_products", loaded, replace=False)
                # The mark advances only after the append has succeeded.
                marks = next_marks(loaded.withColumn(
                    "source_name", F.regexp_extract("source_file", r"^([^/]+/[^/]+)/", 1)),
                    self.as_of, now())
                self._write(MARKS_TABLE, marks, replace=False)
            c.update(row_count_in=staged["rows"], row_count_out=staged["rows"])

    # ------------------------------------------------------------ silver
    def order_history(self) -> DataFrame:
        landed = self.feeds.order_feed.select(*S.ORDER_FEED_COLUMNS, "source_file", "file_line",
                                              "landed_at")
        if not self.store.exists("bronze_orders"):
            return landed
        appended = self.store.read("bronze_orders", merge_schema=True).select(
            *S.ORDER_FEED_COLUMNS, "source_file", F.col("line_no").alias("file_line"),
            F.col("ingestion_ts").alias("landed_at"))
        return landed.unionByName(appended)

    def _silver(self, step: str, raw: DataFrame, build, valid_table: str,
                bad_table: str) -> None:
        """Tag ``raw`` with ``build`` into a staging table (counting rows in on
        the input side of the same write), then split it into valid and
        quarantined tables."""
        with self.audit.step(step) as c:
            raw_obs = Observation(f"{step}_in")
            tagged = build(raw.observe(raw_obs, F.count(F.lit(1)).alias("rows")))
            r = F.col("quarantine_reason")
            m = self._write(f"{valid_table}_tagged", tagged,
                            valid=F.count_if(r == ""), bad=F.count_if(r != ""))
            staged = self.store.read(f"{valid_table}_tagged")
            self.store.replace(valid_table, S.valid(staged))
            self.store.replace(bad_table, staged.where(r != ""))
            if m["valid"] + m["bad"] != m["rows"]:
                raise AssertionError(f"{step}: valid plus quarantined differs from kept rows")
            c.update(row_count_in=raw_obs.get["rows"], row_count_out=m["valid"],
                     quarantined_count=m["bad"])

    def silver(self) -> None:
        self._silver("silver_orders", self.order_history(),
                     lambda df: S.silver_orders(df, self.as_of),
                     "silver_orders", "quarantine_orders")
        cust = self.feeds.customer_feed
        if self.store.exists("bronze_customers"):
            cust = self.store.read("bronze_customers", merge_schema=True) \
                .drop("run_id", "ingestion_ts")
        self._silver("silver_customers", cust, lambda df: S.silver_customers(df, self.as_of),
                     "silver_customers", "quarantine_customers")
        prod = self.feeds.product_feed
        if self.store.exists("bronze_products"):
            prod = prod.unionByName(self.store.read("bronze_products", merge_schema=True)
                                    .select(*prod.columns))
        self._silver("silver_products", prod, lambda df: S.silver_products(df, self.as_of),
                     "silver_products", "quarantine_products")

    # ------------------------------------------------------------ gold
    def _facts_now(self) -> DataFrame:
        return self.store.read("fact_orders", FACT_SCHEMA)

    def dim_date(self) -> None:
        with self.audit.step("gold_dim_date") as c:
            orders = self.store.read("silver_orders")
            dim = G.gold_dim_date(orders, facts=self._facts_now().select("date_sk"))
            m = self._write("dim_date", dim)
            c.update(row_count_in=m["rows"], row_count_out=m["rows"])

    def dim_customer(self) -> None:
        with self.audit.step("gold_dim_customer") as c:
            src = self.store.read("silver_customers").select(
                "customer_id", *S.CUSTOMER_TRACKED, "signup_date")
            assert_unique_keys(src, ["customer_id"], "silver_customers")
            at, before = ntz(self.as_of), 0
            if self.store.exists("dim_customer"):
                target = self.store.read("dim_customer")
                before = target.where(F.col("effective_from") == at).count()
                check_as_of(target, self.as_of)
                nxt = scd2_apply(target, src, ["customer_id"], S.CUSTOMER_TRACKED,
                                 ["signup_date"], self.as_of)
            else:
                nxt = scd2_initial(src, ["customer_id", *S.CUSTOMER_TRACKED, "signup_date"],
                                   self.as_of)
            m = self._write("dim_customer", nxt,
                            opened=F.count_if(F.col("effective_from") == at))
            # A repeated run keeps the versions that an earlier one opened at this time.
            c.update(row_count_in=src.count(), row_count_out=m["opened"] - before)

    def dim_product(self, replay: bool = True) -> None:
        """``replay`` lets a first load build what all landed extracts would have left."""
        with self.audit.step("gold_dim_product") as c:
            if self.store.exists("dim_product") or not replay:
                src = self.store.read("silver_products").select(*G.DIM_PRODUCT_COLUMNS)
                assert_unique_keys(src, ["product_id"], "silver_products")
                nxt = (upsert(self.store.read("dim_product"), src, ["product_id"])
                       if self.store.exists("dim_product") else src)
            else:
                # First load: the dimension every landed extract would have built.
                nxt = G.gold_dim_product(self.feeds.product_feed, self.as_of)
            m = self._write("dim_product", nxt)
            c.update(row_count_in=self.store.read("silver_products").count(),
                     row_count_out=m["rows"])

    def facts(self) -> None:
        with self.audit.step("gold_fact_orders") as c:
            orders = self.store.read("silver_orders")
            customers = G.known_keys(self.store.read("silver_customers_tagged"), "customer_id")
            products = G.known_keys(self.store.read("silver_products_tagged"), "product_id")
            o = self._write("quarantine_fact_orders",
                            G.orphan_orders(orders, customers, products))
            new = G.fact_rows(orders, customers, products, self.run_id)
            if self.only_changed_facts:
                new = changed_rows(new, self._facts_now(), ["order_id"],
                                   [c for c in G.FACT_COLUMNS if c not in ("order_id", "run_id")])
            own, written = counted(new, "fact_orders")
            self.store.upsert("fact_orders", own, ["order_id"])
            self.store.compact("fact_orders", self.compact_after)
            c.update(row_count_in=orders.count(), row_count_out=written.get["rows"],
                     quarantined_count=o["rows"])

    # ------------------------------------------------------------ run
    def run(self) -> DataFrame:
        setup_metadata(self.store)
        self.audit.start()
        try:
            self.bronze_customers()
            self.bronze_orders()
            self.bronze_products()
            self.silver()
            self.dim_date()
            self.dim_customer()
            self.dim_product()
            self.facts()
        except BaseException as e:
            self.audit.end(e)
            raise
        self.audit.end()
        return self.store.read("fact_orders")


def star_schema_refresh(spark: SparkSession, tables_dir: str, run_id: str = G.DEFAULT_RUN_ID,
                        as_of=S.DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Run the job once into ``warehouse`` (a fresh folder under the checkpoint
    root by default) and return the fact table it leaves."""
    wh = warehouse or run_folder(spark, "warehouse")
    return StarJob(spark, tables_dir, wh, run_id, as_of).run()


def gold_steps_rerun_log(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF,
                         warehouse: str | None = None) -> DataFrame:
    """The step log of two runs of the gold steps on the same silver tables.

    It shows that a repeated run opens no versions and leaves every count as it was.
    """
    wh = warehouse or run_folder(spark, "warehouse")
    before = StarJob(spark, tables_dir, wh, "silver", as_of)
    setup_metadata(before.store)
    before.audit.start()
    before.silver()
    before.audit.end()
    for run in ("1", "2"):
        job = StarJob(spark, tables_dir, wh, run, as_of)
        job.audit.start()
        job.dim_date()
        job.dim_customer()
        job.dim_product(replay=False)
        job.facts()
        job.audit.end()
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c)
              for c in ("row_count_in", "row_count_out", "quarantined_count")]
    return before.store.read("pipeline_run_steps").where(F.col("run_id").isin("1", "2")).select(
        F.col("run_id").cast("int").alias("run_no"), "step_name", *counts)


def backfill_late_files(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF,
                        warehouse: str | None = None) -> DataFrame:
    """Facts and revenue per calendar day after a run that includes late files."""
    wh = warehouse or run_folder(spark, "warehouse")
    job = StarJob(spark, tables_dir, wh, G.DEFAULT_RUN_ID, as_of)
    facts = job.run()
    per_day = facts.groupBy("date_sk").agg(F.count(F.lit(1)).alias("facts"),
                                           F.sum("total_amount").cast("decimal(38,2)")
                                           .alias("revenue"))
    return per_day.join(job.store.read("dim_date").select("date_sk"), "date_sk")


def metadata_tables_setup(spark: SparkSession, tables_dir: str,
                          warehouse: str | None = None) -> DataFrame:
    """Create the metadata tables if absent, seeding them from the landed logs.

    Existing tables are left untouched. Returns one row per table: whether it
    was created now and the rows it holds.
    """
    store = TableStore(spark, warehouse or run_folder(spark, "warehouse"))
    created = setup_metadata(store)
    feeds = Feeds(spark, tables_dir)
    seeds = {"pipeline_watermarks": feeds.mark_log, "pipeline_runs": feeds.run_log,
             "pipeline_run_steps": feeds.step_log}
    for t, df in seeds.items():
        if created[t]:
            store.append(t, df.select(*store.read(t).columns))
    parts = [store.read(t).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(t).alias("table_name"), F.lit(created[t]).alias("created"), "rows")
        for t in created]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reset_tables(spark: SparkSession, tables_dir: str, warehouse: str | None = None
                 ) -> DataFrame:
    """Load the star schema once, then empty every table, keeping schemas.

    Tables that do not exist are skipped. Returns one row per table with the
    rows it holds after the reset and its column count.
    """
    wh = warehouse or run_folder(spark, "warehouse")
    store = TableStore(spark, wh)
    if not store.exists("fact_orders"):
        StarJob(spark, tables_dir, wh).run()
    done = store.reset(ALL_TABLES)
    parts = [store.read(t).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(t).alias("table_name"), "rows",
        F.lit(len(store.read(t).columns)).alias("columns")) for t in done]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
