"""Streaming jobs whose results depend on time passing, not only on rows arriving.

A delivery period ends when a store stays silent, an order stops waiting when
its customer hasn't come, and a pending order turns into an alert. All three
follow the event time of the landings. When the source has no more rows, a
clock mark (a row that holds only a time) moves event time on, so that what is
still open gets its result. Later landings would then count as late; a job that
goes on leaves the mark out.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloader.functions.parsing import ntz
from starloader.plans.silver import ORDER_STATUSES
from starloader.session import materialize, run_folder
from starloader.streaming.core import (batch_ids, batch_writer, file_stream, read_batches,
                                       run_to_end)

# How much later than the newest landing a row may come and still count.
LATENESS_HOURS = 72
# The second column is always null. Marks take their texts from it, as Spark would use
# constants in one side of a join to filter the rows of the other.
CLOCK = "clock_mark timestamp_ntz, nothing string"


def write_clock(spark: SparkSession, folder: str, at=None) -> None:
    """Add a clock mark to ``folder``; without a time, only make the folder readable."""
    rows = [] if at is None else [(at, None)]
    spark.createDataFrame(rows, CLOCK).coalesce(1).write.mode("append").parquet(folder)


def with_clock(rows: DataFrame, clock: str) -> DataFrame:
    """A stream of rows with ``landed_at`` and the marks of ``clock``, with their event time.

    A mark is a row of nulls but for its time.
    """
    texts = [F.col("nothing").alias(c) for c, kind in rows.dtypes if kind == "string"]
    marks = rows.sparkSession.readStream.schema(CLOCK).parquet(clock).select(
        F.col("clock_mark").alias("landed_at"), *texts)
    return (rows.unionByName(marks, allowMissingColumns=True)
            .withColumn("event_time", F.col("landed_at").cast("timestamp")))


def timed_stream(rows: DataFrame, clock: str, lateness_hours: int) -> DataFrame:
    """The rows and marks of ``with_clock`` with a watermark.

    Filter ``rows`` beforehand and results in the sink: Spark moves a filter in between
    ahead of the watermark, which then misses the marks.
    """
    return with_clock(rows, clock).withWatermark("event_time", f"{lateness_hours} hours")


def log_results(results: DataFrame, key: str, work_dir: str) -> None:
    """Append what is final to ``work_dir``, without the clock marks, whose ``key`` is null."""
    write = batch_writer(os.path.join(work_dir, "out"),
                         lambda batch, _: batch.where(F.col(key).isNotNull()))
    run_to_end(results.writeStream.outputMode("append").foreachBatch(write),
               os.path.join(work_dir, "checkpoint"))


def newest(spark: SparkSession, path: str, event_time: str = "landed_at"):
    """The greatest event time in the files of ``path``, None if they have no rows."""
    return spark.read.parquet(path).agg(F.max(event_time)).first()[0]


def _after(at, hours: float):
    # One second more: watermarks are cut to whole milliseconds.
    return at + pd.Timedelta(hours=hours, seconds=1).to_pytimedelta()


# ---------------------------------------------------------------- delivery periods

def delivery_sessions(rows: DataFrame, gap_hours: int) -> DataFrame:
    """Periods of each store's landings without a pause of more than ``gap_hours``.

    Rows are first counted per delivery, so a period keeps two counts, not its
    files. A period is final once the watermark has passed its end and the gap.
    """
    deliveries = rows.groupBy("source_file", "event_time").agg(F.count("*").alias("rows"))
    # Periods that touch are merged, so a pause of exactly the gap doesn't end one.
    period = F.session_window("event_time", f"{gap_hours} hours")
    return (deliveries.groupBy(F.split("source_file", "/")[1].alias("store"), period)
            .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"),
                 F.count("*").alias("files"), F.sum("rows").alias("rows"))
            .select("store", F.col("first").cast("timestamp_ntz").alias("started_at"),
                    F.col("last").cast("timestamp_ntz").alias("ended_at"), "files", "rows"))


def track_delivery_sessions(spark: SparkSession, order_path: str, work_dir: str,
                            gap_hours: int = 36, lateness_hours: int = LATENESS_HOURS,
                            max_files_per_trigger: int | None = None) -> None:
    """Log the periods that ended since the last call; continues from its checkpoint."""
    rows = timed_stream(file_stream(spark, order_path, max_files_per_trigger),
                        os.path.join(work_dir, "clock"), lateness_hours)
    log_results(delivery_sessions(rows, gap_hours), "store", work_dir)


def stream_delivery_sessions(spark: SparkSession, tables_dir: str, gap_hours: int = 36,
                             work_dir: str | None = None) -> DataFrame:
    """Uninterrupted delivery periods per store; the pauses between them show silent stores."""
    base = work_dir or run_folder(spark, "delivery-sessions")
    orders = os.path.join(tables_dir, "order_feed.parquet")
    write_clock(spark, os.path.join(base, "clock"))
    track_delivery_sessions(spark, orders, base, gap_hours)
    last = newest(spark, orders)
    if last is not None:
        write_clock(spark, os.path.join(base, "clock"), _after(last, gap_hours + LATENESS_HOURS))
        track_delivery_sessions(spark, orders, base, gap_hours)
    return read_batches(spark, os.path.join(base, "out")).drop("batch_id")


# ---------------------------------------------------------------- orders awaiting customers

def log_first_rows(spark: SparkSession, path: str, key: str, order: list[str], also: list[str],
                   work_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Log each key's first row by ``order`` once, as files of ``path`` arrive.

    If an earlier row than the logged one comes in a later batch, it is logged
    too; readers take the least. The log itself tells which keys are known, so
    no executor holds them in memory.
    """
    log = os.path.join(work_dir, "out")
    first = F.min(F.struct(*order, *also)).alias("first")

    def news(batch: DataFrame, batch_id: int) -> DataFrame:
        firsts = batch.groupBy(key).agg(first).select(key, "first.*")
        if not any(b < batch_id for b in batch_ids(spark, log)):
            return firsts
        known = read_batches(spark, log).where(F.col("batch_id") < batch_id).alias("known")
        as_early = (F.struct(*[F.col(f"known.{c}") for c in order])
                    <= F.struct(*[F.col(f"new.{c}") for c in order]))
        return firsts.alias("new").join(
            known, (F.col(f"known.{key}") == F.col(f"new.{key}")) & as_early, "left_anti")

    rows = file_stream(spark, path, max_files_per_trigger).where(F.col(key).isNotNull())
    run_to_end(rows.select(key, *order, *also).writeStream.foreachBatch(batch_writer(log, news)),
               os.path.join(work_dir, "checkpoint"))


def release_orders(orders: DataFrame, arrivals: DataFrame, wait_days: int) -> DataFrame:
    """Each order with its customer's arrival, or without if none came within the wait.

    ``arrivals`` has a row per customer and is stored: a guest account can hold a third
    of all orders, and adaptive execution splits such a group only if nothing is
    computed between the shuffle and the join.
    """
    left = orders.alias("o")
    right = arrivals.select("customer_id", F.col("landed_at").alias("customer_at")).alias("c")
    in_time = F.expr(f"c.customer_at <= o.ordered_at + INTERVAL {24 * wait_days} HOURS")
    return (left.join(right, (F.col("o.customer_id") == F.col("c.customer_id")) & in_time,
                      "left_outer")
            .select(*[f"o.{c}" for c in orders.columns], "customer_at"))


def match_waiting_orders(spark: SparkSession, order_path: str, customer_path: str, work_dir: str,
                         wait_days: int = 30, lateness_hours: int = LATENESS_HOURS,
                         max_files_per_trigger: int | None = None) -> None:
    """Log the orders released since the last call; continues from its checkpoints."""
    log_first_rows(spark, order_path, "order_id", ["landed_at", "source_file", "file_line"],
                   ["customer_id"], os.path.join(work_dir, "orders"), max_files_per_trigger)
    log_first_rows(spark, customer_path, "customer_id", ["landed_at"], [],
                   os.path.join(work_dir, "customers"), max_files_per_trigger)
    release_logged_orders(spark, work_dir, wait_days, lateness_hours)


def release_logged_orders(spark: SparkSession, work_dir: str, wait_days: int,
                          lateness_hours: int = LATENESS_HOURS) -> None:
    """Match the logged first deliveries with the logged arrivals, as far as event time is.

    An order is released as soon as its customer is known, and again if an earlier
    arrival is logged later. Each batch keeps the orders whose wait isn't over; a
    replayed batch starts from those of the batch before.
    """
    orders, customers = (os.path.join(work_dir, d, "out") for d in ("orders", "customers"))
    clock, waiting = (os.path.join(work_dir, d) for d in ("clock", "waiting"))
    columns = ["order_id", "customer_id", "source_file", "file_line"]
    told, found = F.col("told"), F.col("customer_at")

    def release(batch: DataFrame, batch_id: int) -> None:
        here = f"batch_id={batch_id}"
        # Event time is that of the feed which lags behind, unless a mark is later.
        feeds = [newest(spark, path) for path in (orders, customers)]
        times = [newest(spark, clock, "clock_mark"), None if None in feeds else min(feeds)]
        reached = max((at for at in times if at is not None), default=None)
        over = F.lit(False) if reached is None else (
            F.expr(f"ordered_at + INTERVAL {24 * wait_days + lateness_hours} HOURS")
            < ntz(reached))
        rows = batch.where(F.col("order_id").isNotNull()).select(
            *columns, F.col("landed_at").alias("ordered_at"),
            F.lit(None).cast("timestamp_ntz").alias("told"))
        earlier = [b for b in batch_ids(spark, waiting) if b < batch_id]
        if earlier:
            rows = rows.unionByName(
                spark.read.parquet(os.path.join(waiting, f"batch_id={max(earlier)}")))
        arrivals = materialize(read_batches(spark, customers).groupBy("customer_id").agg(
            F.min("landed_at").alias("landed_at")))
        release_orders(rows, arrivals, wait_days) \
            .where(F.when(found.isNull(), over).otherwise(told.isNull() | (found < told))) \
            .drop("told").write.mode("overwrite").parquet(os.path.join(work_dir, "out", here))
        release_orders(rows.where(~over), arrivals, wait_days) \
            .select(*columns, "ordered_at", found.alias("told")) \
            .write.mode("overwrite").parquet(os.path.join(waiting, here))

    # Arrivals only start a batch; it reads all of them from their log.
    news = file_stream(spark, orders).select("landed_at", *columns).unionByName(
        file_stream(spark, customers).select("landed_at"), allowMissingColumns=True)
    run_to_end(with_clock(news, clock).writeStream.foreachBatch(release),
               os.path.join(work_dir, "checkpoint"))


def released_orders(releases: DataFrame, wait_days: int) -> DataFrame:
    """One row per released order: known, late or orphan, and when it was released."""
    # If an earlier delivery or arrival was logged afterwards, the earliest holds.
    best = F.min(F.struct("ordered_at", "source_file", "file_line",
                          F.col("customer_at").isNull().alias("alone"), "customer_at",
                          "customer_id")).alias("r")
    known = F.col("customer_at") <= F.col("ordered_at")
    waited = F.expr(f"ordered_at + INTERVAL {24 * wait_days} HOURS")
    return (releases.groupBy("order_id").agg(best)
            .select("order_id", "r.customer_id", "r.ordered_at", "r.customer_at")
            .withColumn("outcome", F.when(F.col("customer_at").isNull(), "orphan")
                        .when(known, "known").otherwise("late"))
            .withColumn("released_at", F.when(F.col("customer_at").isNull(), waited)
                        .otherwise(F.greatest("ordered_at", "customer_at"))))


def stream_orders_awaiting_customer(spark: SparkSession, tables_dir: str, wait_days: int = 30,
                                    work_dir: str | None = None) -> DataFrame:
    """When each new order was released: with its customer, or as an orphan after the wait."""
    base = work_dir or run_folder(spark, "waiting-orders")
    paths = [os.path.join(tables_dir, f"{t}.parquet") for t in ("order_feed", "customer_feed")]
    write_clock(spark, os.path.join(base, "clock"))
    match_waiting_orders(spark, *paths, base, wait_days)
    last = max((at for at in (newest(spark, p) for p in paths) if at is not None), default=None)
    if last is not None:
        write_clock(spark, os.path.join(base, "clock"),
                    _after(last, 24 * wait_days + LATENESS_HOURS))
        release_logged_orders(spark, base, wait_days)
    return released_orders(read_batches(spark, os.path.join(base, "out")), wait_days)


# ---------------------------------------------------------------- pending alerts

# What an order leaves behind after a micro-batch: the starts of the pending periods that
# have just become overdue, and the rows that later batches need.
WATCHED = "found array<long>, held array<struct<at: long, tie: string, status: string>>"


def overdue(rows: list[tuple], since: int | None, alerted: bool, wait: int, now: int
            ) -> tuple[list[int], int | None, bool]:
    """Starts of pending periods that exceed ``wait`` by ``now``, and the state afterwards.

    ``rows`` are an order's (time, tie, status) up to ``now``, in order. A period that
    ends at the moment of its alert raises none.
    """
    found = []
    for at, _, status in [*rows, (now + 1, "", None)]:
        if since is not None and not alerted and since + wait < at:
            found.append(since)
            alerted = True
        if status == "pending" and since is None:
            since, alerted = at, False
        elif status not in ("pending", None):
            since = None
    return found, since, alerted


def watched_orders(rows: DataFrame, wait: int, before: int, now: int) -> DataFrame:
    """Orders with a pending period that became overdue after ``before`` and by ``now``,
    or with rows to hold: those newer than ``now``, and the start of a period still open.

    Most orders are never pending or end in another status. They leave nothing.
    """
    def watch(events):
        due = [e for e in events if e[0] <= now]
        found, since, _ = overdue(due, None, False, wait, now)
        waits = [] if since is None else [(since, "", "pending")]
        return [at for at in found if at + wait > before], waits + events[len(due):]

    events = F.array_sort(F.collect_list(F.struct("at", "tie", "status"))).alias("events")
    matters = F.exists("events", lambda e: (e["status"] == "pending") | (e["at"] > now))
    return (rows.groupBy("order_id").agg(events).where(matters)
            .select("order_id", F.udf(watch, WATCHED)("events").alias("w"))
            .select("order_id", "w.found", "w.held")
            .where((F.size("found") > 0) | (F.size("held") > 0)))


def pending_alerts(spark: SparkSession, work_dir: str, max_days: int, lateness_hours: int):
    """A ``foreachBatch`` function that logs the alerts due and keeps who still waits.

    Each batch writes the orders that wait after it; a replayed batch starts from those
    of the batch before, so its result is the same. Event time is that of the newest
    row so far less the lateness, and rows older than it was before the batch are late.
    """
    wait, lateness = max_days * 86_400_000_000, lateness_hours * 3_600_000_000
    waiting, times = os.path.join(work_dir, "waiting"), os.path.join(work_dir, "times")
    tie = F.concat_ws(":", "source_file", F.lpad(F.col("file_line").cast("string"), 12, "0"))

    def write(batch: DataFrame, batch_id: int) -> None:
        here = f"batch_id={batch_id}"
        reached = read_batches(spark, times, "at long").where(F.col("batch_id") < batch_id) \
            .agg(F.max("at")).first()[0] or 0
        rows = batch.select("order_id", F.unix_micros("event_time").alias("at"),
                            tie.alias("tie"), "status")
        newest_row = rows.agg(F.max("at")).first()[0] or 0
        now = max(reached, newest_row - lateness)
        rows = rows.where(F.col("order_id").isNotNull() & (F.col("at") > reached))
        earlier = [b for b in batch_ids(spark, waiting) if b < batch_id]
        if earlier:
            held = spark.read.parquet(os.path.join(waiting, f"batch_id={max(earlier)}"))
            rows = rows.unionByName(held.select("order_id", F.inline("held")))
        watched_orders(rows, wait, reached, now).write.mode("overwrite") \
            .parquet(os.path.join(waiting, here))
        found = spark.read.parquet(os.path.join(waiting, here)) \
            .select("order_id", F.explode("found").alias("since"))
        found.select("order_id", *[F.timestamp_micros(c).cast("timestamp_ntz").alias(name)
                                   for name, c in (("pending_since", F.col("since")),
                                                   ("alert_at", F.col("since") + wait))]) \
            .write.mode("overwrite").parquet(os.path.join(work_dir, "out", here))
        spark.range(1).select(F.lit(now).cast("long").alias("at")).write.mode("overwrite") \
            .parquet(os.path.join(times, here))

    return write


def watch_pending_orders(spark: SparkSession, order_path: str, work_dir: str, max_days: int = 14,
                         lateness_hours: int = LATENESS_HOURS,
                         max_files_per_trigger: int | None = None) -> None:
    """Log the alerts due since the last call; waiting times go on from the checkpoint."""
    counted = F.col("order_id").isNotNull() & F.col("status").isin(ORDER_STATUSES)
    rows = with_clock(file_stream(spark, order_path, max_files_per_trigger).where(counted),
                      os.path.join(work_dir, "clock"))
    run_to_end(rows.writeStream.foreachBatch(
        pending_alerts(spark, work_dir, max_days, lateness_hours)),
        os.path.join(work_dir, "checkpoint"))


def stream_pending_order_alerts(spark: SparkSession, tables_dir: str, max_days: int = 14,
                                work_dir: str | None = None) -> DataFrame:
    """Orders that stayed pending for more than ``max_days``, as of the newest landing."""
    base = work_dir or run_folder(spark, "pending-alerts")
    orders = os.path.join(tables_dir, "order_feed.parquet")
    write_clock(spark, os.path.join(base, "clock"))
    watch_pending_orders(spark, orders, base, max_days)
    last = newest(spark, orders)
    if last is not None:
        write_clock(spark, os.path.join(base, "clock"), _after(last, LATENESS_HOURS))
        watch_pending_orders(spark, orders, base, max_days)
    alerts = read_batches(spark, os.path.join(base, "out")).drop("batch_id")
    return alerts if last is None else alerts.where(F.col("alert_at") <= ntz(last))


# ---------------------------------------------------------------- reference SQL
# The final result of each stream as batch SQL (DuckDB dialect).

STREAM_DELIVERY_SESSIONS_SQL = """
WITH d AS (SELECT split_part(source_file, '/', 2) AS store, landed_at, source_file, count(*) AS n
           FROM order_feed GROUP BY ALL),
marked AS (SELECT *, coalesce(landed_at > lag(landed_at) OVER (PARTITION BY store ORDER BY landed_at,
                  source_file) + INTERVAL 36 HOUR, true) AS opens FROM d),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY store ORDER BY landed_at,
                    source_file) AS period FROM marked)
SELECT store, min(landed_at) AS started_at, max(landed_at) AS ended_at, count(*) AS files,
       CAST(sum(n) AS BIGINT) AS rows
FROM numbered GROUP BY store, period
"""

STREAM_ORDERS_AWAITING_CUSTOMER_SQL = """
WITH o AS (SELECT order_id, customer_id, landed_at AS ordered_at FROM order_feed
           WHERE order_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY order_id
                                      ORDER BY landed_at, source_file, file_line) = 1),
c AS (SELECT customer_id, min(landed_at) AS customer_at FROM customer_feed GROUP BY ALL)
SELECT order_id, o.customer_id, ordered_at, customer_at,
       CASE WHEN customer_at IS NULL THEN 'orphan' WHEN customer_at <= ordered_at THEN 'known'
            ELSE 'late' END AS outcome,
       CASE WHEN customer_at IS NULL THEN ordered_at + INTERVAL 30 DAY
            ELSE greatest(ordered_at, customer_at) END AS released_at
FROM o LEFT JOIN c ON o.customer_id = c.customer_id AND customer_at <= ordered_at + INTERVAL 30 DAY
"""

STREAM_PENDING_ORDER_ALERTS_SQL = """
WITH r AS (SELECT order_id, landed_at, source_file, file_line, status,
                  lag(status) OVER w AS before,
                  min(CASE WHEN status <> 'pending' THEN landed_at END)
                      OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ends
           FROM order_feed
           WHERE order_id IS NOT NULL AND status IN ('pending', 'shipped', 'delivered', 'refunded')
           WINDOW w AS (PARTITION BY order_id ORDER BY landed_at, source_file, file_line))
SELECT order_id, landed_at AS pending_since, landed_at + INTERVAL 14 DAY AS alert_at
FROM r
WHERE status = 'pending' AND before IS DISTINCT FROM 'pending'
  AND (ends IS NULL OR ends > landed_at + INTERVAL 14 DAY)
  AND landed_at + INTERVAL 14 DAY <= (SELECT max(landed_at) FROM order_feed)
"""
