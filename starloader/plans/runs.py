"""Run and step audit: collapsing event logs and reporting on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloader.operators.temporal import overlap_join
from starloader.sources.tables import Feeds


def _seconds(start: Column, end: Column) -> Column:
    return (F.timestamp_diff("MICROSECOND", start, end) / 1_000_000).cast("double")


def run_rows(run_log: DataFrame) -> DataFrame:
    """One row per run from its start and end events.

    Status and error come from the latest end event (FAILED wins a tie); a run
    without an end event is RUNNING.
    """
    is_end = F.col("event") == "end"
    end_rank = F.when(is_end, F.struct("at", (F.col("status") == "FAILED").alias("f")))
    per = run_log.groupBy("run_id").agg(
        F.min(F.when(F.col("event") == "start", F.col("at"))).alias("started_at"),
        F.max(F.when(is_end, F.col("at"))).alias("completed_at"),
        F.max_by(F.struct("status", "error_message"), end_rank).alias("e"))
    return per.select("run_id", "started_at", "completed_at",
                      F.when(F.col("completed_at").isNull(), F.lit("RUNNING"))
                      .otherwise(F.col("e.status")).alias("status"),
                      F.when(F.col("completed_at").isNotNull(), F.col("e.error_message"))
                      .alias("error_message"))


def run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run start and end events collapsed into one row per run."""
    return run_rows(Feeds(spark, tables_dir).run_log)


def kept_steps(step_log: DataFrame) -> DataFrame:
    """One row per (run, step): the one with the greatest completed_at, then started_at."""
    w = Window.partitionBy("run_id", "step_name").orderBy(F.col("completed_at").desc(),
                                                          F.col("started_at").desc())
    return step_log.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def run_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: status, duration, step totals and the first error."""
    f = Feeds(spark, tables_dir)
    runs = run_rows(f.run_log)
    failed = F.col("status") == "FAILED"
    steps = kept_steps(f.step_log).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("steps"), F.count_if(failed).alias("failed_steps"),
        F.sum("row_count_in").alias("rows_in"), F.sum("row_count_out").alias("rows_out"),
        F.sum("quarantined_count").alias("quarantined"),
        F.min_by("error_message", F.when(failed, F.col("started_at"))).alias("step_error"))
    j = runs.join(steps, "run_id", "full_outer")
    z = F.lit(0).cast("bigint")
    return j.select(
        "run_id",
        F.coalesce("status", F.lit("UNKNOWN")).alias("status"),
        _seconds(F.col("started_at"), F.col("completed_at")).alias("duration_s"),
        *[F.coalesce(c, z).alias(c) for c in ("steps", "failed_steps", "rows_in", "rows_out",
                                              "quarantined")],
        F.coalesce("step_error", "error_message").alias("first_error"))


def step_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, failures, mean and max seconds and rows out per step name."""
    s = kept_steps(Feeds(spark, tables_dir).step_log) \
        .withColumn("secs", _seconds(F.col("started_at"), F.col("completed_at")))
    return s.groupBy("step_name").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "FAILED").alias("failures"),
        F.avg("secs").alias("mean_s"), F.max("secs").alias("max_s"),
        F.sum("row_count_out").alias("total_rows_out"))


def orphan_step_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step rows of runs never started, and started runs that never finished."""
    f = Feeds(spark, tables_dir)
    ev = f.run_log.groupBy("run_id").agg(
        F.count_if(F.col("event") == "start").alias("starts"),
        F.count_if(F.col("event") == "end").alias("ends"))
    st = f.step_log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("step_rows"),
        F.max_by("step_name", "completed_at").alias("last_step"))
    j = ev.join(st, "run_id", "full_outer")
    starts, ends = F.coalesce("starts", F.lit(0)), F.coalesce("ends", F.lit(0))
    issues = F.array(F.when(F.col("step_rows").isNotNull() & (starts == 0), F.lit("no_run_start")),
                     F.when((starts > 0) & (ends == 0), F.lit("never_finished")))
    return j.select("run_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"),
                    "last_step", F.coalesce("step_rows", F.lit(0)).cast("bigint")
                    .alias("step_rows"))


def step_count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step rows with inconsistent counts, reversed times, or logged twice."""
    s = Feeds(spark, tables_dir).step_log
    s = s.withColumn("__copies", F.count(F.lit(1)).over(Window.partitionBy("run_id",
                                                                            "step_name")))
    checks = [
        ("out_exceeds_in", F.col("row_count_out") > F.col("row_count_in")),
        ("quarantine_exceeds_in", F.col("quarantined_count") > F.col("row_count_in")),
        ("negative_count", (F.col("row_count_in") < 0) | (F.col("row_count_out") < 0)
         | (F.col("quarantined_count") < 0)),
        ("ends_before_start", F.col("completed_at") < F.col("started_at")),
        ("failed_with_output", (F.col("status") == "FAILED") & (F.col("row_count_out") > 0)),
        ("duplicate", F.col("__copies") > 1),
    ]
    found = F.array(*[F.when(c, F.lit(n)) for n, c in checks])
    return s.select("run_id", "step_name", "started_at",
                    F.explode(F.filter(found, lambda x: x.isNotNull())).alias("problem"))


def error_category(message: Column) -> Column:
    """Text before the first ':' or '(' (or the first 40 characters), trimmed, upper case."""
    cut = F.regexp_extract(message, r"^([^:(]*)[:(]", 1)
    has_sep = message.rlike(r"[:(]")
    head = F.when(has_sep, cut).otherwise(F.substring(message, 1, 40))
    return F.when(message.isNull(), F.lit("UNKNOWN")).otherwise(F.upper(F.trim(head)))


def run_error_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed runs grouped by error category."""
    log = Feeds(spark, tables_dir).run_log
    ends = log.where(F.col("event") == "end")
    rank = F.struct("at", (F.col("status") == "FAILED").alias("f"))
    last = ends.groupBy("run_id").agg(F.max_by(F.struct("at", "status", "error_message"), rank)
                                      .alias("e"))
    failed = last.where(F.col("e.status") == "FAILED").select(
        "run_id", F.col("e.at").alias("at"), error_category(F.col("e.error_message"))
        .alias("category"))
    return failed.groupBy("category").agg(F.countDistinct("run_id").alias("runs"),
                                          F.min("at").alias("first_at"),
                                          F.max("at").alias("last_at"))


def concurrent_table_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of runs that were in the same step, and so wrote the same table, at once.

    A step that a run logged twice counts once, from its first start to its last
    end. The run that started first comes first.
    """
    periods = Feeds(spark, tables_dir).step_log.groupBy("step_name", "run_id").agg(
        F.min("started_at").alias("started_at"), F.max("completed_at").alias("completed_at"),
        F.max(F.col("status") == "FAILED").alias("failed"))
    pairs = overlap_join(periods, periods, ["step_name"], "started_at", "completed_at")
    in_order = F.struct("left.started_at", "left.run_id") < F.struct("right.started_at",
                                                                    "right.run_id")
    return pairs.where(in_order).select(
        "step_name", F.col("left.run_id").alias("first_run_id"),
        F.col("right.run_id").alias("second_run_id"), "overlap_start", "overlap_end",
        (F.col("left.failed") | F.col("right.failed")).alias("failed"))


# ---------------------------------------------------------------- reference SQL
# Standalone SQL (DuckDB dialect) over the landed run and step logs.

RUN_STATUS_SQL = """
WITH ends AS (
  SELECT run_id, status, error_message,
         row_number() OVER (PARTITION BY run_id
                            ORDER BY "at" DESC, CASE WHEN status = 'FAILED' THEN 0 ELSE 1 END)
           AS rn
  FROM run_log WHERE event = 'end'),
per AS (
  SELECT run_id, min("at") FILTER (WHERE event = 'start') AS started_at,
         max("at") FILTER (WHERE event = 'end') AS completed_at
  FROM run_log GROUP BY run_id)
SELECT p.run_id, p.started_at, p.completed_at, coalesce(e.status, 'RUNNING') AS status,
       e.error_message
FROM per p LEFT JOIN ends e ON p.run_id = e.run_id AND e.rn = 1
"""

_KEPT_STEPS_SQL = """
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, step_name
                                 ORDER BY completed_at DESC, started_at DESC) AS rn
    FROM step_log)
  WHERE rn = 1)
"""

STEP_DURATION_STATS_SQL = f"""
WITH {_KEPT_STEPS_SQL}
SELECT step_name, count(*) AS runs, count(*) FILTER (WHERE status = 'FAILED') AS failures,
       avg(epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS mean_s,
       max(epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS max_s,
       sum(row_count_out) AS total_rows_out
FROM kept GROUP BY step_name
"""

RUN_AUDIT_REPORT_SQL = f"""
WITH runs AS ({RUN_STATUS_SQL}), {_KEPT_STEPS_SQL},
steps AS (
  SELECT run_id, count(*) AS steps, count(*) FILTER (WHERE status = 'FAILED') AS failed_steps,
         sum(row_count_in) AS rows_in, sum(row_count_out) AS rows_out,
         sum(quarantined_count) AS quarantined,
         arg_min(error_message, started_at) FILTER (WHERE status = 'FAILED') AS step_error
  FROM kept GROUP BY run_id),
ids AS (SELECT run_id FROM runs UNION SELECT run_id FROM steps)
SELECT i.run_id, coalesce(r.status, 'UNKNOWN') AS status,
       (epoch_us(r.completed_at) - epoch_us(r.started_at)) / 1e6 AS duration_s,
       coalesce(s.steps, 0) AS steps, coalesce(s.failed_steps, 0) AS failed_steps,
       CAST(coalesce(s.rows_in, 0) AS BIGINT) AS rows_in,
       CAST(coalesce(s.rows_out, 0) AS BIGINT) AS rows_out,
       CAST(coalesce(s.quarantined, 0) AS BIGINT) AS quarantined,
       coalesce(s.step_error, r.error_message) AS first_error
FROM ids i LEFT JOIN runs r ON i.run_id = r.run_id LEFT JOIN steps s ON i.run_id = s.run_id
"""

ORPHAN_STEP_ROWS_SQL = """
WITH ev AS (SELECT run_id, count(*) FILTER (WHERE event = 'start') AS starts,
                   count(*) FILTER (WHERE event = 'end') AS ends FROM run_log GROUP BY 1),
st AS (SELECT run_id, count(*) AS step_rows, arg_max(step_name, completed_at) AS last_step
       FROM step_log GROUP BY 1),
j AS (SELECT coalesce(ev.run_id, st.run_id) AS run_id, coalesce(starts, 0) AS starts,
             coalesce(ends, 0) AS ends, st.step_rows, st.last_step
      FROM ev FULL OUTER JOIN st ON ev.run_id = st.run_id)
SELECT run_id, 'no_run_start' AS issue, last_step, step_rows FROM j
WHERE step_rows IS NOT NULL AND starts = 0
UNION ALL
SELECT run_id, 'never_finished', last_step, coalesce(step_rows, 0) FROM j
WHERE starts > 0 AND ends = 0
"""

STEP_COUNT_ANOMALIES_SQL = """
WITH s AS (SELECT *, count(*) OVER (PARTITION BY run_id, step_name) AS copies FROM step_log)
SELECT run_id, step_name, started_at, 'out_exceeds_in' AS problem FROM s
WHERE row_count_out > row_count_in
UNION ALL SELECT run_id, step_name, started_at, 'quarantine_exceeds_in' FROM s
WHERE quarantined_count > row_count_in
UNION ALL SELECT run_id, step_name, started_at, 'negative_count' FROM s
WHERE row_count_in < 0 OR row_count_out < 0 OR quarantined_count < 0
UNION ALL SELECT run_id, step_name, started_at, 'ends_before_start' FROM s
WHERE completed_at < started_at
UNION ALL SELECT run_id, step_name, started_at, 'failed_with_output' FROM s
WHERE status = 'FAILED' AND row_count_out > 0
UNION ALL SELECT run_id, step_name, started_at, 'duplicate' FROM s WHERE copies > 1
"""

RUN_ERROR_CATEGORIES_SQL = """
WITH last_end AS (
  SELECT run_id, "at", status, error_message FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY "at" DESC,
                                 CASE WHEN status = 'FAILED' THEN 0 ELSE 1 END) AS rn
    FROM run_log WHERE event = 'end')
  WHERE rn = 1),
failed AS (
  SELECT run_id, "at",
         CASE WHEN error_message IS NULL THEN 'UNKNOWN'
              WHEN regexp_matches(error_message, '[:(]')
              THEN upper(trim(regexp_extract(error_message, '^([^:(]*)[:(]', 1)))
              ELSE upper(trim(substr(error_message, 1, 40))) END AS category
  FROM last_end WHERE status = 'FAILED')
SELECT category, count(DISTINCT run_id) AS runs, min("at") AS first_at, max("at") AS last_at
FROM failed GROUP BY category
"""

CONCURRENT_TABLE_WRITES_SQL = """
WITH p AS (SELECT step_name, run_id, min(started_at) AS s, max(completed_at) AS e,
                  bool_or(status = 'FAILED') AS failed
           FROM step_log GROUP BY step_name, run_id HAVING min(started_at) < max(completed_at))
SELECT a.step_name, a.run_id AS first_run_id, b.run_id AS second_run_id,
       greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end,
       a.failed OR b.failed AS failed
FROM p a JOIN p b ON a.step_name = b.step_name AND (a.s < b.s OR (a.s = b.s AND a.run_id < b.run_id))
WHERE b.s < a.e
"""
