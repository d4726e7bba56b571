"""High-water marks for the incremental product load.

The mark log is append-only. A store's mark is the value of its most
recently written parseable row; a load takes the rows of the store's newest
extract strictly newer than the mark, and the next mark is the greatest
loaded value not after ``as_of``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloader.functions.parsing import ntz, parse_mark, parse_timestamp_t
from starloader.plans import silver as S
from starloader.plans.audit import MARKS_TABLE
from starloader.plans.ingest import checked_products
from starloader.session import run_folder
from starloader.sources.tables import Feeds, TableStore

DEFAULT_MARK = _dt.datetime(1900, 1, 1)
PRODUCT_COLUMNS = ["product_id", "name", "category", "unit_cost", "supplier_id", "updated_at",
                   "source_file", "landed_at"]


def latest_marks(mark_log: DataFrame) -> DataFrame:
    """Per source: the newest parseable mark and when it was recorded, or the default."""
    parsed = mark_log.withColumn("mark", parse_mark("last_watermark"))
    best = F.max_by(F.struct("mark", "updated_at"),
                    F.when(F.col("mark").isNotNull(), F.struct("updated_at", "mark")))
    per = parsed.groupBy("source_name").agg(best.alias("b"))
    return per.select("source_name",
                      F.coalesce(F.col("b.mark"), ntz(DEFAULT_MARK)).alias("mark"),
                      F.col("b.updated_at").alias("recorded_at"))


def latest_watermark_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's most recently recorded usable mark, or 1900-01-01."""
    return latest_marks(Feeds(spark, tables_dir).mark_log)


def newer_than(df: DataFrame, column: str | Column, mark: Column) -> DataFrame:
    """Rows strictly newer than the mark; NULL and equal values are not loaded."""
    c = F.col(column) if isinstance(column, str) else column
    return df.where(c > mark)


def products_since_mark(spark: SparkSession, tables_dir: str,
                        mark=_dt.datetime(2025, 6, 1)) -> DataFrame:
    """Every product row with the outcome of the strict ``> mark`` rule."""
    p = Feeds(spark, tables_dir).product_feed.withColumn("updated_ts",
                                                         parse_timestamp_t("updated_at"))
    m = ntz(mark)
    ts = F.col("updated_ts")
    outcome = (F.when(F.col("updated_at").isNull(), "null")
               .when(ts.isNull(), "unparseable")
               .when(ts > m, "loaded").when(ts == m, "equal").otherwise("older"))
    return p.select("product_id", "updated_at", "updated_ts", "source_file", "landed_at",
                    outcome.alias("outcome"))


def store_of(source_file: Column) -> Column:
    """``products/<store>`` of a path ``products/<store>/...``."""
    return F.regexp_extract(source_file, r"^([^/]+/[^/]+)/", 1)


def product_loads_replay(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF,
                         warehouse: str | None = None) -> DataFrame:
    """Rows each incremental load would take, replaying every extract in order.

    With the mark starting at 1900-01-01 and moving to the greatest selected
    value not after ``as_of``, the mark before load k equals the running
    maximum, over earlier extracts, of each extract's greatest value not after
    ``as_of``. So the replay is one window over the extracts of each store
    (one row per extract), joined back to the rows. The selected rows are
    written to ``bronze_products`` in ``warehouse`` (by default a fresh folder),
    and then one mark per load that selected any.
    """
    p = Feeds(spark, tables_dir).product_feed \
        .withColumn("updated_ts", parse_timestamp_t("updated_at")) \
        .withColumn("store", store_of(F.col("source_file")))
    cap = ntz(as_of)
    extracts = p.groupBy("store", "source_file", "landed_at").agg(
        F.max(F.when(F.col("updated_ts") <= cap, F.col("updated_ts"))).alias("m"))
    w = Window.partitionBy("store").orderBy("landed_at", "source_file")
    before = F.max("m").over(w.rowsBetween(Window.unboundedPreceding, -1))
    loads = extracts.select("store", "source_file", "landed_at",
                            F.row_number().over(w).cast("int").alias("load_no"),
                            F.greatest(F.coalesce(before, ntz(DEFAULT_MARK)), ntz(DEFAULT_MARK))
                            .alias("mark_before"))
    j = p.join(loads, ["store", "source_file", "landed_at"])
    selected = j.where(F.col("updated_ts") > F.col("mark_before")).select(
        *PRODUCT_COLUMNS[:6], "updated_ts", "source_file", "landed_at", "load_no", "mark_before")
    store = TableStore(spark, warehouse or run_folder(spark, "replay"))
    store.append("bronze_products", selected)
    loaded = store.read("bronze_products")
    store.append(MARKS_TABLE, loaded.groupBy(
        store_of(F.col("source_file")).alias("source_name"), "load_no", "landed_at",
        "mark_before")
        .agg(F.max(F.when(F.col("updated_ts") <= cap, F.col("updated_ts"))).alias("newest"))
        .select("source_name", F.date_format(F.greatest("newest", "mark_before"),
                                             "yyyy-MM-dd HH:mm:ss").alias("last_watermark"),
                F.col("landed_at").alias("updated_at")))
    return loaded


def watermark_gaps(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Mark rows that are unparseable, in the future, or move backwards."""
    m = Feeds(spark, tables_dir).mark_log.withColumn("mark", parse_mark("last_watermark"))
    w = Window.partitionBy("source_name").orderBy("updated_at", "last_watermark") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prior = F.max("mark").over(w)
    problem = (F.when(F.col("mark").isNull(), "unparseable")
               .when(F.col("mark") > ntz(as_of), "future")
               .when(F.col("mark") < prior, "backwards"))
    return m.select("source_name", "last_watermark", "updated_at", problem.alias("problem")) \
        .where(F.col("problem").isNotNull())


def incremental_batch(product_feed: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows of each store's newest extract newer than the store's mark."""
    p = product_feed.withColumn("source_name", store_of(F.col("source_file")))
    newest = p.groupBy("source_name").agg(
        F.max(F.struct("landed_at", "source_file")).alias("newest"))
    current = p.join(newest, "source_name").where(
        (F.col("landed_at") == F.col("newest.landed_at"))
        & (F.col("source_file") == F.col("newest.source_file"))).drop("newest")
    with_mark = current.join(marks.select("source_name", "mark"), "source_name", "left") \
        .withColumn("mark", F.coalesce("mark", ntz(DEFAULT_MARK))) \
        .withColumn("updated_ts", parse_timestamp_t("updated_at"))
    return newer_than(with_mark, "updated_ts", F.col("mark"))


def next_marks(batch: DataFrame, as_of, written_at) -> DataFrame:
    """One new mark row per store with loaded rows: greatest value not after as_of."""
    cap = ntz(as_of)
    return batch.where(F.col("updated_ts") <= cap).groupBy("source_name").agg(
        F.max("updated_ts").alias("m")).select(
        "source_name", F.date_format("m", "yyyy-MM-dd HH:mm:ss").alias("last_watermark"),
        ntz(written_at).alias("updated_at"))


def bronze_products_incremental(spark: SparkSession, tables_dir: str, as_of=S.DEFAULT_AS_OF,
                                run_id: str = "adhoc", ingestion_ts=None) -> DataFrame:
    """The product rows one incremental load appends, with lineage."""
    f = Feeds(spark, tables_dir)
    batch = incremental_batch(checked_products(f.product_feed), latest_marks(f.mark_log))
    return batch.select(*PRODUCT_COLUMNS[:6], "updated_ts", "source_file", "landed_at",
                        F.lit(run_id).alias("run_id"),
                        ntz(ingestion_ts or as_of).alias("ingestion_ts"))


# ---------------------------------------------------------------- reference SQL
# Standalone SQL (DuckDB dialect) over the landed mark log.

_PARSED_MARKS_SQL = """
parsed AS (
  SELECT source_name, last_watermark, updated_at,
         CASE WHEN regexp_full_match(trim(last_watermark),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(replace(trim(last_watermark), 'T', ' '), '%Y-%m-%d %H:%M:%S')
         END AS mark
  FROM mark_log)
"""

LATEST_WATERMARK_PER_SOURCE_SQL = f"""
WITH {_PARSED_MARKS_SQL},
best AS (
  SELECT source_name, mark, updated_at,
         row_number() OVER (PARTITION BY source_name ORDER BY updated_at DESC, mark DESC) AS rn
  FROM parsed WHERE mark IS NOT NULL)
SELECT s.source_name, coalesce(b.mark, TIMESTAMP '1900-01-01 00:00:00') AS mark,
       b.updated_at AS recorded_at
FROM (SELECT DISTINCT source_name FROM mark_log) s
LEFT JOIN best b ON s.source_name = b.source_name AND b.rn = 1
"""

WATERMARK_GAPS_SQL = f"""
WITH {_PARSED_MARKS_SQL},
ordered AS (
  SELECT *, max(mark) OVER (PARTITION BY source_name ORDER BY updated_at, last_watermark
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM parsed)
SELECT source_name, last_watermark, updated_at,
       CASE WHEN mark IS NULL THEN 'unparseable'
            WHEN mark > TIMESTAMP '2026-01-01 00:00:00' THEN 'future'
            WHEN mark < prior THEN 'backwards' END AS problem
FROM ordered
WHERE mark IS NULL OR mark > TIMESTAMP '2026-01-01 00:00:00' OR mark < prior
"""

PRODUCTS_SINCE_MARK_SQL = """
WITH p AS (
  SELECT product_id, updated_at, source_file, landed_at,
         CASE WHEN regexp_full_match(trim(updated_at),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(trim(updated_at), '%Y-%m-%dT%H:%M:%S') END AS updated_ts
  FROM product_feed)
SELECT product_id, updated_at, updated_ts, source_file, landed_at,
       CASE WHEN updated_at IS NULL THEN 'null'
            WHEN updated_ts IS NULL THEN 'unparseable'
            WHEN updated_ts > TIMESTAMP '2025-06-01 00:00:00' THEN 'loaded'
            WHEN updated_ts = TIMESTAMP '2025-06-01 00:00:00' THEN 'equal'
            ELSE 'older' END AS outcome
FROM p
"""

_PRODUCTS_WITH_TS_SQL = """
p AS (
  SELECT *, regexp_extract(source_file, '^([^/]+/[^/]+)/', 1) AS source_name,
         CASE WHEN regexp_full_match(trim(updated_at),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(trim(updated_at), '%Y-%m-%dT%H:%M:%S') END AS updated_ts
  FROM product_feed)
"""

BRONZE_PRODUCTS_INCREMENTAL_SQL = f"""
WITH marks AS ({LATEST_WATERMARK_PER_SOURCE_SQL}), {_PRODUCTS_WITH_TS_SQL},
files AS (SELECT DISTINCT source_name, landed_at, source_file FROM p),
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_name
                                              ORDER BY landed_at DESC, source_file DESC) AS rn
                 FROM files) WHERE rn = 1)
SELECT p.product_id, p.name, p.category, p.unit_cost, p.supplier_id, p.updated_at,
       p.updated_ts, p.source_file, p.landed_at, 'adhoc' AS run_id,
       TIMESTAMP '2026-01-01 00:00:00' AS ingestion_ts
FROM p JOIN newest n
  ON p.source_name = n.source_name AND p.landed_at = n.landed_at
 AND p.source_file = n.source_file
LEFT JOIN marks m ON p.source_name = m.source_name
WHERE p.updated_ts > coalesce(m.mark, TIMESTAMP '1900-01-01 00:00:00')
"""

PRODUCT_LOADS_REPLAY_SQL = f"""
WITH {_PRODUCTS_WITH_TS_SQL},
ex AS (SELECT source_name, source_file, landed_at,
              max(updated_ts) FILTER (WHERE updated_ts <= TIMESTAMP '2026-01-01 00:00:00') AS m
       FROM p GROUP BY ALL),
loads AS (
  SELECT source_name, source_file, landed_at,
         CAST(row_number() OVER (PARTITION BY source_name ORDER BY landed_at, source_file)
              AS INTEGER) AS load_no,
         greatest(coalesce(max(m) OVER (PARTITION BY source_name ORDER BY landed_at, source_file
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                           TIMESTAMP '1900-01-01 00:00:00'),
                  TIMESTAMP '1900-01-01 00:00:00') AS mark_before
  FROM ex)
SELECT p.product_id, p.name, p.category, p.unit_cost, p.supplier_id, p.updated_at,
       p.updated_ts, p.source_file, p.landed_at, l.load_no, l.mark_before
FROM p JOIN loads l USING (source_name, source_file, landed_at)
WHERE p.updated_ts > l.mark_before
"""
