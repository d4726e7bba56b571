"""Approximate nearest neighbours on a graph built by NN-descent.

Neighbours of neighbours are likely neighbours. Starting from chance
neighbours, every round joins each vector's neighbour list with the vectors,
compares the members of the list with each other, and keeps the best finds of
every vector. Queries then walk the finished graph greedily: each round joins
the most promising vectors not yet expanded with their neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloader.session import materialize

NEIGHBOURS = 20
BUILD_ROUNDS = 8
SEARCH_ROUNDS = 10
BEAM = 160
EXPANDED = 32


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def unit_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id, unit) of usable vectors; null, zero and non-finite ones take no part."""
    v = F.col(vector).cast("array<double>")
    # x - x is zero for finite numbers only.
    finite = F.forall(v, lambda x: x.isNotNull() & ((x - x) == 0.0))
    return (rows.where(F.col(vec_id).isNotNull() & v.isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col(vec_id).cast("long").alias("vec_id"), v.alias("v"))
            .withColumn("norm", F.sqrt(_dot(F.col("v"), F.col("v")))).where("norm > 0")
            .select("vec_id", F.transform("v", lambda x: x / F.col("norm")).alias("unit")))


def _best(rows: DataFrame, by: str, n: int, *order: Column) -> DataFrame:
    """The first n rows of each group; tasks drop the rest before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("__rank", rank).where(F.col("__rank") <= n).drop("__rank")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each list: pairs of members closer than the worst neighbour of one of them."""
    for batch in batches:
        out: list[list[np.ndarray]] = [[], [], []]
        for members in batch.column(0):
            flat = members.values
            ids = flat.field("id").to_numpy()
            worst = flat.field("worst").to_numpy()
            units = flat.field("unit").flatten().to_numpy().reshape(len(ids), -1)
            near = (units @ units.T).astype(float)
            np.fill_diagonal(near, -2)
            a, b = np.nonzero(near > worst[:, None])
            for column, found in zip(out, (ids[a], ids[b], near[a, b])):
                column.append(found)
        if out[0]:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c), type=t) for c, t in
                 zip(out, (pa.int64(), pa.int64(), pa.float64()))], names=["a", "b", "near"])


def _each_once(edges: DataFrame) -> DataFrame:
    """One row per pair: its nearness, found in several lists, may differ in the last bits."""
    return edges.groupBy("a", "b").agg(F.max("near").alias("near"))


def both_ways(edges: DataFrame, n: int) -> DataFrame:
    """Edges and the n best reverse ones of each vector."""
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "near")
    return _each_once(edges.union(_best(back, "a", n, F.desc("near"), F.col("b"))))


def neighbour_graph(nodes: DataFrame, n: int = NEIGHBOURS, rounds: int = BUILD_ROUNDS) -> DataFrame:
    """(a, b, near): the n nearest found for each of the distinct vectors (id, unit)."""
    size = nodes.count()
    # Single precision halves what every round ships; final scores don't come from here.
    nodes = nodes.withColumn("unit", F.col("unit").cast("array<float>"))
    groups = max(1, size // (n + 1))
    starts = [nodes.select("id", "unit", F.lit(-2.0).alias("worst"),
                           F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(groups)).alias("g"))
              for seed in (1, 2)]
    lists = starts[0].union(starts[1].withColumn("g", F.col("g") + groups)).groupBy("g")
    edges = None
    for _ in range(rounds + 1):
        members = lists.agg(F.collect_list(F.struct("id", "worst", "unit")).alias("members"))
        found = members.select("members").mapInArrow(_compare, "a long, b long, near double")
        pool = _each_once(found if edges is None else found.union(edges))
        before, edges = edges, materialize(_best(pool, "a", n, F.desc("near"), F.col("b")))
        if before is not None:
            fresh = edges.join(before, ["a", "b"], "left_anti").count()
            if fresh <= 0.001 * n * size:
                break
        worst = edges.groupBy("a").agg(F.count("*").alias("have"), F.min("near").alias("low"))
        known = (nodes.join(worst, F.col("id") == F.col("a"), "left")
                 .select("id", "unit", F.when(F.col("have") >= n, F.col("low")).otherwise(-2.0)
                         .alias("worst")))
        lists = (both_ways(edges, n).join(known, F.col("b") == F.col("id"))
                 .select(F.col("a").alias("g"), "id", "worst", "unit").groupBy("g"))
    return edges


def search(queries: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(query, id, near): the best vectors that a greedy walk finds for each query.

    ``queries`` has (query, unit, start): the walk begins at the node ``start``,
    the query's own vector or any near one.
    """
    links = materialize(both_ways(edges, 2 * NEIGHBOURS).select("a", "b"))
    beam = materialize(queries.select("query", F.col("start").alias("id"),
                                      F.lit(1.0).alias("near"), F.lit(False).alias("done")))
    for _ in range(SEARCH_ROUNDS):
        # A beam lists what is not yet expanded in order; the first few go next.
        nexts = _best(beam.where("not done"), "query", EXPANDED, F.desc("near"), F.col("id"))
        if nexts.isEmpty():
            break
        fresh = (nexts.join(links, F.col("id") == F.col("a"))
                 .select("query", F.col("b").alias("id")).distinct()
                 .join(beam, ["query", "id"], "left_anti"))
        scored = (fresh.join(nodes.withColumnRenamed("unit", "other"), "id")
                  .join(queries.select("query", "unit"), "query")
                  .select("query", "id", _dot(F.col("unit"), F.col("other")).alias("near"),
                          F.lit(False).alias("done")))
        walked = beam.join(nexts.select("query", "id", F.lit(True).alias("now")),
                           ["query", "id"], "left")
        pool = walked.select("query", "id", "near",
                             F.coalesce("now", "done").alias("done")).union(scored)
        beam = materialize(_best(pool, "query", BEAM, F.desc("near"), F.col("id")))
    return beam.select("query", "id", "near")


def nearest(rows: DataFrame, is_query: Callable[[Column], Column], k: int, vec_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other rows found for each query row.

    Nearness is the cosine; ties go to the smaller id. Equal vectors are one
    node of the graph, which remembers its k + 1 smallest ids. A repeated row is as
    many neighbours, but one query, and never its own neighbour.
    """
    units = materialize(unit_vectors(rows, vec_id, vector))
    firsts = units.groupBy("unit").agg(F.min("vec_id").alias("id"))
    nodes = materialize(firsts.select("id", "unit"))
    # Of equal vectors, the k + 1 smallest ids suffice for any query, with their repeats.
    ids = units.groupBy(F.xxhash64("unit").alias("key"), "vec_id").agg(
        F.least(F.count("*"), F.lit(k)).cast("int").alias("copies"))
    members = materialize(
        _best(ids, "key", k + 1, F.col("vec_id"))
        .join(nodes.select(F.xxhash64("unit").alias("key"), "id"), "key")
        .select("id", "vec_id", "copies"))
    # Equal queries have equal neighbours, so each node is searched once.
    asked = materialize(
        units.where(is_query(F.col("vec_id")))
        .select(F.col("vec_id").alias("query_id"), F.xxhash64("unit").alias("key"))
        .join(nodes.select(F.xxhash64("unit").alias("key"), F.col("id").alias("start")), "key")
        .select("query_id", "start").distinct())
    starts = materialize(nodes.join(asked.select(F.col("start").alias("id")), "id", "left_semi")
                         .select(F.col("id").alias("query"), "unit", F.col("id").alias("start")))
    found = search(starts, nodes, neighbour_graph(nodes))
    near = _best(found, "query", k + 1, F.desc("near"), F.col("id")).join(members, "id")
    # One more than k, as a query's own row is among them or behind them.
    lists = (_best(near, "query", k + 1, F.desc("near"), F.col("vec_id")).groupBy("query")
             .agg(F.array_sort(F.collect_list(F.struct((-F.col("near")).alias("far"), "vec_id",
                                                       "copies"))).alias("found")))
    others = F.filter("found", lambda x: x.vec_id != F.col("query_id"))
    others = F.slice(F.flatten(F.transform(others, lambda x: F.array_repeat(x, x.copies))), 1, k)
    return (asked.join(lists, F.col("start") == F.col("query"))
            .select("query_id", F.posexplode(others).alias("at", "one"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "one.vec_id",
                    (-F.col("one.far")).alias("score")))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(rows, lambda i: i % 50 == 0, 5)
