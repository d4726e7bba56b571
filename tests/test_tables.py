"""The snapshot store for mutable Parquet tables."""

from __future__ import annotations

import os
import tempfile

from starloader.sources.tables import TableStore


def test_snapshots_replace_append_create_and_reset(spark):
    root = tempfile.mkdtemp(prefix="warehouse-")
    store = TableStore(spark, root)
    assert not store.exists("t")
    assert store.create_if_absent("t", "k string, v int")
    store.append("t", spark.createDataFrame([("a", 1)], "k string, v int"))
    assert not store.create_if_absent("t", "k string, v int")
    assert store.read("t").count() == 1
    # Appending a batch with a new column: older rows read NULL for it.
    store.append("t", spark.createDataFrame([("b", 2, "x")], "k string, v int, w string"))
    rows = {tuple(r) for r in store.read("t", merge_schema=True).select("k", "v", "w").collect()}
    assert rows == {("a", 1, None), ("b", 2, "x")}
    # An interrupted write (no completion marker) is never read nor reused.
    os.makedirs(os.path.join(root, "t", "v000009"))
    assert store.path("t").endswith("v000001")
    store.replace("t", spark.createDataFrame([("c", 3)], "k string, v int"))
    assert store.path("t").endswith("v000010")
    assert [tuple(r) for r in store.read("t").collect()] == [("c", 3)]
    done = store.reset(["t", "absent"])
    assert done == ["t"] and store.read("t").count() == 0
    assert store.read("t").columns == ["k", "v"]


def test_upserts_write_only_their_rows_and_compaction_changes_nothing(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="warehouse-"))
    schema = "k string, v int, w string"

    def rows() -> list:
        return sorted(tuple(r) for r in store.read("t").collect())

    store.upsert("t", spark.createDataFrame([("a", 1, "x"), ("b", 1, None), ("c", 1, "z")], schema),
                 ["k"])
    store.upsert("t", spark.createDataFrame([("b", 2, "y"), ("d", 2, None)], schema), ["k"])
    last = store.upsert("t", spark.createDataFrame([("b", 3, None)], schema), ["k"])
    assert [r.k for r in spark.read.parquet(last).collect()] == ["b"]
    want = [("a", 1, "x"), ("b", 3, None), ("c", 1, "z"), ("d", 2, None)]
    assert rows() == want and len(store.changes("t")) == 2
    # An interrupted upsert is neither read nor written into.
    os.makedirs(os.path.join(store.root, "t", "c000004"))
    assert not store.compact("t", after=2) and store.compact("t")
    assert rows() == want and store.changes("t") == [] and store.path("t").endswith("v000005")
    store.upsert("t", spark.createDataFrame([("a", 4, "q")], schema), ["k"])
    assert rows() == [("a", 4, "q"), *want[1:]]
    store.reset(["t"])
    assert rows() == []
