"""Search against brute force, and the versioned table store."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np

from marketlens.context import RunContext
from marketlens.sources.tables import TableStore

CTX = RunContext(run_date=dt.date(2026, 11, 30), now=dt.datetime(2026, 12, 1, 6, 0))


def _vectors(n, dim, seed):
    rnd = np.random.default_rng(seed)
    v = rnd.normal(size=(n, dim)).astype(np.float32)
    v[3] = v[2]  # an exact duplicate document: a tie broken by article id
    return v


def _brute(docs, ids, q, k):
    d = docs.astype(np.float64)
    d /= np.linalg.norm(d, axis=1, keepdims=True)
    qq = q.astype(np.float64)
    qq /= np.linalg.norm(qq)
    s = d @ qq
    order = sorted(range(len(ids)), key=lambda i: (-s[i], ids[i]))
    return [(ids[i], s[i]) for i in order[:k]]


def test_table_store_versions_and_rollback(spark):
    root = tempfile.mkdtemp(prefix="store-test-")
    store = TableStore(spark, root)
    one = spark.createDataFrame([(1, "a")], "id long, v string")
    assert store.overwrite("t", one) == 1
    assert store.append("t", spark.createDataFrame([(2, "b")], "id long, v string")) == 2
    assert store.overwrite("t", spark.createDataFrame([(3, "c")], "id long, v string")) == 3
    assert sorted(r.id for r in store.read("t", 2).collect()) == [1, 2]
    assert [r.id for r in store.read("t").collect()] == [3]
    store.rollback("t", 2)
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2]
    # A folder without a commit marker is not a version.
    os.makedirs(os.path.join(root, "t", "table_version=00000099.full"))
    assert store.latest_version("t") == 4
    # It doesn't stop the next write either.
    store.append("t", spark.createDataFrame([(5, "e")], "id long, v string"))
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2, 5]
    empty = store.read("missing", schema="id long")
    assert empty.count() == 0


def test_many_appends_are_one_scan(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for i in range(40):
        store.append("t", spark.range(i, i + 1), partition_by=None)
        store.append("dated", spark.range(i, i + 1).selectExpr("id", "id % 3 as day"), partition_by="day")
    for table in ("t", "dated"):
        read = store.read(table)
        assert sorted(r.id for r in read.collect()) == list(range(40))
        assert read._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
