"""Histories when batches overlap in time, and other cases that once went wrong."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from marketlens.functions.ranking import global_rank
from marketlens.sources.tables import TableStore


def test_rank_does_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        values = spark.range(200_000).select((F.xxhash64("id") % 10**15).cast("double").alias("v")).repartition(7)
        ranks = global_rank(values, "v", "r").orderBy(F.desc("v")).select("r").toPandas()["r"]
        assert (ranks.to_numpy() == range(1, 200_001)).all()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_replacing_partitions_with_an_empty_batch_changes_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "x int, day string")
    store.replace_partitions("t", rows.where("x > 5"), "day")
    assert store.read_partitioned("t", rows.schema).count() == 0
    store.replace_partitions("t", rows, "day")
    store.replace_partitions("t", rows.where("x > 5"), "day")
    assert store.read_partitioned("t", rows.schema).count() == 2
