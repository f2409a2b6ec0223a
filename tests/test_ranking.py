"""The distributed global rank equals SQL ``rank()`` over the whole table."""

from __future__ import annotations

import random

from pyspark.sql import Window, functions as F

from marketlens.functions.ranking import global_rank


def test_global_rank_matches_window_rank(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, rnd.randint(-20, 20) / 4.0])) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, v double").repartition(5)
    for descending in (True, False):
        order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
        want = dict(df.select("id", F.rank().over(Window.orderBy(order)).alias("r")).collect())
        got = dict(global_rank(df, "v", "r", descending=descending, slices=7)
                   .select("id", "r").collect())
        assert got == want


def test_global_rank_single_value_and_all_nulls(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, None)], "id int, v double")
    assert dict(global_rank(df, "v", "r").select("id", "r").collect()) == {1: 1, 2: 1, 3: 3}
    nulls = spark.createDataFrame([(1, None), (2, None)], "id int, v double")
    assert dict(global_rank(nulls, "v", "r").select("id", "r").collect()) == {1: 1, 2: 1}


def test_exact_mean_matches_decimal_rounding(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from marketlens.functions.columns import exact_mean, exact_sum

    rnd = random.Random(9)
    rows = []
    for g in range(60):
        n = rnd.choice([1, 2, 3, 4, 8, 16])
        # Values on a 4-decimal grid, chosen so many group means end exactly in 5.
        rows += [(g, rnd.randint(-30000, 30000) / 10000.0) for _ in range(n)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.m, r.s) for r in df.groupBy("g").agg(exact_mean("v", 4).alias("m"),
                                                        exact_sum("v", 4).alias("s")).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(Decimal(str(v)))
    for g, vals in groups.items():
        mean = (sum(vals) / len(vals)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        assert got[g][0] == float(mean)
        assert got[g][1] == float(sum(vals))
