"""Interval histories and change capture, checked against per-version recomputation."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.context import RunContext
from marketlens.operators import ingest, versions
from marketlens.operators.merge import insert_if_absent, upsert
from marketlens.plans.layers import PRICE_KEYS, PRICE_ORDER, bronze_prices_from

CTX = RunContext(run_date=dt.date(2026, 11, 30), now=dt.datetime(2026, 12, 1, 6, 0))
PRICE_COMPARE = ["open", "high", "low", "close", "volume", "vwap", "transactions",
                 "daily_return_pct", "price_range", "is_up_day"]


def _landing(spark, seed=3, batches=6, tickers=("A", "B", "C")):
    """Random bar batches: repeats of old run dates, corrections, invalid closes."""
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2026, 9, 1, 21, 0)
    for b in range(batches):
        run = dt.date(2026, 9, 1) + dt.timedelta(days=rnd.choice([b, b, max(0, b - 2)]))
        t = base + dt.timedelta(days=b)
        for tk in tickers:
            if rnd.random() < 0.2:
                continue
            close = rnd.choice([10.0, 11.0, 0.0, 12.5])
            payload = json.dumps({"results": [{"o": 10.0, "h": 13.0, "l": 9.0, "c": close,
                                               "v": 100, "t": 1}]})
            rows.append((f"batch{b}", run, t + dt.timedelta(minutes=rnd.randint(0, 9)), tk, 200,
                         payload))
    return spark.createDataFrame(rows, schemas.BAR_RESPONSES)


def test_intervals_match_every_version(spark):
    landing = _landing(spark)
    batches = versions.batch_order(landing)
    flat = ingest.flatten_bars(landing)
    cands = versions.with_version(ingest.dedupe_bars_within_batch(flat), batches)
    history = versions.intervals(cands, PRICE_KEYS, PRICE_ORDER).cache()
    last = batches.count()
    cols = [c for c in flat.columns]
    for v in range(1, last + 1):
        upto = batches.filter(F.col("version") <= v).select("batch_id")
        direct = bronze_prices_from(flat.join(upto, "batch_id", "left_semi")).select(*cols)
        from_history = versions.as_of(history, v).select(*cols)
        assert direct.exceptAll(from_history).count() == 0
        assert from_history.exceptAll(direct).count() == 0


def test_upsert_is_idempotent_and_order_free(spark):
    t = spark.createDataFrame([("A", 1, "old")], "k string, ts int, v string")
    b1 = spark.createDataFrame([("A", 3, "new"), ("B", 1, "b")], "k string, ts int, v string")
    b2 = spark.createDataFrame([("A", 2, "stale")], "k string, ts int, v string")
    once = upsert(upsert(t, b1, ["k"], ["ts desc"]), b2, ["k"], ["ts desc"])
    swapped = upsert(upsert(t, b2, ["k"], ["ts desc"]), b1, ["k"], ["ts desc"])
    twice = upsert(once, b1, ["k"], ["ts desc"])
    rows = sorted(map(tuple, once.collect()))
    assert rows == [("A", 3, "new"), ("B", 1, "b")]
    assert rows == sorted(map(tuple, swapped.collect())) == sorted(map(tuple, twice.collect()))


def test_insert_if_absent_matches_null_keys(spark):
    t = spark.createDataFrame([(None, "T", 1)], "a string, b string, ts int")
    b = spark.createDataFrame([(None, "T", 0), (None, "U", 5), (None, "U", 4)],
                              "a string, b string, ts int")
    new = insert_if_absent(t, b, ["a", "b"], ["ts asc"]).collect()
    assert [tuple(r) for r in new] == [(None, "U", 4)]
