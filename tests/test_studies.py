"""Performance, news links, signal backtest, watchlist alerts and feed latency."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import alerts, audit, records, studies
from marketlens.plans import search as search_jobs
from marketlens.plans import studies as jobs
from marketlens.plans.layers import Layers
from marketlens.sources.tables import TableStore

D1, D2, D3, D4 = (dt.date(2026, 9, d) for d in (1, 2, 3, 4))


def _ms(day: int, hour: int) -> int:
    return int(dt.datetime(2026, 9, day, hour, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_ticker_performance(spark):
    prices = spark.createDataFrame(
        [("A", D1, 100.0), ("A", D2, 50.0), ("A", D4, 75.0), ("B", D1, 0.0), ("B", D2, 2.0), ("C", D3, 5.0)],
        "ticker string, snapshot_date date, close double")
    got = {r.ticker: tuple(r)[1:] for r in studies.ticker_performance(prices).collect()}
    total, volatility, fall = got["A"][3:]
    assert got["A"][:3] == (3, D1, D4)
    assert (total, fall) == pytest.approx((-25.0, 50.0))
    assert volatility == pytest.approx(70.71067811865476)  # changes of -50 % and +50 %
    assert got["B"] == (2, D1, D2, None, None, 0.0)
    assert got["C"] == (1, D3, D3, 0.0, None, 0.0)


def test_comentioned_tickers(spark):
    rows = [("n1", ["A", "B", None, ""]), ("n1", ["B", "C"]), ("n2", ["B", "A", "A"]), ("n3", ["A"]),
            ("n4", None), (None, ["A", "C"])]
    news = spark.createDataFrame([(i, json.dumps({"tickers": t})) for i, t in rows] + [("n5", "{}")],
                                 "article_id string, raw_json string")
    got = studies.comentioned_tickers(studies.article_tickers(news)).collect()
    assert sorted(map(tuple, got)) == [("A", "B", 2, 3, 2, 2 / 3), ("A", "C", 1, 3, 1, 1 / 3),
                                       ("B", "C", 1, 2, 1, 1 / 2)]


def test_only_news_before_the_start_of_a_bar_counts(spark):
    bars = spark.createDataFrame(
        [("A", D1, _ms(1, 12), 1.0), ("A", D2, _ms(2, 12), -1.0), ("A", D3, None, 5.0), ("B", D1, _ms(1, 12), 2.0)],
        "ticker string, snapshot_date date, timestamp_ms long, daily_return_pct double")
    at = lambda day, hour: dt.datetime(2026, 9, day, hour)
    news = spark.createDataFrame(
        [("A", at(1, 12), "positive"), ("A", at(1, 13), "positive"), ("A", at(2, 11), "positive"),
         ("A", at(2, 11), None), ("A", at(2, 12), "negative"), ("A", None, "negative"), (None, at(1, 1), "negative")],
        "ticker string, published_ts timestamp, sentiment string")
    seen = studies.sentiment_before_bars(bars, news)
    assert sorted(map(tuple, seen.collect())) == [
        ("A", D1, 1.0, "NEUTRAL", "LOW"), ("A", D2, -1.0, "BULLISH", "MEDIUM"), ("B", D1, 2.0, "NEUTRAL", "LOW")]
    assert sorted(map(tuple, studies.sentiment_backtest(seen).collect())) == [
        ("BULLISH", "MEDIUM", 1, -1.0, 0.0), ("NEUTRAL", "LOW", 2, 1.5, 1.0)]


def test_alerts_equal_the_watchlists_replayed_up_to_each_bar(spark):
    # Made-up calls of three users, at times that often coincide.
    rng = random.Random(5)
    start = dt.datetime(2026, 9, 1)
    calls = [{"call_id": i, "user_email": rng.choice(["u", "U", "v", None]),
              "called_at": start + dt.timedelta(hours=rng.randrange(40)),
              "tool": rng.choice(["add_to_watchlist", "add_to_watchlist", "remove_from_watchlist"]),
              "ticker": rng.choice(["a", "A", "B", None]),
              "watchlist_name": rng.choice([None, "", "x", "X", "y"])} for i in range(150)]
    calls = spark.createDataFrame([tuple(c.get(f.name) for f in schemas.TOOL_CALLS) for c in calls + calls[:5]],
                                  schemas.TOOL_CALLS)
    bars = [("A", D1, start + dt.timedelta(hours=9), 1.0, 2.0), ("A", D2, start + dt.timedelta(hours=25), 1.0, -3.0),
            ("B", D2, start + dt.timedelta(hours=30), 1.0, 9.0), ("B", D3, start + dt.timedelta(hours=39), 1.0, 1.99),
            ("A", D4, start + dt.timedelta(hours=50), 1.0, None)]
    prices = spark.createDataFrame(
        bars, "ticker string, snapshot_date date, ingested_at timestamp, close double, daily_return_pct double")
    want = set()
    for ticker, day, ingested_at, _, change in bars:
        if change is None or abs(change) < 2:
            continue
        lists = {}
        for r in records.watchlist_state(calls.where(F.col("called_at") <= F.lit(ingested_at))).collect():
            if r.ticker == ticker and r.user_email is not None:
                lists.setdefault(r.user_email, set()).add(r.watchlist)
        want |= {(user, ticker, day, tuple(sorted(names)), "UP" if change > 0 else "DOWN")
                 for user, names in lists.items()}
    got = alerts.watchlist_alerts(prices, alerts.watch_periods(calls)).collect()
    assert len(got) == len(want) > 3
    assert {(r.user_email, r.ticker, r.snapshot_date, tuple(r.watchlists), r.direction) for r in got} == want


def test_a_second_run_raises_no_alert_again(spark, data_root, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    data_dir = os.path.join(data_root, "sf0.001")
    first = jobs.watchlist_alerts(spark, data_dir, store).count()
    assert jobs.watchlist_alerts(spark, data_dir, store).count() == first


def test_feed_latency(spark):
    at = lambda day, hour, minute: dt.datetime(2026, 9, day, hour, minute)
    bars = spark.createDataFrame(
        [("b1", D1, at(1, 21, 10)), ("b1", D1, at(1, 21, 15)), ("b2", D1, at(2, 21, 30))],
        "batch_id string, run_date date, ingested_at timestamp")
    got = audit.feed_latency({"bars": bars, "news": bars.where("batch_id = 'b2'")}).collect()
    assert sorted((r.feed, r.batch_id, r.scheduled_at, r.latency_minutes) for r in got) == [
        ("bars", "b1", at(1, 21, 30), -15.0), ("bars", "b2", at(1, 21, 30), 1440.0),
        ("news", "b2", at(1, 21, 30), 1440.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_news_replies_agree_with_the_searches(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    replies = {r.call_id: r for r in search_jobs.news_replies(spark, data_dir).collect()}
    calls = Layers(spark, data_dir).landing.tool_calls.where("tool = 'search_news'")
    assert set(replies) == {r.call_id for r in calls.select("call_id").distinct().collect()}
    near = {}
    for r in search_jobs.similarity_search(spark, data_dir).orderBy("call_id", "hit_rank").collect():
        near.setdefault(r.call_id, []).append((r.ticker, r.title))
    queries = {r.call_id: r["query"] for r in calls.collect()}
    for call_id, reply in replies.items():
        assert reply.hit_count == len(reply.hits)
        if reply.method == "vector":
            assert [(h.ticker, h.title) for h in reply.hits] == near.get(call_id, [])
        else:
            assert call_id not in near
            assert all(queries[call_id].lower() in f"{h.title}\n{h.description}".lower() for h in reply.hits)
