"""Gold tables and tool answers: thresholds, ties, nulls and exact rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens.context import RunContext
from marketlens.functions.columns import exact_mean, parse_threshold
from marketlens.operators import analytics, research

CTX = RunContext(run_date=dt.date(2026, 11, 30), now=dt.datetime(2026, 12, 1, 6, 0))
DAY = dt.date(2026, 11, 30)

SUMMARY = ("ticker string, name string, sector string, market_cap_billions double, "
           "snapshot_date date, close double, daily_return_pct double, price_range double, "
           "volume double, is_up_day boolean, news_count bigint, avg_sentiment_score double")


def _summary(spark, rows):
    return spark.createDataFrame(rows, SUMMARY)


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("a", 0.1235), ("a", 0.1236), ("b", -0.1235), ("b", -0.1236),
                                ("c", None), ("d", 1.005), ("d", 1.005)], "k string, v double")
    got = {r.k: r.m for r in df.groupBy("k").agg(exact_mean("v", 4).alias("m")).collect()}
    assert got == {"a": 0.1236, "b": -0.1236, "c": None, "d": 1.005}


def test_ticker_sentiment_scores_and_counts(spark):
    news = spark.createDataFrame(
        [("A", "positive"), ("A", "negative"), ("A", "neutral"), ("A", None), ("A", "mixed"),
         ("A", "positive"), ("B", "negative")], "ticker string, sentiment string")
    got = {r.ticker: r for r in analytics.ticker_sentiment(news).collect()}
    a = got["A"]
    assert (a.news_count, a.positive_count, a.negative_count, a.neutral_count) == (6, 2, 1, 1)
    assert a.avg_sentiment_score == 0.1667
    assert got["B"].avg_sentiment_score == -1.0


def test_signal_and_confidence_edges(spark):
    s = _summary(spark, [
        ("A", "a", "X", 1.0, DAY, 1.0, 1.0, 0.1, 1.0, True, 8, 0.3),
        ("B", "b", "X", 1.0, DAY, 1.0, 1.0, 0.1, 1.0, True, 4, 0.3001),
        ("C", "c", "X", 1.0, DAY, 1.0, 1.0, 0.1, 1.0, True, 3, -0.3001),
        ("D", "d", "X", 1.0, DAY, 1.0, 1.0, 0.1, 1.0, True, None, None),
    ]).withColumn("positive_count", F.lit(None).cast("long")) \
        .withColumn("negative_count", F.lit(None).cast("long")) \
        .withColumn("neutral_count", F.lit(None).cast("long"))
    got = {r.ticker: (r.sentiment_signal, r.sentiment_confidence)
           for r in analytics.sentiment_summary(s, CTX).collect()}
    assert got == {"A": ("NEUTRAL", "HIGH"), "B": ("BULLISH", "MEDIUM"),
                   "C": ("BEARISH", "LOW"), "D": ("NEUTRAL", "LOW")}


def test_top_movers_ranks_ties_and_nulls(spark):
    s = _summary(spark, [
        ("A", "a", "X", 1.0, DAY, 1.0, 2.0, 0.1, 1.0, True, 1, 0.0),
        ("B", "b", "X", 1.0, DAY, 1.0, 2.0, 0.1, 1.0, True, 1, 0.0),
        ("C", "c", "X", 1.0, DAY, 1.0, 0.0, 0.1, 1.0, True, 1, 0.0),
        ("D", "d", "X", 1.0, DAY, 1.0, None, 0.1, 1.0, None, 1, 0.0),
        ("E", "e", "X", 1.0, DAY, 1.0, -1.0, 0.1, 1.0, False, 1, 0.0),
    ])
    got = {r.ticker: (r.return_rank, r.mover_type) for r in analytics.top_movers(s, CTX).collect()}
    assert got == {"A": (1, "GAINER"), "B": (1, "GAINER"), "C": (3, "FLAT"), "E": (4, "LOSER"),
                   "D": (5, "FLAT")}


def test_sector_rankings_null_sector_and_ties(spark):
    s = _summary(spark, [
        ("A", "a", "Tech", 1.25, DAY, 1.0, 1.0, 0.1, 1.0, True, 2, 0.5),
        ("B", "b", "Tech", 1.25, DAY, 1.0, 2.0, 0.1, 1.0, True, None, None),
        ("C", "c", None, 2.5, DAY, 1.0, 3.0, 0.1, 1.0, True, 1, 1.0),
        ("D", "d", "Energy", None, DAY, 1.0, None, 0.1, 1.0, None, None, None),
    ]).withColumn("ticker_order", F.lit(1))
    got = {r.sector: r for r in analytics.sector_rankings(s, CTX).collect()}
    assert got["Tech"].total_market_cap_billions == 2.5 and got["Tech"].sector_rank == 1
    assert got[None].sector_rank == 1 and got["Energy"].sector_rank == 3
    assert got["Tech"].tickers == ["A", "B"] and got["Tech"].avg_daily_return_pct == 1.5
    assert got["Tech"].total_news_count == 2 and got["Tech"].avg_sentiment_score == 0.5
    assert got["Energy"].total_market_cap_billions is None


def test_parse_threshold(spark):
    df = spark.createDataFrame([(" 3.5 ",), ("-4",), ("abc",), (None,), ("1e3",), (".5",)],
                               "threshold_pct string")
    got = [r[0] for r in df.select(parse_threshold("threshold_pct")).collect()]
    assert got == [3.5, 4.0, 2.0, 2.0, 2.0, 0.5]


CALLS = ("call_id bigint, session_id string, user_email string, called_at timestamp, "
         "tool string, ticker string, tickers array<string>, watchlist_name string, "
         "body string, agent_model string, threshold_pct string, result_limit int, "
         "query string")
T0 = dt.datetime(2026, 11, 30, 22, 0)


def _call(call_id, tool, **kw):
    # Tool calls and the e-mail address are made up for the test.
    base = dict(call_id=call_id, session_id="s", user_email="u@example.test", called_at=T0,
                tool=tool, ticker=None, tickers=None, watchlist_name=None, body=None,
                agent_model=None, threshold_pct=None, result_limit=None, query=None)
    base.update(kw)
    return tuple(base.values())


def test_price_lookup_found_and_not_found(spark):
    s = _summary(spark, [("ABC", "abc", "X", 1.0, DAY, 5.0, 1.0, 0.1, 1.0, True, 1, 0.0)]) \
        .withColumn("open", F.lit(4.0)).withColumn("high", F.lit(6.0)).withColumn("low", F.lit(3.0))
    calls = spark.createDataFrame([
        _call(1, "get_price_data", ticker="abc"), _call(1, "get_price_data", ticker="abc"),
        _call(2, "get_price_data", ticker=" ABC"), _call(3, "get_price_data", ticker=""),
        _call(4, "get_price_data", ticker=None)], CALLS)
    got = {r.call_id: r for r in research.price_lookup(calls, s).collect()}
    assert len(got) == 4
    assert got[1].found and got[1].close == 5.0 and got[1].requested == "ABC"
    assert not got[2].found and got[2].requested == " ABC" and got[2].close is None
    assert not got[3].found and not got[4].found and got[4].requested is None


def test_top_movers_variants(spark):
    rows = [(i, f"G{i}", "g", 1.0, float(10 - i), "GAINER", 0.0) for i in range(1, 4)]
    rows += [(4, "F", "f", 1.0, 0.0, "FLAT", 0.0)]
    rows += [(4 + i, f"L{i}", "l", 1.0, float(-i), "LOSER", 0.0) for i in range(1, 4)]
    movers = spark.createDataFrame(rows, "return_rank int, ticker string, name string, "
                                         "close double, daily_return_pct double, "
                                         "mover_type string, avg_sentiment_score double")
    calls = spark.createDataFrame([_call(1, "get_top_movers", result_limit=2),
                                   _call(2, "get_top_movers", result_limit=-3)], CALLS)
    ranked = research.top_movers_answers(calls, movers, "ranked").collect()
    r1 = sorted((r.side, r.ticker) for r in ranked if r.call_id == 1)
    assert r1 == [("gainers", "G1"), ("gainers", "G2"), ("losers", "L1"), ("losers", "L2")]
    assert sorted(r.ticker for r in ranked if r.call_id == 2) == ["G1", "L1"]
    ext = research.top_movers_answers(calls, movers, "extremes").collect()
    e1 = sorted((r.side, r.ticker) for r in ext if r.call_id == 1)
    assert e1 == [("gainers", "G1"), ("gainers", "G2"), ("losers", "L2"), ("losers", "L3")]


def test_top_movers_head_variant_and_sector_fallback(spark):
    rows = [(1, "G1", "g", 1.0, 3.0, "GAINER", 0.0), (2, "G2", "g", 1.0, 2.0, "GAINER", 0.0),
            (3, "G3", "g", 1.0, 1.0, "GAINER", 0.0), (4, "F", "f", 1.0, 0.0, "FLAT", 0.0),
            (5, "L1", "l", 1.0, -1.0, "LOSER", 0.0)]
    movers = spark.createDataFrame(rows, "return_rank int, ticker string, name string, "
                                         "close double, daily_return_pct double, "
                                         "mover_type string, avg_sentiment_score double")
    calls = spark.createDataFrame([_call(1, "get_top_movers", result_limit=2),
                                   _call(2, "get_top_movers", result_limit=3),
                                   _call(3, "get_sector_rankings")], CALLS)
    head = research.top_movers_answers(calls, movers, "head").collect()
    assert sorted(r.ticker for r in head if r.call_id == 1) == ["G1", "G2"]
    assert sorted(r.ticker for r in head if r.call_id == 2) == ["G1", "G2", "G3", "L1"]

    stored = spark.createDataFrame([], "sector_rank int, sector string, ticker_count long, "
                                       "total_market_cap_billions double, "
                                       "avg_daily_return_pct double, avg_sentiment_score double, "
                                       "total_news_count long")
    live = spark.createDataFrame([("Tech", 2, 3.5, 1.0, 0.1, 4)],
                                 "sector string, ticker_count long, "
                                 "total_market_cap_billions double, avg_daily_return_pct double, "
                                 "avg_sentiment_score double, total_news_count long")
    ans = research.sector_rankings_answers(calls, stored, live).collect()
    assert [(a.call_id, a.source) for a in ans] == [(3, "live")]
    assert '"sector":"Tech"' in ans[0].answer
