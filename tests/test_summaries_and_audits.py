"""Summaries, merge bookkeeping, audits and registry switches, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt

from marketlens.context import RunContext
from marketlens.operators import analytics, audit, merge, registry

D1, D2, D3 = (dt.date(2026, 9, n) for n in (1, 2, 3))
CTX = RunContext(run_date=D3, now=dt.datetime(2026, 9, 4))


def _at(day, hour=12):
    return dt.datetime(2026, 9, day, hour)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, str(v)) for v in r))


def _summary_inputs(spark):
    prices = spark.createDataFrame(
        [("A", D1, 10.0, 12.0, 9.0, 11.0, 100.0, 10.5, 10.0, 3.0, True),
         ("A", D3, 11.0, 11.5, 10.0, 10.5, 200.0, None, -4.5455, 1.5, False),
         ("B", D2, 0.0, 1.0, 0.0, 1.0, 5.0, 0.5, None, 1.0, True)],
        "ticker string, snapshot_date date, open double, high double, low double, close double, volume double, "
        "vwap double, daily_return_pct double, price_range double, is_up_day boolean")
    companies = spark.createDataFrame(
        [("A", "Aye", "NYSE", 1.5, "Mining"), ("B", "Bee", "NASDAQ", None, "Software"), ("C", "No bar", "NYSE", 2.0, "Oil")],
        "ticker string, name string, exchange_name string, market_cap_billions double, sic_description string")
    news = spark.createDataFrame(
        [("A", "positive", _at(1, 23)), ("A", "positive", _at(2)), ("A", "negative", _at(3)), ("A", None, None),
         ("C", "neutral", _at(1))], "ticker string, sentiment string, published_ts timestamp")
    # A is listed with a sector, B without one, so B falls back to its industry.
    listed = spark.createDataFrame([("A", "Metals"), ("B", None)], "ticker string, sector string")
    return prices, companies, news, listed


SHOWN = ["ticker", "snapshot_date", "close", "sector", "market_cap_billions", "news_count", "avg_sentiment_score",
         "positive_count", "negative_count", "neutral_count"]


def test_ticker_daily_summary_takes_the_latest_bar(spark):
    found = analytics.ticker_daily_summary(*_summary_inputs(spark), CTX)
    assert _rows(found.select(*SHOWN)) == [
        ("A", D3, 10.5, "Metals", 1.5, 4, 0.25, 2, 1, 0),
        ("B", D2, 1.0, "Software", None, None, None, None, None, None)]
    assert {r.processed_at for r in found.collect()} == {CTX.now}


def test_daily_summary_history_knows_only_news_up_to_each_day(spark):
    found = analytics.daily_summary_history(*_summary_inputs(spark), CTX)
    assert _rows(found.select(*SHOWN)) == [
        ("A", D1, 11.0, "Metals", 1.5, 1, 1.0, 1, 0, 0),
        ("A", D3, 10.5, "Metals", 1.5, 3, 0.3333, 2, 1, 0),
        ("B", D2, 1.0, "Software", None, None, None, None, None, None)]


def test_recent_news_window_ranks_within_the_days(spark):
    news = spark.createDataFrame(
        [("A", "x", "2026-09-02T10:00:00Z"), ("A", "w", "2026-09-02T10:00:00Z"), ("A", "v", "2026-09-01T00:00:00Z"),
         ("A", "old", "2026-08-31T23:59:59Z"), ("A", None, "2026-09-02T11:00:00Z"), ("B", "y", "no date")],
        "ticker string, article_id string, published_utc string")
    found = analytics.recent_news_window(news, D3, days=2, n=2)
    assert _rows(found) == [("A", "w", _at(2, 10), 1), ("A", "x", _at(2, 10), 2)]
    assert analytics.recent_news_window(news, D3, days=2).count() == 3


def test_merge_metrics_and_dedupe_counts(spark):
    batches = spark.createDataFrame(
        [("b1", 1, "k1"), ("b1", 1, "k2"), ("b2", 2, "k2"), ("b2", 2, None), ("b3", 3, None)],
        "batch_id string, version int, key string")
    assert _rows(merge.merge_metrics(batches, ["key"])) == [("b1", 1, 2, 0, 2), ("b2", 2, 2, 1, 1), ("b3", 3, 1, 1, 0)]
    rows = spark.createDataFrame([("b", "k"), ("b", "k"), ("b", None), ("b", None), ("c", "k")], "batch_id string, key string")
    assert _rows(merge.dedupe_counts(rows, ["key"], ["batch_id"])) == [("b", 4, 2, 2), ("c", 1, 1, 0)]
    assert tuple(merge.key_counts(rows, ["key"]).first()) == (5, 1, 2)


def test_backlog_keeps_the_earliest_row_of_each_key(spark):
    rows = spark.createDataFrame(
        [("k", _at(2), "later"), ("k", _at(1), "first"), (None, _at(3), "later"), (None, _at(2), "first")],
        "key string, ingested_at timestamp, note string")
    assert _rows(merge.keep_earliest(rows, ["key"]).select("key", "note")) == [(None, "first"), ("k", "first")]


def test_schema_grows_by_name(spark):
    old, new = spark.createDataFrame([(1, "a")], "id int, v string"), spark.createDataFrame([(True, 2)], "extra boolean, id int")
    assert _rows(merge.evolve_schema(old, new).select("id", "v", "extra")) == [(1, "a", None), (2, None, True)]


def test_table_counts_and_lineage(spark):
    bronze = spark.createDataFrame([("b1", D2), ("b1", D1), ("b2", D3)], "batch_id string, run_date date")
    empty = bronze.where("false")
    last = spark.createDataFrame([("b2",)], "batch_id string")
    counts = audit.table_counts({"raw": bronze, "none": empty, "clean": bronze}, last, bronze=("raw", "none"))
    assert _rows(counts) == [("clean", 3, None), ("none", 0, 0), ("raw", 3, 1)]
    assert _rows(audit.batch_lineage({"raw": bronze})) == [("raw", "b1", D1, 2), ("raw", "b2", D3, 1)]


def test_switches_apply_in_order(spark):
    tickers = spark.createDataFrame(
        [("A", "a", "X", True, _at(1), None), ("B", "b", "X", None, _at(1), None), ("C", "c", None, True, _at(1), None)],
        "ticker string, name string, sector string, active boolean, added_at timestamp, notes string")
    off_but_b = registry.set_active(tickers, [registry.ActiveChange(False, sector="X"), registry.ActiveChange(True, ticker="B")])
    assert [r.ticker for r in registry.active_universe(off_but_b).collect()] == ["C", "B"]
    assert [r.ticker for r in registry.active_universe(off_but_b, active=False).collect()] == ["A"]
