"""Feed flattening, quarantine and silver cleaning on small hand-built landings."""

from __future__ import annotations

import datetime as dt
import json

from marketlens import schemas
from marketlens.context import RunContext
from marketlens.operators import clean, ingest
from marketlens.plans.layers import bronze_news_from, bronze_prices_from

D1, D2 = dt.date(2026, 9, 1), dt.date(2026, 9, 2)
T1 = dt.datetime(2026, 9, 1, 21, 30)
T2 = dt.datetime(2026, 9, 2, 21, 30)
CTX = RunContext(run_date=dt.date(2026, 11, 30), now=dt.datetime(2026, 12, 1, 6, 0))


def _profile(**fields):
    base = {"name": "Acme", "primary_exchange": "XNAS", "market_cap": 1.5e9, "description": "d",
            "list_date": "2000-01-01", "sic_code": "3674", "active": True, "extra": {"x": 1}}
    base.update(fields)
    return json.dumps({"request_id": "r", "status": "OK",
                       "results": {k: v for k, v in base.items() if v is not ...}})


def test_flatten_profiles_defaults_and_skips(spark):
    # Payloads are made up for the test; EEE is deliberately truncated JSON.
    rows = [
        ("b1", D1, T1, "AAA", 200, _profile(market_cap=0, list_date=..., active=...)),
        ("b1", D1, T1, "BBB", 200, _profile(sic_code=None, active=None)),
        ("b1", D1, T1, "CCC", 500, None),
        ("b1", D1, T1, "DDD", 200, json.dumps({"status": "NOT_FOUND"})),
        ("b1", D1, T1, "EEE", 200, _profile()[:40]),
        ("b1", D1, T1, "FFF", 200, "[1, 2]"),
    ]
    landing = spark.createDataFrame(rows, schemas.PROFILE_RESPONSES)
    out = {r.ticker: r for r in ingest.flatten_profiles(landing).collect()}
    assert set(out) == {"AAA", "BBB"}
    a, b = out["AAA"], out["BBB"]
    assert a.market_cap is None and a.list_date == "" and a.active is True
    assert b.sic_code == "" and b.active is True and b.market_cap == 1.5e9
    assert a.exchange == "XNAS"
    assert json.loads(a.raw_json)["extra"] == {"x": 1}

    reasons = {r.ticker: r.reason for r in ingest.rejected_responses(
        landing, spark.createDataFrame([], schemas.BAR_RESPONSES),
        spark.createDataFrame([], schemas.NEWS_DELIVERIES)).collect()}
    assert reasons == {"CCC": "http_status", "DDD": "no_results", "EEE": "malformed_json",
                       "FFF": "malformed_json"}


def _bars(*bars):
    return json.dumps({"ticker": "X", "status": "OK", "results": list(bars)})


def test_flatten_bars_elements_and_within_batch_dedupe(spark):
    bar = {"o": 10, "h": 12.5, "l": 9.5, "c": 11, "v": 1000, "vw": 10.9, "t": 1000, "n": 5}
    later = dict(bar, c=12, t=2000)
    rows = [
        ("b1", D1, T1, "AAA", 200, _bars(bar, later)),
        ("b1", D1, T1, "BBB", 200, json.dumps({"status": "OK", "results": []})),
        ("b1", D1, T1, "CCC", 200, json.dumps({"status": "OK"})),
        ("b1", D1, T1, "DDD", 429, None),
        ("b2", D2, T2, "AAA", 200, json.dumps({"results": [{"o": 10, "c": None, "t": 5}]})),
    ]
    landing = spark.createDataFrame(rows, schemas.BAR_RESPONSES)
    flat = ingest.flatten_bars(landing)
    assert flat.count() == 3
    v = [r for r in flat.collect() if r.batch_id == "b1"]
    assert {r.volume for r in v} == {1000.0} and {r.transactions for r in v} == {5}
    bronze = {(r.ticker, r.snapshot_date): r for r in bronze_prices_from(flat).collect()}
    assert bronze[("AAA", D1)].close == 12.0 and bronze[("AAA", D1)].timestamp_ms == 2000
    assert bronze[("AAA", D2)].close is None

    silver = {r.snapshot_date: r for r in clean.clean_prices(bronze_prices_from(flat), CTX).collect()}
    assert set(silver) == {D1}
    assert silver[D1].daily_return_pct == 20.0 and silver[D1].price_range == 3.0
    assert silver[D1].is_up_day is True

    reasons = sorted((r.ticker, r.reason) for r in ingest.rejected_responses(
        spark.createDataFrame([], schemas.PROFILE_RESPONSES), landing,
        spark.createDataFrame([], schemas.NEWS_DELIVERIES)).collect())
    assert reasons == [("BBB", "no_results"), ("CCC", "no_results"), ("DDD", "http_status")]


def test_invalid_newest_bar_removes_the_day(spark):
    good = json.dumps({"results": [{"o": 10, "h": 11, "l": 9, "c": 10.5, "t": 1}]})
    bad = json.dumps({"results": [{"o": 10, "h": 11, "l": 9, "c": 0, "t": 1}]})
    landing = spark.createDataFrame([
        ("b1", D1, T1, "AAA", 200, good),
        ("b2", D1, T2, "AAA", 200, bad),
    ], schemas.BAR_RESPONSES)
    bronze = bronze_prices_from(ingest.flatten_bars(landing))
    assert clean.clean_prices(bronze, CTX).count() == 0


def test_zero_open_gives_null_return(spark):
    landing = spark.createDataFrame([
        ("b1", D1, T1, "AAA", 200, json.dumps({"results": [{"o": 0, "h": 2, "l": 0, "c": 1}]})),
    ], schemas.BAR_RESPONSES)
    row = clean.clean_prices(bronze_prices_from(ingest.flatten_bars(landing)), CTX).first()
    assert row.daily_return_pct is None and row.is_up_day is True


def _article(aid, title, sentiment="Positive", **kw):
    a = {"id": aid, "title": title, "publisher": {"name": "Wire"},
         "published_utc": "2026-11-28T10:00:00Z", "description": "desc",
         "keywords": ["ai"], "insights": [{"ticker": "ZZZ", "sentiment": sentiment}]}
    a.update(kw)
    return json.dumps({k: v for k, v in a.items() if v is not ...})


def test_news_first_seen_and_silver_order(spark):
    # Articles are made up for the test; the second CCC row is deliberately broken JSON.
    rows = [
        ("b1", D1, T1, "AAA", _article("n1", "First")),
        ("b2", D2, T2, "AAA", _article("n1", "Edited title")),
        ("b2", D2, T2, "BBB", _article("n1", "Edited title")),
        ("b2", D2, T2, "AAA", _article("n2", None)),
        ("b2", D2, T2, "CCC", _article(None, "No id", keywords=..., insights=[], publisher=None)),
        ("b2", D2, T2, "CCC", '{"id": "broken'),
        ("b2", D2, T2, "BBB", _article("n3", "Tie")),
        ("b2", D2, T2, "AAA", _article("n3", "Tie")),
    ]
    landing = spark.createDataFrame(rows, schemas.NEWS_DELIVERIES)
    bronze = bronze_news_from(ingest.flatten_news(landing))
    got = {(r.article_id, r.ticker): r for r in bronze.collect()}
    assert set(got) == {("n1", "AAA"), ("n1", "BBB"), ("n2", "AAA"), (None, "CCC"),
                        ("n3", "AAA"), ("n3", "BBB")}
    assert got[("n1", "AAA")].title == "First" and got[("n1", "AAA")].batch_id == "b1"
    odd = got[(None, "CCC")]
    assert odd.keywords == "[]" and odd.sentiment is None and odd.publisher_name is None
    assert json.loads(got[("n1", "AAA")].keywords) == ["ai"]

    silver = {r.article_id: r for r in clean.clean_news(bronze, CTX).collect()}
    assert set(silver) == {"n1", "n3"}
    n1 = silver["n1"]
    # The newest stored delivery wins; equal ingestion times go to the least ticker.
    assert n1.ticker == "BBB" and n1.title == "Edited title"
    assert silver["n3"].ticker == "AAA"
    assert n1.sentiment == "positive" and n1.has_sentiment is True
    assert n1.article_age_days == 2 and n1.description_length == 4


def test_news_unparseable_time_and_unicode_length(spark):
    rows = [("b1", D1, T1, "AAA", _article("n9", "Ünïcode 📈", published_utc="yesterday",
                                           description="é📈"))]
    bronze = bronze_news_from(ingest.flatten_news(
        spark.createDataFrame(rows, schemas.NEWS_DELIVERIES)))
    row = clean.clean_news(bronze, CTX).first()
    assert row.published_ts is None and row.article_age_days is None
    assert row.description_length == 2 and row.title == "Ünïcode 📈"


def test_exchange_names(spark):
    df = spark.createDataFrame([("XNAS",), ("XNYS",), ("XASE",), ("ARCX",), ("BATS",), (None,)],
                               "exchange string")
    names = [r[0] for r in df.select(clean.exchange_name(df["exchange"])).collect()]
    assert names == ["NASDAQ", "NYSE", "AMEX", "NYSE Arca", "BATS", None]
