"""What price lookups could know, against prices rebuilt for each of them."""

from __future__ import annotations

import datetime as dt

from marketlens.context import RunContext
from marketlens.operators import clean
from marketlens.plans import audits
from marketlens.plans.layers import Layers, bronze_prices_from

CTX = RunContext(run_date=dt.date(2026, 9, 4), now=dt.datetime(2026, 9, 5))
BARS = ("batch_id string, run_date date, snapshot_date date, ingested_at timestamp, ticker string, open double, "
        "high double, low double, close double, volume double, vwap double, transactions long, timestamp_ms long, "
        "raw_json string")


def _day(n, hour=0):
    return dt.datetime(2026, 9, n, hour)


def test_job_equals_prices_rebuilt_for_each_moment(spark, data_root):
    folder = f"{data_root}/odd"
    layers = Layers(spark, folder)
    found = audits.answer_audit(spark, folder).collect()
    assert len(found) > 20 and len({(r.call_id, r.ticker) for r in found}) == len(found)
    bars = layers.flat_bars.cache()
    moments = sorted({r.called_at for r in found})
    for moment in moments[:: max(1, len(moments) // 5)]:
        then = bars.where(bars.ingested_at <= moment)
        newest = {}
        for p in clean.clean_prices(bronze_prices_from(then), layers.ctx).collect():
            newest[p.ticker] = max(newest.get(p.ticker, ()), (p.snapshot_date, p.close, p.daily_return_pct or 0.0))
        for r in found:
            if r.called_at == moment:
                told = (r.quoted_date, r.quoted_close, r.quoted_return_pct or 0.0) if r.quoted_date else None
                assert newest.get(r.ticker) == told
    bars.unpersist()
