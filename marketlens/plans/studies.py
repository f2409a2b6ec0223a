"""Jobs that study the whole history: performance, news links, signal backtest and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.operators import alerts, clean, studies
from marketlens.operators.merge import insert_if_absent
from marketlens.plans.layers import Layers
from marketlens.session import new_work_dir
from marketlens.sources.tables import TableStore

ALERTS = "watchlist_alerts"
ALERT_KEYS = ["user_email", "ticker", "snapshot_date"]


def ticker_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, volatility and worst fall of every ticker over its whole price history."""
    return studies.ticker_performance(Layers(spark, data_dir).silver_prices)


def comentioned_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tickers the news names together, and how strongly they are linked."""
    return studies.comentioned_tickers(studies.article_tickers(Layers(spark, data_dir).bronze_news))


def sentiment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns that followed each sentiment signal, as it was known before the bar opened."""
    layers = Layers(spark, data_dir)
    bars = (clean.clean_prices(layers.bronze_prices, layers.ctx, keep=("timestamp_ms",))
            .where(F.col("daily_return_pct").isNotNull())
            .select("ticker", "snapshot_date", "timestamp_ms", "daily_return_pct"))
    return studies.sentiment_backtest(studies.sentiment_before_bars(bars, layers.silver_news))


def watchlist_alerts(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Alerts for notable moves of watched tickers; only new ones are added to the stored table."""
    layers = Layers(spark, data_dir)
    store = store or TableStore(spark, new_work_dir(spark, "alerts"))
    found = alerts.watchlist_alerts(layers.silver_prices, alerts.watch_periods(layers.landing.tool_calls))
    stored = store.read(ALERTS, schema=found.schema)
    store.append(ALERTS, insert_if_absent(stored, found, ALERT_KEYS, ALERT_KEYS))
    return store.read(ALERTS, schema=found.schema)
