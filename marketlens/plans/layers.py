"""The bronze, silver and gold layers of one data folder, built lazily from its landings.

``Layers`` wires the operators together the way the daily job does, but over
the whole landing at once: merging every batch by the same ordering rules the
per-batch merge uses gives the same bronze rows as merging batch by batch.
Without a store every property is a lazy DataFrame. With one, the silver and gold tables are
written when first asked for, and the tables built from them read what was written.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.context import RunContext
from marketlens.operators import analytics, clean, ingest
from marketlens.operators.merge import latest_per_key
from marketlens.sources.landing import Landing
from marketlens.sources.tables import TableStore

# Merge orders. Profiles and bars: the newest ingestion wins (ties: greatest
# batch id). News: the earliest delivery wins (ties: least batch id).
COMPANY_ORDER = ["ingested_at desc", "batch_id desc", "raw_json desc_nulls_last"]
PRICE_ORDER = ["ingested_at desc", "batch_id desc"]
NEWS_ORDER = ["ingested_at asc", "batch_id asc", "raw_json asc_nulls_last"]

COMPANY_KEYS = ["ticker", "run_date"]
PRICE_KEYS = ["ticker", "snapshot_date"]
NEWS_KEYS = ["article_id", "ticker"]


def latest_run_date(*landings: DataFrame) -> dt.date:
    """The latest run date present in the given landings (one small aggregate job)."""
    dates = None
    for df in landings:
        part = df.select("run_date")
        dates = part if dates is None else dates.unionByName(part)
    best = dates.agg(F.max("run_date")).first()[0]
    if best is None:
        raise ValueError("no landed runs")
    return best


# Partitioning. A ticker has one profile and one bar per run, so hashing the
# feeds by ticker alone spreads them evenly, and that one exchange serves every
# later window (per batch and key, per key, per ticker) up to the gold summary.
# News is left to Spark: its keep-one-row-per-key window then gets a partial
# top-1 before the shuffle, so even a key holding a large share of the deliveries
# (copies, or articles whose id failed to parse) sends at most one row per task.
def bronze_companies_from(flat: DataFrame) -> DataFrame:
    return latest_per_key(flat.repartition("ticker"), COMPANY_KEYS, COMPANY_ORDER)


def bronze_prices_from(flat: DataFrame) -> DataFrame:
    deduped = ingest.dedupe_bars_within_batch(flat.repartition("ticker"))
    return latest_per_key(deduped, PRICE_KEYS, PRICE_ORDER)


def bronze_news_from(flat: DataFrame) -> DataFrame:
    return latest_per_key(flat, NEWS_KEYS, NEWS_ORDER)


class Layers:
    """Bronze, silver and gold tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, ctx: RunContext | None = None,
                 feed_filter=None, store: TableStore | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.landing = Landing(spark, data_dir, feed_filter)
        self.store = store
        self._ctx = ctx

    def _stored(self, name: str, rows: DataFrame) -> DataFrame:
        if self.store is None:
            return rows
        self.store.overwrite(name, rows)
        return self.store.read(name, schema=rows.schema)

    @cached_property
    def ctx(self) -> RunContext:
        if self._ctx is not None:
            return self._ctx
        return RunContext(run_date=latest_run_date(self.landing.bar_responses,
                                                   self.landing.profile_responses,
                                                   self.landing.news_deliveries))

    # bronze --------------------------------------------------------------
    @cached_property
    def flat_profiles(self) -> DataFrame:
        return ingest.flatten_profiles(self.landing.profile_responses)

    @cached_property
    def flat_bars(self) -> DataFrame:
        return ingest.flatten_bars(self.landing.bar_responses)

    @cached_property
    def flat_news(self) -> DataFrame:
        return ingest.flatten_news(self.landing.news_deliveries)

    @cached_property
    def bronze_companies(self) -> DataFrame:
        return bronze_companies_from(self.flat_profiles)

    @cached_property
    def bronze_prices(self) -> DataFrame:
        return bronze_prices_from(self.flat_bars)

    @cached_property
    def bronze_news(self) -> DataFrame:
        return bronze_news_from(self.flat_news)

    # silver --------------------------------------------------------------
    @cached_property
    def silver_companies(self) -> DataFrame:
        return self._stored("silver_companies", clean.clean_companies(
            self.bronze_companies, self.ctx))

    @cached_property
    def silver_prices(self) -> DataFrame:
        return self._stored("silver_prices", clean.clean_prices(self.bronze_prices, self.ctx))

    @cached_property
    def silver_news(self) -> DataFrame:
        return self._stored("silver_news", clean.clean_news(self.bronze_news, self.ctx))

    # gold ----------------------------------------------------------------
    @cached_property
    def registry(self) -> DataFrame:
        return self.landing.ticker_registry

    @cached_property
    def gold_summary(self) -> DataFrame:
        return self._stored("gold_summary", analytics.ticker_daily_summary(
            self.silver_prices, self.silver_companies, self.silver_news, self.registry, self.ctx))

    @cached_property
    def gold_sectors(self) -> DataFrame:
        return self._stored("gold_sectors", analytics.sector_rankings(self.gold_summary, self.ctx))

    @cached_property
    def gold_sentiment(self) -> DataFrame:
        return self._stored("gold_sentiment", analytics.sentiment_summary(
            self.gold_summary, self.ctx))

    @cached_property
    def gold_movers(self) -> DataFrame:
        return self._stored("gold_movers", analytics.top_movers(self.gold_summary, self.ctx))

    @cached_property
    def summary_history(self) -> DataFrame:
        return analytics.daily_summary_history(self.silver_prices, self.silver_companies,
                                               self.silver_news, self.registry, self.ctx)
