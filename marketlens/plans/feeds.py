"""Jobs over the market feeds: ingestion, cleaning and analytic tables.

Each job takes a Spark session and the folder holding the landed tables. Jobs that own a table
also take the ``TableStore`` to keep it in; they write the table and return what it then holds.
Without a store they write to a new folder of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens import schemas
from marketlens.operators import analytics, ingest
from marketlens.operators.merge import insert_if_absent, upsert
from marketlens.plans.layers import (COMPANY_KEYS, COMPANY_ORDER, NEWS_KEYS, NEWS_ORDER, PRICE_KEYS,
                                     PRICE_ORDER, Layers, bronze_companies_from, latest_run_date)
from marketlens.session import new_work_dir
from marketlens.sources.tables import TableStore


def _layers(spark: SparkSession, data_dir: str, store: TableStore | None) -> Layers:
    return Layers(spark, data_dir, store=store or TableStore(spark, new_work_dir(spark, "tables")))


def ingest_profiles(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bronze companies: counted profile responses upserted by (ticker, run_date)."""
    layers = _layers(spark, data_dir, store)
    stored = layers.store.read("bronze_companies", schema=schemas.BRONZE_COMPANIES)
    layers.store.overwrite("bronze_companies",
                           upsert(stored, layers.bronze_companies, COMPANY_KEYS, COMPANY_ORDER))
    return layers.store.read("bronze_companies", schema=schemas.BRONZE_COMPANIES)


def ingest_bars(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bronze prices: bar elements deduplicated per batch, upserted by (ticker, snapshot_date)."""
    layers = _layers(spark, data_dir, store)
    stored = layers.store.read("bronze_prices", schema=schemas.BRONZE_PRICES)
    layers.store.overwrite("bronze_prices",
                           upsert(stored, layers.bronze_prices, PRICE_KEYS, PRICE_ORDER))
    return layers.store.read("bronze_prices", schema=schemas.BRONZE_PRICES)


def ingest_news(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bronze news: delivered articles inserted if absent by (article_id, ticker)."""
    layers = _layers(spark, data_dir, store)
    stored = layers.store.read("bronze_news", schema=schemas.BRONZE_NEWS)
    layers.store.append("bronze_news",
                        insert_if_absent(stored, layers.flat_news, NEWS_KEYS, NEWS_ORDER))
    return layers.store.read("bronze_news", schema=schemas.BRONZE_NEWS)


def rejected_responses(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Quarantine: landing rows of the three feeds that yield no bronze row, with a reason."""
    layers = _layers(spark, data_dir, store)
    land = layers.landing
    rejected = ingest.rejected_responses(land.profile_responses, land.bar_responses,
                                         land.news_deliveries)
    layers.store.overwrite("rejected_responses", rejected)
    return layers.store.read("rejected_responses", schema=rejected.schema)


def evolve_profile_schema(spark: SparkSession, data_dir: str,
                          new_field: str = "ticker_root") -> DataFrame:
    """Bronze companies gain a payload field that only later runs carry (``ticker_root``).

    Rows written before the field first appears are stored without the column;
    rows from that batch on are appended with it. Old rows are never rewritten:
    reading the table merges the schemas and shows null for them.
    """
    from marketlens.operators import versions

    layers = Layers(spark, data_dir)
    land = layers.landing
    batches = versions.batch_order(land.profile_responses, land.bar_responses,
                                   land.news_deliveries)
    flat = versions.with_version(
        layers.flat_profiles.withColumn(new_field,
                                        F.get_json_object("raw_json", f"$.{new_field}")),
        batches)
    first = flat.filter(F.col(new_field).isNotNull()).agg(F.min("version")).first()[0]
    bronze = bronze_companies_from(flat)
    store = TableStore(spark, new_work_dir(spark, "profiles-evolve"))
    if first is None:
        store.overwrite("bronze_companies", bronze.drop("version", new_field))
    else:
        old = bronze.filter(F.col("version") < first)
        store.overwrite("bronze_companies", old.drop("version", new_field))
        store.append("bronze_companies", bronze.filter(F.col("version") >= first).drop("version"))
    stored = store.read("bronze_companies")
    if new_field not in stored.columns:
        stored = stored.withColumn(new_field, F.lit(None).cast("string"))
    return stored.select("ticker", "run_date", new_field)


def clean_companies(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Silver companies: newest profile per ticker."""
    return _layers(spark, data_dir, store).silver_companies


def clean_prices(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Silver prices: newest valid bar per (ticker, date) with return, range and up flag."""
    return _layers(spark, data_dir, store).silver_prices


def clean_news(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Silver news: one row per article with parsed time, age and normalised sentiment."""
    return _layers(spark, data_dir, store).silver_news


def ticker_daily_summary(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Gold summary: latest valid bar per ticker with company, sector and sentiment."""
    return _layers(spark, data_dir, store).gold_summary


def sector_rankings(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Gold sectors ranked by total market cap."""
    return _layers(spark, data_dir, store).gold_sectors


def sentiment_summary(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Gold sentiment signal and confidence per ticker."""
    return _layers(spark, data_dir, store).gold_sentiment


def top_movers(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Gold movers: every ticker ranked by its latest return."""
    return _layers(spark, data_dir, store).gold_movers


def daily_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A summary row per ticker and bar date, sentiment as known on that date."""
    return Layers(spark, data_dir).summary_history


def sector_rankings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector rankings per bar date."""
    layers = Layers(spark, data_dir)
    return analytics.sector_rankings_by_day(layers.summary_history, layers.ctx)


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the multi-date summary, the rows on each ticker's latest date."""
    return analytics.latest_rows(Layers(spark, data_dir).summary_history)


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market overview: close, signed return and up flag per ticker, best first."""
    return analytics.market_summary(Layers(spark, data_dir).gold_summary)


def previous_bar(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each ticker's last cleaned bar before the run date (default: the latest run)."""
    layers = Layers(spark, data_dir)
    return analytics.previous_bar(layers.silver_prices, as_of or layers.ctx.run_date)


def recent_news_window(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                       days: int = 7, n: int = 10) -> DataFrame:
    """Per ticker, the newest stored articles of the week before the run date."""
    layers = Layers(spark, data_dir)
    if as_of is None:
        as_of = latest_run_date(layers.landing.news_deliveries)
    return analytics.recent_news_window(layers.bronze_news, as_of, days, n)


def publisher_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly article count and sentiment mix per publisher, to spot a source whose tone drifts."""
    return analytics.publisher_sentiment(Layers(spark, data_dir).silver_news)
