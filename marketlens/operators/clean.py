"""Silver layer: newest row per key, validated and with derived fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlens.context import RunContext
from marketlens.functions.columns import date_lit, ts_lit
from marketlens.operators.merge import latest_per_key

# Exchange MIC codes and the readable names the silver table shows for them.
EXCHANGE_NAMES = {
    "XNAS": "NASDAQ",
    "XNYS": "NYSE",
    "XASE": "AMEX",
    "ARCX": "NYSE Arca",
}

PUBLISHED_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

COMPANY_COLUMNS = ["ticker", "run_date", "ingested_at", "name", "exchange", "market_cap",
                   "description", "homepage_url", "total_employees", "list_date", "sic_code",
                   "sic_description", "locale", "currency_name", "active", "type"]
NEWS_COLUMNS = ["article_id", "ticker", "run_date", "ingested_at", "title", "author",
                "published_utc", "article_url", "description", "keywords", "publisher_name"]


def exchange_name(code) -> F.Column:
    """Readable exchange name for a MIC code; unknown codes pass through unchanged."""
    expr = None
    for mic, name in EXCHANGE_NAMES.items():
        expr = (F.when(code == mic, name) if expr is None else expr.when(code == mic, name))
    return expr.otherwise(code)


def published_ts(text) -> F.Column:
    """``published_utc`` parsed as ``yyyy-MM-ddTHH:mm:ssZ`` (UTC); null when it does not parse."""
    return F.try_to_timestamp(text, F.lit(PUBLISHED_FORMAT))


def latest_company_rows(bronze: DataFrame) -> DataFrame:
    """Newest bronze profile per ticker: greatest ingestion time, then greatest batch id."""
    return latest_per_key(bronze, ["ticker"], [F.col("ingested_at").desc(),
                                               F.col("batch_id").desc()])


def company_fields(rows: DataFrame, ctx: RunContext, keep=()) -> DataFrame:
    """Silver company columns of already-selected bronze rows (plus ``keep`` columns)."""
    return rows.select(
        *COMPANY_COLUMNS, *keep,
        exchange_name(F.col("exchange")).alias("exchange_name"),
        F.round(F.col("market_cap") / F.lit(1e9), 2).alias("market_cap_billions"),
        ts_lit(ctx.now).alias("processed_at"))


def clean_companies(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """Silver companies: one row per ticker with exchange name and market cap in billions."""
    return company_fields(latest_company_rows(bronze), ctx)


def price_fields(rows: DataFrame, ctx: RunContext, keep=()) -> DataFrame:
    """Silver price columns of already-selected, valid bronze rows (plus ``keep`` columns).

    Return and range come from unrounded prices; prices are rounded afterwards.
    """
    o, h, lo, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    return rows.select(
        "ticker", "run_date", "snapshot_date", "ingested_at", *keep,
        F.round(o, 4).alias("open"), F.round(h, 4).alias("high"), F.round(lo, 4).alias("low"),
        F.round(c, 4).alias("close"), "volume", F.round("vwap", 4).alias("vwap"), "transactions",
        F.round(F.try_divide(c - o, o) * 100, 4).alias("daily_return_pct"),
        F.round(h - lo, 4).alias("price_range"),
        (c >= o).alias("is_up_day"),
        ts_lit(ctx.now).alias("processed_at"))


def clean_prices(bronze: DataFrame, ctx: RunContext, keep=()) -> DataFrame:
    """Silver prices: newest bar per (ticker, date), **then** valid closes only.

    Deduplicating before validating means an invalid newest row removes that day
    rather than letting an older valid row through.
    """
    newest = latest_per_key(bronze, ["ticker", "snapshot_date"],
                            [F.col("ingested_at").desc(), F.col("batch_id").desc()])
    return price_fields(newest.filter(F.col("close") > 0), ctx, keep)


def article_age(run_date) -> F.Column:
    """Days from an article's publication to the run date."""
    return F.datediff(run_date, F.to_date("published_ts"))


def news_fields(rows: DataFrame, ctx: RunContext, run_date=None, keep=()) -> DataFrame:
    """Silver news columns of already-selected bronze rows.

    ``run_date`` (a column) overrides the context's run date, for computing many
    runs at once.
    """
    ts = published_ts(F.col("published_utc"))
    as_of = run_date if run_date is not None else date_lit(ctx.run_date)
    return rows.select(
        *NEWS_COLUMNS, *keep,
        F.lower("sentiment").alias("sentiment"),
        ts.alias("published_ts"),
        F.datediff(as_of, F.to_date(ts)).alias("article_age_days"),
        F.char_length("description").alias("description_length"),
        F.col("sentiment").isNotNull().alias("has_sentiment"),
        ts_lit(ctx.now).alias("processed_at"))


def valid_news(bronze: DataFrame) -> DataFrame:
    """Bronze news rows that can enter silver: an id and a title."""
    return bronze.filter(F.col("article_id").isNotNull() & F.col("title").isNotNull())


def latest_news_rows(bronze: DataFrame) -> DataFrame:
    """One row per article: greatest ingestion time, ties to the least ticker."""
    return latest_per_key(valid_news(bronze), ["article_id"],
                          [F.col("ingested_at").desc(), F.col("ticker").asc()])


def clean_news(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """Silver news: validate **first**, then one row per article, so an older valid row survives."""
    return news_fields(latest_news_rows(bronze), ctx)
