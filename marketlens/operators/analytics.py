"""Gold layer: daily summary, sector rankings, sentiment signals and movers.

All inputs here are one row per ticker (or per ticker and day), so joins are
equi-joins on ``ticker`` that share one hash partitioning, and aggregates are
partial-then-final. Means and sums of already-rounded values are computed in
integer units so rounding is exact (see ``functions.columns.exact_mean``).

Global ranks (sectors by market cap, tickers by return) are computed with
``functions.ranking.global_rank``, which never gathers the table into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlens.context import RunContext
from marketlens.functions.columns import (date_lit, exact_mean, exact_sum, mean_of_units,
                                          ts_lit)
from marketlens.functions.ranking import global_rank
from marketlens.operators.clean import published_ts
from marketlens.operators.merge import latest_per_key

SUMMARY_COLUMNS = ["ticker", "name", "exchange_name", "sector", "market_cap_billions",
                   "snapshot_date", "open", "high", "low", "close", "volume", "vwap",
                   "daily_return_pct", "price_range", "is_up_day", "news_count",
                   "avg_sentiment_score", "positive_count", "negative_count", "neutral_count"]

SENTIMENT_COLUMNS = ["news_count", "avg_sentiment_score", "positive_count", "negative_count",
                     "neutral_count"]

# Sentiment thresholds: a mean score beyond +/-0.3 is a signal; 8 and 4 articles
# make a HIGH and a MEDIUM confidence.
BULLISH_ABOVE = 0.3
BEARISH_BELOW = -0.3
HIGH_CONFIDENCE_NEWS = 8
MEDIUM_CONFIDENCE_NEWS = 4


def sentiment_score(sentiment: Column) -> Column:
    """+1 positive, -1 negative, 0 for anything else including null."""
    return (F.when(sentiment == "positive", 1).when(sentiment == "negative", -1)
            .otherwise(0))


def resolve_sector(companies: DataFrame, registry: DataFrame) -> DataFrame:
    """Company fields with the registry's sector, else the SIC description (active ignored)."""
    reg = registry.select("ticker", F.col("sector").alias("_reg_sector"))
    return (companies.select("ticker", "name", "exchange_name", "market_cap_billions",
                             "sic_description")
            .join(reg, "ticker", "left")
            .select("ticker", "name", "exchange_name", "market_cap_billions",
                    F.coalesce("_reg_sector", "sic_description").alias("sector")))


def ticker_sentiment(news: DataFrame) -> DataFrame:
    """Per ticker: article count, mean score (4 places) and counts per sentiment."""
    s = F.col("sentiment")
    return (news.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("news_count"),
        mean_of_units(F.sum(sentiment_score(s) * 10_000), F.count(F.lit(1)), 4)
        .alias("avg_sentiment_score"),
        F.count_if(s == "positive").alias("positive_count"),
        F.count_if(s == "negative").alias("negative_count"),
        F.count_if(s == "neutral").alias("neutral_count")))


def _price_part(prices: DataFrame) -> DataFrame:
    return prices.select("ticker", "snapshot_date", "open", "high", "low", "close", "volume",
                         "vwap", "daily_return_pct", "price_range", "is_up_day")


def ticker_daily_summary(prices: DataFrame, companies: DataFrame, news: DataFrame,
                         registry: DataFrame, ctx: RunContext) -> DataFrame:
    """Each ticker's latest valid bar with company fields, sector and news sentiment.

    A ticker without a valid bar is absent; one without news has null counts.
    """
    latest = latest_per_key(_price_part(prices), ["ticker"], [F.col("snapshot_date").desc()])
    return (latest
            .join(resolve_sector(companies, registry), "ticker", "left")
            .join(ticker_sentiment(news), "ticker", "left")
            .select(*SUMMARY_COLUMNS, ts_lit(ctx.now).alias("processed_at")))


def daily_summary_history(prices: DataFrame, companies: DataFrame, news: DataFrame,
                          registry: DataFrame, ctx: RunContext) -> DataFrame:
    """A summary row for every ticker and bar date, with sentiment as known on that date.

    Sentiment uses the ticker's articles whose publication date is on or before
    the bar date. Instead of a range join, articles are first counted per
    (ticker, day), then unioned with the bar rows and summed cumulatively along
    each ticker's dates, so the work is linear in bars plus article-days.
    """
    s = F.col("sentiment")
    per_day = (news.withColumn("_day", F.to_date("published_ts"))
               .filter(F.col("_day").isNotNull())
               .groupBy("ticker", "_day")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.sum(sentiment_score(s)).alias("_score"),
                    F.count_if(s == "positive").alias("_pos"),
                    F.count_if(s == "negative").alias("_neg"),
                    F.count_if(s == "neutral").alias("_neu"))
               .select("ticker", F.col("_day").alias("_date"), F.lit(0).alias("_is_bar"),
                       "_n", "_score", "_pos", "_neg", "_neu"))
    bars = _price_part(prices)
    bar_keys = bars.select("ticker", F.col("snapshot_date").alias("_date"),
                           F.lit(1).alias("_is_bar"),
                           *[F.lit(0).cast("long").alias(c)
                             for c in ("_n", "_score", "_pos", "_neg", "_neu")])
    # Articles of a day sort before that day's bar so "on or before" includes them.
    w = (Window.partitionBy("ticker").orderBy("_date", "_is_bar")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (per_day.unionByName(bar_keys)
               .select("ticker", "_date", "_is_bar",
                       *[F.sum(c).over(w).alias(c) for c in ("_n", "_score", "_pos", "_neg",
                                                              "_neu")])
               .filter(F.col("_is_bar") == 1))
    has = F.col("_n") > 0
    sentiment = running.select(
        "ticker", F.col("_date").alias("snapshot_date"),
        F.when(has, F.col("_n")).alias("news_count"),
        mean_of_units(F.col("_score") * 10_000, F.col("_n"), 4).alias("avg_sentiment_score"),
        F.when(has, F.col("_pos")).alias("positive_count"),
        F.when(has, F.col("_neg")).alias("negative_count"),
        F.when(has, F.col("_neu")).alias("neutral_count"))
    return (bars
            .join(resolve_sector(companies, registry), "ticker", "left")
            .join(sentiment, ["ticker", "snapshot_date"], "left")
            .select(*SUMMARY_COLUMNS, ts_lit(ctx.now).alias("processed_at")))


def _sector_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("ticker_count"),
        exact_sum("market_cap_billions", 2).alias("total_market_cap_billions"),
        exact_mean("market_cap_billions", 2).alias("avg_market_cap_billions"),
        exact_mean("daily_return_pct", 4).alias("avg_daily_return_pct"),
        exact_mean("avg_sentiment_score", 4).alias("avg_sentiment_score"),
        F.sum("news_count").alias("total_news_count"),
        F.sort_array(F.collect_list("ticker")).alias("tickers"),
    ]


SECTOR_COLUMNS = ["sector", "ticker_count", "total_market_cap_billions",
                  "avg_market_cap_billions", "avg_daily_return_pct", "avg_sentiment_score",
                  "total_news_count", "tickers", "sector_rank"]


def sector_rankings(summary: DataFrame, ctx: RunContext) -> DataFrame:
    """Per sector (null is its own group): totals, means, member tickers and a rank.

    ``sector_rank`` is 1 + the number of sectors with a greater total market cap;
    ties share a rank and null totals come last.
    """
    agg = summary.groupBy("sector").agg(*_sector_aggregates())
    ranked = global_rank(agg, "total_market_cap_billions", "sector_rank")
    return ranked.select(*SECTOR_COLUMNS, ts_lit(ctx.now).alias("processed_at"))


def sector_rankings_by_day(history: DataFrame, ctx: RunContext) -> DataFrame:
    """Sector rankings for every bar date, ranked within the date."""
    agg = history.groupBy("snapshot_date", "sector").agg(*_sector_aggregates())
    w = Window.partitionBy("snapshot_date").orderBy(
        F.col("total_market_cap_billions").desc_nulls_last())
    return agg.select("snapshot_date", *SECTOR_COLUMNS[:-1],
                      F.rank().over(w).cast("int").alias("sector_rank"),
                      ts_lit(ctx.now).alias("processed_at"))


def sentiment_signal(score: Column) -> Column:
    return (F.when(score > BULLISH_ABOVE, "BULLISH").when(score < BEARISH_BELOW, "BEARISH")
            .otherwise("NEUTRAL"))


def sentiment_confidence(count: Column) -> Column:
    return (F.when(count >= HIGH_CONFIDENCE_NEWS, "HIGH")
            .when(count >= MEDIUM_CONFIDENCE_NEWS, "MEDIUM").otherwise("LOW"))


def sentiment_summary(summary: DataFrame, ctx: RunContext) -> DataFrame:
    """Sentiment signal and confidence per ticker, strongest score first."""
    return (summary.select(
        "ticker", "name", "close", "daily_return_pct", *SENTIMENT_COLUMNS,
        sentiment_signal(F.col("avg_sentiment_score")).alias("sentiment_signal"),
        sentiment_confidence(F.col("news_count")).alias("sentiment_confidence"),
        ts_lit(ctx.now).alias("processed_at"))
        .orderBy(F.col("avg_sentiment_score").desc_nulls_last(), "ticker"))


def mover_type(ret: Column) -> Column:
    """GAINER above zero, LOSER below, FLAT otherwise (null included)."""
    return F.when(ret > 0, "GAINER").when(ret < 0, "LOSER").otherwise("FLAT")


def top_movers(summary: DataFrame, ctx: RunContext) -> DataFrame:
    """Every ticker ranked by daily return (ties share, nulls last) with its mover type."""
    return global_rank(summary, "daily_return_pct", "return_rank").select(
        "return_rank",
        "ticker", "name", "sector", "close", "daily_return_pct", "price_range", "volume",
        mover_type(F.col("daily_return_pct")).alias("mover_type"),
        "avg_sentiment_score", "snapshot_date", ts_lit(ctx.now).alias("processed_at"))


def latest_rows(history: DataFrame) -> DataFrame:
    """Rows on each ticker's greatest snapshot date; ties all kept, null dates dropped."""
    w = Window.partitionBy("ticker")
    return (history.filter(F.col("snapshot_date").isNotNull())
            .withColumn("_latest", F.max("snapshot_date").over(w))
            .filter(F.col("snapshot_date") == F.col("_latest")).drop("_latest"))


def market_summary(summary: DataFrame) -> DataFrame:
    """Close, signed return (2 places, null as 0) and up flag per ticker, best first."""
    return (latest_rows(summary)
            .select("ticker", "close",
                    F.round(F.coalesce("daily_return_pct", F.lit(0.0)), 2).alias("return_pct"),
                    "is_up_day", "daily_return_pct")
            .orderBy(F.col("daily_return_pct").desc_nulls_last(), "ticker")
            .drop("daily_return_pct"))


def previous_bar(prices: DataFrame, as_of: dt.date) -> DataFrame:
    """Each ticker's last cleaned bar strictly before ``as_of``."""
    before = prices.filter(F.col("snapshot_date") < date_lit(as_of))
    return (latest_per_key(before, ["ticker"], [F.col("snapshot_date").desc()])
            .select("ticker", "snapshot_date", "open", "high", "low", "close", "volume", "vwap"))


def recent_news_window(bronze_news: DataFrame, as_of: dt.date, days: int = 7,
                       n: int = 10) -> DataFrame:
    """Per ticker, the newest ``n`` stored articles published on or after ``as_of - days``."""
    since = as_of - dt.timedelta(days=days)
    rows = (bronze_news.filter(F.col("article_id").isNotNull())
            .select("ticker", "article_id", published_ts(F.col("published_utc")).alias("published_ts"))
            .filter(F.col("published_ts") >= F.lit(since.isoformat()).cast("timestamp")))
    w = Window.partitionBy("ticker").orderBy(F.col("published_ts").desc(), "article_id")
    return (rows.withColumn("news_rank", F.row_number().over(w))
            .filter(F.col("news_rank") <= n)
            .select("ticker", "article_id", "published_ts", F.col("news_rank").cast("int")))


def publisher_sentiment(news: DataFrame) -> DataFrame:
    """Per publisher and week of publication: articles and their sentiment mix.

    Weeks start on Monday (``date_trunc('week')``); articles without a parsed
    publication time are left out. A publisher carrying a large share of the
    news is handled by partial aggregation before the shuffle.
    """
    s = F.col("sentiment")
    n = F.count(F.lit(1))
    return (news.filter(F.col("published_ts").isNotNull())
            .groupBy("publisher_name",
                     F.to_date(F.date_trunc("week", "published_ts")).alias("week_start"))
            .agg(n.alias("article_count"),
                 F.count_if(s == "positive").alias("positive_count"),
                 F.count_if(s == "negative").alias("negative_count"),
                 F.count_if(s == "neutral").alias("neutral_count"),
                 mean_of_units(F.sum(sentiment_score(s) * 10_000), n, 4)
                 .alias("avg_sentiment_score")))
