"""Studies over the cleaned tables: performance, news links and what the news signal is worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketlens.functions.columns import mean_of_units
from marketlens.operators.analytics import sentiment_confidence, sentiment_score, sentiment_signal

DAY_MS = 86_400_000


def ticker_performance(prices: DataFrame) -> DataFrame:
    """Per ticker over all its bars: total return, volatility and deepest fall, in percent.

    Changes from a close of 0 are left out. A ticker has one bar a day, which bounds its window.
    """
    by_date = Window.partitionBy("ticker").orderBy("snapshot_date")
    bars = prices.select(
        "ticker", "snapshot_date", "close",
        (F.try_divide("close", F.lag("close").over(by_date)) - 1).alias("_change"),
        (1 - F.try_divide("close", F.max("close").over(by_date))).alias("_fall"))
    first, last = F.min_by("close", "snapshot_date"), F.max_by("close", "snapshot_date")
    return bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        ((F.try_divide(last, first) - 1) * 100).alias("total_return_pct"),
        (F.stddev_samp("_change") * 100).alias("volatility_pct"),
        (F.coalesce(F.max("_fall"), F.lit(0.0)) * 100).alias("max_drawdown_pct"))


def article_tickers(bronze_news: DataFrame) -> DataFrame:
    """The different tickers that each article lists, over all of its deliveries."""
    listed = F.from_json(F.get_json_object("raw_json", "$.tickers"), "array<string>")
    return (bronze_news.where(F.col("article_id").isNotNull())
            .select("article_id", F.explode(listed).alias("ticker"))
            .where("ticker <> ''").distinct())


def comentioned_tickers(mentions: DataFrame) -> DataFrame:
    """Every pair of tickers that share an article, with their Jaccard similarity.

    ``mentions`` has one row per article and ticker. Pairs are formed within an article, whose
    list of tickers came in one document, and are counted before they are shuffled.
    """
    articles = mentions.groupBy("ticker").agg(F.count(F.lit(1)).alias("articles"))
    later = lambda found, a: F.transform(F.filter(found, lambda b: b > a),
                                         lambda b: F.struct(a.alias("ticker_a"), b.alias("ticker_b")))
    pairs = (mentions.groupBy("article_id").agg(F.collect_set("ticker").alias("found"))
             .where(F.size("found") > 1)
             .select(F.explode(F.flatten(F.transform("found", lambda a: later(F.col("found"), a)))).alias("pair"))
             .groupBy("pair.ticker_a", "pair.ticker_b").agg(F.count(F.lit(1)).alias("shared_articles")))
    for side in ("a", "b"):
        pairs = pairs.join(articles.toDF(f"ticker_{side}", f"articles_{side}"), f"ticker_{side}")
    either = F.col("articles_a") + F.col("articles_b") - F.col("shared_articles")
    return pairs.select("ticker_a", "ticker_b", "shared_articles", "articles_a", "articles_b",
                        (F.col("shared_articles") / either).alias("similarity"))


def sentiment_before_bars(bars: DataFrame, news: DataFrame) -> DataFrame:
    """Each bar with the signal and confidence of the news published before it started.

    ``bars`` has ``ticker``, ``snapshot_date``, ``timestamp_ms`` (the start) and
    ``daily_return_pct``. News of earlier days is summed by day and accumulated, so a ticker's
    window holds days, not articles. Only the news of a bar's own day meets it one by one.
    """
    bars = bars.where(F.col("timestamp_ms").isNotNull()).withColumn(
        "_day", F.floor(F.col("timestamp_ms") / DAY_MS))
    published = news.where(F.col("published_ts").isNotNull()).select(
        "ticker", F.unix_millis("published_ts").alias("_ms"), sentiment_score(F.col("sentiment")).alias("_score")
    ).withColumn("_day", F.floor(F.col("_ms") / DAY_MS))
    totals = (F.count(F.lit(1)).alias("_n"), F.sum("_score").alias("_score"))

    per_day = published.groupBy("ticker", "_day").agg(*totals)
    # A day's news sorts after the bars of that day: they only see the days before.
    so_far = (Window.partitionBy("ticker").orderBy("_day", F.col("snapshot_date").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (bars.unionByName(per_day, allowMissingColumns=True)
               .withColumns({"_n": F.sum("_n").over(so_far), "_score": F.sum("_score").over(so_far)})
               .where(F.col("snapshot_date").isNotNull()))
    same_day = (bars.join(published, ["ticker", "_day"]).where(F.col("_ms") < F.col("timestamp_ms"))
                .groupBy("ticker", "snapshot_date").agg(*totals)
                .withColumnsRenamed({"_n": "_n_today", "_score": "_score_today"}))
    both = lambda name: F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_today", F.lit(0))
    score = mean_of_units(both("_score") * 10_000, both("_n"), 4)
    return earlier.join(same_day, ["ticker", "snapshot_date"], "left").select(
        "ticker", "snapshot_date", "daily_return_pct", sentiment_signal(score).alias("sentiment_signal"),
        sentiment_confidence(both("_n")).alias("sentiment_confidence"))


def sentiment_backtest(observations: DataFrame) -> DataFrame:
    """Per signal and confidence: how the bars that followed turned out."""
    return observations.groupBy("sentiment_signal", "sentiment_confidence").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("daily_return_pct").alias("avg_return_pct"),
        F.avg((F.col("daily_return_pct") > 0).cast("double")).alias("up_share"))
