"""Alerts to users about large moves of the tickers they watch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketlens.operators.records import watchlist_adds, watchlist_removes
from marketlens.operators.research import direction

NOTABLE_PCT = 2.0


def watch_periods(calls: DataFrame) -> DataFrame:
    """From when until when (exclusive; null: still) each user's lists held a ticker.

    An entry lasts from its add call to the next remove call that matches it. Repeated entries
    that end together count as one. Calls without a user or ticker are left out.
    """
    nothing = F.lit(None).cast("timestamp")
    at = F.col("_order.called_at")
    from_all = F.coalesce(F.col("name") == "", F.lit(True))
    removes = watchlist_removes(calls).select(
        "user_email", "ticker", F.col("name").alias("watchlist"), "_order",
        F.when(from_all, at).alias("_from_all"), F.when(~from_all, at).alias("_from_one"),
        F.lit(False).alias("_added"))
    adds = watchlist_adds(calls).select(
        "user_email", "ticker", "watchlist", "_order",
        nothing.alias("_from_all"), nothing.alias("_from_one"), F.lit(True).alias("_added"))
    following = lambda *keys: (Window.partitionBy("user_email", "ticker", *keys).orderBy("_order")
                               .rowsBetween(1, Window.unboundedFollowing))
    ends = F.least(F.min("_from_all").over(following()),
                   F.min("_from_one").over(following(F.lower("watchlist"))))
    return (adds.unionByName(removes).where("user_email is not null and ticker is not null")
            .withColumn("watched_to", ends).where("_added")
            .groupBy("user_email", "ticker", "watchlist", "watched_to")
            .agg(F.min("_order.called_at").alias("watched_from")))


def watchlist_alerts(prices: DataFrame, periods: DataFrame, notable_pct: float = NOTABLE_PCT) -> DataFrame:
    """One row per user and notable bar of a ticker that the user watched when it was ingested."""
    notable = prices.where(F.abs("daily_return_pct") >= notable_pct).select(
        "ticker", "snapshot_date", "ingested_at", "close", "daily_return_pct")
    watched = (F.col("watched_from") <= F.col("ingested_at")) & F.coalesce(
        F.col("watched_to") > F.col("ingested_at"), F.lit(True))
    return (notable.join(periods, "ticker").where(watched)
            .groupBy("user_email", "ticker", "snapshot_date", "close", "daily_return_pct")
            .agg(F.sort_array(F.collect_set("watchlist")).alias("watchlists"))
            .select("user_email", "ticker", "snapshot_date", "watchlists", "close", "daily_return_pct",
                    direction(F.col("daily_return_pct")).alias("direction")))
