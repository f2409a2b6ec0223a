"""Which price a lookup could know when it was made, against what the prices say today."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketlens.context import RunContext
from marketlens.operators import clean

PRICE_TOOLS = ("get_price_data", "get_sentiment", "flag_price_moves", "compare_tickers")


def asked_tickers(calls: DataFrame) -> DataFrame:
    """Each price call with every ticker that it asks for, in upper case."""
    one = F.array("ticker")
    asked = F.when(F.col("tool") == "compare_tickers", F.col("tickers")).otherwise(one)
    return (calls.where(F.col("tool").isin(*PRICE_TOOLS)).dropDuplicates(["call_id"])
            .select("call_id", "user_email", "called_at", F.explode(F.array_distinct(
                F.transform(asked, F.upper))).alias("ticker"))
            .where("ticker <> ''"))


def price_states(bars: DataFrame, ctx: RunContext) -> DataFrame:
    """Every cleaned price there ever was, with the time from which and until which it held.

    ``bars`` are the flattened bars of all batches. ``known_to`` is exclusive, and null for today's
    prices. A day whose newest bar is invalid has no price for as long as that bar is the newest.
    """
    until_now = lambda *keys: (Window.partitionBy("ticker", "snapshot_date", *keys).orderBy("ingested_at")
                               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    # The same choice as for the bronze table: first the latest bar of a batch, then the newest batch.
    row = F.struct("run_date", "open", "high", "low", "close", "volume", "vwap", "transactions")
    of_batch = F.max(F.struct("timestamp_ms", "ingested_at", "raw_json", row.alias("row"))).over(until_now("batch_id"))
    newest = F.max(F.struct("_best.ingested_at", "batch_id", "_best.row")).over(until_now())
    changes = (bars.withColumn("_best", of_batch).withColumn("_newest", newest)
               .select("ticker", "snapshot_date", F.col("ingested_at").alias("known_from"), "_newest")
               .dropDuplicates(["ticker", "snapshot_date", "known_from"]))
    following = F.lead("known_from").over(Window.partitionBy("ticker", "snapshot_date").orderBy("known_from"))
    rows = changes.withColumn("known_to", following).select(
        "ticker", "snapshot_date", "known_from", "known_to", "_newest.ingested_at", "_newest.row.*")
    return clean.price_fields(rows.where("close > 0"), ctx, keep=("known_from", "known_to"))


def newest_quotes(states: DataFrame) -> DataFrame:
    """From when until when each ticker's newest price was which.

    Prices that still hold give periods without overlap. One that was corrected or withdrawn has a
    period of its own, so among the quotes of one moment the one with the latest date is right.
    """
    quotes = states.select("ticker", "known_from", "known_to",
                           F.struct("snapshot_date", "close", "daily_return_pct").alias("quote"))
    by_time = Window.partitionBy("ticker").orderBy("known_from")
    lasting = (quotes.where("known_to is null").groupBy("ticker", "known_from").agg(F.max("quote").alias("quote"))
               .select("ticker", "known_from", F.lead("known_from").over(by_time).alias("known_to"),
                       F.max("quote").over(by_time).alias("quote")))
    return lasting.unionByName(quotes.where("known_to is not null"))


def audit_quotes(asked: DataFrame, quotes: DataFrame, prices: DataFrame) -> DataFrame:
    """What each lookup was told, and whether that price still stands.

    ``status`` is 'no_data', 'withdrawn' (the day has no price now), 'corrected' or 'unchanged'.
    """
    # Lookups meet the quotes of their own day only, so a popular ticker's never meet all of its quotes.
    last_day = asked.agg(F.max(F.to_date("called_at"))).first()[0]
    days = F.sequence(F.to_date("known_from"), F.coalesce(F.to_date("known_to"), F.lit(last_day)))
    by_day = quotes.where(F.to_date("known_from") <= F.lit(last_day)).withColumn("_day", F.explode(days))
    known = ((F.col("known_from") <= F.col("called_at"))
             & F.coalesce(F.col("called_at") < F.col("known_to"), F.lit(True)))
    call = ["call_id", "ticker", "user_email", "called_at"]
    told = (asked.withColumn("_day", F.to_date("called_at")).join(by_day, ["ticker", "_day"], "left")
            .groupBy(*call).agg(F.max(F.when(known, F.col("quote"))).alias("quote"))
            .select(*call, F.col("quote.snapshot_date").alias("quoted_date"), F.col("quote.close").alias("quoted_close"),
                    F.col("quote.daily_return_pct").alias("quoted_return_pct")))
    current = prices.select("ticker", F.col("snapshot_date").alias("quoted_date"), F.col("close").alias("current_close"),
                            F.col("daily_return_pct").alias("current_return_pct"))
    same = (F.col("quoted_close").eqNullSafe(F.col("current_close"))
            & F.col("quoted_return_pct").eqNullSafe(F.col("current_return_pct")))
    status = (F.when(F.col("quoted_date").isNull(), "no_data").when(F.col("current_close").isNull(), "withdrawn")
              .when(same, "unchanged").otherwise("corrected"))
    return told.join(current, ["ticker", "quoted_date"], "left").select(
        *call, "quoted_date", "quoted_close", "quoted_return_pct", "current_close", "current_return_pct",
        status.alias("status"))
