"""Answers to the research assistant's read-only tool calls, in bulk.

Each operator takes the logged calls of one tool and a gold table and returns
one answer per call, as a join rather than one lookup per call. A retried call
is logged twice as an identical row, so calls are first reduced to one row per
``call_id``. A ticker a user typed is upper-cased but never trimmed, so a
padded or unknown ticker answers "not found".

Tools that return "the first n" rows of a ranked table (top movers, price
moves) take those n rows once with a distributed top-k and join every call to
them by position: each call fans out to at most n rows, never to the whole
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlens.functions.columns import clamp_limit, parse_threshold, upper_ticker

# Limits the tools accept: top movers 1..25 (default 5); flagged moves list 10.
MOVERS_LIMIT = (1, 25, 5)
PRICE_MOVES_SHOWN = 10
DEFAULT_THRESHOLD_PCT = 2.0


def calls_of(calls: DataFrame, tool: str) -> DataFrame:
    """The distinct calls of one tool (retried copies collapse)."""
    return calls.filter(F.col("tool") == tool).dropDuplicates(["call_id"])


def _known(requested: Column) -> Column:
    return requested.isNotNull() & (requested != "")


def price_lookup(calls: DataFrame, summary: DataFrame) -> DataFrame:
    """Latest summary row per get_price_data call, or ``found = false``."""
    req = (calls_of(calls, "get_price_data")
           .select("call_id", upper_ticker("ticker").alias("requested")))
    s = summary.select("ticker", "name", "close", "open", "high", "low", "volume",
                       "daily_return_pct", "price_range", "is_up_day", "market_cap_billions",
                       "sector")
    out = req.join(s, _known(req["requested"]) & (req["requested"] == s["ticker"]), "left")
    return out.select("call_id", "requested", s["ticker"].isNotNull().alias("found"),
                      *[s[c] for c in s.columns])


def sentiment_lookup(calls: DataFrame, sentiment: DataFrame) -> DataFrame:
    """News counts, score, signal and confidence per get_sentiment call."""
    req = (calls_of(calls, "get_sentiment")
           .select("call_id", upper_ticker("ticker").alias("requested")))
    cols = ["name", "close", "daily_return_pct", "news_count", "avg_sentiment_score",
            "positive_count", "negative_count", "neutral_count", "sentiment_signal",
            "sentiment_confidence"]
    s = sentiment.select("ticker", *cols)
    out = req.join(s, _known(req["requested"]) & (req["requested"] == s["ticker"]), "left")
    return out.select("call_id", "requested", s["ticker"].isNotNull().alias("found"),
                      *[s[c] for c in cols])


def compare_tickers(calls: DataFrame, summary: DataFrame) -> DataFrame:
    """Per compare_tickers call, its known tickers side by side, best return first."""
    wanted = (calls_of(calls, "compare_tickers")
              .select("call_id", F.explode("tickers").alias("t"))
              .select("call_id", upper_ticker("t").alias("ticker"))
              .filter(_known(F.col("ticker")))
              .dropDuplicates(["call_id", "ticker"]))
    s = summary.select("ticker", "name", "close", "daily_return_pct", "market_cap_billions",
                       "avg_sentiment_score", "news_count", "is_up_day")
    w = Window.partitionBy("call_id").orderBy(F.col("daily_return_pct").desc_nulls_last())
    return (wanted.join(s, "ticker", "inner")
            .select("call_id", "ticker", F.rank().over(w).cast("int").alias("compare_rank"),
                    "name", "close", "daily_return_pct", "market_cap_billions",
                    "avg_sentiment_score", "news_count", "is_up_day"))


def _first_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows under a total order, numbered 1..n (a distributed top-k)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def top_movers_answers(calls: DataFrame, movers: DataFrame, variant: str = "ranked") -> DataFrame:
    """Up to ``limit`` gainers and ``limit`` losers per get_top_movers call.

    ``ranked`` takes each side in stored rank order (so the losers listed are the
    mildest); ``extremes`` takes the strongest gainers and the worst losers;
    ``head`` splits only the first ``2 x limit`` rows of the stored ranking, so
    losers can be missing altogether. FLAT rows never appear. The limit is
    clamped to 1..25, null meaning 5.
    """
    lo, hi, default = MOVERS_LIMIT
    req = (calls_of(calls, "get_top_movers")
           .select("call_id", clamp_limit("result_limit", lo, hi, default).alias("lim")))
    cols = ["return_rank", "ticker", "name", "close", "daily_return_pct", "mover_type",
            "avg_sentiment_score"]
    m = movers.select(*cols)
    if variant == "head":
        order = [F.col("return_rank").asc(), F.col("ticker").asc()]
        head = _first_n(m, order, 2 * hi)
        slots = req.select("call_id", "lim",
                           F.explode(F.sequence(F.lit(1), F.col("lim") * 2)).alias("pos"))
        picked = (slots.join(F.broadcast(head), "pos")
                  .filter(F.col("mover_type") != "FLAT")
                  .withColumn("side", F.when(F.col("mover_type") == "GAINER", "gainers")
                              .otherwise("losers")))
        w = Window.partitionBy("call_id", "side").orderBy("pos")
        return (picked.withColumn("_n", F.row_number().over(w))
                .filter(F.col("_n") <= F.col("lim"))
                .select("call_id", "side", *cols))
    if variant == "ranked":
        gain_order = [F.col("return_rank").asc(), F.col("ticker").asc()]
        lose_order = gain_order
    elif variant == "extremes":
        gain_order = [F.col("daily_return_pct").desc(), F.col("ticker").asc()]
        lose_order = [F.col("daily_return_pct").asc(), F.col("ticker").asc()]
    else:
        raise ValueError(f"unknown variant {variant!r}")
    sides = (_first_n(m.filter(F.col("mover_type") == "GAINER"), gain_order, hi)
             .withColumn("side", F.lit("gainers"))
             .unionByName(_first_n(m.filter(F.col("mover_type") == "LOSER"), lose_order, hi)
                          .withColumn("side", F.lit("losers"))))
    slots = req.select("call_id", F.explode(F.sequence(F.lit(1), "lim")).alias("pos"))
    # ``sides`` holds at most 2 x 25 rows: a proven bound, so broadcasting it is safe.
    return (slots.join(F.broadcast(sides), "pos")
            .select("call_id", "side", *cols))


def sector_rankings_live(registry: DataFrame, summary: DataFrame,
                         sentiment: DataFrame) -> DataFrame:
    """Sector totals over active registry tickers (no rank, list or SIC fallback)."""
    from marketlens.functions.columns import exact_mean, exact_sum

    active = registry.filter(F.col("active")).select("ticker", "sector")
    joined = (active.join(summary.select("ticker", "market_cap_billions", "daily_return_pct",
                                         "news_count"), "ticker", "inner")
              .join(sentiment.select("ticker", "avg_sentiment_score"), "ticker", "left"))
    return joined.groupBy("sector").agg(
        F.count(F.lit(1)).alias("ticker_count"),
        exact_sum("market_cap_billions", 2).alias("total_market_cap_billions"),
        exact_mean("daily_return_pct", 4).alias("avg_daily_return_pct"),
        exact_mean("avg_sentiment_score", 4).alias("avg_sentiment_score"),
        F.sum("news_count").alias("total_news_count"))


def sector_rankings_answers(calls: DataFrame, stored: DataFrame, live: DataFrame) -> DataFrame:
    """Per get_sector_rankings call, the stored sector table as JSON, in rank order.

    When the stored table is empty the live totals answer instead (by sector).
    Each table holds one row per sector and folds into one JSON value; the
    better of the two is joined to the calls on the tool name.
    """
    cols = ["sector", "ticker_count", "total_market_cap_billions", "avg_daily_return_pct",
            "avg_sentiment_score", "total_news_count"]
    tool = F.lit("get_sector_rankings").alias("tool")
    stored_json = stored.agg(
        F.to_json(F.sort_array(F.collect_list(F.struct("sector_rank", *cols)))).alias("answer"),
        F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 0).select(
        tool, F.lit(0).alias("_prio"), F.lit("stored").alias("source"), "answer")
    live_json = live.agg(
        F.to_json(F.sort_array(F.collect_list(F.struct(*cols)))).alias("answer")).select(
        tool, F.lit(1).alias("_prio"), F.lit("live").alias("source"), "answer")
    best = (stored_json.unionByName(live_json).groupBy("tool")
            .agg(F.min_by(F.struct("source", "answer"), "_prio").alias("_best"))
            .select("tool", "_best.source", "_best.answer"))
    req = calls_of(calls, "get_sector_rankings").select("call_id", "tool")
    # ``best`` is a single row: broadcast on the tool name.
    return req.join(F.broadcast(best), "tool").select("call_id", "source", "answer")


def direction(ret: Column) -> Column:
    return F.when(ret > 0, "UP").when(ret < 0, "DOWN").otherwise("FLAT")


def flag_price_moves(calls: DataFrame, summary: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Per market-wide flag_price_moves call, the 10 largest moves at or past its threshold.

    Moves at or past a threshold are a prefix of all moves ordered by absolute
    return, so each call's answer is a prefix of the global top 10: taken once,
    then every call keeps the positions that pass its own threshold.
    """
    req = (calls_of(calls, "flag_price_moves")
           .filter(F.col("ticker").isNull() | (F.col("ticker") == ""))
           .select("call_id", parse_threshold("threshold_pct", DEFAULT_THRESHOLD_PCT).alias("threshold_pct")))
    moves = (summary.filter(F.col("daily_return_pct").isNotNull())
             .select("ticker", "name", "close", "daily_return_pct",
                     F.abs("daily_return_pct").alias("_abs")))
    top = _first_n(moves, [F.col("_abs").desc(), F.col("ticker").asc()], PRICE_MOVES_SHOWN)
    signal = sentiment.select("ticker", F.col("sentiment_signal").alias("_signal"))
    top = top.join(signal, "ticker", "left")
    slots = req.select("call_id", "threshold_pct",
                       F.explode(F.sequence(F.lit(1), F.lit(PRICE_MOVES_SHOWN))).alias("pos"))
    # ``top`` holds at most 10 rows: safe to broadcast.
    return (slots.join(F.broadcast(top), "pos")
            .filter(F.col("_abs") >= F.col("threshold_pct"))
            .select("call_id", "ticker", "threshold_pct", "name", "close", "daily_return_pct",
                    direction(F.col("daily_return_pct")).alias("direction"),
                    F.coalesce("_signal", F.lit("NEUTRAL")).alias("sentiment")))


def check_price_moves(calls: DataFrame, summary: DataFrame) -> DataFrame:
    """Per single-ticker flag_price_moves call: does its latest return reach the threshold?"""
    req = (calls_of(calls, "flag_price_moves")
           .filter(F.col("ticker").isNotNull() & (F.col("ticker") != ""))
           .select("call_id", upper_ticker("ticker").alias("requested"),
                   parse_threshold("threshold_pct", DEFAULT_THRESHOLD_PCT).alias("threshold_pct")))
    s = summary.select("ticker", "daily_return_pct")
    j = req.join(s, req["requested"] == s["ticker"], "left")
    found = s["ticker"].isNotNull()
    ret = F.coalesce(s["daily_return_pct"], F.lit(0.0))
    flagged = F.abs(ret) >= F.col("threshold_pct")
    message = F.format_string("%s moved %+.2f%% — %s +/-%.1f%% threshold",
                              F.col("requested"), F.round(ret, 2),
                              F.when(flagged, "exceeds").otherwise("within"),
                              F.round("threshold_pct", 1))
    return j.select("call_id", "requested", found.alias("found"), "threshold_pct",
                    F.when(found, ret).alias("daily_return_pct"),
                    F.when(found, flagged).alias("flagged"),
                    F.when(found, direction(ret)).alias("direction"),
                    F.when(found, message).alias("message"))
