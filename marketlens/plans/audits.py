"""Audit jobs over the bronze and silver layers, and merge bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens import schemas
from marketlens.operators import audit, ingest, merge, quotes, versions
from marketlens.plans.history import History
from marketlens.plans.layers import COMPANY_KEYS, NEWS_KEYS, PRICE_KEYS, Layers
from marketlens.session import new_work_dir
from marketlens.sources.tables import TableStore

# Version the time-travel job reads and rolls back to.
AS_OF_VERSION = 30


def _layer_tables(layers: Layers, gold: bool = True) -> dict[str, DataFrame]:
    t = {"bronze_companies": layers.bronze_companies, "bronze_prices": layers.bronze_prices,
         "bronze_news": layers.bronze_news, "silver_companies": layers.silver_companies,
         "silver_prices": layers.silver_prices, "silver_news": layers.silver_news}
    if gold:
        t.update({"gold_summary": layers.gold_summary, "gold_sectors": layers.gold_sectors,
                  "gold_sentiment": layers.gold_sentiment, "gold_movers": layers.gold_movers})
    return t


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per layer table, and for bronze the rows the last batch wrote."""
    history = History(spark, data_dir)
    last = history.batches.filter(F.col("version") == history.last_version).select("batch_id")
    return audit.table_counts(_layer_tables(history.layers), last,
                              bronze=("bronze_companies", "bronze_prices", "bronze_news"))


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows against distinct keys per bronze and silver table."""
    layers = Layers(spark, data_dir)
    t = _layer_tables(layers, gold=False)
    keys = {"bronze_companies": COMPANY_KEYS, "bronze_prices": PRICE_KEYS,
            "bronze_news": NEWS_KEYS, "silver_companies": ["ticker"],
            "silver_prices": PRICE_KEYS, "silver_news": ["article_id"]}
    return audit.key_cardinality({n: (t[n], keys[n]) for n in keys})


def batch_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze table and batch: first run date and surviving rows."""
    layers = Layers(spark, data_dir)
    return audit.batch_lineage({"bronze_companies": layers.bronze_companies,
                                "bronze_prices": layers.bronze_prices,
                                "bronze_news": layers.bronze_news})


def dedupe_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and batch: rows dropped when reducing the batch to one row per bronze key."""
    layers = Layers(spark, data_dir)
    parts = [(name, df, keys) for name, df, keys in (
        ("profiles", layers.flat_profiles, COMPANY_KEYS),
        ("bars", layers.flat_bars, PRICE_KEYS),
        ("news", layers.flat_news, NEWS_KEYS))]
    out = None
    for name, df, keys in parts:
        counts = merge.dedupe_counts(df, keys, ["batch_id"]).select(
            F.lit(name).alias("feed"), "batch_id", "rows_in", "rows_kept", "rows_dropped")
        out = counts if out is None else out.unionByName(counts)
    return out


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar batch, merged in arrival order: source, matched and inserted rows."""
    history = History(spark, data_dir, feeds=("bars",))
    source = versions.with_version(
        ingest.dedupe_bars_within_batch(history.layers.flat_bars), history.batches)
    m = merge.merge_metrics(source, PRICE_KEYS)
    runs = history.batches.select("batch_id", "run_date")
    return (m.join(runs, "batch_id")
            .select("batch_id", "run_date", F.col("version").cast("int").alias("merge_order"),
                    "source_rows", "matched_rows", "inserted_rows"))


def backlog_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse append-only backlogs to the earliest row per key; counts before and after.

    Each cleaned table is written to a new location and counted from there.
    """
    layers = Layers(spark, data_dir)
    store = TableStore(spark, new_work_dir(spark, "backlog"))
    out = None
    for feed, backlog, keys in (("profiles", layers.flat_profiles, COMPANY_KEYS),
                                ("bars", layers.flat_bars, PRICE_KEYS),
                                ("news", layers.flat_news, NEWS_KEYS)):
        store.overwrite(f"cleaned_{feed}", merge.keep_earliest(backlog, keys))
        cleaned = store.read(f"cleaned_{feed}")
        before = merge.key_counts(backlog, keys).select(
            F.lit(feed).alias("feed"), F.col("row_count").alias("rows_before"),
            F.col("distinct_keys").alias("keys_before"))
        after = merge.key_counts(cleaned, keys).select(
            F.lit(feed).alias("feed"), F.col("row_count").alias("rows_after"),
            F.col("distinct_keys").alias("keys_after"))
        row = before.join(after, "feed").select("feed", "rows_before", "keys_before",
                                                "rows_after", "keys_after")
        out = row if out is None else out.unionByName(row)
    return out


def table_as_of(spark: SparkSession, data_dir: str, version: int = AS_OF_VERSION) -> DataFrame:
    """Bronze prices as they stood after batch ``version``, rolled back to as the newest version.

    The price history (every version's rows with their validity interval) is
    stored, so every version stays readable; rollback appends the chosen
    version's rows as a new version.
    """
    history = History(spark, data_dir, feeds=("bars",))
    store = TableStore(spark, new_work_dir(spark, "prices_history"))
    store.overwrite("bronze_prices_history", history.bronze_prices)
    stored = store.read("bronze_prices_history")
    latest = history.last_version
    rolled = (versions.as_of(stored, version)
              .withColumn("valid_from", F.lit(latest + 1).cast("long"))
              .withColumn("valid_to", F.lit(None).cast("long")))
    closed = stored.withColumn(
        "valid_to", F.when(F.col("valid_to").isNull(), F.lit(latest + 1).cast("long"))
        .otherwise(F.col("valid_to")))
    store.overwrite("bronze_prices_history", closed.unionByName(rolled))
    current = versions.as_of(store.read("bronze_prices_history"), latest + 1)
    return current.select(*[f.name for f in schemas.BRONZE_PRICES.fields])


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and batch: what landed, what was usable, and which active tickers are missing.

    A quiet gap in a feed (an expired key, a renamed ticker, an endpoint down for
    one run) shows up here the day it happens rather than as a stale gold table.
    """
    land = Layers(spark, data_dir).landing
    key = ["batch_id", "run_date", "ticker"]
    rejected = ingest.rejected_responses(land.profile_responses, land.bar_responses,
                                         land.news_deliveries)
    landed = {"profiles": land.profile_responses.select(*key),
              "bars": land.bar_responses.select(*key),
              "news": land.news_deliveries.select(*key)}
    return audit.feed_coverage(landed, rejected, land.ticker_registry.filter(F.col("active")))


def stale_profiles(spark: SparkSession, data_dir: str, max_runs_behind: int = 5) -> DataFrame:
    """Tickers whose newest usable company profile lags their newest valid bar by runs."""
    layers = Layers(spark, data_dir)
    land = layers.landing
    runs = (land.profile_responses.select("run_date")
            .unionByName(land.bar_responses.select("run_date"))
            .unionByName(land.news_deliveries.select("run_date")))
    return audit.stale_profiles(layers.silver_prices, layers.bronze_companies, runs,
                                max_runs_behind)


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from each run's scheduled landing to the last row each feed ingested for it."""
    land = Layers(spark, data_dir).landing
    return audit.feed_latency({"profiles": land.profile_responses, "bars": land.bar_responses,
                               "news": land.news_deliveries})


def answer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which users were told a price that was later corrected or withdrawn."""
    layers = Layers(spark, data_dir)
    store = TableStore(spark, new_work_dir(spark, "answer-audit"))
    states = quotes.price_states(layers.flat_bars, layers.ctx)
    store.overwrite("price_states", states)
    states = store.read("price_states", schema=states.schema)
    return quotes.audit_quotes(quotes.asked_tickers(layers.landing.tool_calls), quotes.newest_quotes(states),
                               states.where("known_to is null"))
