"""Every batch version of the bronze and silver tables, as interval histories.

``History`` numbers the landed batches in arrival order and builds, per table,
the validity intervals of its rows (see ``operators.versions``). Silver intervals are
written once, when first asked for, and every later plan reads them; ``spans`` are the same
intervals without the rows' contents, for jobs that only count. The jobs here
use it for what needs "the table after batch v" for many ``v``: time travel,
merge metrics, change feeds, change capture and the per-run layer counts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from marketlens.context import RunContext
from marketlens.functions.columns import date_lit
from marketlens.operators import clean, ingest, versions
from marketlens.operators.changes import COMPANIES, PRICES, CapturedTable, net_changes, rewrite_events, to_events
from marketlens.operators.changes import snapshot_events as snapshot_rows
from marketlens.operators.merge import latest_per_key
from marketlens.plans.layers import (COMPANY_KEYS, COMPANY_ORDER, NEWS_KEYS, NEWS_ORDER, PRICE_KEYS,
                                     PRICE_ORDER, Layers)
from marketlens.session import new_work_dir
from marketlens.sources.tables import TableStore

PRICE_COMPARE = ["open", "high", "low", "close", "volume", "vwap", "transactions",
                 "daily_return_pct", "price_range", "is_up_day"]

# Columns that say when a row was written or read, not what it holds.
RUN_COLUMNS = {"run_date", "ingested_at", "processed_at", "article_age_days", "valid_from", "valid_to"}


class History:
    """Batch-versioned bronze and silver tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, feeds=("profiles", "bars", "news"),
                 ctx: RunContext | None = None, feed_filter=None):
        self.spark = spark
        self.layers = Layers(spark, data_dir, ctx, feed_filter)
        land = self.layers.landing
        by_name = {"profiles": land.profile_responses, "bars": land.bar_responses,
                   "news": land.news_deliveries}
        self._feed_landings = [by_name[f] for f in feeds]

    @property
    def ctx(self) -> RunContext:
        return self.layers.ctx

    @cached_property
    def _store(self) -> TableStore:
        return TableStore(self.spark, new_work_dir(self.spark, "history"))

    def _stored(self, name: str, rows: DataFrame) -> DataFrame:
        self._store.overwrite(name, rows)
        return self._store.read(name, schema=rows.schema)

    @cached_property
    def batches(self) -> DataFrame:
        """One row per batch."""
        return versions.batch_order(*self._feed_landings).withColumn(
            "commit_ts", F.col("last_ingested_at")).cache()

    @cached_property
    def last_version(self) -> int:
        return self.batches.count()

    def version_of(self, version: int) -> dict:
        row = self.batches.filter(F.col("version") == version).first()
        return row.asDict()

    @cached_property
    def first_batch(self) -> History:
        """The history of the first batch alone: later landings don't change what it left."""
        batch_id = self.version_of(1)["batch_id"]
        return History(self.spark, self.layers.data_dir, ctx=self.ctx,
                       feed_filter=lambda rows: rows.where(F.col("batch_id") == batch_id))

    # bronze ------------------------------------------------------------------
    @cached_property
    def bronze_prices(self) -> DataFrame:
        cands = versions.with_version(
            ingest.dedupe_bars_within_batch(self.layers.flat_bars.repartition(*PRICE_KEYS)),
            self.batches)
        return versions.intervals(cands, PRICE_KEYS, PRICE_ORDER)

    @cached_property
    def bronze_companies(self) -> DataFrame:
        cands = versions.with_version(self.layers.flat_profiles, self.batches)
        return versions.intervals(cands, COMPANY_KEYS, COMPANY_ORDER)

    @cached_property
    def bronze_news(self) -> DataFrame:
        """The earliest delivery of each article and ticker so far.

        Batches can overlap in time, so a later batch may bring an earlier delivery and
        replace the row. Each batch first keeps one row per key, which bounds common keys.
        """
        per_batch = latest_per_key(versions.with_version(self.layers.flat_news, self.batches),
                                   [*NEWS_KEYS, "version"], NEWS_ORDER)
        # Rows of different batches never tie on the batch id, so their payloads needn't be compared.
        return versions.intervals(per_batch, NEWS_KEYS, NEWS_ORDER[:2])

    # silver ------------------------------------------------------------------
    @cached_property
    def company_rows(self) -> DataFrame:
        """Interval rows of silver companies, not stored: a plan moves only the columns it uses."""
        cands = versions.with_version(self.layers.flat_profiles, self.batches)
        rows = versions.intervals(cands, ["ticker"], COMPANY_ORDER)
        return clean.company_fields(rows, self.ctx, keep=("valid_from", "valid_to"))

    @cached_property
    def silver_companies(self) -> DataFrame:
        return self._stored("silver_companies", self.company_rows)

    @cached_property
    def price_rows(self) -> DataFrame:
        """Silver price fields of every bronze interval, valid (close > 0) or not."""
        return (clean.price_fields(self.bronze_prices, self.ctx, keep=("valid_from", "valid_to"))
                .withColumn("_valid", F.coalesce(F.col("close") > 0, F.lit(False))))

    @cached_property
    def valid_price_rows(self) -> DataFrame:
        return self.price_rows.filter(F.col("_valid")).drop("_valid")

    @cached_property
    def silver_prices(self) -> DataFrame:
        return self._stored("silver_prices", self.valid_price_rows)

    @staticmethod
    def _shown_news(rows: DataFrame) -> DataFrame:
        """The bronze row that silver news shows of each article, with the interval it does so.

        Whenever one of an article's bronze rows comes or goes, the choice is made anew among
        those current from then on. An article has few such rows: one per ticker it mentions.
        """
        following = Window.partitionBy("article_id").orderBy("_from")
        turns = (rows.select("article_id", F.explode(F.array("valid_from", "valid_to")).alias("_from"))
                 .where(F.col("_from").isNotNull()).distinct()
                 .withColumn("_to", F.lead("_from").over(following)))
        current = rows.join(turns, "article_id").where(
            (F.col("valid_from") <= F.col("_from"))
            & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_from"))))
        chosen = latest_per_key(current, ["article_id", "_from"],
                                [F.col("ingested_at").desc(), F.col("ticker").asc()])
        return chosen.withColumns({"valid_from": F.col("_from"), "valid_to": F.col("_to")}).drop("_from", "_to")

    @cached_property
    def news_rows(self) -> DataFrame:
        """Interval rows of silver news, not stored; only an article's age depends on the run."""
        rows = self._stored("valid_news", clean.valid_news(self.bronze_news).drop("raw_json"))
        return clean.news_fields(self._shown_news(rows), self.ctx, keep=("valid_from", "valid_to"))

    @cached_property
    def silver_news_rows(self) -> DataFrame:
        return self._stored("silver_news", self.news_rows)

    # intervals without contents ------------------------------------------------
    @cached_property
    def bronze_news_spans(self) -> DataFrame:
        """Key, arrival and interval of each bronze news row. Its title is cut to nothing, or null."""
        return self._stored("bronze_news_spans", self.bronze_news.select(
            *NEWS_KEYS, "ingested_at", F.substring("title", 1, 0).alias("title"), "valid_from", "valid_to"))

    @cached_property
    def _spans(self) -> dict[str, DataFrame]:
        return {}

    def spans(self, table: CapturedTable) -> DataFrame:
        """The ticker and interval of each row of a silver table."""
        if table.source not in self._spans:
            rows = (self.company_rows if table is COMPANIES else self.valid_price_rows if table is PRICES
                    else self._shown_news(clean.valid_news(self.bronze_news_spans)))
            self._spans[table.source] = self._stored(f"{table.source}_spans", rows.select("ticker", "valid_from", "valid_to"))
        return self._spans[table.source]

    @staticmethod
    def silver_news_at(rows: DataFrame, run_date: Column) -> DataFrame:
        """Silver news rows as a run on ``run_date`` shows them."""
        return rows.withColumn("article_age_days", clean.article_age(run_date))

    # tables as of a version ----------------------------------------------
    def silver_at(self, table: CapturedTable, version: int) -> DataFrame:
        if table is COMPANIES:
            return versions.as_of(self.silver_companies, version)
        if table is PRICES:
            return versions.as_of(self.silver_prices, version)
        run_date = self.version_of(version)["run_date"]
        return self.silver_news_at(versions.as_of(self.silver_news_rows, version), date_lit(run_date))

    def silver_history(self, table: CapturedTable):
        """Interval rows of a silver table and how to derive run-dependent fields."""
        if table is COMPANIES:
            return self.silver_companies, None
        if table is PRICES:
            return self.silver_prices, None
        return self.silver_news_rows, self.silver_news_at

    # change log ------------------------------------------------------------
    def snapshot_events(self, table: CapturedTable) -> DataFrame:
        """Version-0 INSERT events of the table after the first batch."""
        committed = self.batches.select(F.col("version").alias("_version"), "commit_ts")
        rows = self.first_batch.silver_at(table, 1).withColumn("_version", F.lit(1).cast("long")).join(committed, "_version")
        return snapshot_rows(rows, table, F.col("commit_ts"), self.ctx)

    def rewrite_events(self, table: CapturedTable, first: int, last: int,
                       as_change_rows: bool = False) -> DataFrame:
        """DELETE/INSERT events (or landed change rows) of the overwrites ``first..last``."""
        history, prepare = self.silver_history(table)
        return rewrite_events(history, table, first, last, self.batches, self.ctx, prepare,
                              as_change_rows)

    def net_events(self, table: CapturedTable) -> DataFrame:
        """INSERT, UPDATE and DELETE events of the rows that really changed, from version 2 on."""
        # Each table is read once here, so it isn't stored first.
        history = self.company_rows if table is COMPANIES else self.valid_price_rows if table is PRICES else self.news_rows
        prepare = None if table in (COMPANIES, PRICES) else self.silver_news_at
        compare = [c for c in history.columns if c not in RUN_COLUMNS]
        shown = self.batches.select(F.col("version").alias("as_of"), F.col("run_date").alias("_run_date"))
        committed = self.batches.select(F.col("version").alias("commit_version"), "commit_ts")
        rows = (net_changes(history, table.keys, compare).where("commit_version >= 2")
                .join(shown, "as_of").join(committed, "commit_version"))
        if prepare is not None:
            rows = prepare(rows, F.col("_run_date"))
        return to_events(rows, table, F.col("operation"), F.col("commit_version"), F.col("commit_ts"), self.ctx)
