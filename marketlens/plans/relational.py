"""Jobs that keep the relational tables: loading them, and deleting companies with all they own."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.operators import analytics, records, relational
from marketlens.operators.merge import insert_if_absent
from marketlens.plans.layers import Layers
from marketlens.session import new_work_dir
from marketlens.sources.tables import TableStore


class RelationalLoad:
    """Loads checked rows into the tables of ``store``; rejected ones go to ``rejected_<table>``."""

    def __init__(self, store: TableStore):
        self.store = store

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def stored(self, name: str) -> DataFrame | None:
        return self.table(name) if self.store.exists(name) else None

    def _load(self, name: str, checked: DataFrame) -> DataFrame:
        """Store what is valid and new; return the table's report."""
        self.store.overwrite(f"checked_{name}", checked)
        checked = self.store.read(f"checked_{name}")
        valid = checked.where(F.size("broken_rules") == 0).drop("broken_rules")
        held = self.stored(name)
        keys = relational.PRIMARY_KEYS[name]
        self.store.append(name, valid if held is None else insert_if_absent(held, valid, keys, keys))
        self.store.overwrite(f"rejected_{name}", checked.where(F.size("broken_rules") > 0))
        return checked.agg(F.lit(name).alias("table_name"), F.count("*").alias("source_rows"),
                           F.count_if(F.size("broken_rules") == 0).alias("loaded_rows"),
                           F.count_if(F.size("broken_rules") > 0).alias("rejected_rows"))

    def run(self, sources: dict[str, DataFrame]) -> DataFrame:
        """Load ``sources`` in the order of their references and report on each table.

        ``sources`` has the tables' rows by name; both watchlist tables come from the entries
        under ``watchlist_tickers``. Loading the same rows again adds none.
        """
        entries = sources["watchlist_tickers"]
        checks: dict[str, Callable[[], DataFrame]] = {
            "companies": lambda: relational.check_companies(sources["companies"]),
            "price_snapshots": lambda: relational.check_prices(sources["price_snapshots"], self.table("companies")),
            "news_articles": lambda: relational.check_news(sources["news_articles"], self.table("companies")),
            "users": lambda: relational.check_users(sources["users"], self.stored("users")),
            "watchlists": lambda: relational.check_watchlists(entries, self.table("users")),
            "watchlist_tickers": lambda: relational.check_watchlist_tickers(
                entries, self.table("watchlists"), self.stored("watchlist_tickers")),
            **{name: lambda name=name: relational.check_records(sources[name], self.table("users"), self.table("companies"))
               for name in ("research_notes", "analysis_reports")},
        }
        return reduce(DataFrame.unionByName, [self._load(name, check()) for name, check in checks.items()])


def relational_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the eight relational tables and count what was loaded and rejected."""
    store = store or TableStore(spark, new_work_dir(spark, "relational"))
    layers = Layers(spark, data_dir, store=TableStore(spark, f"{store.root}/sources"))
    sectors = analytics.resolve_sector(layers.silver_companies, layers.registry).select("ticker", "sector")
    calls = layers.landing.tool_calls
    return RelationalLoad(store).run({
        "companies": layers.silver_companies.join(sectors, layers.silver_companies["ticker"].eqNullSafe(sectors["ticker"]),
                                                  "left").drop(sectors["ticker"]),
        "price_snapshots": layers.silver_prices,
        "news_articles": layers.silver_news,
        "users": layers.landing.user_accounts,
        "watchlist_tickers": records.watchlist_state(calls),
        "research_notes": records.research_notes(calls),
        "analysis_reports": records.analysis_reports(calls),
    })


def delist_companies(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Delete inactive registry companies with their prices, news, notes and reports; count both."""
    store = store or TableStore(spark, new_work_dir(spark, "delisting"))
    layers = Layers(spark, data_dir)
    calls = layers.landing.tool_calls
    tables = {"companies": layers.silver_companies, "price_snapshots": layers.silver_prices,
              "news_articles": layers.silver_news, "research_notes": records.research_notes(calls),
              "analysis_reports": records.analysis_reports(calls)}
    before = {name: store.overwrite(name, rows) for name, rows in tables.items()}
    inactive = layers.registry.where("not active").select("ticker")
    for name, kept in relational.delete_companies({name: store.read(name) for name in tables}, inactive).items():
        store.overwrite(name, kept)
    counts = [store.read(name, version).agg(F.count("*").alias("n")).select(F.lit(name).alias("table_name"), F.lit(when).alias("when"), "n")
              for name, first in before.items() for when, version in (("before", first), ("after", None))]
    rows = reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        F.sum(F.when(F.col("when") == "before", F.col("n"))).alias("before"),
        F.sum(F.when(F.col("when") == "after", F.col("n"))).alias("rows_remaining"))
    return rows.select("table_name", (F.col("before") - F.col("rows_remaining")).alias("rows_removed"), "rows_remaining")
