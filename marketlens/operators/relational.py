"""The relational schema: which rows may be loaded into its eight tables, and why others may not.

Tables are loaded in the order of their references. A row is checked against the parents that
were loaded, not those that were delivered, so a rejected parent also rejects its dependants.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.operators.records import AGENT_MODEL_MAX, EMAIL_MAX, NAME_MAX, TICKER_MAX, WATCHLIST_NAME_MAX

# Primary keys, parents before their dependants.
PRIMARY_KEYS = {
    "companies": ["ticker"],
    "price_snapshots": ["ticker", "snapshot_date"],
    "news_articles": ["article_id"],
    "users": ["user_id"],
    "watchlists": ["watchlist_id"],
    "watchlist_tickers": ["watchlist_id", "ticker"],
    "research_notes": ["id"],
    "analysis_reports": ["id"],
}
COMPANY_NAME_MAX, SECTOR_MAX, SIC_MAX, EXCHANGE_MAX = 255, 120, 180, 20
TITLE_MAX, PUBLISHER_MAX = 512, 120
MARKET_CAP_LIMIT, PRICE_LIMIT = 1e18, 1e8


def too_long(column: str, limit: int) -> Column:
    return F.char_length(column) > limit


def with_broken_rules(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``rows`` with the names of the ``rules`` that each breaks. A rule that gives null holds."""
    return rows.withColumn("broken_rules", F.array_compact(F.array(
        *(F.when(broken, F.lit(name)) for name, broken in rules.items()))))


def with_parent(rows: DataFrame, column: str, parents: DataFrame, key: str, keep: Sequence[str] = ()) -> DataFrame:
    """Left join of ``parents`` on ``column``; ``found_<column>`` says whether there is one."""
    known = parents.select(F.col(key).alias("_key"), *keep, F.lit(True).alias(f"found_{column}"))
    return rows.join(known, F.col(column) == F.col("_key"), "left").drop("_key")


def orphan(column: str) -> Column:
    """Whether a reference names no parent; a null reference names none and is allowed."""
    return F.col(column).isNotNull() & F.col(f"found_{column}").isNull()


def keep_first(rows: DataFrame, keys: Sequence[str], row_id: str, order: Sequence[str],
               stored: DataFrame | None = None) -> DataFrame:
    """Break the rule ``duplicate`` for all but the first otherwise valid row of each key.

    A row that is already ``stored`` keeps its key, whatever comes later. Keys with a null part
    are all different. Each key's first row is found by aggregation, so a common key is no burden.
    """
    valid = reduce(Column.__and__, (F.col(k).isNotNull() for k in keys), F.size("broken_rules") == 0)
    first = rows.where(valid).groupBy(*keys).agg(F.min(F.struct(*order, row_id)).alias("_first"))
    marked = rows.join(first, [*keys], "left")
    loses = F.struct(*order, row_id) != F.col("_first")
    if stored is not None:
        marked = marked.join(stored.select(*keys, F.col(row_id).alias("_held")), [*keys], "left")
        loses = F.when(F.col("_held").isNotNull(), F.col("_held") != F.col(row_id)).otherwise(loses)
    return marked.withColumn("broken_rules", F.when(valid & loses, F.array(F.lit("duplicate"))).otherwise(
        F.col("broken_rules"))).select(rows.columns)


def check_companies(companies: DataFrame) -> DataFrame:
    """Cleaned companies with their ``sector``."""
    return with_broken_rules(companies, {
        "ticker_too_long": too_long("ticker", TICKER_MAX),
        "name_missing": F.col("name").isNull(), "name_too_long": too_long("name", COMPANY_NAME_MAX),
        "sector_too_long": too_long("sector", SECTOR_MAX), "sic_description_too_long": too_long("sic_description", SIC_MAX),
        "exchange_name_too_long": too_long("exchange_name", EXCHANGE_MAX),
        "market_cap_too_large": F.col("market_cap") >= MARKET_CAP_LIMIT})


def check_prices(prices: DataFrame, companies: DataFrame) -> DataFrame:
    return with_broken_rules(with_parent(prices, "ticker", companies, "ticker"), {
        "company_unknown": orphan("ticker"),
        **{f"{c}_out_of_range": ~F.col(c).between(-PRICE_LIMIT, PRICE_LIMIT) for c in ("open", "high", "low", "close")},
    }).drop("found_ticker")


def check_news(news: DataFrame, companies: DataFrame) -> DataFrame:
    return with_broken_rules(with_parent(news, "ticker", companies, "ticker"), {
        "company_unknown": orphan("ticker"), "title_too_long": too_long("title", TITLE_MAX),
        "publisher_name_too_long": too_long("publisher_name", PUBLISHER_MAX),
        "published_ts_missing": F.col("published_ts").isNull()}).drop("found_ticker")


def check_users(users: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Of accounts with the same e-mail address, the earliest valid one stays."""
    checked = with_broken_rules(users, {
        "name_missing": F.col("name").isNull(), "name_too_long": too_long("name", NAME_MAX),
        "email_too_long": too_long("email", EMAIL_MAX)})
    return keep_first(checked, ["email"], "user_id", ["created_at"], stored)


def check_watchlists(entries: DataFrame, users: DataFrame) -> DataFrame:
    """One row per user and list name among the watchlist ``entries``."""
    lists = with_parent(entries.select("user_email", "watchlist").distinct(), "user_email", users, "email", ["user_id"])
    return with_broken_rules(lists, {
        "user_unknown": F.col("user_id").isNull(), "watchlist_too_long": too_long("watchlist", WATCHLIST_NAME_MAX),
    }).select(F.sha2(F.to_json(F.struct("user_email", "watchlist")), 256).alias("watchlist_id"), "user_id",
              "user_email", "watchlist", "broken_rules")


def check_watchlist_tickers(entries: DataFrame, watchlists: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The watchlist ``entries`` with their list; a ticker added to a list again stays once."""
    known = watchlists.select("user_email", "watchlist", "watchlist_id")
    checked = with_broken_rules(entries.join(known, ["user_email", "watchlist"], "left"), {
        "watchlist_unknown": F.col("watchlist_id").isNull(), "ticker_missing": F.col("ticker").isNull(),
        "ticker_too_long": too_long("ticker", TICKER_MAX)})
    return keep_first(checked, ["watchlist_id", "ticker"], "id", ["added_at"], stored)


def check_records(records: DataFrame, users: DataFrame, companies: DataFrame) -> DataFrame:
    """Research notes or analysis reports with their user's id."""
    parents = with_parent(with_parent(records, "user_email", users, "email", ["user_id"]), "ticker", companies, "ticker")
    rules = {"user_unknown": F.col("user_id").isNull(), "company_unknown": orphan("ticker")}
    if "agent_model" in records.columns:
        rules["agent_model_too_long"] = too_long("agent_model", AGENT_MODEL_MAX)
    return with_broken_rules(parents, rules).drop("found_user_email", "found_ticker")


def delete_companies(tables: dict[str, DataFrame], delisted: DataFrame) -> dict[str, DataFrame]:
    """``tables`` without the companies in ``delisted`` (``ticker``) and all rows that depend on them.

    ``tables`` has ``companies`` and tables with a ``ticker``. Rows of a ticker that no company
    has stay.
    """
    gone = tables["companies"].join(delisted, "ticker", "left_semi").select("ticker").distinct()
    return {name: rows.join(gone, "ticker", "left_anti") for name, rows in tables.items()}
