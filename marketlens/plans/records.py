"""Jobs over the assistant's write calls and the user accounts.

The jobs that change stored tables write through a ``TableStore`` in a fresh
folder of the cluster's shared storage and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas
from marketlens.operators import audit, records
from marketlens.plans.layers import Layers
from marketlens.session import new_work_dir
from marketlens.sources.tables import TableStore

# Accounts created before this time are the ones the retention job removes.
RETENTION_CUTOFF = dt.datetime(2025, 3, 1)


def watchlist_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist entries left after replaying add and remove calls in time order.

    Stored as the job would keep it: adds are appended, then the rows removed by
    later remove calls are deleted (a new version without them).
    """
    calls = Layers(spark, data_dir).landing.tool_calls
    store = TableStore(spark, new_work_dir(spark, "watchlists"))
    adds = records.watchlist_adds(calls)
    store.append("watchlist_entries", adds)
    stored = store.read("watchlist_entries")
    kept = records.apply_removes(stored, records.watchlist_removes(calls))
    store.overwrite("watchlists", kept.select("id", "user_email", "watchlist", "ticker",
                                              "added_at"))
    return store.read("watchlists", schema=schemas.WATCHLISTS)


def watchlist_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's distinct ticker and watchlist pairs."""
    calls = Layers(spark, data_dir).landing.tool_calls
    return records.watchlist_view(records.watchlist_state(calls))


def research_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every research-note call stored as a note row (appended), cut to 500 characters."""
    calls = Layers(spark, data_dir).landing.tool_calls
    store = TableStore(spark, new_work_dir(spark, "notes"))
    store.append("research_notes", records.research_notes(calls))
    return store.read("research_notes", schema=schemas.RESEARCH_NOTES)


def analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every analysis-report call stored as a report row (appended), cut to 1,000 characters."""
    calls = Layers(spark, data_dir).landing.tool_calls
    store = TableStore(spark, new_work_dir(spark, "reports"))
    store.append("analysis_reports", records.analysis_reports(calls))
    return store.read("analysis_reports", schema=schemas.ANALYSIS_REPORTS)


def _user_tables(layers: Layers) -> dict[str, DataFrame]:
    calls = layers.landing.tool_calls
    return {"watchlists": records.watchlist_state(calls),
            "research_notes": records.research_notes(calls),
            "analysis_reports": records.analysis_reports(calls)}


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and record rows breaking key, not-null, length and foreign-key rules."""
    layers = Layers(spark, data_dir)
    t = _user_tables(layers)
    return records.constraint_violations(layers.landing.user_accounts, t["watchlists"],
                                         t["research_notes"], t["analysis_reports"],
                                         layers.silver_companies)


def cascade_delete(spark: SparkSession, data_dir: str,
                   created_before: dt.datetime = RETENTION_CUTOFF) -> DataFrame:
    """Delete old accounts and their dependants; report removed and remaining rows.

    The four tables are stored first, then rewritten without the removed rows;
    the counts come from the stored versions, so running it again removes nothing.
    """
    layers = Layers(spark, data_dir)
    store = TableStore(spark, new_work_dir(spark, "cascade"))
    store.overwrite("users", layers.landing.user_accounts)
    for name, df in _user_tables(layers).items():
        store.overwrite(name, df)
    names = ["users", "watchlists", "research_notes", "analysis_reports"]
    before = {n: store.read(n) for n in names}
    result = records.cascade_delete(before["users"], before["watchlists"],
                                    before["research_notes"], before["analysis_reports"],
                                    created_before)
    rows = []
    for n in names:
        kept, _ = result[n]
        store.overwrite(n, kept)
    for n in names:
        remaining = store.read(n).count()
        removed = store.read(n, store.latest_version(n) - 1).count() - remaining
        rows.append((n, removed, remaining))
    return spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_remaining bigint")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist entries added more than once to the same list by the same user."""
    calls = Layers(spark, data_dir).landing.tool_calls
    return audit.duplicate_keys(records.watchlist_state(calls), ["user_email", "watchlist", "ticker"])


def _write_tables(layers: Layers) -> dict[str, tuple[DataFrame, str]]:
    t = _user_tables(layers)
    return {"watchlists": (t["watchlists"], "added_at"),
            "research_notes": (t["research_notes"], "created_at"),
            "analysis_reports": (t["analysis_reports"], "generated_at")}


def recent_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest rows of each user table, with a report preview."""
    return audit.recent_writes(_write_tables(Layers(spark, data_dir)))


def write_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and last write time of each user table."""
    return audit.write_activity(_write_tables(Layers(spark, data_dir)))
