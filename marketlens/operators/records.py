"""User records written by the assistant: watchlists, notes, reports, and their integrity.

The assistant logs every write tool call. These operators turn the log into the
stored user tables, check them against the relational rules, and remove a
user's dependants.

Watchlist replay does not walk the calls one by one. An entry added by call
``a`` survives unless a later remove call matches it, so each remove rule is
aggregated to its *latest* call per match key, and each entry is joined to at
most two such rows -- no pairing of adds with removes, however hot a user or
ticker is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from marketlens.functions.columns import ts_lit, upper_ticker
from marketlens.operators.research import calls_of

DEFAULT_WATCHLIST = "My Watchlist"
NOTE_MAX_CHARS = 500
REPORT_MAX_CHARS = 1000

# Relational limits of the user tables, in characters.
NAME_MAX = 120
EMAIL_MAX = 255
WATCHLIST_NAME_MAX = 120
TICKER_MAX = 10
AGENT_MODEL_MAX = 80


def _call_order() -> F.Column:
    return F.struct(F.col("called_at"), F.col("call_id"))


def watchlist_adds(calls: DataFrame) -> DataFrame:
    """Entries the add calls append: id = call id, default list name, upper-cased ticker."""
    return calls_of(calls, "add_to_watchlist").select(
        F.col("call_id").alias("id"), "user_email",
        F.coalesce("watchlist_name", F.lit(DEFAULT_WATCHLIST)).alias("watchlist"),
        upper_ticker("ticker").alias("ticker"),
        F.col("called_at").alias("added_at"),
        _call_order().alias("_order"))


def watchlist_removes(calls: DataFrame) -> DataFrame:
    """Remove calls: user, upper-cased ticker, optional list name and call order."""
    return calls_of(calls, "remove_from_watchlist").select(
        "user_email", upper_ticker("ticker").alias("ticker"),
        F.col("watchlist_name").alias("name"), _call_order().alias("_order"))


def apply_removes(entries: DataFrame, removes: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Entries that no later matching remove call deletes.

    With ``ignore_case`` (the default), a remove without a list name (null or '')
    clears the ticker from all of the user's lists; with a name, from lists
    equal to it ignoring case. Without it, a remove names exactly one list, the
    default list when no name is given, compared exactly.
    """
    if not ignore_case:
        removes = removes.withColumn("name", F.coalesce("name", F.lit(DEFAULT_WATCHLIST)))
        named = (removes.groupBy("user_email", "ticker", F.col("name").alias("watchlist"))
                 .agg(F.max("_order").alias("_rm")))
        kept = (entries.join(named, ["user_email", "ticker", "watchlist"], "left")
                .filter(F.coalesce(F.col("_rm") < F.col("_order"), F.lit(True))))
        return kept.drop("_rm")
    unnamed = F.col("name").isNull() | (F.col("name") == "")
    all_lists = (removes.filter(unnamed).groupBy("user_email", "ticker")
                 .agg(F.max("_order").alias("_rm_all")))
    one_list = (removes.filter(~unnamed)
                .groupBy("user_email", "ticker", F.lower("name").alias("_list"))
                .agg(F.max("_order").alias("_rm_one")))
    e = entries.withColumn("_list", F.lower("watchlist"))
    kept = (e.join(all_lists, ["user_email", "ticker"], "left")
            .join(one_list, ["user_email", "ticker", "_list"], "left")
            .filter(F.coalesce(F.col("_rm_all") < F.col("_order"), F.lit(True))
                    & F.coalesce(F.col("_rm_one") < F.col("_order"), F.lit(True))))
    return kept.drop("_list", "_rm_all", "_rm_one")


def watchlist_state(calls: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Surviving watchlist entries after replaying add and remove calls in time order."""
    kept = apply_removes(watchlist_adds(calls), watchlist_removes(calls), ignore_case)
    return kept.select("id", "user_email", "watchlist", "ticker", "added_at")


def watchlist_view(watchlists: DataFrame) -> DataFrame:
    """Each user's distinct (ticker, list) pairs, listed by user and ticker."""
    return (watchlists.select("user_email", "ticker", "watchlist").distinct()
            .orderBy("user_email", "ticker", "watchlist"))


def research_notes(calls: DataFrame, max_chars: int | None = NOTE_MAX_CHARS) -> DataFrame:
    """One note per save_research_note call, cut to ``max_chars`` characters."""
    body = F.coalesce("body", F.lit(""))
    note = F.substring(body, 1, max_chars) if max_chars else body
    return calls_of(calls, "save_research_note").select(
        F.col("call_id").alias("id"), "user_email", upper_ticker("ticker").alias("ticker"),
        note.alias("note"), F.col("called_at").alias("created_at"))


def analysis_reports(calls: DataFrame, max_chars: int | None = REPORT_MAX_CHARS) -> DataFrame:
    """One report per save_analysis_report call, with its model, cut to ``max_chars``."""
    body = F.coalesce("body", F.lit(""))
    text = F.substring(body, 1, max_chars) if max_chars else body
    return calls_of(calls, "save_analysis_report").select(
        F.col("call_id").alias("id"), "user_email", upper_ticker("ticker").alias("ticker"),
        text.alias("report_text"), "agent_model", F.col("called_at").alias("generated_at"))


def _violation(df: DataFrame, table: str, row_id: str, rule: str, column: str,
               broken: F.Column) -> DataFrame:
    return df.filter(broken).select(F.lit(table).alias("table_name"),
                                    F.col(row_id).cast("string").alias("row_id"),
                                    F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def constraint_violations(users: DataFrame, watchlists: DataFrame, notes: DataFrame,
                          reports: DataFrame, companies: DataFrame) -> DataFrame:
    """Rows breaking the user schema's key, not-null, length and foreign-key rules.

    Lengths count characters; nothing is trimmed or case-folded.
    """
    emails = users.select(F.col("email").alias("_email")).distinct()
    dup_emails = (users.groupBy("email").agg(F.count(F.lit(1)).alias("_n"))
                  .filter("_n > 1").select(F.col("email").alias("_dup")))
    tickers = companies.select(F.col("ticker").alias("_company")).distinct()

    u = users.join(dup_emails, users["email"] == dup_emails["_dup"], "left")
    out = [
        _violation(u, "users", "user_id", "not_null", "name", F.col("name").isNull()),
        _violation(u, "users", "user_id", "not_null", "email", F.col("email").isNull()),
        _violation(u, "users", "user_id", "too_long", "name", F.char_length("name") > NAME_MAX),
        _violation(u, "users", "user_id", "too_long", "email", F.char_length("email") > EMAIL_MAX),
        _violation(u, "users", "user_id", "duplicate", "email", F.col("_dup").isNotNull()),
    ]

    def with_fk(df: DataFrame) -> DataFrame:
        return (df.join(emails, df["user_email"] == emails["_email"], "left"))

    w = with_fk(watchlists)
    out += [
        _violation(w, "watchlists", "id", "fk_user", "user_email", F.col("_email").isNull()),
        _violation(w, "watchlists", "id", "too_long", "watchlist",
                   F.char_length("watchlist") > WATCHLIST_NAME_MAX),
        _violation(w, "watchlists", "id", "too_long", "ticker", F.char_length("ticker") > TICKER_MAX),
        _violation(w, "watchlists", "id", "not_null", "ticker", F.col("ticker").isNull()),
    ]
    for name, df, has_model in (("research_notes", notes, False),
                                ("analysis_reports", reports, True)):
        r = with_fk(df).join(tickers, F.col("ticker") == F.col("_company"), "left")
        out += [
            _violation(r, name, "id", "fk_user", "user_email", F.col("_email").isNull()),
            _violation(r, name, "id", "fk_company", "ticker", F.col("_company").isNull()),
            _violation(r, name, "id", "too_long", "ticker", F.char_length("ticker") > TICKER_MAX),
        ]
        if has_model:
            out.append(_violation(r, name, "id", "too_long", "agent_model",
                                  F.char_length("agent_model") > AGENT_MODEL_MAX))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result.distinct()


def cascade_delete(users: DataFrame, watchlists: DataFrame, notes: DataFrame,
                   reports: DataFrame, created_before: dt.datetime) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Delete accounts created before a time, and every row that depends on them.

    Returns, per table, ``(kept, removed)``. Dependants are watchlist, note and
    report rows whose ``user_email`` equals a deleted account's email exactly.
    """
    doomed = users.filter(F.col("created_at") < ts_lit(created_before))
    gone_emails = doomed.select(F.col("email").alias("user_email")).distinct()
    result = {"users": (users.filter(~(F.col("created_at") < ts_lit(created_before))
                                     | F.col("created_at").isNull()), doomed)}
    for name, df in (("watchlists", watchlists), ("research_notes", notes),
                     ("analysis_reports", reports)):
        result[name] = (df.join(gone_emails, "user_email", "left_anti"),
                        df.join(gone_emails, "user_email", "left_semi"))
    return result
