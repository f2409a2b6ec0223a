"""Watchlist replay, notes, reports, integrity rules and cascade deletes."""

from __future__ import annotations

import datetime as dt

from marketlens.operators import audit, records

CALLS = ("call_id bigint, session_id string, user_email string, called_at timestamp, "
         "tool string, ticker string, tickers array<string>, watchlist_name string, "
         "body string, agent_model string, threshold_pct string, result_limit int, "
         "query string")

# The e-mail addresses below are made up for the tests.
U1, U2 = "ann@example.test", "bob@example.test"


def _t(minute):
    return dt.datetime(2026, 11, 1, 12, minute)


def _call(call_id, minute, tool, user=U1, **kw):
    base = dict(call_id=call_id, session_id="s", user_email=user, called_at=_t(minute),
                tool=tool, ticker=None, tickers=None, watchlist_name=None, body=None,
                agent_model=None, threshold_pct=None, result_limit=None, query=None)
    base.update(kw)
    return tuple(base.values())


def test_watchlist_replay_rules(spark):
    calls = spark.createDataFrame([
        _call(1, 1, "add_to_watchlist", ticker="abc"),                      # My Watchlist
        _call(2, 2, "add_to_watchlist", ticker="ABC", watchlist_name="Tech"),
        _call(3, 3, "add_to_watchlist", ticker="abc", watchlist_name="Long"),
        _call(4, 4, "remove_from_watchlist", ticker="Abc", watchlist_name="TECH"),
        _call(5, 5, "add_to_watchlist", ticker="ABC", watchlist_name="tech"),  # after the remove
        _call(6, 6, "remove_from_watchlist", ticker="xyz"),
        _call(7, 7, "add_to_watchlist", ticker="xyz", user=U2),
        _call(8, 8, "remove_from_watchlist", ticker="abc", watchlist_name=" Long"),
        _call(9, 9, "add_to_watchlist", ticker=None),
        _call(9, 9, "add_to_watchlist", ticker=None),                       # retried copy
        _call(10, 10, "remove_from_watchlist", ticker="ABC", user=U2),
    ], CALLS)
    got = {r.id: (r.watchlist, r.ticker) for r in records.watchlist_state(calls).collect()}
    assert got == {1: ("My Watchlist", "ABC"), 3: ("Long", "ABC"), 5: ("tech", "ABC"),
                   7: ("My Watchlist", "XYZ"), 9: ("My Watchlist", None)}

    calls2 = spark.createDataFrame([
        _call(1, 1, "add_to_watchlist", ticker="abc"),
        _call(2, 2, "add_to_watchlist", ticker="abc", watchlist_name="Tech"),
        _call(3, 3, "remove_from_watchlist", ticker="abc", watchlist_name=""),
    ], CALLS)
    assert records.watchlist_state(calls2).count() == 0


def test_notes_and_reports_are_cut_by_characters(spark):
    long = "é" * 600
    calls = spark.createDataFrame([
        _call(1, 1, "save_research_note", ticker="abc", body=long),
        _call(1, 1, "save_research_note", ticker="abc", body=long),
        _call(2, 2, "save_research_note", ticker="abc ", body=None),
        _call(3, 3, "save_analysis_report", ticker="x", body="r" * 1200, agent_model="m"),
    ], CALLS)
    notes = {r.id: r for r in records.research_notes(calls).collect()}
    assert len(notes) == 2 and len(notes[1].note) == 500 and notes[2].note == ""
    assert notes[2].ticker == "ABC "
    rep = records.analysis_reports(calls).first()
    assert len(rep.report_text) == 1000 and rep.agent_model == "m" and rep.ticker == "X"


def test_constraint_violations(spark):
    users = spark.createDataFrame([
        ("u1", "Ann", U1, _t(0)), ("u2", None, U2, _t(0)), ("u3", "B" * 121, U2, _t(0)),
    ], "user_id string, name string, email string, created_at timestamp")
    watch = spark.createDataFrame([
        (1, U1, "My Watchlist", "ABC", _t(1)), (2, "ghost@example.test", "W" * 121, None, _t(1)),
    ], "id bigint, user_email string, watchlist string, ticker string, added_at timestamp")
    notes = spark.createDataFrame([(3, U1, "ABCDEFGHIJK", "n", _t(1)), (4, U1, "ABC", "n", _t(1))],
                                  "id bigint, user_email string, ticker string, note string, "
                                  "created_at timestamp")
    reports = spark.createDataFrame([(5, U1, None, "r", "m" * 81, _t(1))],
                                    "id bigint, user_email string, ticker string, "
                                    "report_text string, agent_model string, "
                                    "generated_at timestamp")
    companies = spark.createDataFrame([("ABC",)], "ticker string")
    got = {tuple(r) for r in records.constraint_violations(users, watch, notes, reports,
                                                           companies).collect()}
    assert got == {
        ("users", "u2", "not_null", "name"), ("users", "u3", "too_long", "name"),
        ("users", "u2", "duplicate", "email"), ("users", "u3", "duplicate", "email"),
        ("watchlists", "2", "fk_user", "user_email"), ("watchlists", "2", "too_long", "watchlist"),
        ("watchlists", "2", "not_null", "ticker"),
        ("research_notes", "3", "fk_company", "ticker"), ("research_notes", "3", "too_long", "ticker"),
        ("analysis_reports", "5", "fk_company", "ticker"),
        ("analysis_reports", "5", "too_long", "agent_model"),
    }


def test_cascade_delete_is_repeatable(spark):
    users = spark.createDataFrame([
        ("u1", "Ann", U1, dt.datetime(2024, 1, 1)), ("u2", "Bob", U2, dt.datetime(2025, 6, 1)),
    ], "user_id string, name string, email string, created_at timestamp")
    watch = spark.createDataFrame([(1, U1, "W", "A", _t(1)), (2, U2, "W", "A", _t(1))],
                                  "id bigint, user_email string, watchlist string, ticker string, "
                                  "added_at timestamp")
    notes = spark.createDataFrame([(3, U1, "A", "n", _t(1))],
                                  "id bigint, user_email string, ticker string, note string, "
                                  "created_at timestamp")
    reports = spark.createDataFrame([], "id bigint, user_email string, ticker string, "
                                        "report_text string, agent_model string, "
                                        "generated_at timestamp")
    cut = dt.datetime(2025, 3, 1)
    first = records.cascade_delete(users, watch, notes, reports, cut)
    assert {n: (k.count(), r.count()) for n, (k, r) in first.items()} == {
        "users": (1, 1), "watchlists": (1, 1), "research_notes": (0, 1),
        "analysis_reports": (0, 0)}
    again = records.cascade_delete(*(first[n][0] for n in ("users", "watchlists",
                                                           "research_notes", "analysis_reports")),
                                   cut)
    assert all(r.count() == 0 for _, r in again.values())


def test_duplicate_keys_and_recent_writes(spark):
    watch = spark.createDataFrame([
        (1, U1, "W", "A", _t(1)), (2, U1, "W", "A", _t(2)), (3, U1, "W", None, _t(3)),
        (4, U1, "W", None, _t(4)), (5, U1, "W", None, _t(4)), (6, U2, "W", "A", _t(5)),
    ], "id bigint, user_email string, watchlist string, ticker string, added_at timestamp")
    dups = [tuple(r) for r in audit.duplicate_keys(watch, ["user_email", "watchlist", "ticker"])
            .collect()]
    assert dups == [(U1, "W", None, 3), (U1, "W", "A", 2)]
    recent = audit.recent_writes({"watchlists": (watch, "added_at")}, n=2).collect()
    assert sorted(r.id for r in recent) == [5, 6]


def test_exact_name_removal_variant(spark):
    calls = spark.createDataFrame([
        _call(1, 1, "add_to_watchlist", ticker="abc"),
        _call(2, 2, "add_to_watchlist", ticker="abc", watchlist_name="Tech"),
        _call(3, 3, "remove_from_watchlist", ticker="abc", watchlist_name="TECH"),
        _call(4, 4, "remove_from_watchlist", ticker="abc"),
    ], CALLS)
    got = sorted(r.id for r in records.watchlist_state(calls, ignore_case=False).collect())
    assert got == [2]
