"""Loading the relational tables and deleting companies; all records are made up for the tests."""

from __future__ import annotations

import datetime as dt

from marketlens.operators import relational
from marketlens.plans import relational as plans
from marketlens.sources.tables import TableStore

DAY = dt.datetime(2026, 9, 1)
LATER = dt.datetime(2026, 9, 2)


def _sources(spark):
    make = spark.createDataFrame
    return {
        "companies": make([("GOOD", "Good plc", None, None, "NYSE", 1e9), ("NONAME", None, None, None, None, None),
                           ("RICH", "Rich", None, None, None, 1e18), ("ELEVENCHARS", "Long", None, None, None, None),
                           ("ÄÖÜÄÖÜÄÖÜÄ", "n" * 255, "s" * 120, "i" * 180, "e" * 20, None)],
                          "ticker string, name string, sector string, sic_description string, exchange_name string, market_cap double"),
        "price_snapshots": make([("GOOD", DAY.date(), 1., 2., 1., 2.), ("NONAME", DAY.date(), 1., 2., 1., 2.),
                                 ("GOOD", LATER.date(), 1., 2e8, 1., 2.), (None, DAY.date(), None, None, None, 3.)],
                                "ticker string, snapshot_date date, open double, high double, low double, close double"),
        "news_articles": make([("a", "GOOD", "t" * 512, None, DAY), ("b", "GOOD", "t" * 513, None, DAY),
                               ("c", "GOOD", "t", "p", None), ("d", "RICH", "t", "p", DAY)],
                              "article_id string, ticker string, title string, publisher_name string, published_ts timestamp"),
        "users": make([("1", "Ann", "ann@x.example", LATER), ("2", "Ann again", "ann@x.example", DAY),
                       ("3", None, "ann@x.example", dt.datetime(2020, 1, 1)), ("4", None, "bob@x.example", DAY),
                       ("5", "Cy", "Ann@x.example", DAY)],
                      "user_id string, name string, email string, created_at timestamp"),
        "watchlist_tickers": make([(1, "ann@x.example", "Tech", "GOOD", LATER), (2, "ann@x.example", "Tech", "GOOD", DAY),
                                   (3, "ann@x.example", "Tech", None, DAY), (4, "bob@x.example", "Tech", "GOOD", DAY),
                                   (5, "ann@x.example", "w" * 121, "GOOD", DAY), (6, "ann@x.example", "Other", "UNLISTED", DAY)],
                                  "id long, user_email string, watchlist string, ticker string, added_at timestamp"),
        "research_notes": make([(1, "ann@x.example", "GOOD", "n"), (2, "bob@x.example", "GOOD", "n"), (3, "ann@x.example", "NONAME", "n"),
                                (4, "ann@x.example", None, "n")], "id long, user_email string, ticker string, note string"),
        "analysis_reports": make([(1, "ann@x.example", "GOOD", "m" * 80), (2, "ann@x.example", "GOOD", "m" * 81),
                                  (3, "ann@x.example", "GOOD", None)], "id long, user_email string, ticker string, agent_model string"),
    }


def test_rejected_parents_reject_their_dependants(spark, tmp_path):
    load = plans.RelationalLoad(TableStore(spark, str(tmp_path)))
    report = {r.table_name: tuple(r)[1:] for r in load.run(_sources(spark)).collect()}
    assert report == {"companies": (5, 2, 3), "price_snapshots": (4, 2, 2), "news_articles": (4, 1, 3), "users": (5, 2, 3),
                      "watchlists": (4, 2, 2), "watchlist_tickers": (6, 2, 4), "research_notes": (4, 2, 2),
                      "analysis_reports": (3, 2, 1)}
    rejected = lambda name, key: {r[key]: list(r.broken_rules) for r in load.table(f"rejected_{name}").collect()}
    assert rejected("users", "user_id") == {"1": ["duplicate"], "3": ["name_missing"], "4": ["name_missing"]}
    assert rejected("news_articles", "article_id") == {
        "b": ["title_too_long"], "c": ["published_ts_missing"], "d": ["company_unknown"]}
    assert rejected("watchlist_tickers", "id") == {
        1: ["duplicate"], 3: ["ticker_missing"], 4: ["watchlist_unknown"], 5: ["watchlist_unknown"]}
    assert {(r.id, r.user_id) for r in load.table("research_notes").collect()} == {(1, "2"), (4, "2")}
    assert {r.user_id for r in load.table("watchlists").collect()} == {"2"}


def test_loading_again_adds_nothing(spark, tmp_path):
    load = plans.RelationalLoad(TableStore(spark, str(tmp_path)))
    sources = _sources(spark)
    load.run(sources)
    before = {name: sorted(map(repr, load.table(name).collect())) for name in relational.PRIMARY_KEYS}
    # An earlier account with a stored address comes too late.
    late = spark.createDataFrame([("0", "Ann", "ann@x.example", dt.datetime(2019, 1, 1))], sources["users"].schema)
    load.run(sources | {"users": sources["users"].union(late)})
    assert {name: sorted(map(repr, load.table(name).collect())) for name in relational.PRIMARY_KEYS} == before


def test_deleting_a_company_takes_all_its_rows(spark):
    tables = {"companies": [("A",), ("B",), (None,)], "notes": [("A",), ("A",), ("B",), (None,), ("C",)]}
    tables = {name: spark.createDataFrame(rows, "ticker string") for name, rows in tables.items()}
    delisted = spark.createDataFrame([("A",), ("C",)], "ticker string")
    kept = relational.delete_companies(tables, delisted)
    assert [sorted((r.ticker or "") for r in kept[name].collect()) for name in tables] == [["", "B"], ["", "B", "C"]]
