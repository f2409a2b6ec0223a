"""Declared schemas: feed landings, payload fields and the stored layers.

Landings are read with these schemas rather than inferred, so a column that is
null throughout a file, or a number written as an integer, cannot change a
table's type between runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, B, I, L, F64 = (T.StringType(), T.DateType(), T.TimestampType(), T.BooleanType(),
                          T.IntegerType(), T.LongType(), T.DoubleType())


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# --- landings -------------------------------------------------------------

TICKER_REGISTRY = struct(("ticker", S), ("name", S), ("sector", S), ("active", B),
                         ("added_at", TS), ("notes", S))

_RESPONSE = (("batch_id", S), ("run_date", D), ("ingested_at", TS), ("ticker", S),
             ("http_status", I), ("payload", S))
PROFILE_RESPONSES = struct(*_RESPONSE)
BAR_RESPONSES = struct(*_RESPONSE)
NEWS_DELIVERIES = struct(("batch_id", S), ("run_date", D), ("ingested_at", TS), ("ticker", S),
                         ("article", S))

TOOL_CALLS = struct(("call_id", L), ("session_id", S), ("user_email", S), ("called_at", TS),
                    ("tool", S), ("ticker", S), ("tickers", T.ArrayType(S)),
                    ("watchlist_name", S), ("body", S), ("agent_model", S),
                    ("threshold_pct", S), ("result_limit", I), ("query", S))

USER_ACCOUNTS = struct(("user_id", S), ("name", S), ("email", S), ("created_at", TS))

TEXT_VECTORS = struct(("text_id", S), ("kind", S), ("model", S), ("embedded_at", TS),
                      ("vector", T.ArrayType(T.FloatType())))

LANDINGS = {
    "ticker_registry": TICKER_REGISTRY,
    "profile_responses": PROFILE_RESPONSES,
    "bar_responses": BAR_RESPONSES,
    "news_deliveries": NEWS_DELIVERIES,
    "tool_calls": TOOL_CALLS,
    "user_accounts": USER_ACCOUNTS,
    "text_vectors": TEXT_VECTORS,
}

# --- payload fields the flatteners read ------------------------------------
# Every field is read as text: any JSON value reads as a string (objects and
# arrays as their JSON text, which keeps unknown fields), so the only rows the
# parser flags are those that are not a JSON object at all. Values are cast
# afterwards, so one odd value never blanks its neighbours.

CORRUPT = "_corrupt"

PROFILE_ENVELOPE = ("status", "results")
PROFILE_RESULTS = ("name", "primary_exchange", "market_cap", "description", "homepage_url",
                   "total_employees", "list_date", "sic_code", "sic_description", "locale",
                   "currency_name", "active", "type", "ticker_root")
BAR_ENVELOPE = ("status", "results")
BAR_RESULT = ("o", "h", "l", "c", "v", "vw", "n", "t")
NEWS_ARTICLE = ("id", "title", "author", "published_utc", "article_url", "description",
                "keywords", "publisher", "insights")


def text_fields(names) -> T.StructType:
    """A struct of string fields plus the parser's corrupt-record column."""
    return struct(*[(n, S) for n in names], (CORRUPT, S))


# --- stored layers ----------------------------------------------------------

BRONZE_COMPANIES = struct(("batch_id", S), ("run_date", D), ("ingested_at", TS), ("ticker", S),
                          ("name", S), ("exchange", S), ("market_cap", F64), ("description", S),
                          ("homepage_url", S), ("total_employees", L), ("list_date", S),
                          ("sic_code", S), ("sic_description", S), ("locale", S),
                          ("currency_name", S), ("active", B), ("type", S), ("raw_json", S))

BRONZE_PRICES = struct(("batch_id", S), ("run_date", D), ("snapshot_date", D),
                       ("ingested_at", TS), ("ticker", S), ("open", F64), ("high", F64),
                       ("low", F64), ("close", F64), ("volume", F64), ("vwap", F64),
                       ("transactions", L), ("timestamp_ms", L), ("raw_json", S))

BRONZE_NEWS = struct(("batch_id", S), ("run_date", D), ("ingested_at", TS), ("ticker", S),
                     ("article_id", S), ("title", S), ("author", S), ("published_utc", S),
                     ("article_url", S), ("description", S), ("keywords", S),
                     ("publisher_name", S), ("sentiment", S), ("raw_json", S))

CHANGE_EVENTS = struct(("event_id", S), ("source_table", S), ("operation", S), ("ticker", S),
                       ("record_key", S), ("record_snapshot", S), ("commit_version", L),
                       ("commit_ts", TS), ("captured_at", TS))

WATERMARKS = struct(("source_table", S), ("last_version", L), ("updated_at", TS))

WATCHLISTS = struct(("id", L), ("user_email", S), ("watchlist", S), ("ticker", S),
                    ("added_at", TS))
RESEARCH_NOTES = struct(("id", L), ("user_email", S), ("ticker", S), ("note", S),
                        ("created_at", TS))
ANALYSIS_REPORTS = struct(("id", L), ("user_email", S), ("ticker", S), ("report_text", S),
                          ("agent_model", S), ("generated_at", TS))

