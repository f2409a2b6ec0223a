"""Flatten raw feed landings into bronze-shaped rows.

Each flattener takes the landed responses (one row per HTTP response or
delivered article, with its lineage columns) and returns one row per record the
feed carries. Nothing is merged here: see ``operators.merge`` for the keyed
upsert and insert-if-absent that turn these rows into bronze tables.

JSON is parsed on the executors with ``from_json``, once per payload (see
``functions.json``). Fields are read as text and cast, and nested values keep
their JSON text, so ``raw_json`` keeps every field, unknown ones included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from marketlens import schemas
from marketlens.functions.json import is_array_text, is_object_text, with_parsed

LINEAGE = ["batch_id", "run_date", "ingested_at", "ticker"]
_ARRAY_OF_TEXT = T.ArrayType(T.StringType())


def _num(c: str, to: str) -> Column:
    return F.col(c).try_cast(to)


# --- profiles -----------------------------------------------------------------

def _profile_envelopes(landing: DataFrame) -> DataFrame:
    p = with_parsed(landing, "payload", schemas.PROFILE_ENVELOPE, "_e_",
                    keep=[*LINEAGE, "http_status", "payload"])
    return p.withColumn("_counted", (F.col("http_status") == 200) & F.col("_e_ok")
                        & is_object_text(F.col("_e_results")))


def flatten_profiles(landing: DataFrame) -> DataFrame:
    """One bronze company row per counted profile response.

    Counted: HTTP 200, the payload is a JSON object and its ``results`` is an
    object. ``market_cap`` 0 becomes null; a missing ``list_date`` or
    ``sic_code`` becomes ''; a missing ``active`` flag means active.
    """
    counted = _profile_envelopes(landing).filter("_counted")
    r = with_parsed(counted, "_e_results", schemas.PROFILE_RESULTS, "_r_",
                    keep=[*LINEAGE, "_e_results"])
    cap = _num("_r_market_cap", "double")
    return r.select(
        *LINEAGE,
        F.col("_r_name").alias("name"),
        F.col("_r_primary_exchange").alias("exchange"),
        F.when(cap != 0, cap).alias("market_cap"),
        F.col("_r_description").alias("description"),
        F.col("_r_homepage_url").alias("homepage_url"),
        _num("_r_total_employees", "bigint").alias("total_employees"),
        F.coalesce("_r_list_date", F.lit("")).alias("list_date"),
        F.coalesce("_r_sic_code", F.lit("")).alias("sic_code"),
        F.col("_r_sic_description").alias("sic_description"),
        F.col("_r_locale").alias("locale"),
        F.col("_r_currency_name").alias("currency_name"),
        F.coalesce(_num("_r_active", "boolean"), F.lit(True)).alias("active"),
        F.col("_r_type").alias("type"),
        F.col("_e_results").alias("raw_json"),
    )


# --- bars ---------------------------------------------------------------------

def _bar_envelopes(landing: DataFrame) -> DataFrame:
    return with_parsed(landing, "payload", schemas.BAR_ENVELOPE, "_e_",
                       keep=[*LINEAGE, "http_status", "payload"])


def flatten_bars(landing: DataFrame) -> DataFrame:
    """One bronze price row per element of a counted bar response's ``results``.

    Counted: HTTP 200, the payload is a JSON object and ``results`` a non-empty
    array (an empty one yields nothing). ``snapshot_date`` is the run date, not
    the bar's own time. Zero is kept.
    """
    counted = _bar_envelopes(landing).filter(
        (F.col("http_status") == 200) & F.col("_e_ok") & is_array_text(F.col("_e_results")))
    bars = counted.select(*LINEAGE, F.explode(F.from_json("_e_results", _ARRAY_OF_TEXT))
                          .alias("raw_json"))
    b = with_parsed(bars, "raw_json", schemas.BAR_RESULT, "_b_", keep=[*LINEAGE, "raw_json"])
    return b.select(
        "batch_id", "run_date", F.col("run_date").alias("snapshot_date"), "ingested_at", "ticker",
        _num("_b_o", "double").alias("open"), _num("_b_h", "double").alias("high"),
        _num("_b_l", "double").alias("low"), _num("_b_c", "double").alias("close"),
        _num("_b_v", "double").alias("volume"), _num("_b_vw", "double").alias("vwap"),
        _num("_b_n", "bigint").alias("transactions"), _num("_b_t", "bigint").alias("timestamp_ms"),
        "raw_json",
    )


# --- news ---------------------------------------------------------------------

def _news_articles(landing: DataFrame) -> DataFrame:
    return with_parsed(landing, "article", schemas.NEWS_ARTICLE, "_a_",
                       keep=[*LINEAGE, "article"])


def flatten_news(landing: DataFrame) -> DataFrame:
    """One bronze news row per delivered article that parses as a JSON object.

    ``sentiment`` is the first insight's, whichever ticker it concerns;
    ``keywords`` is kept as JSON text, '[]' when absent.
    """
    a = _news_articles(landing).filter("_a_ok")
    return a.select(
        *LINEAGE,
        F.col("_a_id").alias("article_id"),
        F.col("_a_title").alias("title"),
        F.col("_a_author").alias("author"),
        F.col("_a_published_utc").alias("published_utc"),
        F.col("_a_article_url").alias("article_url"),
        F.col("_a_description").alias("description"),
        F.coalesce("_a_keywords", F.lit("[]")).alias("keywords"),
        F.get_json_object("_a_publisher", "$.name").alias("publisher_name"),
        F.get_json_object("_a_insights", "$[0].sentiment").alias("sentiment"),
        F.col("article").alias("raw_json"),
    )


# --- quarantine ---------------------------------------------------------------

def rejected_responses(profiles: DataFrame, bars: DataFrame, news: DataFrame) -> DataFrame:
    """Landing rows that yield no bronze row, with the first reason that applies.

    Reasons, in order: 'http_status', 'null_payload', 'malformed_json',
    'no_results'. Duplicate landing rows stay duplicated.
    """
    def reason(results_ok: Column) -> Column:
        return (F.when(F.col("http_status") != 200, "http_status")
                .when(F.col("payload").isNull(), "null_payload")
                .when(~F.col("_e_ok"), "malformed_json")
                .when(~results_ok, "no_results"))

    cols = ["batch_id", "ticker", "ingested_at", "http_status"]
    p = _profile_envelopes(profiles)
    p = p.select(F.lit("profiles").alias("feed"), *cols,
                 reason(is_object_text(F.col("_e_results"))).alias("reason"))
    b = _bar_envelopes(bars)
    non_empty = F.coalesce(F.size(F.from_json("_e_results", _ARRAY_OF_TEXT)) > 0, F.lit(False))
    b = b.select(F.lit("bars").alias("feed"), *cols,
                 reason(is_array_text(F.col("_e_results")) & non_empty).alias("reason"))
    n = _news_articles(news)
    n = n.select(F.lit("news").alias("feed"), "batch_id", "ticker", "ingested_at",
                 F.lit(None).cast("int").alias("http_status"),
                 F.when(F.col("article").isNull(), "null_payload")
                 .when(~F.col("_a_ok"), "malformed_json").alias("reason"))
    return p.unionByName(b).unionByName(n).filter(F.col("reason").isNotNull())


# --- within-batch deduplication ------------------------------------------------

def dedupe_bars_within_batch(bars: DataFrame) -> DataFrame:
    """One bar per (batch, ticker, snapshot_date): the greatest ``timestamp_ms``, nulls last."""
    w = Window.partitionBy("batch_id", "ticker", "snapshot_date").orderBy(
        F.col("timestamp_ms").desc_nulls_last(), F.col("ingested_at").desc(),
        F.col("raw_json").desc_nulls_last())
    return bars.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
