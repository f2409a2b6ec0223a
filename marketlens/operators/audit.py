"""Data audits: row and key counts, duplicates, batch lineage and write activity.

Every audit is an aggregate per table, computed on the executors (partial,
then final) and unioned; only the small per-table results leave Spark.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, functions as F

from marketlens.operators.merge import key_counts


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(tables: Mapping[str, DataFrame], last_batch: DataFrame,
                 bronze: Sequence[str]) -> DataFrame:
    """Rows per table, and for bronze tables the rows written by the last batch.

    ``last_batch`` is a one-row DataFrame holding ``batch_id``.
    """
    parts = []
    lb = last_batch.select(F.col("batch_id").alias("_last"))
    for name, df in tables.items():
        if name in bronze:
            agg = (df.select("batch_id").join(F.broadcast(lb), how="left",
                                               on=F.col("batch_id") == F.col("_last"))
                   .agg(F.count(F.lit(1)).alias("row_count"),
                        F.count_if(F.col("_last").isNotNull()).alias("rows_last_batch")))
        else:
            agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                         F.lit(None).cast("long").alias("rows_last_batch"))
        parts.append(agg.select(F.lit(name).alias("table_name"), "row_count", "rows_last_batch"))
    return _union(parts)


def key_cardinality(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Rows against distinct keys (no null part) and rows with a null key part, per table."""
    return _union([key_counts(df, keys).select(F.lit(name).alias("table_name"), "row_count",
                                               "distinct_keys", "null_keys")
                   for name, (df, keys) in tables.items()])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys present more than once (nulls as values), most copies first."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .orderBy(F.col("copies").desc(), *keys))


def batch_lineage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and batch: earliest run date and surviving rows."""
    return _union([df.groupBy("batch_id").agg(F.min("run_date").alias("first_run_date"),
                                              F.count(F.lit(1)).alias("surviving_rows"))
                   .select(F.lit(name).alias("table_name"), "batch_id", "first_run_date",
                           "surviving_rows")
                   for name, df in tables.items()])


def recent_writes(tables: Mapping[str, tuple[DataFrame, str]], n: int = 10,
                  preview_chars: int = 200) -> DataFrame:
    """The ``n`` newest rows of each user table (ties: greater id), with a report preview."""
    parts = []
    for name, (df, ts) in tables.items():
        preview = (F.substring("report_text", 1, preview_chars) if "report_text" in df.columns
                   else F.lit(None).cast("string"))
        parts.append(df.select(F.lit(name).alias("table_name"), "id", "user_email", "ticker",
                               F.col(ts).alias("written_at"), preview.alias("preview")))
    allrows = _union(parts)
    w = Window.partitionBy("table_name").orderBy(F.col("written_at").desc(), F.col("id").desc())
    return (allrows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
            .drop("_rn"))


def write_activity(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Row count and last write time per user table; an empty table gives 0 and null."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"), F.max(ts).alias("last_write"))
                   .select(F.lit(name).alias("table_name"), "row_count", "last_write")
                   for name, (df, ts) in tables.items()])


def feed_coverage(landed: Mapping[str, DataFrame], rejected: DataFrame,
                  active: DataFrame) -> DataFrame:
    """Per feed and batch: landed, counted and rejected rows, and active tickers not delivered.

    ``landed`` maps a feed name to its landing rows (``batch_id``, ``run_date``,
    ``ticker``); ``rejected`` holds the quarantined rows with their ``feed``;
    ``active`` lists the tickers the feeds should fetch. A ticker counts as
    delivered when the batch landed any row for it, whatever its status.
    """
    n_active = active.select("ticker").distinct().count()
    wanted = active.select("ticker").distinct()
    parts = []
    for feed, rows in landed.items():
        landed_n = rows.groupBy("batch_id").agg(
            F.min("run_date").alias("run_date"), F.count(F.lit(1)).alias("landed_rows"),
            F.count_distinct("ticker").alias("tickers_requested"))
        rejected_n = (rejected.filter(F.col("feed") == feed).groupBy("batch_id")
                      .agg(F.count(F.lit(1)).alias("_rejected")))
        delivered = (rows.select("batch_id", "ticker").distinct()
                     .join(wanted, "ticker", "left_semi")
                     .groupBy("batch_id").agg(F.count(F.lit(1)).alias("_active_delivered")))
        bad = F.coalesce("_rejected", F.lit(0))
        parts.append(
            landed_n.join(rejected_n, "batch_id", "left").join(delivered, "batch_id", "left")
            .select(F.lit(feed).alias("feed"), "batch_id", "run_date", "landed_rows",
                    (F.col("landed_rows") - bad).alias("counted_rows"),
                    bad.alias("rejected_rows"), "tickers_requested",
                    (F.lit(n_active) - F.coalesce("_active_delivered", F.lit(0)))
                    .alias("active_missing")))
    return _union(parts)


def stale_profiles(prices: DataFrame, companies: DataFrame, run_dates: DataFrame,
                   max_runs_behind: int = 5) -> DataFrame:
    """Per ticker with bars: how many runs its newest profile lags its newest bar.

    ``run_dates`` holds every run date once; numbering them in order (one row per
    run, so a bounded window) turns "runs between two dates" into a difference
    of two looked-up ordinals -- equi-joins, no range join. A ticker without any
    profile is stale with an unknown lag.
    """
    ordinals = run_dates.select("run_date").distinct().withColumn(
        "_ord", F.row_number().over(Window.orderBy("run_date")))
    bar = prices.groupBy("ticker").agg(F.max("snapshot_date").alias("latest_bar_date"))
    prof = companies.groupBy("ticker").agg(F.max("run_date").alias("latest_profile_date"))
    # One row per run date: bounded by the number of runs, safe to broadcast.
    o_bar = F.broadcast(ordinals.select(F.col("run_date").alias("latest_bar_date"),
                                        F.col("_ord").alias("_bar_ord")))
    o_prof = F.broadcast(ordinals.select(F.col("run_date").alias("latest_profile_date"),
                                         F.col("_ord").alias("_prof_ord")))
    joined = (bar.join(prof, "ticker", "left")
              .join(o_bar, "latest_bar_date", "left")
              .join(o_prof, "latest_profile_date", "left"))
    behind = (F.col("_bar_ord") - F.col("_prof_ord")).cast("int")
    return joined.select("ticker", "latest_profile_date", "latest_bar_date",
                         behind.alias("runs_behind"),
                         F.coalesce(behind > max_runs_behind, F.lit(True)).alias("stale"))


def feed_latency(landed: dict[str, DataFrame], landing_time: str = "21:30:00") -> DataFrame:
    """Per feed and run, minutes from the scheduled landing (UTC) to the last row ingested.

    A repeat of an earlier run is measured from that run's schedule, so it shows its delay in
    full. A feed that finished early has a negative latency.
    """
    rows = None
    for feed, landing in landed.items():
        part = landing.select(F.lit(feed).alias("feed"), "batch_id", "run_date", "ingested_at")
        rows = part if rows is None else rows.unionByName(part)
    scheduled = F.to_timestamp(F.concat_ws(" ", F.col("run_date").cast("string"), F.lit(landing_time)))
    late = F.unix_micros("last_ingested_at") - F.unix_micros("scheduled_at")
    return (rows.groupBy("feed", "batch_id", "run_date").agg(F.max("ingested_at").alias("last_ingested_at"))
            .select("feed", "batch_id", "run_date", scheduled.alias("scheduled_at"), "last_ingested_at")
            .withColumn("latency_minutes", late / 60e6))
