"""Table versions across daily batches, computed for all batches in one pass.

Each daily run merges one batch and overwrites silver and gold, so "the table
after batch v" is a version. Rebuilding every version separately costs one full
job per batch. Instead, every layer is expressed as *validity intervals*: the
row that holds a key from version ``valid_from`` up to (not including)
``valid_to`` (null: still current). A version is then a filter, a change feed a
comparison of consecutive intervals, and per-version counts a sweep over
interval starts and ends -- all windows partitioned by the table key, so the
work is linear in the landed rows and spreads over the key space.

Batch order: by each batch's least ``ingested_at``, then batch id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlens.operators.merge import order_columns


def batch_order(*landings: DataFrame) -> DataFrame:
    """One row per batch: ``version`` (1..B in arrival order), run date, first and last ingestion.

    The grouping runs partial-then-final over the landings; the numbering window
    sees one row per batch.
    """
    rows = None
    for df in landings:
        part = df.select("batch_id", "run_date", "ingested_at")
        rows = part if rows is None else rows.unionByName(part)
    per_batch = rows.groupBy("batch_id").agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.max("run_date").alias("run_date"))
    w = Window.orderBy("first_ingested_at", "batch_id")
    return per_batch.withColumn("version", F.row_number().over(w).cast("long"))


def with_version(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Attach each row's batch version. The batch table has one row per run, so it is broadcast."""
    return rows.join(F.broadcast(batches.select("batch_id", "version")), "batch_id", "inner")


def intervals(cands: DataFrame, keys: Sequence[str], best: Sequence[Column],
              version: str = "version") -> DataFrame:
    """Validity intervals of the winning row per key as batches arrive.

    ``cands`` holds every candidate row with the version it arrives in. At version
    ``v`` the key's row is the best under ``best`` among candidates with version
    ``<= v``. A candidate starts an interval when it beats every earlier one; the
    interval ends where the next one starts. Returns the starting rows with
    ``valid_from`` and ``valid_to`` (exclusive; null while still current).
    """
    by_best = Window.partitionBy(*keys).orderBy(*order_columns(best))
    arrival = Window.partitionBy(*keys).orderBy(F.col(version), F.col("_r"))
    before = arrival.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (cands.withColumn("_r", F.row_number().over(by_best))
              .withColumn("_prev_best", F.min("_r").over(before)))
    starts = ranked.filter(F.col("_prev_best").isNull() | (F.col("_r") < F.col("_prev_best")))
    nxt = Window.partitionBy(*keys).orderBy(F.col(version))
    return (starts.withColumn("valid_to", F.lead(version).over(nxt))
            .withColumnRenamed(version, "valid_from")
            .drop("_r", "_prev_best"))


def as_of(history: DataFrame, version: int) -> DataFrame:
    """The rows current at ``version``."""
    v = F.lit(version)
    return (history.filter((F.col("valid_from") <= v)
                           & (F.col("valid_to").isNull() | (F.col("valid_to") > v)))
            .drop("valid_from", "valid_to"))


def live_counts(history: DataFrame, last_version: int, alias: str,
                where: Column | None = None) -> DataFrame:
    """Rows current at each version 1..last, by a sweep over interval starts and ends."""
    h = history if where is None else history.filter(where)
    deltas = (h.select(F.col("valid_from").alias("version"), F.lit(1).alias("d"))
              .unionByName(h.filter(F.col("valid_to").isNotNull())
                           .select(F.col("valid_to").alias("version"), F.lit(-1).alias("d")))
              .groupBy("version").agg(F.sum("d").alias("d")))
    return cumulative_counts(deltas, last_version, alias)


def first_seen_counts(rows: DataFrame, keys: Sequence[str], last_version: int,
                      alias: str) -> DataFrame:
    """Distinct keys (nulls equal) seen at or before each version 1..last."""
    firsts = rows.groupBy(*keys).agg(F.min("version").alias("version"))
    deltas = firsts.groupBy("version").agg(F.count(F.lit(1)).alias("d"))
    return cumulative_counts(deltas, last_version, alias)


def cumulative_counts(deltas: DataFrame, last_version: int, alias: str) -> DataFrame:
    spark = deltas.sparkSession
    grid = spark.range(1, last_version + 1).select(F.col("id").alias("version"))
    w = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # ``grid`` has one row per batch version: the global window is bounded by it.
    return (grid.join(deltas, "version", "left")
            .select("version", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("long").alias(alias)))


def explode_versions(history: DataFrame, last_version: int) -> DataFrame:
    """One row per (interval row, version it is current at).

    Use only where each version's table is bounded by the universe (one row per
    ticker or sector), so the result stays linear in the data.
    """
    end = F.coalesce(F.col("valid_to") - 1, F.lit(last_version))
    return history.withColumn("version", F.explode(F.sequence(F.col("valid_from"), end)))
