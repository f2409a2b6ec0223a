"""Keyed merges without a transactional table format.

Every merge is expressed as joins and windows, so Spark shuffles each side once
on the key and nothing passes through the driver:

* ``latest_per_key`` / ``earliest_per_key`` -- keep one row per key by a total order
* ``upsert``            -- last writer wins by an ordering column; replay-safe
* ``insert_if_absent``  -- new keys only, so first-seen lineage survives
* ``evolve_schema``     -- add columns that appear in later batches
* ``merge_metrics``     -- source / matched / inserted counts of ordered merges
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def order_columns(order: Sequence[Column | str]) -> list[Column]:
    """Order terms as columns; a string is ``"column [asc|desc|desc_nulls_last|...]"``."""
    out = []
    for o in order:
        if isinstance(o, str):
            name, *how = o.split()
            out.append(getattr(F.col(name), how[0] if how else "asc")())
        else:
            out.append(o)
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first row under ``order`` (give descending columns for newest).

    Keys group null-safely (null equals null). The ``row_number() == 1`` filter is
    planned as a window group limit before and after the shuffle, so only the
    winning rows per partition cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order_columns(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
           order: Sequence[Column | str]) -> DataFrame:
    """Merge ``batch`` into ``target``: per key, the newest row under ``order`` wins.

    Within the batch, duplicates collapse by the same order. Because the winner is
    chosen by the ordering columns (e.g. ingestion time, then batch id) rather than
    by arrival, replaying a batch or merging a stale re-delivery changes nothing,
    and merges commute. Schemas are aligned by name; columns new in the batch are
    added to the target as nulls.
    """
    merged = evolve_schema(target, batch)
    return latest_per_key(merged, keys, order)


def touched_slice(target: DataFrame, batch: DataFrame, by: str) -> DataFrame:
    """The rows of ``target`` in the ``by`` partitions the batch touches.

    A semi-join on the partition column: on a table partitioned by ``by``,
    dynamic partition pruning limits the scan to those partitions.
    """
    return target.join(batch.select(by).distinct(), by, "left_semi")


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                     order: Sequence[Column | str]) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``target`` (null-safe), one per key.

    Within the batch the first row under ``order`` (e.g. earliest delivery) is kept.
    The result is what to append; existing rows are never touched.
    """
    first = latest_per_key(batch, keys, order)
    cond = None
    for k in keys:
        c = first[k].eqNullSafe(target[k])
        cond = c if cond is None else cond & c
    return first.join(target.select(*keys), cond, "left_anti")


def evolve_schema(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Union by name; columns only one side has are null on the other."""
    return target.unionByName(batch, allowMissingColumns=True)


def keep_earliest(df: DataFrame, keys: Sequence[str], ts: str = "ingested_at") -> DataFrame:
    """Collapse a duplicate backlog: per key (nulls equal), the earliest ingestion."""
    return latest_per_key(df, keys, [F.col(ts).asc()])


def merge_metrics(batches: DataFrame, keys: Sequence[str], version: str = "version") -> DataFrame:
    """Counts of merging deduplicated batches in ``version`` order.

    ``batches`` holds every batch's deduplicated source rows with its merge order.
    A source row is matched when an earlier batch already carried its key, which
    one window per key answers for all batches at once: the key's first
    appearance is the insert, every later one a match.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version))
    flagged = batches.withColumn("_first", F.row_number().over(w) == 1)
    return (flagged.groupBy("batch_id", version)
            .agg(F.count(F.lit(1)).alias("source_rows"),
                 F.count_if(~F.col("_first")).alias("matched_rows"),
                 F.count_if(F.col("_first")).alias("inserted_rows")))


def dedupe_counts(rows: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per group ``by``: rows in, distinct keys kept (nulls equal), rows dropped."""
    per_key = rows.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("_n"))
    return (per_key.groupBy(*by)
            .agg(F.sum("_n").alias("rows_in"), F.count(F.lit(1)).alias("rows_kept"))
            .withColumn("rows_dropped", F.col("rows_in") - F.col("rows_kept")))


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct keys without a null part, and rows whose key has a null part."""
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys"),
        F.count_if(has_null).alias("null_keys"))
