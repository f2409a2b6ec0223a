"""Ranking over a whole table without moving it into one partition.

``rank() over (order by v desc)`` with no partition runs in a single task.
``global_rank`` computes the same value -- 1 + the number of rows with a
greater value, ties sharing a rank, nulls after all others -- as:

1. rows per distinct value (partial, then final aggregation);
2. cut values that split the distinct values into slices of about equal size. They
   are computed once and then fixed, so a value's slice never depends on a rerun;
3. each slice's row total, prefix-summed over the slices (one row per slice);
4. within a slice, a running sum of the counts before each value.

Only one row per distinct value is shuffled twice; the original rows meet the
result in one equi-join on the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def global_rank(df: DataFrame, value: str, alias: str, descending: bool = True,
                slices: int | None = None) -> DataFrame:
    """``df`` with ``alias``: the SQL ``rank()`` of ``value`` over the whole table.

    Descending by default; nulls always rank after every non-null value.
    """
    n_slices = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    cuts = counts.agg(F.percentile_approx(value, [i / n_slices for i in range(1, n_slices)] or [0.5])).first()[0]
    cuts = sorted(set(cuts or []))
    ahead = (lambda cut: cut >= F.col(value)) if descending else (lambda cut: cut < F.col(value))
    ranged = counts.withColumn("_slice", F.when(F.col(value).isNull(), len(cuts) + 1).otherwise(
        F.size(F.filter(F.lit(cuts), ahead)) if cuts else F.lit(0)))
    within = Window.partitionBy("_slice").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    totals = ranged.groupBy("_slice").agg(F.sum("_n").alias("_total"))
    # One row per slice (bounded by the slice count): a global window and a broadcast are safe.
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_total").over(
            Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranks = (ranged.join(F.broadcast(offsets.select("_slice", "_offset")), "_slice")
             .select(value, (F.col("_offset") + F.col("_before") + 1).cast("int").alias(alias)))
    return df.join(ranks, df[value].eqNullSafe(ranks[value]), "left").drop(ranks[value])
