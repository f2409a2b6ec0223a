"""Turns of conversations in order, however long a conversation is."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.staging import stage


def in_slices(turns: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """``turns`` stored with the number of their ``slice``, a range of the whole table by key and order.

    A very long conversation covers several slices, so no task has to hold all of it.
    """
    return stage(turns.repartitionByRange(key, *order).withColumn("slice", F.spark_partition_id()), "sliced-turns")


def running(sliced: DataFrame, key: str, order: Sequence[str], values: dict[str, Column],
            total: Callable[[Column], Column] = F.sum,
            add: Callable[[Column, Column], Column] = Column.__add__) -> DataFrame:
    """Add to each turn the total of each of ``values`` over its conversation up to itself.

    Totals are formed within each slice; one row for each slice of a conversation then
    carries them on to the next. ``add`` joins two results of ``total``.
    """
    here = Window.partitionBy("slice", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sliced.groupBy("slice", key).agg(*(total(value).alias(name) for name, value in values.items())).select(
        "slice", key, *(total(F.col(name)).over(earlier).alias(f"_{name}") for name in values))
    local = sliced.withColumns({name: total(value).over(here) for name, value in values.items()})
    return local.join(before, ["slice", key]).withColumns({
        name: add(F.col(name), F.coalesce(f"_{name}", F.lit(0))) for name in values}).drop(*(f"_{name}" for name in values))
