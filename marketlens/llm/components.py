"""Connected components of a large graph, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.staging import stage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the least node around it."""
    around = edges.union(edges.select("b", "a")).toDF("node", "near") if large else edges.toDF("near", "node")
    least = around.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    linked = around.join(least, "node")
    if large:
        linked = linked.where(F.col("near") > F.col("node")).select(F.col("least").alias("a"), F.col("near").alias("b"))
    else:
        linked = linked.select("least", "near").union(least.select("least", "node")).toDF("a", "b")
    return linked.where("a < b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's least node) for all nodes of ``edges``.

    ``edges`` has two columns of one orderable type. Stars are drawn together in turn around
    the least of all and of the smaller neighbours, until nothing changes; the number of
    rounds grows with the logarithm of the longest path, and no node's neighbours are gathered.
    """
    edges = stage(edges.toDF("a", "b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .where("a < b").distinct(), "edges")
    print_of = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    seen = print_of(edges)
    while True:
        edges = stage(_star(_star(edges, large=True), large=False), "edges")
        now = print_of(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        edges.select("a", "a").distinct())
