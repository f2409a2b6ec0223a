"""Streaming watchlists: add and remove calls applied as they are logged.

Adds are stored insert-if-absent by call id (a retried call lands once), remove
calls likewise by call id. The current watchlists are the adds that no later
matching remove deletes -- a rule that does not depend on the order micro-batches
arrive in, so restarts and replays cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens import schemas
from marketlens.operators import records
from marketlens.operators.merge import insert_if_absent
from marketlens.sources.tables import TableStore

ADDS = "watchlist_adds"
REMOVES = "watchlist_removes"
WATCHLISTS = "watchlists"


def apply_watchlist_batch(store: TableStore, calls: DataFrame) -> None:
    """Store one micro-batch of calls and refresh the watchlists table."""
    adds = records.watchlist_adds(calls)
    removes = (calls.filter(F.col("tool") == "remove_from_watchlist")
               .dropDuplicates(["call_id"])
               .select("call_id", "user_email", F.upper("ticker").alias("ticker"),
                       F.col("watchlist_name").alias("name"),
                       F.struct("called_at", "call_id").alias("_order")))
    if store.exists(ADDS):
        adds = insert_if_absent(store.read(ADDS), adds, ["id"], [F.col("added_at")])
    store.append(ADDS, adds)
    if store.exists(REMOVES):
        removes = insert_if_absent(store.read(REMOVES), removes, ["call_id"], [F.col("_order")])
    store.append(REMOVES, removes)
    current = records.apply_removes(store.read(ADDS), store.read(REMOVES))
    store.overwrite(WATCHLISTS, current.select("id", "user_email", "watchlist", "ticker",
                                               "added_at"))


def stream_watchlists(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str,
                      max_files: int | None = 1) -> DataFrame:
    """Consume every tool-call file landed so far; returns the current watchlists."""
    reader = spark.readStream.schema(schemas.TOOL_CALLS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(landing_dir).filter(
        F.col("tool").isin("add_to_watchlist", "remove_from_watchlist"))
    (stream.writeStream
     .foreachBatch(lambda df, _epoch: apply_watchlist_batch(store, df))
     .option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return store.read(WATCHLISTS, schema=schemas.WATCHLISTS)
