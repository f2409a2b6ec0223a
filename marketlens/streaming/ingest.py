"""Streaming ingestion: landed feed files merged into bronze as they arrive.

Each job reads a folder of landed Parquet files as a stream with the declared
landing schema, and merges every micro-batch into a ``TableStore`` table from
``foreachBatch``. Progress lives in the stream's checkpoint, and every merge is
idempotent (insert-if-absent, or newest-wins upsert), so a micro-batch
processed twice -- after a crash between the merge and the checkpoint commit --
changes nothing.

``availableNow`` runs consume everything landed so far in bounded micro-batches
and stop; scheduling such a run after each landing gives exactly-once results
with no long-running query to babysit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas
from marketlens.operators import ingest
from marketlens.operators.merge import insert_if_absent, touched_slice, upsert
from marketlens.plans.layers import NEWS_KEYS, NEWS_ORDER, PRICE_KEYS, PRICE_ORDER
from marketlens.sources.tables import TableStore

BRONZE_NEWS = "bronze_news"
BRONZE_PRICES = "bronze_prices"


def _run(stream: DataFrame, handler, checkpoint: str, max_files: int | None) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _source(spark: SparkSession, landing_dir: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def merge_news_batch(store: TableStore, batch: DataFrame) -> None:
    """Flatten one micro-batch of deliveries and insert unseen (article_id, ticker) pairs."""
    flat = ingest.flatten_news(batch)
    target = store.read(BRONZE_NEWS, schema=schemas.BRONZE_NEWS)
    store.append(BRONZE_NEWS, insert_if_absent(target, flat, NEWS_KEYS, NEWS_ORDER))


def stream_news(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str,
                max_files: int | None = 1) -> DataFrame:
    """Consume every news delivery file landed so far into bronze news; returns bronze news."""
    _run(_source(spark, landing_dir, schemas.NEWS_DELIVERIES, max_files),
         lambda df, _epoch: merge_news_batch(store, df), checkpoint, max_files)
    return store.read(BRONZE_NEWS, schema=schemas.BRONZE_NEWS)


def merge_bar_batch(store: TableStore, batch: DataFrame) -> None:
    """Flatten one micro-batch of bar responses and upsert it: the newest ingestion wins.

    Because the winner is chosen by ingestion time, not arrival, a late
    re-delivery of an old run date replaces that date's row, and replaying a
    micro-batch changes nothing. Only the snapshot dates the micro-batch touches
    are read and rewritten.
    """
    flat = ingest.dedupe_bars_within_batch(ingest.flatten_bars(batch))
    target = store.read_partitioned(BRONZE_PRICES, schemas.BRONZE_PRICES)
    merged = upsert(touched_slice(target, flat, "snapshot_date"), flat, PRICE_KEYS, PRICE_ORDER)
    store.replace_partitions(BRONZE_PRICES, merged, "snapshot_date")


def stream_bars(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str,
                max_files: int | None = 1) -> DataFrame:
    """Consume every bar response file landed so far into bronze prices; returns bronze prices."""
    _run(_source(spark, landing_dir, schemas.BAR_RESPONSES, max_files),
         lambda df, _epoch: merge_bar_batch(store, df), checkpoint, max_files)
    return store.read_partitioned(BRONZE_PRICES, schemas.BRONZE_PRICES)
