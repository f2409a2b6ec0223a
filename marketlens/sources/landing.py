"""Readers for the landed feeds and assistant logs, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas
from marketlens.session import configure


def read_landing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed table (``<data_dir>/<name>.parquet``) with its declared schema.

    Column pruning and filters still reach the Parquet scan: callers select only
    what they use, and Catalyst pushes predicates such as ``batch_id = ...`` down.
    """
    schema = schemas.LANDINGS[name]
    configure(spark)
    return spark.read.schema(schema).parquet(os.path.join(data_dir, f"{name}.parquet"))


FEEDS = ("profile_responses", "bar_responses", "news_deliveries")


class Landing:
    """The landed inputs of one data folder, read lazily by name.

    ``feed_filter`` restricts the three feed landings (e.g. to the batches of
    the first runs); the other tables are read whole.
    """

    def __init__(self, spark: SparkSession, data_dir: str, feed_filter=None):
        self.spark = spark
        self.data_dir = data_dir
        self.feed_filter = feed_filter

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.LANDINGS:
            df = read_landing(self.spark, self.data_dir, name)
            if self.feed_filter is not None and name in FEEDS:
                df = self.feed_filter(df)
            return df
        raise AttributeError(name)
