"""Registry jobs: reload the ticker list, switch tickers on or off, list the feed universe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas
from marketlens.context import RunContext
from marketlens.operators import registry
from marketlens.operators.registry import ActiveChange
from marketlens.session import new_work_dir
from marketlens.sources.landing import read_landing
from marketlens.sources.tables import TableStore

REGISTRY = "ticker_registry"

# The switch the operations job applies: utilities off, then the flagship ticker on.
DEFAULT_CHANGES = (ActiveChange(flag=False, sector="Utilities"),
                   ActiveChange(flag=True, ticker="ZQQQ"))


def seed_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored registry with the landed entry list, stamped with the load time.

    Loading twice leaves one row per entry: the previous registry is replaced as a
    whole (delete all, then append, as one new version).
    """
    entries = read_landing(spark, data_dir, REGISTRY)
    store = TableStore(spark, new_work_dir(spark, "registry"))
    ctx = RunContext(run_date=None)
    store.overwrite(REGISTRY, registry.seed_registry(entries, ctx))
    return store.read(REGISTRY, schema=schemas.TICKER_REGISTRY)


def set_active(spark: SparkSession, data_dir: str,
               changes: tuple[ActiveChange, ...] = DEFAULT_CHANGES) -> DataFrame:
    """Switch tickers on or off and replace the stored registry with the result."""
    store = TableStore(spark, new_work_dir(spark, "registry"))
    store.overwrite(REGISTRY, read_landing(spark, data_dir, REGISTRY))
    store.overwrite(REGISTRY, registry.set_active(store.read(REGISTRY), changes))
    return store.read(REGISTRY, schema=schemas.TICKER_REGISTRY)


def active_universe(spark: SparkSession, data_dir: str, active: bool = True) -> DataFrame:
    """The tickers the feeds fetch: active registry rows by sector and ticker."""
    return registry.active_universe(read_landing(spark, data_dir, REGISTRY), active)
