"""The ticker registry: which tickers the feeds fetch, by sector."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from marketlens.context import RunContext
from marketlens.functions.columns import ts_lit

REGISTRY_COLUMNS = ["ticker", "name", "sector", "active", "added_at", "notes"]


def seed_registry(entries: DataFrame, ctx: RunContext) -> DataFrame:
    """Registry rows for a list of entries, stamped with the load time; text kept as given."""
    return entries.select("ticker", "name", "sector", "active",
                          ts_lit(ctx.now).alias("added_at"), "notes")


@dataclass(frozen=True)
class ActiveChange:
    """Switch ``active`` to ``flag`` for one sector or one ticker (exact text match)."""

    flag: bool
    sector: str | None = None
    ticker: str | None = None


def set_active(registry: DataFrame, changes: Sequence[ActiveChange]) -> DataFrame:
    """Apply switches in order; only ``active`` changes. Idempotent."""
    active = F.col("active")
    for ch in changes:
        if (ch.sector is None) == (ch.ticker is None):
            raise ValueError("a change names exactly one of sector or ticker")
        match = (F.col("sector") == ch.sector) if ch.sector is not None \
            else (F.col("ticker") == ch.ticker)
        active = F.when(F.coalesce(match, F.lit(False)), F.lit(ch.flag)).otherwise(active)
    return registry.select("ticker", "name", "sector", active.alias("active"), "added_at",
                           "notes")


def active_universe(registry: DataFrame, active: bool = True) -> DataFrame:
    """Tickers whose ``active`` equals the flag, by sector (nulls first) then ticker."""
    return (registry.filter(F.col("active") == F.lit(active))
            .select("ticker", "name", "sector")
            .orderBy(F.col("sector").asc_nulls_first(), F.col("ticker").asc()))
