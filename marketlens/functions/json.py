"""Single-pass JSON parsing of landed payloads.

A payload is parsed once per row into a struct of text fields. The parse sits
inside a generator (``inline``), so filters on the parsed fields cannot be pushed
below it and re-evaluate it: the document is read exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.schemas import CORRUPT, text_fields

_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def parse_text_fields(text: Column, names: Sequence[str]) -> Column:
    """``from_json`` of ``text`` into string fields plus the corrupt-record column."""
    return F.from_json(text, text_fields(names), _OPTIONS)


def with_parsed(df: DataFrame, text: str, names: Sequence[str], prefix: str,
                keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``<prefix><field>`` for each field and ``<prefix>ok``.

    ``<prefix>ok`` is true when the text is a JSON object. Null text gives a row
    with ``ok`` false, so no landing row is lost. The parse result is exploded
    as one struct, so each document is parsed exactly once.
    """
    parsed = parse_text_fields(F.col(text), names)
    exploded = df.select(*keep, F.col(text).alias("_text"),
                         F.inline_outer(F.array(parsed)))
    ok = (F.col("_text").isNotNull() & F.col(CORRUPT).isNull()
          & F.coalesce(F.ltrim("_text").startswith("{"), F.lit(False)))
    return exploded.select(*keep, *[F.col(n).alias(f"{prefix}{n}") for n in names],
                           ok.alias(f"{prefix}ok"))


def is_object_text(c: Column) -> Column:
    """True when a nested value read as text is a JSON object."""
    return F.coalesce(F.ltrim(c).startswith("{"), F.lit(False))


def is_array_text(c: Column) -> Column:
    return F.coalesce(F.ltrim(c).startswith("["), F.lit(False))
