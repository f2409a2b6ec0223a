"""Column expressions shared by the operators; all stay inside Spark's codegen."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, scale: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the decimal value)."""
    return F.round(col(c), scale)


def mean_of_units(total: Column, n: Column, scale: int) -> Column:
    """``total / n`` rounded half away from zero to ``scale`` places, from integers.

    ``total`` is a sum of values expressed in units of ``10**-scale`` (a long) and
    ``n`` a count. ``sign(total) * ((2|total| + n) div 2n)`` is exact integer
    arithmetic, so the rounding never depends on floating-point error. Null when
    ``n`` is 0.
    """
    num = F.abs(total) * 2 + n
    den = n * 2
    q = (num - F.pmod(num, den)) / den
    return F.when(n > 0, F.signum(total) * q / F.lit(10 ** scale) + F.lit(0.0))


def units(c: str | Column, scale: int) -> Column:
    """A value rounded to ``scale`` places, as a whole number of ``10**-scale`` units."""
    return F.round(col(c) * F.lit(10 ** scale)).cast("long")


def exact_mean(c: str | Column, scale: int) -> Column:
    """Mean (skipping nulls) of values already rounded to ``scale`` places, exactly rounded.

    Summing doubles can land a hair off a rounding boundary (x.xxxx5); summing
    integer units cannot.
    """
    return mean_of_units(F.sum(units(c, scale)), F.count(col(c)), scale)


def exact_sum(c: str | Column, scale: int) -> Column:
    """Sum (skipping nulls) of values rounded to ``scale`` places, without float drift."""
    return F.sum(units(c, scale)) / F.lit(10 ** scale)


def is_json_object(text: str | Column) -> Column:
    """True when the text parses as JSON and its top level is an object."""
    t = col(text)
    return F.coalesce(
        F.try_parse_json(t).isNotNull() & F.ltrim(t).startswith("{"), F.lit(False))


def upper_ticker(c: str | Column) -> Column:
    """A requested ticker as the tools see it: upper-cased, never trimmed."""
    return F.upper(col(c))


def clamp_limit(c: str | Column, lo: int, hi: int, default: int) -> Column:
    """A result limit clamped to ``lo..hi``; null means ``default``."""
    v = F.coalesce(col(c), F.lit(default))
    return F.least(F.greatest(v, F.lit(lo)), F.lit(hi))


def parse_threshold(c: str | Column, default: float = 2.0) -> Column:
    """A threshold written by a model: trimmed, read as a decimal number, absolute.

    Anything that is not a plain decimal number (null, words, ``1e3``, ``NaN``)
    falls back to ``default``.
    """
    text = F.trim(col(c))
    num = F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"), text.try_cast("double"))
    return F.abs(F.coalesce(num, F.lit(default)))


def rank_desc_nulls_last(value: str | Column, partition: list[str] | None = None) -> Column:
    """1 + number of rows with a greater value; nulls after all others; ties share."""
    from pyspark.sql import Window

    w = Window.orderBy(col(value).desc_nulls_last())
    if partition:
        w = Window.partitionBy(*partition).orderBy(col(value).desc_nulls_last())
    return F.rank().over(w)


def null_safe_match(left, right, keys) -> Column:
    """Null-safe equality on every key: the join condition of a keyed merge."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def ts_lit(value) -> Column:
    """A naive UTC ``datetime`` as a timestamp literal, read in the session zone (UTC).

    Going through text avoids the Python process's own time zone.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def date_lit(value) -> Column:
    return F.lit(value.isoformat()).cast("date")
