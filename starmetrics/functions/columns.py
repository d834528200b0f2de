"""Column helpers that pin down arithmetic, date and text semantics.

The reports follow SQL-Server-style rules that differ from Spark's defaults:

* month and year differences count calendar boundaries crossed, so Jan 31 to
  Feb 1 is one month;
* integer division and integer means truncate toward zero (-7 div 2 = -3);
* concatenation treats a NULL part as empty text;
* rounding of doubles goes half away from zero after scaling.

Every helper returns a ``Column`` built from built-in functions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def months_between_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Number of month boundaries crossed from ``start`` to ``end``.

    ``12 * (year(end) - year(start)) + month(end) - month(start)``; NULL if
    either side is NULL.
    """
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def years_between_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Number of year boundaries crossed from ``start`` to ``end``."""
    return F.year(_col(end)) - F.year(_col(start))


def div_trunc(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Integral division truncating toward zero, as a long.

    A zero or NULL denominator gives NULL instead of an error, so the helper is
    safe under ANSI mode.
    """
    return F.call_function("div", _col(numerator), F.nullif(_col(denominator), F.lit(0)))


def int_mean(values: ColumnOrName) -> Column:
    """Aggregate: truncated integer mean of non-NULL values, NULL if there are none."""
    v = _col(values)
    return div_trunc(F.sum(v), F.count(v))


def round_half_away(x: ColumnOrName, decimals: int) -> Column:
    """Round a double half away from zero to ``decimals`` places.

    The value is scaled first, so ties are judged on the scaled binary value
    (1.005 rounds to 1.0, as it does in most SQL engines).
    """
    scale = float(10**decimals)
    return F.round(_col(x).cast("double") * F.lit(scale), 0) / F.lit(scale)


def round_half_even(x: ColumnOrName, decimals: int) -> Column:
    """Round a double half to even (banker's rounding) to ``decimals`` places."""
    scale = float(10**decimals)
    return F.rint(_col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    den = _col(denominator).cast("double")
    return _col(numerator).cast("double") / F.nullif(den, F.lit(0.0))


def concat_null_empty(*parts: ColumnOrName) -> Column:
    """Concatenate text treating each NULL part as empty text."""
    return F.concat(*[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts])


def percent_label(pct: ColumnOrName) -> Column:
    """Render a percentage that is already rounded to two decimals as text.

    No thousands separator, no trailing zeros or trailing point, then ``%``:
    50.0 gives ``50%``, 96.4 gives ``96.4%``, -0.0 gives ``0%``.
    """
    p = _col(pct)
    fixed = p.cast("decimal(38,2)").cast("string")
    trimmed = F.regexp_replace(fixed, r"\.?0+$", "")
    return F.when(p.isNull(), F.lit(None).cast("string")).otherwise(F.concat(trimmed, F.lit("%")))


def first_of_month(d: ColumnOrName) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def first_of_year(d: ColumnOrName) -> Column:
    """January 1 of the date's year, as a date."""
    return F.trunc(_col(d), "year")


def in_list_or_all(value: ColumnOrName, values: list[str] | None) -> Column:
    """Filter predicate: ``value`` equals one of ``values``; an empty list keeps all.

    Comparison is exact. A NULL value fails any non-empty list.
    """
    if not values:
        return F.lit(True)
    return _col(value).isin(list(dict.fromkeys(values))) & _col(value).isNotNull()
