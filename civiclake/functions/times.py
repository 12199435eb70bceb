"""Time grammar of source records and integer rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.text import trim_unicode

# Accepted time text: a yyyy-MM-dd date, 'T' or one space, HH:mm:ss, an
# optional fraction, then optionally 'Z' or a +/-HH:MM offset.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_time(c) -> Column:
    """Source time text to a UTC timestamp; anything outside the grammar is null.

    Text without an offset is read as UTC whatever the session zone is.
    """
    text = trim_unicode(_col(c))
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIME_PATTERN), zoned.try_cast("timestamp"))


def is_usable_time(c) -> Column:
    """True when the trimmed text follows the grammar and names a real instant."""
    return F.coalesce(parse_utc_time(c).isNotNull(), F.lit(False))


def date_key(c) -> Column:
    """yyyyMMdd integer key of a date; null stays null."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def hundredths_from_seconds(seconds) -> Column:
    """Whole seconds to hours in hundredths, rounded half-up: floor((s + 18) / 36)."""
    return floor_div(_col(seconds).cast("long") + F.lit(18), 36)


def floor_div(numerator, divisor) -> Column:
    """Exact floor division of a non-negative long by a positive long."""
    n = _col(numerator)
    d = divisor if isinstance(divisor, Column) else F.lit(divisor)
    return ((n - F.pmod(n, d)) / d).cast("long")
