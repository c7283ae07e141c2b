"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Missing values are NULL only: NaN is turned into NULL on
entry (``nan_to_null``) because ``NaN > 10`` is true in Spark.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# English day names, Monday first, the order weekday reports use.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NULL for NaN, the value otherwise."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def as_double(c: str | Column) -> Column:
    return nan_to_null(col(c).cast("double"))


def parse_timestamp(c: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Strictly parse text to a timestamp; invalid text gives NULL."""
    return F.try_to_timestamp(col(c), F.lit(pattern))


def parse_date(c: str | Column, pattern: str = "yyyy-MM-dd") -> Column:
    """Strictly parse text to a date; invalid calendar dates give NULL."""
    return F.to_date(F.try_to_timestamp(col(c), F.lit(pattern)))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` when ``den > 0``, otherwise NULL."""
    d = as_double(den)
    return F.when(d > 0, as_double(num) / d)


def day_gap(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` for dates; negatives kept."""
    return F.datediff(col(end), col(start))


def micros(c: str | Column) -> Column:
    """Wall-clock microseconds since 1970-01-01 for timestamp or timestamp_ntz values.

    The value is taken as a wall-clock reading, so no time-zone or daylight
    saving shift enters day or hour arithmetic.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col(c).cast("timestamp_ntz"))


def floor_days_between(start_micros: Column, end_micros: Column) -> Column:
    """Floored elapsed days: -1 hour is -1, 23 hours is 0, 25 hours is 1."""
    return F.floor((end_micros - start_micros) / F.lit(MICROS_PER_DAY)).cast("int")


def differs_or_missing(a: str | Column, b: str | Column) -> Column:
    """True when the two values differ exactly, or either or both is NULL."""
    return F.coalesce(col(a) != col(b), F.lit(True))


def greater_or_false(c: str | Column, threshold: float) -> Column:
    """``c > threshold``, false when ``c`` is NULL or NaN."""
    return F.coalesce(as_double(c) > F.lit(float(threshold)), F.lit(False))


def encode_ordinal(c: str | Column, mapping: Mapping[str, int]) -> Column:
    """Look a value up in a small literal map; unknown values give NULL."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), col(c))


def proxy_label(c: str | Column, positive: str = "Total Loss") -> Column:
    """1 when the value is exactly ``positive``, else 0 (NULL too)."""
    return col(c).eqNullSafe(F.lit(positive)).cast("int")


def month_key(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy-MM")


def weekday_name(d: str | Column) -> Column:
    return F.date_format(col(d), "EEEE")


def iso_week_key(d: str | Column) -> Column:
    """ISO week-year and week as ``YYYY-Www``: 2021-01-01 gives ``2020-W53``."""
    x = col(d)
    return F.format_string("%04d-W%02d", F.extract(F.lit("YEAROFWEEK"), x), F.weekofyear(x))


def number_text(c: str | Column) -> Column:
    """A number as text without a trailing ``.0``: 13.0 gives 13, 13.5 gives 13.5."""
    x = col(c).cast("double")
    return F.when(x == F.floor(x), F.floor(x).cast("bigint").cast("string")).otherwise(x.cast("string"))
