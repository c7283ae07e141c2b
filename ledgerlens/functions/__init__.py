"""Column expressions and small helpers shared by the operators."""

from ledgerlens.functions.columns import (
    MICROS_PER_DAY, MICROS_PER_HOUR, WEEKDAYS, as_double, day_gap, differs_or_missing, encode_ordinal,
    floor_days_between, greater_or_false, iso_week_key, micros, month_key, nan_to_null,
    number_text, parse_date, parse_timestamp, proxy_label, safe_ratio, weekday_name,
)

__all__ = [
    "MICROS_PER_DAY", "MICROS_PER_HOUR", "WEEKDAYS", "as_double", "day_gap", "differs_or_missing",
    "floor_days_between", "greater_or_false", "iso_week_key", "micros", "month_key",
    "nan_to_null", "number_text", "parse_date", "parse_timestamp", "proxy_label",
    "safe_ratio", "weekday_name",
]
