"""Column-level helpers built only from Spark built-in expressions."""

from tallyhouse.functions.text import (
    NULL_MARKERS,
    WHITESPACE,
    clean_text,
    is_marker,
    is_padded,
    strip_ws,
)
from tallyhouse.functions.temporal import date_key, load_time_for, parse_wallclock
from tallyhouse.functions.money import currency_flag, fit_varchar, round_half_away

__all__ = [
    "NULL_MARKERS",
    "WHITESPACE",
    "clean_text",
    "currency_flag",
    "date_key",
    "fit_varchar",
    "is_marker",
    "is_padded",
    "load_time_for",
    "parse_wallclock",
    "round_half_away",
    "strip_ws",
]
