"""Column expressions shared by the operators. All run inside the JVM."""

from tickertide.functions.numbers import decimal_or_null, finite_or_null, pct_change_last_first, pct_change_scaled_first
from tickertide.functions.text import HASHTAG_PATTERN, WHITESPACE_PATTERN, hashtags, lower_all, whitespace_terms
from tickertide.functions.times import ISO_DATETIME_PATTERN, parse_iso_utc

__all__ = [
    "HASHTAG_PATTERN", "WHITESPACE_PATTERN", "ISO_DATETIME_PATTERN",
    "decimal_or_null", "finite_or_null", "pct_change_last_first", "pct_change_scaled_first",
    "hashtags", "lower_all", "whitespace_terms", "parse_iso_utc",
]
