"""Time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The producer's naive ISO wall clock: a 'T' or a space between date and time,
# and an optional fraction of up to six digits. Anything else is unreadable.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_iso_utc(text: Column) -> Column:
    """Read a naive ISO date-time as a UTC timestamp, or null when unreadable.

    The session time zone must be UTC (see ``tickertide.session.use_utc``).
    """
    return F.when(text.rlike(ISO_DATETIME_PATTERN), F.try_to_timestamp(text))


# Epoch milliseconds of the years 1 to 9999, the range of a timestamp.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def time_of_millis(millis: Column) -> Column:
    """The time at ``millis`` since the epoch, or null outside the years 1 to 9999."""
    return F.timestamp_millis(F.when(millis.between(FIRST_MILLIS, LAST_MILLIS), millis))
