"""Reading order times written as text.

Order lines carry their creation time as text in several shapes. Accepted is
an ISO 8601 date-time: ``YYYY-MM-DD``, a space or ``T``, ``HH:MM:SS``, an
optional fraction and an optional ``Z`` or ``+HH:MM`` / ``-HH:MM`` offset.
A value without offset is UTC. Anything else (``N/A``, empty text, day-first
dates, impossible dates) reads as NULL instead of failing the job.

The result does not depend on the session time zone: an offset-free value is
marked as UTC before it is cast, and the order date is taken from the epoch
day of the instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
"""Shape of an accepted creation time."""


MICROS_PER_DAY = 86_400_000_000


def parse_utc_timestamp(value: Column) -> Column:
    """Parse a creation time into a timestamp instant, NULL when unreadable.

    Timestamp-typed input is passed through unchanged; ``timestamp_ntz`` input
    is read as a UTC wall-clock time.
    """
    text = value.cast(T.StringType())
    # Once the shape is checked, an offset shows as a final 'Z' or a sign six characters from the end.
    has_offset = (F.substring(text, -1, 1) == F.lit("Z")) | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATE_TIME), zoned.try_cast(T.TimestampType()))


def parse_creation_time(value: Column, data_type: T.DataType) -> Column:
    """Parse a creation-time column of any accepted type into an instant."""
    if isinstance(data_type, T.TimestampType):
        return value
    # Text and wall-clock (timestamp_ntz) values are both read as UTC times.
    return parse_utc_timestamp(value)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp instant, whatever the session time zone."""
    micros = F.unix_micros(ts)
    # Whole-number division: a double can't hold the last microseconds of far dates.
    midnight = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(F.call_function("div", midnight, F.lit(MICROS_PER_DAY)).cast(T.IntegerType()))
