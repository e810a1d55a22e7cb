"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Spark's date_format and date_trunc convert these values through the session time zone, which shifts any that fall
in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlshelf.functions.columns import integer_divide

MINUTE = 60
HOUR = 3600
_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss', truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def seconds(amount: Column | float) -> Column:
    """Return an interval of `amount` seconds."""
    return F.expr("INTERVAL 1 SECOND") * amount


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def to_microseconds(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since `_EPOCH`, for Python code that must not apply a time zone."""
    return (seconds_between(F.expr(_EPOCH), timestamp) * 1_000_000).cast("bigint")


def from_microseconds(microseconds: Column) -> Column:
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * microseconds


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the tumbling window of `period_seconds` that contains the timestamp."""
    return integer_divide((timestamp - F.expr(_EPOCH)).cast("bigint"), period_seconds)


def period_start(timestamp: Column, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its tumbling window of `period_seconds`, e.g. to the hour."""
    return F.expr(_EPOCH) + seconds(
        period_number(timestamp, period_seconds) * period_seconds
    )
