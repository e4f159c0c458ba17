"""Conversions from source strings to warehouse types.

Invalid values become null and never fail a job, whether or not ANSI mode is enabled.
Timestamps are wall-clock values (``timestamp_ntz``), independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats, optionally space-padded. Spark's own casts also accept "2020" or "1e3".
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_AND_TIME = rf"\A *{_DATE} \d\d:\d\d:\d\d *\z"
_DATE_AND_OPTIONAL_TIME = rf"\A *{_DATE}(?: \d\d:\d\d:\d\d)? *\z"
_PLAIN_DECIMAL = r"\A *[+-]?\d+(?:\.\d+)? *\z"


def lenient_int(text: Column) -> Column:
    """Parse a plain decimal and truncate toward zero; null if malformed or out of int32 range."""
    return F.when(
        text.rlike(_PLAIN_DECIMAL), F.substring_index(text, ".", 1).try_cast("int")
    )


def lenient_timestamp(text: Column, require_time: bool = False) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid.

    Date-only values parse as midnight, or as null if ``require_time`` is set.
    """
    pattern = _DATE_AND_TIME if require_time else _DATE_AND_OPTIONAL_TIME
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def day_start(timestamp: Column) -> Column:
    """Truncate a timezone-naive timestamp to midnight."""
    return timestamp.cast("date").cast("timestamp_ntz")
