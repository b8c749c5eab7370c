"""Scalar column expressions shared by the jobs. All run inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted activity-log time texts, both in UTC: "yyyy-MM-dd HH:mm:ss" with an optional fraction
# of 1 to 6 digits, and "yyyy-MM-ddTHH:mm:ss.SSSZ".
_LOG_TIME = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
             r"|T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z)\z")
_ISO_MILLIS_UTC = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(column) -> Column:
    """A binary message payload read as UTF-8 text."""
    return _col(column).cast("string")


def iso_utc_time(column) -> Column:
    """Parse 'yyyy-MM-ddTHH:mm:ss.SSSZ' text as a UTC instant; any other text gives null.

    The shape is checked by a regular expression; the text is then read by Spark's native
    timestamp cast, which honours the 'Z' and rejects impossible dates.
    """
    c = _col(column)
    return F.when(c.rlike(_ISO_MILLIS_UTC), c.try_cast("timestamp"))


def log_time(column) -> Column:
    """Parse an activity-log time text as a UTC instant, independent of the session time zone.

    Accepts 'yyyy-MM-dd HH:mm:ss' with an optional '.' and 1 to 6 fraction digits, and
    'yyyy-MM-ddTHH:mm:ss.SSSZ'. Other text ('n/a', impossible dates) and null give null.
    A 'Z' is appended to the zone-less form, so both read as UTC.
    """
    c = _col(column)
    utc_text = F.when(c.endswith("Z"), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(_LOG_TIME), utc_text.try_cast("timestamp"))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def truncate_time(ts, seconds: int) -> Column:
    """An instant floored to a whole multiple of ``seconds`` since the epoch (minute, hour...)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / step) * step)


def iso_week_monday(day) -> Column:
    """The Monday that starts the ISO week of a date."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def normalized_action(column) -> Column:
    """An action name compared after trimming spaces and lower-casing (' View' is 'view')."""
    return F.lower(F.trim(_col(column)))


def line_revenue(quantity="quantity", price="price") -> Column:
    """Quantity times price, exact in decimal; null when either side is null."""
    return _col(quantity) * _col(price)


def sale_month(column="sale_date") -> Column:
    """A date as 'yyyy-MM' text; null stays null."""
    return F.date_format(_col(column), "yyyy-MM")


def day_number(column) -> Column:
    """Days since 1970-01-01, for calendar-day range frames."""
    return F.unix_date(_col(column))
