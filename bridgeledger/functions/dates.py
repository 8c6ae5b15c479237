"""Date helpers that never depend on the session time zone or the wall clock."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(col) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_start(col) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_c(col), "month")


def quarter_start(col) -> Column:
    """First day of the date's calendar quarter."""
    return F.trunc(_c(col), "quarter")


def as_date(value) -> Column:
    """A Python date or ISO string as a DATE literal."""
    return F.lit(str(value)).cast("date")


def day_index(col) -> Column:
    """Days since 1970-01-01, as an integer order key for range frames."""
    return F.unix_date(_c(col))
