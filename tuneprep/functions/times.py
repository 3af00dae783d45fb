"""UTC date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_day_number(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date as the number of days since 1970-01-01."""
    return F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(utc_day_number(timestamp).cast("int"))
