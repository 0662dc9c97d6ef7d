"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    month,
    pmod,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    year,
)

_MICROS_PER_DAY = 86_400_000_000


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that months can be subtracted directly."""
    return year(date_col) * 12 + month(date_col) - 1


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp_col)
    epoch_days = (micros - pmod(micros, lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY
    return date_from_unix_date(epoch_days.cast("int"))


def utc_midnight(date_col: Column | str) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    return timestamp_micros(unix_date(date_col).cast("bigint") * _MICROS_PER_DAY)
