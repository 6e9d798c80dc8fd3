"""UTC date and timestamp helpers that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def to_epoch_days(day: date) -> int:
    """Return the number of days since 1970-01-01."""
    return (day - date(1970, 1, 1)).days


def utc_date(epoch_seconds_col: str) -> Column:
    """Convert a column of epoch seconds to UTC dates, including dates before 1970."""
    days = F.floor(F.col(epoch_seconds_col) / SECONDS_PER_DAY)
    return F.date_from_unix_date(days.try_cast("int"))


def load_timestamp(load_id_col: str) -> Column:
    """Parse a load's start time from its id (epoch seconds before any dot); null if invalid."""
    seconds = F.substring_index(load_id_col, ".", 1).try_cast("bigint")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.when(
        seconds.between(_FIRST_SECOND, _LAST_SECOND),
        F.timestamp_add("SECOND", seconds, epoch),
    )
