"""Helpers for timestamps, reporting periods and ages, all independent of the session time zone."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    day,
    extract,
    lit,
    make_dt_interval,
    month,
    year,
)

BUSINESS_ZONE = ZoneInfo("Asia/Jakarta")


def business_now() -> datetime:
    """Return the current time in the business time zone as a naive datetime."""
    return datetime.now(BUSINESS_ZONE).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal, truncated to milliseconds."""
    return lit(timestamp.isoformat(timespec="milliseconds")).cast("timestamp_ntz")


def nearest_millisecond(time: Column) -> Column:
    """Round a timestamp to the nearest millisecond using half-up rounding."""
    seconds = extract(lit("second"), time)
    return time + make_dt_interval(secs=F.round(seconds, 3) - seconds)


def month_label(date: Column | str) -> Column:
    """Format a date as a `yyyy-MM` reporting period."""
    return date_format(date, "yyyy-MM")


def year_label(date: Column | str) -> Column:
    """Format a date as a `yyyy` reporting period."""
    return date_format(date, "yyyy")


def age_in_years(birth_date: Column | str, as_of: Column | str) -> Column:
    """Compute the age in years as of a date. A 29 February birthday falls on 1 March in non-leap years."""
    before_birthday = month(as_of) * 100 + day(as_of) < month(birth_date) * 100 + day(
        birth_date
    )
    return year(as_of) - year(birth_date) - before_birthday.cast("int")
