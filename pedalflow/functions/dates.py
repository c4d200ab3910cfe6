"""Calendar arithmetic on dates and wall-clock timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.functions import ColumnOrName, as_column

MINUTES_PER_DAY = 1440


def format_date(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``, which sorts chronologically."""
    return F.to_date(date).cast("string")


def format_month(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return format_date(date).substr(1, 7)


def format_year(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy``."""
    return format_date(date).substr(1, 4)


def month_start(date: ColumnOrName) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than the formatted string."""
    return F.trunc(F.to_date(date), "month")


def is_weekend(date: ColumnOrName) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(date) >= 5


def epoch_minute(timestamp: ColumnOrName) -> Column:
    """Return wall-clock minutes since the Unix epoch, so that differences ignore daylight saving."""
    return (as_column(timestamp) - _epoch()).cast("interval minute").cast("bigint")


def from_epoch_minute(minutes: ColumnOrName) -> Column:
    """Convert an ``epoch_minute`` value back to a timestamp."""
    return _epoch() + as_column(minutes).cast("interval minute")


def easter_sunday(year: ColumnOrName) -> Column:
    """Compute Gregorian Easter: the first Sunday after the paschal full moon, which is derived from the epact."""
    year = as_column(year)
    golden_number = year % 19 + 1
    century = F.floor(year / 100) + 1
    skipped_leap_days = F.floor(3 * century / 4) - 12
    lunar_correction = F.floor((8 * century + 5) / 25) - 5
    epact = F.pmod(11 * golden_number + 20 + lunar_correction - skipped_leap_days, 30)
    needs_adjustment = (epact == 24) | ((epact == 25) & (golden_number > 11))
    days_to_full_moon = F.pmod(23 - epact - needs_adjustment.cast("int"), 30).cast(
        "int"
    )
    equinox = F.make_date(year, F.lit(3), F.lit(21))
    return F.next_day(F.date_add(equinox, days_to_full_moon), "Sunday")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
