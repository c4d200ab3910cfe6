"""Strict parsers for CSV fields. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.functions import ColumnOrName, as_column

# Java regexes for dd/MM/yyyy HH:mm, yyyy-MM-dd and a plain decimal number with optional space padding.
TIME_PATTERN = r"^\d\d/\d\d/(?!0000)\d\d\d\d (?:[01]\d|2[0-3]):[0-5]\d\z"
DATE_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d\z"
NUMBER_PATTERN = r"^ *[+-]?\d+(?:\.\d*)? *\z"


def readable_time(text: ColumnOrName) -> Column:
    """Parse a strict ``dd/MM/yyyy HH:mm`` string as a timestamp without time zone.

    The string is rearranged to ISO format and cast, because ``try_to_timestamp`` uses the session time zone
    and would shift timestamps that fall in a daylight-saving gap.
    """
    text = as_column(text)
    return F.when(
        text.rlike(TIME_PATTERN), _to_iso_order(text).try_cast("timestamp_ntz")
    )


def readable_day(text: ColumnOrName) -> Column:
    """Parse the date from a strict ``dd/MM/yyyy HH:mm`` string."""
    text = as_column(text)
    return F.when(text.rlike(TIME_PATTERN), parse_date_text(text))


def extract_date_text(text: ColumnOrName) -> Column:
    """Extract the ``dd/MM/yyyy`` prefix of a well-formed timestamp, a cheaper grouping key than ``readable_day``."""
    text = as_column(text)
    return F.when(
        text.rlike(TIME_PATTERN), text.cast("binary").substr(1, 10).cast("string")
    )


def parse_date_text(text: ColumnOrName) -> Column:
    """Parse the output of ``extract_date_text`` as a date; return null if the date is invalid."""
    return _to_iso_order(as_column(text)).try_cast("date")


def readable_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date; return null if the date is invalid."""
    text = as_column(text)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def readable_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a signed decimal number. Exponents, decimal commas, ``NaN`` and non-numeric text become null."""
    text = as_column(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))


def readable_duration(text: ColumnOrName) -> Column:
    """Parse a decimal number and truncate it to a 32-bit integer; return null on overflow."""
    text = as_column(text)
    return F.when(
        text.rlike(NUMBER_PATTERN), F.substring_index(text, ".", 1).try_cast("int")
    )


def normalize_id(text: ColumnOrName) -> Column:
    """Strip spreadsheet formatting from an ID: surrounding spaces, a trailing ``.0`` and leading zeros."""
    return F.regexp_replace(F.trim(text), r"^0+|\.0\z", "")


def _to_iso_order(text: Column) -> Column:
    """Reorder the date part to ``yyyy-MM-dd``. Slices bytes so Spark does not scan for character offsets."""
    raw_bytes, dash = text.cast("binary"), F.lit(b"-")
    day = raw_bytes.substr(1, 2)
    month = raw_bytes.substr(4, 2)
    year = raw_bytes.substr(7, 4)
    time_part = raw_bytes.substr(11, 6)
    return F.concat(year, dash, month, dash, day, time_part).cast("string")
