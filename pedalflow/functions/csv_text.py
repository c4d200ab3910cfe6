"""Parse CSV content in a string column. ``from_csv`` is unsuitable because the column count varies by file."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.functions import ColumnOrName

BOM_PATTERN = r"\A\x{FEFF}"
FIRST_LINE_PATTERN = r"\A\x{FEFF}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
# Matches a field and its trailing comma, capturing the field without its outer quotes. Atomic groups keep
# matching time linear on long fields.
FIELD_PATTERN = r'"?((?<=")(?>[^"]*)(?:""(?>[^"]*))*+(?=",)|[^,]*)"?,'


def lines(content: ColumnOrName) -> Column:
    """Split content into non-empty lines, including the header, and strip the byte order mark."""
    text = F.replace(
        F.regexp_replace(content, BOM_PATTERN, ""), F.lit("\r\n"), F.lit("\n")
    )
    return F.array_remove(F.split(text, "\n"), "")


def fields(line: ColumnOrName) -> Column:
    """Split a line into fields, leaving inner quotes escaped. Empty fields are kept, including trailing ones."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN))


def field_value(field: ColumnOrName) -> Column:
    """Unescape doubled quotes in a field without trimming it; return null if it is empty."""
    return F.nullif(F.replace(field, F.lit('""'), F.lit('"')), F.lit(""))


def parse_header_names(content: ColumnOrName) -> Column:
    """Return the fields of the first non-empty line with ASCII letters lowercased, or null if there is none."""
    header = F.nullif(F.regexp_extract(content, FIRST_LINE_PATTERN, 1), F.lit(""))
    return fields(F.translate(header, ascii_uppercase, ascii_lowercase))
