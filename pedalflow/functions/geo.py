"""Geospatial expressions for station locations, stored as ``"<latitude>, <longitude>"`` strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.functions import ColumnOrName, as_column
from pedalflow.functions.parsing import NUMBER_PATTERN, readable_number

EARTH_RADIUS_KM = 6371
LOCATION_SEPARATOR = ", "


def format_location(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Concatenate the coordinates verbatim into a location string; return null if either is null."""
    return F.concat(latitude, F.lit(LOCATION_SEPARATOR), longitude)


def normalize_decimal(text: ColumnOrName) -> Column:
    """Normalize a valid decimal string: ``51.500`` becomes ``51.5`` and ``+0`` becomes ``0.0``.

    Uses string operations because Spark formats doubles near zero in scientific notation.
    """
    trimmed = F.regexp_replace(text, r"^ *\+?(-?)0*(\d+)\.?(\d*?)0* *\z", "$1$2.$3")
    return F.when(
        as_column(text).rlike(NUMBER_PATTERN), F.regexp_replace(trimmed, r"\.\z", ".0")
    )


def parse_latitude(location: ColumnOrName) -> Column:
    """Parse the latitude from the text before the first separator."""
    return readable_number(F.substring_index(location, LOCATION_SEPARATOR, 1))


def parse_longitude(location: ColumnOrName) -> Column:
    """Parse the longitude from the text after the first separator."""
    return readable_number(F.get(F.split(location, LOCATION_SEPARATOR, 2), 1))


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two ``latitude``/``longitude`` structs, or null if any field is null."""

    def haversine(coordinate: str) -> Column:
        return F.pow(
            F.sin(F.radians(destination[coordinate] - origin[coordinate]) / 2), 2
        )

    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    hav_central_angle = haversine("latitude") + cos_lat_product * haversine("longitude")
    # Floating-point error can push the value slightly outside [0, 1].
    clamped = F.least(F.greatest(hav_central_angle, F.lit(0.0)), F.lit(1.0))
    return F.when(
        hav_central_angle.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))
    )
