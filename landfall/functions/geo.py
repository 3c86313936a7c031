"""Geospatial helpers for coordinate parsing, validation and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_extract, when

from landfall.functions.text import NUMBER_PATTERN, UNSIGNED_NUMBER_PATTERN, as_column

EARTH_RADIUS_KM = 6371.0


def parse_lat_lon(text: Column | str) -> tuple[Column, Column]:
    """Parse a 'latitude, longitude' string into two columns, both null if it is malformed."""
    pattern = rf"\A *({NUMBER_PATTERN}) *, *({NUMBER_PATTERN}) *\z"
    return (
        regexp_extract(text, pattern, 1).try_cast("double"),
        regexp_extract(text, pattern, 2).try_cast("double"),
    )


def parse_compass_degrees(
    text: Column | str, positive_suffix: str, negative_suffix: str
) -> Column:
    """Parse a string such as '95.55W' into signed degrees, or null if it is malformed."""
    pattern = (
        rf"\A *({UNSIGNED_NUMBER_PATTERN})[{positive_suffix}{negative_suffix}] *\z"
    )
    sign = when(as_column(text).contains(negative_suffix), -1.0).otherwise(1.0)
    return sign * regexp_extract(text, pattern, 1).try_cast("double")


def is_valid_coordinate(latitude: Column | str, longitude: Column | str) -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the haversine distance in km. Arguments name coordinate columns in degrees."""
    return expr(f"""2 * {EARTH_RADIUS_KM}D * asin(sqrt(least(1.0D,
            pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
            + cos(radians({lat_a})) * cos(radians({lat_b}))
              * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))""")
