"""Geospatial helpers: coordinate validation, grid cells and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, floor, radians, sin, sqrt, when

from hailstat.functions.numbers import ColumnOrName, column

EARTH_RADIUS_KM = 6371.0
MAX_PLAUSIBLE_KMH = 200.0

# Grid resolutions: cells of about a kilometre, and of about a city block.
DISTRICT_CELLS_PER_DEGREE = 100
BLOCK_CELLS_PER_DEGREE = 1000


def has_valid_position() -> Column:
    """True if `lat` and `lon` are in range and aren't (0, 0), the sentinel for no GPS signal."""
    lat, lon = col("lat"), col("lon")
    return (
        lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
        & ((lat != 0) | (lon != 0))
    )


def grid_index(degrees: ColumnOrName, cells_per_degree: int) -> Column:
    """Return the grid row or column index for a coordinate."""
    return floor(column(degrees) * float(cells_per_degree)).cast("int")


def great_circle_km(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
) -> Column:
    """Return the haversine distance between two positions, in kilometres."""
    sin_half_dlat = sin(radians(column(to_lat) - column(from_lat)) / 2)
    sin_half_dlon = sin(radians(column(to_lon) - column(from_lon)) / 2)
    cos_lat_product = cos(radians(from_lat)) * cos(radians(to_lat))
    half_chord = sqrt(
        F.pow(sin_half_dlat, 2.0) + cos_lat_product * F.pow(sin_half_dlon, 2.0)
    )
    return asin(when(half_chord > 1, 1.0).otherwise(half_chord)) * (2 * EARTH_RADIUS_KM)


def is_too_fast(distance_km: ColumnOrName, seconds: ColumnOrName) -> Column:
    """True if covering `distance_km` in `seconds` implies a speed above `MAX_PLAUSIBLE_KMH`."""
    return column(distance_km) > column(seconds) * MAX_PLAUSIBLE_KMH / 3600
