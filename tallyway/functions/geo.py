"""Column expressions for latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    conv,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_METRES = 6_371_000.0
QUAD_BITS = 16


def has_valid_coordinates() -> Column:
    """Return whether `lat` and `lon` are in range. Null and NaN are invalid; the result is never null."""
    return coalesce(
        col("lat").between(-90, 90) & col("lon").between(-180, 180), lit(False)
    )


def haversine_metres(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the great-circle distance between two points, or null if any coordinate is null."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    h = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    # Floating-point error can push h just above 1 for antipodal points.
    return 2 * EARTH_RADIUS_METRES * atan2(sqrt(h), sqrt(greatest(1 - h, lit(0.0))))


def distance_metres_between(a: str, b: str) -> Column:
    """Return the distance between the points in columns `<a>_lat`, `<a>_lon` and `<b>_lat`, `<b>_lon`."""
    return haversine_metres(
        col(f"{a}_lat"), col(f"{a}_lon"), col(f"{b}_lat"), col(f"{b}_lon")
    )


def bearing_between(a: str, b: str) -> Column:
    """Return the initial great-circle bearing from `a` to `b`, in degrees from north.

    `a` and `b` are column prefixes, as in `distance_metres_between`.
    """
    lat_a = radians(f"{a}_lat")
    lat_b = radians(f"{b}_lat")
    delta_lon = radians(col(f"{b}_lon") - col(f"{a}_lon"))
    north_component = cos(lat_a) * sin(lat_b) - sin(lat_a) * cos(lat_b) * cos(delta_lon)
    return F.degrees(atan2(sin(delta_lon) * cos(lat_b), north_component))


def unit_vector(lat: Column | str, lon: Column | str) -> list[Column]:
    """Convert a point to x, y, z on the unit sphere, avoiding special cases at the poles and the antimeridian."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    return [cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)]


def tile_index(degrees: Column) -> Column:
    """Return the row or column index of a coordinate in a grid of 0.1-degree tiles."""
    return floor(degrees * 10).cast("int")


def quad_key(lat: Column, lon: Column) -> Column:
    """Return the Z-order (Morton) key of the grid cell, at most 300 by 600 metres, that contains a point.

    Keys start with a 1 bit. Dropping the last bit of a key gives the key of its parent cell, which is twice
    as large, and so on up to the root key 1, which covers the whole globe.
    """

    def spread_bits(fraction: Column) -> Column:
        index = least(floor(fraction * 2**QUAD_BITS), lit(2**QUAD_BITS - 1))
        return conv(F.bin(index), 4, 10).cast("long")

    return (
        4**QUAD_BITS
        + 2 * spread_bits((lon + 180) / 360)
        + spread_bits((lat + 90) / 180)
    )
