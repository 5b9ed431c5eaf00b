"""Geospatial expressions: coordinate parsing, great-circle distance and a grid index for radius searches."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asin,
    cos,
    flatten,
    floor,
    greatest,
    lit,
    nanvl,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

EARTH_RADIUS_KM = 6371.0

_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

# Pads the search radius by about 10 cm so that rounding errors cannot exclude points on the boundary.
_TOLERANCE_DEGREES = 1e-6


def parse_point(lat: Column, lon: Column) -> Column:
    """Parse coordinates into a struct of ``lat`` and ``lon`` in degrees, or null if they are invalid.

    Both strings must be plain decimals within range. (0, 0) is rejected as a placeholder value.
    """
    lat_deg = lat.try_cast("double")
    lon_deg = lon.try_cast("double")
    is_decimal = lat.rlike(_DECIMAL_PATTERN) & lon.rlike(_DECIMAL_PATTERN)
    is_valid = (
        is_decimal
        & (F.abs(lat_deg) <= 90)
        & (F.abs(lon_deg) <= 180)
        & ((lat_deg != 0) | (lon_deg != 0))
    )
    return when(is_valid, struct(lat_deg.alias("lat"), lon_deg.alias("lon")))


def distance_km(point_a: Column, point_b: Column) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    sin_half_dlat = sin(radians(point_b["lat"] - point_a["lat"]) / 2)
    sin_half_dlon = sin(radians(point_b["lon"] - point_a["lon"]) / 2)
    haversine = sin_half_dlat * sin_half_dlat + cos(radians(point_a["lat"])) * cos(
        radians(point_b["lat"])
    ) * (sin_half_dlon * sin_half_dlon)
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(haversine)), lit(math.pi / 2))


def to_cartesian_km(point: Column) -> list[Column]:
    """Convert a point to Earth-centred Cartesian coordinates (x, y, z)."""
    lat = radians(point["lat"])
    lon = radians(point["lon"])
    return [
        EARTH_RADIUS_KM * component
        for component in (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    ]


def is_within_latitude_range(
    point_a: Column, point_b: Column, radius_km: float
) -> Column:
    """Compare latitudes as a cheap prefilter that never rejects points within ``radius_km`` of each other."""
    return (
        F.abs(point_a["lat"] - point_b["lat"])
        <= _km_to_degrees(radius_km) + _TOLERANCE_DEGREES
    )


def grid_cell(point: Column, radius_km: float) -> Column:
    """Return the ID of the grid cell that contains the point.

    The grid consists of latitude bands of height ``radius_km``. Each band is split into as many cells
    of roughly that width as fit, so cell size stays about constant up to the poles.
    """
    step = _km_to_degrees(radius_km)
    band = floor(point["lat"] / step)
    return _cell_id(band, _grid_column_index(point["lon"], band, step), step)


def neighbouring_grid_cells(point: Column, radius_km: float) -> Column:
    """Return the IDs of all cells within ``radius_km`` of the point (about nine at any location)."""
    step = _km_to_degrees(radius_km)
    lat_delta = step + _TOLERANCE_DEGREES
    lat, lon = point["lat"], point["lon"]
    sin_lon_delta = try_divide(
        lit(math.sin(math.radians(lat_delta))), cos(radians(lat))
    )
    lon_delta = when(sin_lon_delta < 1, F.degrees(asin(sin_lon_delta))).otherwise(180.0)

    def get_band_cells(band: Column) -> Column:
        column_indices = sequence(
            _grid_column_index(lon - lon_delta, band, step),
            _grid_column_index(lon + lon_delta, band, step),
        )
        return transform(
            column_indices, lambda column_index: _cell_id(band, column_index, step)
        )

    bands = sequence(floor((lat - lat_delta) / step), floor((lat + lat_delta) / step))
    return array_distinct(flatten(transform(bands, get_band_cells)))


def _km_to_degrees(km: float) -> float:
    degrees = math.degrees(km / EARTH_RADIUS_KM)
    if not 0 < degrees < 45:
        raise ValueError(f"the radius must be positive and at most 5000 km, not {km}")
    return degrees


def _grid_column_count(band: Column, step: float) -> Column:
    return greatest(floor(360 / step * cos(radians((band + 0.5) * step))), lit(1))


def _grid_column_index(lon: Column, band: Column, step: float) -> Column:
    return floor(lon / 360 * _grid_column_count(band, step))


def _cell_id(band: Column, column_index: Column, step: float) -> Column:
    """Compute a cell ID, wrapping the column index so that the grid is continuous across the antimeridian."""
    return band * math.ceil(360 / step) + pmod(
        column_index, _grid_column_count(band, step)
    )
