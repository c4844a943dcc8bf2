"""Geographic predicates and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellscope.schemas import EARTH_RADIUS_KM


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_box(lon, lat, box) -> Column:
    """True when both coordinates are non-NULL and inside ``box`` (edges included)."""
    lon_min, lon_max, lat_min, lat_max = box
    lon, lat = _col(lon), _col(lat)
    return (
        lon.isNotNull()
        & lat.isNotNull()
        & lat.between(F.lit(lat_min), F.lit(lat_max))
        & lon.between(F.lit(lon_min), F.lit(lon_max))
    )


def great_circle_km(lon1, lat1, lon2, lat2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance by the spherical law of cosines.

    The cosine argument is clamped to [-1, 1] so that rounding just above 1
    for nearby points gives 0 instead of NaN.
    """
    lon1, lat1, lon2, lat2 = map(_col, (lon1, lat1, lon2, lat2))
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    arg = F.cos(phi1) * F.cos(phi2) * F.cos(F.radians(lon1 - lon2)) + F.sin(phi1) * F.sin(phi2)
    return F.lit(radius_km) * F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), arg)))


def hop_distance_km(src, src_lon, src_lat, dst, dst_lon, dst_lat, axis_zero: bool = True) -> Column:
    """Distance of a hop in km, rounded to 6 decimals (1 mm).

    With ``axis_zero=True`` (the default rule) the distance is 0
    unless longitude, latitude and station all differ, so a move due north or
    due east counts as 0.  With ``axis_zero=False`` it is 0 only for the same
    station or the same point.
    """
    src, src_lon, src_lat, dst, dst_lon, dst_lat = map(_col, (src, src_lon, src_lat, dst, dst_lon, dst_lat))
    if axis_zero:
        moved = (src_lon != dst_lon) & (src_lat != dst_lat) & (src != dst)
    else:
        moved = (src != dst) & ~((src_lon == dst_lon) & (src_lat == dst_lat))
    km = great_circle_km(src_lon, src_lat, dst_lon, dst_lat)
    return F.round(F.when(moved, km).otherwise(F.lit(0.0)), 6)


def haversine_km(lon1, lat1, lon2, lat2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance that keeps its precision for near points; 0 only for the same point."""
    lon1, lat1, lon2, lat2 = map(_col, (lon1, lat1, lon2, lat2))
    across, along = F.sin(F.radians(lon1 - lon2) / 2), F.sin(F.radians(lat1 - lat2) / 2)
    half = along * along + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * across * across
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def earth_cell(lon, lat, size_km: float, radius_km: float = EARTH_RADIUS_KM) -> list[Column]:
    """The cube of side ``size_km`` that holds a point of the globe, as three whole numbers.

    Points within ``size_km`` of each other lie in the same cube or in two
    that touch, at any latitude and across the date line.
    """
    lam, phi = F.radians(_col(lon)), F.radians(_col(lat))
    axes = (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))
    return [F.floor(x * F.lit(radius_km / size_km)).cast("long") for x in axes]
