"""Projection of longitude and latitude to UTM metres using Spark's built-in trigonometric functions.

Implements the fourth-order Krueger series (Karney, "Transverse Mercator with an accuracy of a few nanometers",
Journal of Geodesy 85, 2011), which is accurate to a micrometre within ten degrees of the central meridian.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbline.functions.evaluation import with_columns_evaluated_once
from curbline.functions.literals import sql_double

# GRS80 ellipsoid parameters and constants shared by all northern UTM zones.
SEMI_MAJOR_AXIS_M = 6378137.0
FLATTENING = 1 / 298.257222101
CENTRAL_SCALE_FACTOR = 0.9996
FALSE_EASTING_M = 500000.0

MAX_DEGREES_FROM_MERIDIAN = 10
MAX_LATITUDE = 84

_N = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
_METRES_PER_RADIAN = (
    CENTRAL_SCALE_FACTOR * SEMI_MAJOR_AXIS_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)
_SERIES_COEFFICIENTS = {
    2: _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    4: 13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    6: 61 * _N**3 / 240 - 103 * _N**4 / 140,
    8: 49561 * _N**4 / 161280,
}


@dataclass(frozen=True)
class UtmZone:
    """A northern UTM zone on the NAD83 datum. Zone 16 is EPSG:26916."""

    number: int

    def __post_init__(self) -> None:
        if not 1 <= self.number <= 60:
            raise ValueError(f"UTM zones are numbered 1 to 60, not {self.number}")

    @property
    def central_meridian(self) -> int:
        return 6 * self.number - 183

    def reaches(self, longitude: str, latitude: str) -> str:
        """Return a SQL predicate for positions within the zone's projection bounds. It is false for null and NaN."""
        west = self.central_meridian - MAX_DEGREES_FROM_MERIDIAN
        east = self.central_meridian + MAX_DEGREES_FROM_MERIDIAN
        return f"coalesce({longitude} BETWEEN {west} AND {east} AND {latitude} BETWEEN 0 AND {MAX_LATITUDE}, false)"


def _to_conformal(longitude: str, latitude: str, zone: UtmZone) -> tuple[str, str]:
    """Return SQL for the longitude offset from the central meridian and the tangent of the conformal latitude."""
    sin_lat = f"sin(radians({latitude}))"
    e = sql_double(_ECCENTRICITY)
    return (
        f"radians({longitude} - {sql_double(zone.central_meridian)})",
        f"sinh(atanh({sin_lat}) - {e} * atanh({e} * {sin_lat}))",
    )


def _project_spherical(lon_offset: str, tan_lat: str) -> tuple[str, str]:
    """Return SQL for the transverse Mercator easting and northing on the conformal sphere, in radians."""
    return (
        f"atanh(sin({lon_offset}) / sqrt(1 + {tan_lat} * {tan_lat}))",
        f"atan2({tan_lat}, cos({lon_offset}))",
    )


def _apply_ellipsoid_correction(easting: str, northing: str) -> tuple[str, str]:
    """Return SQL that corrects the spherical easting and northing for the ellipsoid and converts them to metres."""

    def apply_series(angle: str, trig_func: str, hyperbolic_func: str) -> str:
        terms = [
            f"{sql_double(coefficient)} * {trig_func}({k} * {northing}) * {hyperbolic_func}({k} * {easting})"
            for k, coefficient in _SERIES_COEFFICIENTS.items()
        ]
        return f"{sql_double(_METRES_PER_RADIAN)} * ({angle} + ({' + '.join(terms)}))"

    return (
        f"{sql_double(FALSE_EASTING_M)} + {apply_series(easting, 'cos', 'sinh')}",
        apply_series(northing, "sin", "cosh"),
    )


def with_projected_point(df: DataFrame, zone: UtmZone) -> DataFrame:
    """Project `longitude` and `latitude` to `x` and `y` in metres. Both are null outside the projection bounds."""
    lon_offset, tan_lat = _to_conformal("longitude", "latitude", zone)
    easting, northing = _project_spherical("_offset", "_tangent")
    x, y = _apply_ellipsoid_correction("_east", "_north")
    in_bounds_sql = zone.reaches("longitude", "latitude")
    spherical_df = df.selectExpr(
        "*",
        f"IF({in_bounds_sql}, {lon_offset}, NULL) AS _offset",
        f"{tan_lat} AS _tangent",
    ).selectExpr("*", f"{easting} AS _east", f"{northing} AS _north")
    return with_columns_evaluated_once(spherical_df, x=expr(x), y=expr(y)).drop(
        "_offset", "_tangent", "_east", "_north"
    )


def project_lines_sql(lines_col: str, zone: UtmZone) -> str:
    """Return SQL that projects lines of `[longitude, latitude]` to `[x, y]`, bit-identical to `with_projected_point`."""
    line_sql = "line"
    for x_sql, y_sql in (
        _to_conformal("p[0]", "p[1]", zone),
        _project_spherical("p[0]", "p[1]"),
        _apply_ellipsoid_correction("p[0]", "p[1]"),
    ):
        line_sql = f"transform({line_sql}, p -> array({x_sql}, {y_sql}))"
    return f"transform({lines_col}, line -> {line_sql})"
