"""Geospatial column expressions: map projection, geohashes and coordinate parsing.

A point is a struct of x and y. A ring is an array of points, a polygon an array of rings (the exterior ring,
then its holes) and a shape an array of polygons.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    atanh,
    coalesce,
    conv,
    cos,
    exp,
    floor,
    hypot,
    least,
    lit,
    log,
    lpad,
    radians,
    regexp_extract,
    regexp_extract_all,
    rpad,
    sin,
    struct,
    tanh,
    translate,
    when,
)

from headway.functions.columns import ColumnOrName, as_column

GEOHASH_LENGTH = 12
_GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_AXIS_STEPS = 2**30

# Possessive quantifiers stop the regex engine from recursing once per vertex on very long lines.
_WKT_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:e[+-]?+[0-9]++)?+"
_WKT_VERTEX = rf"\s*+{_WKT_NUMBER}\s++{_WKT_NUMBER}\s*+"
_WKT_LINE = rf"\s*+\({_WKT_VERTEX}(?:,{_WKT_VERTEX})*+\)\s*+"
_WKT_LINES = rf"(?i)\A\s*+(?:LINESTRING{_WKT_LINE}|MULTILINESTRING\s*+\({_WKT_LINE}(?:,{_WKT_LINE})*+\)\s*+)\z"

_DECIMAL = r" *([+-]?[0-9]+(?:\.[0-9]+)?) *"
_GEODETIC = rf"\A{_DECIMAL},{_DECIMAL}(?:,{_DECIMAL}(km|m) *)?\z"


def point(x: Column, y: Column) -> Column:
    """Build a point struct from x and y coordinates."""
    return struct(x.alias("x"), y.alias("y"))


def is_valid_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


@dataclass(frozen=True)
class LambertConic:
    """A two-parallel Lambert conformal conic projection (Snyder, Map Projections: A Working Manual, 15).

    Angles are in degrees, the semi-major axis in metres and the false origin in map units.
    """

    semi_major_axis: float
    inverse_flattening: float
    parallels: tuple[float, float]
    origin_latitude: float
    central_meridian: float
    false_easting: float
    false_northing: float
    metres_per_unit: float

    @property
    def eccentricity(self) -> float:
        flattening = 1 / self.inverse_flattening
        return math.sqrt(flattening * (2 - flattening))

    def _isometric_latitude(self, latitude: float) -> float:
        sin_lat = math.sin(math.radians(latitude))
        return math.atanh(sin_lat) - self.eccentricity * math.atanh(
            self.eccentricity * sin_lat
        )

    def _parallel_radius(self, latitude: float) -> float:
        lat_radians = math.radians(latitude)
        axis_in_map_units = self.semi_major_axis / self.metres_per_unit
        return (
            axis_in_map_units
            * math.cos(lat_radians)
            / math.sqrt(1 - (self.eccentricity * math.sin(lat_radians)) ** 2)
        )

    def _cone(self) -> tuple[float, float, float]:
        """Return the cone constant and the projected distances from the apex to the equator and to the origin."""
        radii = [self._parallel_radius(parallel) for parallel in self.parallels]
        isometric_lats = [
            self._isometric_latitude(parallel) for parallel in self.parallels
        ]
        cone_constant = math.log(radii[0] / radii[1]) / (
            isometric_lats[1] - isometric_lats[0]
        )
        apex_to_equator = (
            radii[0] * math.exp(cone_constant * isometric_lats[0]) / cone_constant
        )
        return (
            cone_constant,
            apex_to_equator,
            apex_to_equator
            * math.exp(-cone_constant * self._isometric_latitude(self.origin_latitude)),
        )

    def from_degrees(self, longitude: Column, latitude: Column) -> Column:
        """Project longitude and latitude to a map point. Its x and y are null if the input is out of range."""
        cone_constant, apex_to_equator, apex_to_origin = self._cone()
        sin_lat = sin(radians(latitude))
        isometric_lat = atanh(sin_lat) - self.eccentricity * atanh(
            self.eccentricity * sin_lat
        )
        radius = when(
            is_valid_coordinate(latitude, longitude),
            apex_to_equator * exp(-cone_constant * isometric_lat),
        )
        angle = cone_constant * radians(longitude - self.central_meridian)
        apex_northing = self.false_northing + apex_to_origin
        return point(
            self.false_easting + radius * sin(angle),
            apex_northing - radius * cos(angle),
        )

    def to_degrees(self, vertex: Column) -> Column:
        """Inverse-project a northern hemisphere map point to longitude (x) and latitude (y)."""
        cone_constant, apex_to_equator, apex_to_origin = self._cone()
        east_offset = vertex["x"] - self.false_easting
        south_offset = apex_to_origin + self.false_northing - vertex["y"]
        isometric_lat = (
            -log(hypot(east_offset, south_offset) / apex_to_equator) / cone_constant
        )
        # Each fixed-point iteration gains more than two digits, so six reach full double precision.
        sin_lat = tanh(isometric_lat)
        for _ in range(6):
            sin_lat = tanh(
                isometric_lat + self.eccentricity * atanh(self.eccentricity * sin_lat)
            )
        return point(
            F.degrees(atan2(east_offset, south_offset) / cone_constant)
            + self.central_meridian,
            F.degrees(asin(sin_lat)),
        )


def _spread_bits(degrees: Column, span: float) -> Column:
    """Quantize a coordinate to its cell index and insert a zero between adjacent bits, for interleaving."""
    cell_size = span / _AXIS_STEPS
    estimated_index = floor(degrees / cell_size)
    # The division can round up to a cell boundary; the product is exact, so it detects that case.
    exact_index = estimated_index - (estimated_index * cell_size > degrees).cast("long")
    cell_index = least(exact_index + _AXIS_STEPS // 2, lit(_AXIS_STEPS - 1))
    return conv(F.bin(cell_index), 4, 10).cast("long")


def geohash_encode(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return the 12-character geohash of a position, or null if its coordinates are out of range."""
    morton_code = _spread_bits(as_column(longitude), 360) * 2 + _spread_bits(
        as_column(latitude), 180
    )
    digits = lpad(conv(morton_code.cast("string"), 10, 32), GEOHASH_LENGTH, "0")
    return when(
        is_valid_coordinate(latitude, longitude),
        translate(digits, _BASE32_DIGITS, _GEOHASH_DIGITS),
    )


def geohash_centre(geohash: ColumnOrName) -> Column:
    """Decode a geohash of up to 12 characters to the centre point of its cell. Returns null for invalid input."""
    geohash = as_column(geohash)

    def decode_axis_midpoint(axis_bits: str, span: float) -> Column:
        digits = translate(geohash, _GEOHASH_DIGITS, _BASE32_DIGITS)
        corners = (
            conv(rpad(digits, GEOHASH_LENGTH, pad_char), 32, 4) for pad_char in "0V"
        )
        low, high = (
            conv(translate(code, "0123", axis_bits), 2, 10).cast("long")
            for code in corners
        )
        return ((low + high + 1) / 2 / _AXIS_STEPS - 0.5) * span

    is_valid = geohash.rlike(rf"\A[{_GEOHASH_DIGITS}]{{1,{GEOHASH_LENGTH}}}\z")
    return when(
        is_valid,
        point(decode_axis_midpoint("0011", 360), decode_axis_midpoint("0101", 180)),
    )


def parse_wkt_lines(wkt: ColumnOrName) -> Column:
    """Split a well-formed LINESTRING or MULTILINESTRING into one comma-separated vertex list per line.

    Returns null for any other input.
    """
    wkt = as_column(wkt)
    return when(wkt.rlike(_WKT_LINES), regexp_extract_all(wkt, lit(r"\(([^()]*+)\)")))


def parse_wkt_vertex(vertex: ColumnOrName) -> Column:
    """Parse one vertex of a list from `parse_wkt_lines` into an array of its two coordinates."""
    return regexp_extract_all(vertex, lit(r"(\S+)")).cast("array<double>")


def parse_geodetic(text: ColumnOrName) -> Column:
    """Parse "latitude, longitude[, altitude m|km]" into a struct of latitude, longitude and altitude_km.

    Returns null for malformed text or out-of-range coordinates. Altitude defaults to 0.
    """
    latitude, longitude, altitude = (
        regexp_extract(text, _GEODETIC, i).try_cast("double") for i in (1, 2, 3)
    )
    units_per_km = when(regexp_extract(text, _GEODETIC, 4) == "m", 1000).otherwise(1)
    position = struct(
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        (coalesce(altitude, lit(0.0)) / units_per_km).alias("altitude_km"),
    )
    return when(is_valid_coordinate(latitude, longitude), position)
