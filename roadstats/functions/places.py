"""Positions on the earth: reading them from text, distances, and a grid to look around in.

Positions are looked up in cubes of space rather than in squares of latitude and longitude. A cube is
equally large everywhere, so a search needs no special case at the poles, where meridians meet, or where
the longitude jumps from 180 to -180 degrees.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.functions.texts import decimal_text

EARTH_RADIUS = 6371008.8  # metres
#: Everything in a cube with sides of this share of a distance lies within that distance.
CUBE_SHARE = 0.57


def with_position(df: DataFrame, latitude: str = "LATITUDE", longitude: str = "LONGITUDE") -> DataFrame:
    """``df`` with its two text columns read as degrees, both NULL unless both are numbers on the globe.

    A crash that was not located is recorded at zero, zero, which counts as no position.
    """
    north, east = decimal_text(latitude) + F.lit(0.0), decimal_text(longitude) + F.lit(0.0)  # makes -0.0 plain zero
    read = df.withColumns({latitude: north, longitude: east})
    valid = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180) & ((F.col(latitude) != 0) | (F.col(longitude) != 0))
    return read.withColumns({latitude: F.when(valid, F.col(latitude)), longitude: F.when(valid, F.col(longitude))})


def same_in_all(*columns: str) -> tuple[list[Column], Column]:
    """Aggregates that give each column's value, and the condition that all rows with values agree on them."""
    ends = [(F.min(c).alias(c), F.max(c).alias(f"_most_{c}")) for c in columns]
    agree = [F.col(c) == F.col(f"_most_{c}") for c in columns]
    return [end for pair in ends for end in pair], reduce(lambda a, b: a & b, agree)


def metres_apart(one: str, other: str) -> Column:
    """Great-circle distance between the positions in the structs ``one`` and ``other``."""
    lat1, lat2 = F.radians(f"{one}.latitude"), F.radians(f"{other}.latitude")
    across = F.radians(F.col(f"{other}.longitude") - F.col(f"{one}.longitude"))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def point(place: str) -> Column:
    """The position in metres from the centre of the earth along three axes, which the functions below take."""
    lat, lon = F.radians(f"{place}.latitude"), F.radians(f"{place}.longitude")
    along = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return F.struct(*[(EARTH_RADIUS * at).alias(axis) for at, axis in zip(along, "xyz")])


def _axes(at: str) -> list[Column]:
    return [F.col(f"{at}.{axis}") for axis in "xyz"]


def cube(at: str, side: float) -> Column:
    """The cube of ``side`` metres that holds the point, as its three whole-number coordinates."""
    return F.struct(*[F.floor(along / side).alias(axis) for along, axis in zip(_axes(at), "xyz")])


def cubes_apart(one: str, other: str, side: float, farthest: bool = False) -> Column:
    """The least distance that positions in two cubes can have, or the largest one, in metres through the earth."""
    steps = [F.abs(a - b) for a, b in zip(_axes(one), _axes(other))]
    gaps = [step + 1 if farthest else F.greatest(step - 1, F.lit(0)) for step in steps]
    return side * F.sqrt(reduce(lambda a, b: a + b, [(gap * gap).cast("double") for gap in gaps]))


def own_block(at: str, reach: float, *also: Column, reaches: int = 2) -> Column:
    """Join key of the block of space that holds the point, and of the values ``also``.

    Together with :func:`blocks_around` it brings all points within ``reach`` metres of each other together,
    and others that the caller must still rule out by their distance. A block is ``reaches`` times ``reach`` wide,
    at least twice: wider ones bring more points together, but a point is near fewer of them.
    """
    return F.xxhash64(*also, *[F.floor(along / (reaches * reach)) for along in _axes(at)])


def blocks_around(at: str, reach: float, *also: Column, reaches: int = 2) -> Column:
    """Join keys of all blocks (eight at most) with points within ``reach`` metres of this one."""
    ends = [[F.floor((along + way * reach) / (reaches * reach)) for way in (-1, 1)] for along in _axes(at)]
    return F.array_distinct(F.array(*[F.xxhash64(*also, *corner) for corner in product(*ends)]))
