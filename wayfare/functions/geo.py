"""Great-circle distance and the hotel-name test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions.steps import kept

# Mean Earth radius in metres used for distances.
EARTH_RADIUS_M = 6_371_000.0


def _col(value: Column | str | float) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(float(value))


def haversine_m(
    lat1: Column | str | float,
    lon1: Column | str | float,
    lat2: Column | str | float,
    lon2: Column | str | float,
    earth_radius_m: float = EARTH_RADIUS_M,
) -> Column:
    """Haversine distance in metres between two points given in degrees.

    a = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlon/2), distance = 2·R·asin(√a).
    Rounding can push `a` just above 1 near the antipode, where `asin` would give NaN, so it
    is capped at 1. The cap uses CASE rather than `least`, so a NULL coordinate stays NULL.
    """
    phi1 = F.radians(_col(lat1))
    phi2 = F.radians(_col(lat2))
    d_phi = F.radians(_col(lat2) - _col(lat1))
    d_lambda = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(d_phi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(d_lambda / 2), 2)
    a_capped = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return 2 * F.lit(float(earth_radius_m)) * F.asin(F.sqrt(a_capped))


def is_hotel_name(name: Column | str = "name", keyword: str = "hotel") -> Column:
    """True when the name holds the keyword in any letter case, also inside a longer word.

    Accented forms such as 'Hôtel' do not match. A NULL name gives NULL, which filters out.
    """
    col = F.col(name) if isinstance(name, str) else name
    return F.lower(col).contains(keyword.lower())


def cube(lat: Column | str, lon: Column | str, side_m: float) -> list[Column]:
    """Indices x, y and z of the cube of side `side_m` that holds a point of the globe.

    Points within `side_m` metres lie in the same or in adjacent cubes, with no special case
    at the date line or the poles.
    """
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    position = [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]
    return [F.floor(part * EARTH_RADIUS_M / side_m) for part in position]


def join_within(left: DataFrame, right: DataFrame, radius_m: float) -> DataFrame:
    """Pairs of points at most `radius_m` apart, with their `distance_m`.

    `left` has lat and lon, `right` has lat2 and lon2; columns that both have, such as a
    name, must be equal too. An equality join on cubes finds the candidates.
    """
    keys = [column for column in left.columns if column in right.columns]
    steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    near = left.select("*", *[part.alias(axis) for axis, part in zip("xyz", cube("lat", "lon", radius_m))])
    for axis in "xyz":
        near = near.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    placed = right.select("*", *[part.alias(axis) for axis, part in zip("xyz", cube("lat2", "lon2", radius_m))])
    return (
        near.join(placed, [*keys, "x", "y", "z"])
        .withColumn("distance_m", haversine_m("lat", "lon", "lat2", "lon2"))
        .where(F.col("distance_m") <= radius_m)
        .drop("x", "y", "z")
    )


#: Longest distance within a cube of side 1: the root of 3 and a little for the globe's curve.
CUBE_REACH = 1.8


def boxes(points: DataFrame, side_m: float, inside_m: float, mark: str = "") -> DataFrame:
    """One row per set and cube of side `side_m` that has points of the set.

    Adds the larger cube `inside` around it, one of its points, and `reach`, how far the others
    can lie from that point. `mark` ends the names lat, lon and those of the added columns.
    """
    lat, lon = f"lat{mark}", f"lon{mark}"
    sets = [column for column in points.columns if column not in (lat, lon)]
    cubes = [F.array(*cube(lat, lon, side)).alias(name + mark) for name, side in (("cube", side_m), ("inside", inside_m))]
    point = F.struct(lat, lon)
    grouped = points.groupBy(*sets, *cubes).agg(F.min(point).alias("low"), F.max(point).alias("high"))
    alone = F.col("low") == F.col("high")
    # Sides below a micrometre no longer tell points apart.
    reach = F.when(alone | F.lit(side_m < 1e-6), 0.0).otherwise(CUBE_REACH * side_m)
    return grouped.select(*sets, f"cube{mark}", f"inside{mark}", f"low.{lat}", f"low.{lon}", reach.alias(f"reach{mark}"))


def sets_within(left: DataFrame, right: DataFrame, radius_m: float) -> DataFrame:
    """Pairs (key, other) of point sets with some points at most `radius_m` apart, each once.

    `left` has key, lat and lon, `right` has other, lat2 and lon2; columns that both have, such
    as a name, must be equal too. The radius may be up to 1,000 km.

    Crowded points are never compared one by one: one point stands for all in its cube. Only
    where it leaves open whether two cubes have points close enough, both are cut into smaller ones.
    """
    shared = [column for column in left.columns if column in right.columns]
    side = radius_m / 2
    widest = radius_m + 2 * CUBE_REACH * side
    pairs = join_within(boxes(left, side, side), boxes(right, side, side, "2"), widest)
    found = None
    while True:
        pairs = kept(pairs.where(F.col("distance_m") <= radius_m + F.col("reach") + F.col("reach2")))
        near = pairs.where(F.col("distance_m") <= radius_m).select("key", "other").distinct()
        found = near if found is None else found.union(near)
        unclear = pairs.where(F.col("distance_m") > radius_m).join(near, ["key", "other"], "left_anti").select(
            "key", "other", *shared, F.col("cube").alias("inside"), F.col("cube2").alias("inside2")
        )
        if unclear.isEmpty():
            return found
        # Smaller cubes nest exactly, as eight is a power of two.
        smaller, larger = side / 8, side
        pairs = (
            unclear.join(boxes(left, smaller, larger), ["key", *shared, "inside"])
            .join(boxes(right, smaller, larger, "2"), ["other", *shared, "inside2"])
            .withColumn("distance_m", haversine_m("lat", "lon", "lat2", "lon2"))
        )
        side = smaller
