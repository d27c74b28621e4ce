"""Gazetteer analytics: elevations, name words, country look-ups and radius searches.

Most places cluster around a few dozen centres and one country holds a large share of all
rows, so every count is a map-side-combined aggregate and the spatial join pre-aggregates
identical coordinates before it shuffles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.geo import EARTH_RADIUS_M, cube, haversine_m, is_hotel_name, join_within, sets_within
from wayfare.functions.steps import kept
from wayfare.functions.text import name_words, search_name
from wayfare.operators.components import connected_components
from wayfare.session import ensure_checkpoint_dir


def project_places(places: DataFrame) -> DataFrame:
    """Name, country code and digital elevation (`dem`, not `elevation`) of every place."""
    return places.select("name", "country_code", "dem")


def country_elevations(places: DataFrame, country_code: str = "CN") -> DataFrame:
    """The `dem` of every place whose country code equals `country_code` exactly.

    Duplicates and the no-data value -9999 are kept; a NULL code never matches.
    """
    return places.where(F.col("country_code") == country_code).select("dem")


def average_elevation(places: DataFrame, country_code: str = "CN") -> DataFrame:
    """Mean `dem` of one country's places, -9999 included; NULL when there are none."""
    return country_elevations(places, country_code).agg(
        F.avg("dem").alias("avg_elevation")
    )


def _words(places: DataFrame, *keys: str) -> DataFrame:
    return places.select(*keys, F.explode(name_words("name")).alias("word"))


def place_name_word_counts(places: DataFrame) -> DataFrame:
    """Occurrences of every word of place names, most frequent first, then by word.

    Names split on single spaces with empty tokens dropped; case, accents and punctuation
    are kept, so 'Inn' and 'inn' differ and '&' is a word.
    """
    return _words(places).groupBy("word").count().orderBy(F.desc("count"), F.asc("word"))


def top_words_per_country(places: DataFrame, top_n: int = 10) -> DataFrame:
    """The `top_n` most frequent name words of each non-NULL country code.

    Ranked by count descending then word; `rank` runs 1, 2, 3 without gaps. Spark applies
    the row-number limit per partition before the window's shuffle, so even the largest
    country only ships its leading candidates.
    """
    counts = (
        _words(places.where(F.col("country_code").isNotNull()), "country_code")
        .groupBy("country_code", "word")
        .count()
    )
    order = Window.partitionBy("country_code").orderBy(F.desc("count"), F.asc("word"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top_n)
        .select("country_code", "word", "count", "rank")
    )


def most_common_country(places: DataFrame, countries: DataFrame) -> DataFrame:
    """The name of the country code with the most places.

    NULL and empty codes are not counted; ties go to the smallest code. The code is chosen
    before the look-up, so a code missing from `countries` gives '' and never falls back to
    the runner-up. Among several names of one code the smallest wins. Always one row.
    """
    top = (
        places.where(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
        .groupBy(F.col("country_code").alias("Code"))
        .count()
        .orderBy(F.desc("count"), F.asc("Code"))
        .limit(1)
    )
    named = top.join(countries.select("Code", "Name"), on="Code", how="left")
    return named.agg(F.coalesce(F.min("Name"), F.lit("")).alias("country"))


def hotels_within_radius(
    places: DataFrame,
    lat: float = 37.80626,
    lon: float = -122.41628,
    radius_m: float = 10_000.0,
    keyword: str = "hotel",
    earth_radius_m: float = EARTH_RADIUS_M,
) -> DataFrame:
    """Places named like a hotel within `radius_m` metres of (`lat`, `lon`). One row.

    The name test runs first and cheaply; the haversine distance is evaluated only for the
    survivors. NULL coordinates never qualify.
    """
    distance = haversine_m(F.lit(lat), F.lit(lon), "latitude", "longitude", earth_radius_m)
    return (
        places.where(is_hotel_name("name", keyword))
        .where(distance <= radius_m)
        .agg(F.count(F.lit(1)).alias("hotel_count"))
    )


def place_summary_by_country(places: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country code (NULL one group): places, hotel-named places, mean dem and name."""
    stats = places.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("places"),
        F.count_if(F.coalesce(is_hotel_name("name"), F.lit(False))).alias("hotels"),
        F.avg("dem").alias("avg_dem"),
    )
    names = countries.groupBy(F.col("Code").alias("country_code")).agg(
        F.min("Name").alias("country")
    )
    return stats.join(names, on="country_code", how="left").select(
        "country_code", "country", "places", "hotels", "avg_dem"
    )


def repeated_places(places: DataFrame) -> DataFrame:
    """Groups of places with exactly equal name and coordinates listed more than once.

    Rows with a NULL name or coordinate are skipped. `first_id` is the smallest id.
    """
    keyed = places.where(
        F.col("name").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    return (
        keyed.groupBy("name", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("geoname_id").alias("first_id"))
        .where(F.col("copies") > 1)
    )


# ---------------------------------------------------------------------------------------
# Radius join between two point sets
# ---------------------------------------------------------------------------------------

# Side of a grid cell in degrees of latitude and longitude.
CELL_DEG = 0.1


def _cell_count_lon(cell_deg: float) -> int:
    return int(round(360.0 / cell_deg))


def _lat_cell(lat_col: Column) -> Column:
    return F.floor(lat_col / CELL_DEG).cast("int")


def _lon_cell(lon_col: Column) -> Column:
    n = _cell_count_lon(CELL_DEG)
    return F.pmod(F.floor((lon_col + 180.0) / CELL_DEG).cast("int"), F.lit(n))


def _neighbour_cells(lat_col: Column, lon_col: Column, radius_m: float, earth_radius_m: float) -> Column:
    """Every grid cell a circle of `radius_m` around the point can touch.

    The latitude span is radius / R; the longitude span widens by 1/cos(latitude) and covers
    the whole circle near the poles. Longitude cells wrap at the date line.
    """
    d_lat = math.degrees(radius_m / earth_radius_m)
    n_lon = _cell_count_lon(CELL_DEG)
    lat_lo = F.floor((lat_col - d_lat) / CELL_DEG).cast("int")
    lat_hi = F.floor((lat_col + d_lat) / CELL_DEG).cast("int")
    max_abs_lat = F.least(F.abs(lat_col) + d_lat, F.lit(90.0))
    cos_edge = F.cos(F.radians(max_abs_lat))
    # Longitude half-width in degrees; the whole circle once the cap reaches a pole.
    d_lon = F.when(cos_edge <= F.lit(d_lat / 180.0), F.lit(180.0)).otherwise(
        F.least(F.lit(180.0), F.lit(d_lat) / cos_edge)
    )
    lon_lo = F.floor((lon_col + 180.0 - d_lon) / CELL_DEG).cast("int")
    lon_hi = F.floor((lon_col + 180.0 + d_lon) / CELL_DEG).cast("int")
    lon_hi = F.least(lon_hi, lon_lo + F.lit(n_lon - 1))
    lat_cells = F.sequence(lat_lo, lat_hi)
    lon_cells = F.transform(F.sequence(lon_lo, lon_hi), lambda c: F.pmod(c, F.lit(n_lon)))
    return F.flatten(
        F.transform(
            lat_cells,
            lambda la: F.transform(lon_cells, lambda lo: F.struct(la.alias("lat_cell"), lo.alias("lon_cell"))),
        )
    )


def count_points_within_radius(
    centres: DataFrame,
    points: DataFrame,
    centre_key: str,
    centre_lat: str,
    centre_lon: str,
    point_lat: str,
    point_lon: str,
    radius_m: float,
    earth_radius_m: float = EARTH_RADIUS_M,
) -> DataFrame:
    """For every centre row, the number of point rows within `radius_m` metres.

    A grid equi-join replaces an all-pairs comparison: points go to the one cell holding
    them, centres to every cell their circle touches, and only pairs sharing a cell have
    their exact haversine distance checked. Points with identical coordinates are first
    merged into one weighted row, so a dense cluster ships once per distinct location;
    adaptive execution splits a cell that is still hot. Centres with no point in range get
    0, and NULL coordinates match nothing.
    """
    located = points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull())
    weighted = located.groupBy(
        _lat_cell(F.col(point_lat)).alias("lat_cell"),
        _lon_cell(F.col(point_lon)).alias("lon_cell"),
        F.col(point_lat).alias("p_lat"),
        F.col(point_lon).alias("p_lon"),
    ).agg(F.count(F.lit(1)).alias("weight"))

    anchored = centres.where(F.col(centre_lat).isNotNull() & F.col(centre_lon).isNotNull())
    probes = anchored.select(
        F.col(centre_key).alias("centre_key"),
        F.col(centre_lat).alias("c_lat"),
        F.col(centre_lon).alias("c_lon"),
        F.inline(_neighbour_cells(F.col(centre_lat), F.col(centre_lon), radius_m, earth_radius_m)),
    )
    distance = haversine_m("c_lat", "c_lon", "p_lat", "p_lon", earth_radius_m)
    hits = (
        probes.join(weighted, on=["lat_cell", "lon_cell"], how="inner")
        .where(distance <= radius_m)
        .groupBy("centre_key")
        .agg(F.sum("weight").alias("hits"))
    )
    return (
        centres.select(F.col(centre_key).alias("centre_key"))
        .join(hits, on="centre_key", how="left")
        .select(
            F.col("centre_key").alias(centre_key),
            F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"),
        )
    )


def hotels_near_airports(
    airports: DataFrame,
    places: DataFrame,
    radius_m: float = 10_000.0,
    keyword: str = "hotel",
    earth_radius_m: float = EARTH_RADIUS_M,
) -> DataFrame:
    """For every airport row, the number of hotel-named places within `radius_m` metres."""
    hotels = places.where(is_hotel_name("name", keyword)).select("latitude", "longitude")
    counts = count_points_within_radius(
        airports, hotels, "iata", "lat", "long", "latitude", "longitude", radius_m, earth_radius_m
    )
    return counts.withColumnRenamed("hits", "hotel_count")


# ---------------------------------------------------------------------------------------
# Names in any spelling, near-duplicates, nearest towns
# ---------------------------------------------------------------------------------------


def place_name_lookup(places: DataFrame) -> DataFrame:
    """Every place under each of its names without case and accents, most populous first."""
    names = F.concat(
        F.array("name", "ascii_name"), F.split(F.coalesce("alternate_names", F.lit("")), ",")
    )
    found = (
        places.select("geoname_id", "population", F.explode(F.array_distinct(names)).alias("name"))
        .select(search_name("name").alias("search_name"), "geoname_id", "population")
        .where("search_name <> ''")
        .distinct()
    )
    order = Window.partitionBy("search_name").orderBy(F.desc("population"), "geoname_id")
    return found.select("search_name", F.row_number().over(order).alias("position"), "geoname_id", "population")


def same_place_groups(places: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Places with their normalised name `plain` and the `keep_id` of their group.

    Two places match if their names are equal but for case, accents and punctuation and they lie
    within `radius_m`. Groups form along chains of matches, and the smallest id names a group.
    Places without a name or coordinates are left out.
    """
    named = kept(
        places.where("name is not null and latitude is not null and longitude is not null")
        .select(
            "geoname_id", "name", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
            search_name("name").alias("plain"),
        )
        .where("plain <> ''")
    )
    # All places of one name in a small cube match, so its smallest id stands for them.
    small = F.array(*cube("lat", "lon", radius_m / 2))
    crowds = named.groupBy("plain", small.alias("cube")).agg(F.min("geoname_id").alias("crowd"))
    placed = kept(named.withColumn("cube", small).join(crowds, ["plain", "cube"]).drop("cube"))
    spots = placed.select("plain", "lat", "lon", "crowd").distinct()
    links = sets_within(spots.toDF("plain", "lat", "lon", "key"), spots.toDF("plain", "lat2", "lon2", "other"), radius_m)
    groups = connected_components(links.toDF("a", "b"))
    return placed.join(groups, F.col("crowd") == F.col("node"), "left").select(
        "geoname_id", "name", "plain", "lat", "lon", F.coalesce("component", "crowd").alias("keep_id")
    )


def near_duplicate_places(places: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Places listed more than once with nearly the same name and point: geoname_id, keep_id, group_size.

    Groups of nothing but exact repeats are left out, see `repeated_places`.
    """
    placed = same_place_groups(places, radius_m)
    sizes = placed.groupBy("keep_id", "name", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.groupBy("keep_id").agg(F.sum("n").alias("group_size"), F.count(F.lit(1)).alias("variants"))
    return placed.join(sizes.where("variants > 1"), "keep_id").select("geoname_id", "keep_id", "group_size")


def airport_nearest_town(airports: DataFrame, places: DataFrame, first_radius_m: float = 5_000.0) -> DataFrame:
    """The nearest populated place of every airport; ties go to the smallest id.

    Airports look within a small radius first. Those without a town there look four times as
    far, and so on around the globe, so dense regions never meet distant airports.
    """
    ensure_checkpoint_dir(airports.sparkSession)
    towns = places.where("feature_class = 'P' and latitude is not null and longitude is not null").select(
        F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"), "geoname_id", F.col("name").alias("town"), "country_code"
    )
    waiting = airports.select("iata", F.col("lat"), F.col("long").alias("lon")).checkpoint()
    found, radius = None, first_radius_m
    town = F.struct("distance_m", "geoname_id", "town", "country_code")
    while not waiting.isEmpty() and radius < 16 * EARTH_RADIUS_M:
        nearest = join_within(waiting, towns, radius).groupBy("iata").agg(F.min(town).alias("best")).checkpoint()
        found = nearest if found is None else found.union(nearest)
        waiting = waiting.join(nearest, "iata", "left_anti").checkpoint()
        radius *= 4
    columns = ["best.geoname_id", "best.town", "best.country_code", "best.distance_m"]
    if found is None:
        found = towns.limit(0).select(F.lit("").alias("iata"), F.struct(F.lit(0.0).alias("distance_m"), "geoname_id", "town", "country_code").alias("best"))
    return airports.select("iata").join(found, "iata", "left").select("iata", *columns)
