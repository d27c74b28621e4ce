"""Gazetteer jobs over a data folder holding `places`, `countries` and `airports` tables.

Each job has a reference query in DuckDB SQL beside it, over views of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators import gazetteer
from wayfare.operators import places as ops
from wayfare.session import dataset_tag, shared_path
from wayfare.sources.tables import read_table

# Default parameters of the single-country and single-point jobs.
COUNTRY_CODE = "CN"
CENTRE_LAT, CENTRE_LON = 37.80626, -122.41628
RADIUS_M = 10_000.0


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places")


def project_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, country code and digital elevation of every place."""
    return ops.project_places(_places(spark, data_dir))


PROJECT_PLACES_SQL = "SELECT name, country_code, dem FROM places"


def country_elevations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digital elevation of every place in China ('CN')."""
    return ops.country_elevations(_places(spark, data_dir), COUNTRY_CODE)


COUNTRY_ELEVATIONS_SQL = f"SELECT dem FROM places WHERE country_code = '{COUNTRY_CODE}'"


def average_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean digital elevation of the places in China ('CN')."""
    return ops.average_elevation(_places(spark, data_dir), COUNTRY_CODE)


AVERAGE_ELEVATION_SQL = (
    f"SELECT avg(dem) AS avg_elevation FROM places WHERE country_code = '{COUNTRY_CODE}'"
)


# Words of place names: split on single spaces, empty tokens dropped.
_WORDS_SQL = "unnest(list_filter(string_split(name, ' '), lambda t: t <> ''))"


def place_name_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of place names with its count, most frequent first."""
    return ops.place_name_word_counts(_places(spark, data_dir))


PLACE_NAME_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT {_WORDS_SQL} AS word FROM places)
GROUP BY word ORDER BY count DESC, word
"""


def top_words_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent name words of each country."""
    return ops.top_words_per_country(_places(spark, data_dir), 10)


TOP_WORDS_PER_COUNTRY_SQL = f"""
SELECT country_code, word, count, rank::INTEGER AS rank FROM (
  SELECT country_code, word, count(*) AS count,
         row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, word) AS rank
  FROM (SELECT country_code, {_WORDS_SQL} AS word FROM places WHERE country_code IS NOT NULL)
  GROUP BY country_code, word)
WHERE rank <= 10
"""


def most_common_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name of the country with the most places."""
    return ops.most_common_country(_places(spark, data_dir), read_table(spark, data_dir, "countries"))


MOST_COMMON_COUNTRY_SQL = """
SELECT coalesce(min(c.Name), '') AS country FROM (
  SELECT country_code FROM places WHERE country_code IS NOT NULL AND country_code <> ''
  GROUP BY country_code ORDER BY count(*) DESC, country_code LIMIT 1) t
LEFT JOIN countries c ON c.Code = t.country_code
"""


def hotels_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel-named places within 10 km of (37.80626, -122.41628)."""
    return ops.hotels_within_radius(_places(spark, data_dir), CENTRE_LAT, CENTRE_LON, RADIUS_M)


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    return f"(2 * 6371000.0 * asin(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)))"


HOTELS_WITHIN_RADIUS_SQL = f"""
SELECT count(*) AS hotel_count FROM places
WHERE contains(lower(name), 'hotel')
  AND {_haversine_sql(str(CENTRE_LAT), str(CENTRE_LON), 'latitude', 'longitude')} <= {RADIUS_M}
"""


def hotels_near_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every airport, hotel-named places within 10 km."""
    return ops.hotels_near_airports(
        read_table(spark, data_dir, "airports"), _places(spark, data_dir), RADIUS_M
    )


HOTELS_NEAR_AIRPORTS_SQL = f"""
SELECT a.iata, count(h.latitude) AS hotel_count
FROM airports a
LEFT JOIN (SELECT latitude, longitude FROM places WHERE contains(lower(name), 'hotel')) h
  ON {_haversine_sql('a.lat', 'a.long', 'h.latitude', 'h.longitude')} <= {RADIUS_M}
GROUP BY a.iata
"""


def place_summary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country code: places, hotel-named places, mean dem and the country's name."""
    return ops.place_summary_by_country(
        _places(spark, data_dir), read_table(spark, data_dir, "countries")
    )


PLACE_SUMMARY_BY_COUNTRY_SQL = """
SELECT p.country_code, c.country, p.places, p.hotels, p.avg_dem FROM (
  SELECT country_code, count(*) AS places,
         count(*) FILTER (WHERE contains(lower(name), 'hotel')) AS hotels, avg(dem) AS avg_dem
  FROM places GROUP BY country_code) p
LEFT JOIN (SELECT Code, min(Name) AS country FROM countries GROUP BY Code) c
  ON c.Code = p.country_code
"""


def repeated_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places listed more than once with the same name and coordinates."""
    return ops.repeated_places(_places(spark, data_dir))


REPEATED_PLACES_SQL = """
SELECT name, latitude, longitude, count(*) AS copies, min(geoname_id) AS first_id
FROM places WHERE name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY name, latitude, longitude HAVING count(*) > 1
"""


def place_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the table that finds places by any of their names."""
    path = shared_path(spark, "tables", dataset_tag(data_dir), "place_names")
    ops.place_name_lookup(read_table(spark, data_dir, "places")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def places_near_place_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate entries of the merged gazetteer, with the id to keep."""
    return ops.near_duplicate_places(read_table(spark, data_dir, "places_merged"))


def airport_nearest_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """The populated place nearest to every airport."""
    return ops.airport_nearest_town(read_table(spark, data_dir, "airports"), read_table(spark, data_dir, "places"))


AIRPORT_NEAREST_TOWN_SQL = """
WITH far AS (
  SELECT iata, geoname_id, name, country_code, 2 * 6371000 * asin(sqrt(least(1,
    pow(sin(radians(latitude - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - long) / 2), 2)))) AS distance_m
  FROM airports JOIN places ON feature_class = 'P')
SELECT iata, geoname_id, name AS town, country_code, distance_m
FROM airports LEFT JOIN (
  SELECT * FROM far QUALIFY row_number() OVER (PARTITION BY iata ORDER BY distance_m, geoname_id) = 1) USING (iata)
"""


def misspelt_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """For names of the merged list that the gazetteer lacks, the known name they may misspell."""
    return gazetteer.misspelt_place_names(
        read_table(spark, data_dir, "places"), read_table(spark, data_dir, "places_merged")
    )


def gazetteer_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gazetteer with the missing places of the merged list; unusable rows go to quarantine."""
    merged = read_table(spark, data_dir, "places_merged")
    folder = shared_path(spark, "tables", dataset_tag(data_dir), "gazetteer")
    gazetteer.unusable_places(merged).write.mode("overwrite").parquet(f"{folder}/quarantine")
    updated = gazetteer.updated_gazetteer(read_table(spark, data_dir, "places"), merged)
    updated.write.mode("overwrite").parquet(f"{folder}/places")
    return spark.read.parquet(f"{folder}/places")
