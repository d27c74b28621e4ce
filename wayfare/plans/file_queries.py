"""Jobs over raw input files rather than stored tables.

These take file or folder paths as the data arrives from its producers: flight CSV exports,
the tab-separated gazetteer dump, the country list and the social-graph console dump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.graph import graph_edges, graph_vertices
from wayfare.operators.places import most_common_country
from wayfare.sources.places import read_countries_csv, read_places_tsv
from wayfare.sources.social import follow_pairs, read_social_dump_text


def most_common_country_from_files(
    spark: SparkSession, places_path: str, countries_path: str
) -> DataFrame:
    """Name of the country with the most places, read from the raw dump and country CSV."""
    return most_common_country(
        read_places_tsv(spark, places_path), read_countries_csv(spark, countries_path)
    )


def social_graph_from_dump(spark: SparkSession, dump_path: str) -> tuple[DataFrame, DataFrame]:
    """Weighted follow edges and the vertex table from a console dump text file."""
    edges = graph_edges(follow_pairs(read_social_dump_text(spark, dump_path)))
    return edges, graph_vertices(edges)
