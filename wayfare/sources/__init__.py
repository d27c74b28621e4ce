"""Readers: CSV, tab-separated text, Parquet and raw text lines into typed DataFrames."""

from wayfare.sources.flights import (
    load_flight_views,
    read_airports_csv,
    read_carriers_csv,
    read_flights_csv,
    read_flights_parquet,
    register_flight_views,
)
from wayfare.sources.places import read_countries_csv, read_places_tsv
from wayfare.sources.social import follow_pairs, read_social_dump_text
from wayfare.sources.tables import read_table, table_path

__all__ = [
    "follow_pairs",
    "load_flight_views",
    "read_airports_csv",
    "read_carriers_csv",
    "read_countries_csv",
    "read_flights_csv",
    "read_flights_parquet",
    "read_places_tsv",
    "read_social_dump_text",
    "read_table",
    "register_flight_views",
    "table_path",
]
