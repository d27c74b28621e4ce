"""Readers for the gazetteer dump and the country list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.schemas import COUNTRY_SCHEMA, PLACE_SCHEMA


def read_places_tsv(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """The headerless tab-separated gazetteer dump as a typed 19-column table.

    Quoting is switched off, so a name that opens with a double quote is read as text
    instead of swallowing the rest of its line. Blanks at either end of a field are kept,
    admin codes stay text with their leading zeros, an empty field is NULL, and in
    PERMISSIVE mode a number or date that does not parse becomes NULL.
    """
    return (
        spark.read.schema(PLACE_SCHEMA)
        .option("sep", "\t")
        .option("header", False)
        .option("quote", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", mode)
        .csv(path)
    )


def read_countries_csv(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """The country list (`Name`, `Code`) from CSV with a header.

    Names holding a comma are enclosed in double quotes (a quote inside is doubled); the
    enclosing quotes are not part of the value. `NA` is Namibia's code, not a missing value.
    """
    return (
        spark.read.schema(COUNTRY_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("mode", mode)
        .csv(path)
    )
