"""The project's Parquet tables, one file or folder per table inside a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("flights", "carriers", "airports", "places", "countries", "social_dump")


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside `data_dir`."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))
