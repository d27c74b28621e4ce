"""The social-graph dump: raw console lines to follow pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.text import digit_runs


def read_social_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a database console dump as a one-column table `line`."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def follow_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One `(src, dst)` row for every line holding exactly two runs of ASCII digits.

    Everything else on the line (bars, tabs, blanks, minus signs, decimal points, letters)
    is ignored, so '-12 | 34' gives (12, 34) while '1.5 | 3' has three runs and gives
    nothing. Header, rule, footer and blank lines hold no two runs and drop out. A run
    too large for a 64-bit integer drops its line. Equal pairs repeat, one row per line.
    """
    runs = lines.select(digit_runs(line_col).alias("runs")).where(F.size("runs") == 2)
    pairs = runs.select(
        F.col("runs")[0].try_cast("bigint").alias("src"),
        F.col("runs")[1].try_cast("bigint").alias("dst"),
    )
    return pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
