"""wayfare: flight, gazetteer and follow-graph analytics on Spark DataFrames.

Subpackages:

- `sources`: readers for CSV, tab-separated, Parquet and raw-text inputs.
- `functions`: reusable column expressions (dates, words, digit runs, haversine).
- `operators`: the analytics, as DataFrame-to-DataFrame functions.
- `plans`: named jobs over a data folder, each with a reference SQL statement of its result.
- `streaming`: Structured Streaming jobs that keep results current as records arrive.
"""

__version__ = "0.1.0"
