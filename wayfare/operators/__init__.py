"""Analytics as plain functions from DataFrames to DataFrames.

- `flights`: counts, rates, exact percentiles, regression and moving averages of flights.
- `places`: elevations, name words, country look-ups and radius searches in the gazetteer.
- `graph`: follow-graph construction, degrees, mutual pairs and PageRank.
- `quality`: validation, exact repeats and latest versions of flight records.
- `sketches`: approximate quantiles, distinct counts and frequent words in bounded memory.
- `models`: a linear arrival-delay model and a logistic cancellation model (Spark ML).
"""
