"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames; `queries` applies them to a folder of
tables. Nothing outside this package depends on it.
"""
