"""Fill-in-the-middle examples against plain slicing."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfare.llm import middle

TEXTS = [
    None, "", "a", "é", "one two\nthree  four\n\nfive", "日本語 текст 🙂🙂🙂\n", "a<P>b", "<<S", ">S>", "\n", " ",
    "word é\n" * 20_000,
]
UNITS = {"characters": r"(?s).", "words": r"[ \t\n\r\v\f]|[^ \t\n\r\v\f]+[ \t\n\r\v\f]?", "lines": r"[^\n]*\n|[^\n]+"}


def plain_way(doc_id: int | None, text: str | None, unit: str) -> tuple:
    parts = re.findall(UNITS[unit], text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * at : 8 * at + 8], 16) for at in range(4)]
    a, b = sorted(draw % (len(parts) + 1) for draw in draws[:2])
    prefix, between, suffix = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return len(parts), "plain", None, None, text or ""
    if draws[3] % 100 < 20:
        return len(parts), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{between}"
    return len(parts), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{between}"


@pytest.mark.parametrize("unit", list(UNITS))
def test_examples_equal_plain_slicing(spark, unit):
    rows = [(at, text) for at, text in enumerate(TEXTS * 12)] + [(None, "no id"), (3, "same id"), (3, "same id")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    made = documents.select("doc_id", "text", middle.fill_in_middle(F.col("text"), F.col("doc_id"), unit=unit).alias("made"))
    found = made.withColumn("back", middle.restored(F.col("made.output"), F.col("made.form"))).collect()
    assert {row.made.form for row in found} == {"plain", "psm", "spm"}
    for row in found:
        assert tuple(row.made) == plain_way(row.doc_id, row.text, unit)
        assert row.back == (row.text or "")
    assert made.limit(0).count() == 0


def test_ranks_equal_counting():
    symbols = np.random.default_rng(1).integers(0, 4, 1_000).astype(np.uint8)
    matrix = middle.WaveletMatrix(symbols)
    positions = np.arange(1_001)
    for symbol in range(4):
        counted = np.concatenate([[0], np.cumsum(symbols == symbol)])
        assert (matrix.rank(symbol, positions) == counted).all()
