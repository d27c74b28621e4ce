"""Text helpers: words of names, digit runs of dump lines, code clean-up."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def name_words(name: Column | str) -> Column:
    """Words of a name split on the single space character, empty tokens dropped.

    Case, accents and punctuation are kept, and tabs stay inside tokens. A NULL name gives
    a NULL array, which `explode` turns into no rows.
    """
    col = F.col(name) if isinstance(name, str) else name
    return F.filter(F.split(col, " "), lambda token: token != "")


def digit_runs(line: Column | str) -> Column:
    """Every maximal run of ASCII digits in a line, as strings, in order."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(col, F.lit("[0-9]+"), 0)


def is_real_tail_number(tail: Column | str = "TailNum") -> Column:
    """True for an aircraft registration; false for NULL, empty or all-zero placeholders."""
    col = F.col(tail) if isinstance(tail, str) else tail
    return F.coalesce((col != "") & ~col.rlike("^0+$"), F.lit(False))


def normalized_code(code: Column | str) -> Column:
    """A code with surrounding blanks removed and letters upper-cased; NULL stays NULL."""
    col = F.col(code) if isinstance(code, str) else code
    return F.upper(F.trim(col))


def plain_name(name: str | None) -> str:
    """A name without accents, case and punctuation: letters and digits parted by one blank."""
    letters = []
    for char in unicodedata.normalize("NFKD", name or ""):
        kind = unicodedata.category(char)[0]
        if kind != "M":
            letters.append(char.lower() if kind in "LN" else " ")
    return " ".join("".join(letters).split())


def search_name(name: Column | str) -> Column:
    """`plain_name` of a column, for comparing names written in different ways."""

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name).astype(object)

    return plain(name)
