"""Language identification for texts that may mix languages.

A document is modelled as a mixture of languages, each with its own distribution of letter
trigrams. Expectation-maximisation estimates the proportions; a language joins the set only
if it raises the likelihood by more than a penalty for the extra parameter, so a stray quote
or name does not turn a text multilingual.

Trigrams hash into a fixed number of cells, so the model's size does not depend on the corpus.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.sampling import hash_share

CELLS = 1 << 15
SLICE = 1 << 20  # characters handled at once, so that very long texts need little memory
UNDETERMINED = "und"


@functools.cache
def letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else 0."""
    return np.array([code if chr(code).isalpha() else 0 for code in range(0x110000)], np.uint64)


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each trigram cell occurs around the letters of a whole text."""
    text = (text or "").lower()
    counts = np.zeros(CELLS, dtype=np.int64)
    for start in range(0, len(text), SLICE):
        part = text[max(start - 1, 0) : start + SLICE + 1]
        codes = letters()[np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)]
        if start == 0:
            codes = np.concatenate([[np.uint64(0)], codes])
        if start + SLICE >= len(text):
            codes = np.concatenate([codes, [np.uint64(0)]])
        before, middle, after = codes[:-2], codes[1:-1], codes[2:]
        mixed = (before * np.uint64(0x9E3779B97F4A7C15)) ^ (middle * np.uint64(0xC2B2AE3D27D4EB4F))
        mixed = (mixed ^ after) * np.uint64(0xD6E8FEB86659FD93)
        counts += np.bincount((mixed[middle > 0] >> np.uint64(49)).view(np.int64), minlength=CELLS)
    return counts


class LanguageModel(NamedTuple):
    languages: list[str]
    likelihoods: np.ndarray  # languages x cells, each row sums to 1

    def mixture(self, text: str | None) -> dict[str, float]:
        """Languages of a whole text with their proportions; empty if it has no letter."""
        counts = trigram_counts(text)
        cells = np.flatnonzero(counts)
        if not len(cells) or not self.languages:
            return {}
        counts, given = counts[cells].astype(np.float64), self.likelihoods[:, cells]
        total = counts.sum()
        single = np.log(given) @ counts
        chosen = [int(np.argmax(single))]
        shares, fit = np.ones(1), single[chosen[0]]
        penalty = 1.5 * np.log(total + 1) + 3
        while len(chosen) < len(self.languages):
            # The likelihood can only rise towards languages with a positive slope.
            slopes = given @ (counts / (shares @ given[chosen])) - total
            slopes[chosen] = -np.inf
            nearest = int(np.argmax(slopes))
            if slopes[nearest] <= 0:
                break
            wider = [*chosen, nearest]
            new_shares, new_fit = maximise(given[wider], counts, fit + penalty)
            if new_fit - fit <= penalty:
                break
            chosen, shares, fit = wider, new_shares, new_fit
        return {self.languages[at]: float(share) for at, share in zip(chosen, shares)}

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the largest proportion (ties: first by name), and that share."""
        mixture = self.mixture(text)
        if not mixture:
            return UNDETERMINED, 0.0
        language = min(mixture, key=lambda name: (-mixture[name], name))
        return language, min(mixture[language], 1.0)


def maximise(given: np.ndarray, counts: np.ndarray, needed: float = -np.inf) -> tuple[np.ndarray, float]:
    """Expectation-maximisation of the proportions; returns them and the log-likelihood.

    The steepest slope bounds how far the likelihood can still rise. The steps end when that is
    next to nothing, or as soon as the likelihood cannot reach `needed`.
    """
    shares, total = np.full(len(given), 1 / len(given)), counts.sum()
    while True:
        mixed = shares @ given
        slopes = given @ (counts / mixed) / total
        fit, rise = float(counts @ np.log(mixed)), total * (slopes.max() - 1)
        if rise <= max(0.01, 1e-6 * total) or fit + rise <= needed:
            return shares, fit
        shares = shares * slopes


def fit_languages(documents: DataFrame, max_documents: int = 1_000) -> LanguageModel:
    """Learn trigram distributions from documents(doc_id, text, lang) with a known language.

    A hash sample of about `max_documents` per language bounds the training.
    """
    known = documents.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sizes = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, CELLS)))
    sampled = F.lit(False)
    for language, rows in sizes.items():
        sampled |= (F.col("lang") == language) & hash_share("doc_id", min(1.0, max_documents / rows))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                counts = sum(map(trigram_counts, texts))
                cells = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": language, "cell": cells, "n": counts[cells]})

    counted = (
        known.where(sampled)
        .select("lang", "text")
        .mapInPandas(count, "lang string, cell int, n long")
        .groupBy("lang", "cell")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(sizes)
    counts = np.full((len(languages), CELLS), 0.5)
    rows = counted["lang"].map({name: at for at, name in enumerate(languages)})
    counts[rows.to_numpy(dtype=int), counted["cell"].to_numpy()] += counted["n"].to_numpy()
    return LanguageModel(languages, counts / counts.sum(axis=1, keepdims=True))


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct (lang, share) for each whole text: `und` and 0 if null or without a letter."""

    @F.pandas_udf("lang string, share double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(list(map(model.predict, texts)), columns=["lang", "share"])

    return identify(text)
