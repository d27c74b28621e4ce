"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Reviewers confirm toxic documents but rarely certify clean ones, so the classifiers learn
from positives and unlabelled text alone (non-negative positive-unlabelled learning, Kiryo et
al. 2017). Unlabelled text mixes both classes; with the class prior p the risk of calling it
clean is corrected to

    p * E_positive[loss(+1)] + max(0, E_unlabelled[loss(-1)] - p * E_positive[loss(-1)])

and whenever the corrected part turns negative, a step undoes the overfit instead.

Fitting uses a bounded sample (`max_positive`, `max_unlabelled`); scoring reads whole texts.
Features are the presence of words, and of word beginnings (inflected and compound forms share
one), that are markedly more frequent in confirmed documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.sampling import hash_share, share_for

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6, 7)


def terms(text: str | None) -> set[str]:
    """Distinct lower-case words of a whole text, and word beginnings marked with a hyphen."""
    words = set(WORD.findall(text.lower())) if text else set()
    starts = {word[:size] + "-" for size in BEGINNINGS for word in words if len(word) >= size}
    return words | starts


class ToxicityModel(NamedTuple):
    """Linear classifiers over word presence; a score is the mean of their probabilities."""

    words: dict[str, int]
    weights: np.ndarray  # classifiers x words
    bias: np.ndarray  # classifiers

    def score(self, text: str | None) -> float:
        """Probability that a whole text is toxic; null and empty texts have no words."""
        columns = [self.words[word] for word in self.words.keys() & terms(text)]
        logits = self.weights[:, columns].sum(axis=1) + self.bias
        return float(np.mean(1.0 / (1.0 + np.exp(-logits))))


def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many positive and unlabelled texts of each batch every term occurs."""
    for batch in batches:
        positive, unlabelled = Counter(), Counter()
        for text, is_positive, is_unlabelled in batch[["text", "positive", "unlabelled"]].itertuples(index=False):
            found = terms(text)
            if is_positive:
                positive.update(found)
            if is_unlabelled:
                unlabelled.update(found)
        found = list(positive.keys() | unlabelled.keys())
        yield pd.DataFrame({
            "term": found,
            "positive": [positive[term] for term in found],
            "unlabelled": [unlabelled[term] for term in found],
        })


def fit_toxicity(
    documents: DataFrame,
    confirmed: DataFrame,
    class_prior: float,
    max_positive: int = 3_000,
    max_unlabelled: int = 9_000,
    max_words: int = 512,
    min_share: float = 0.02,
    min_deviations: float = 7.0,
    classifiers: int = 3,
) -> ToxicityModel:
    """Train on documents(doc_id, text) and the doc_ids in `confirmed`.

    All of `documents` serves as unlabelled text. A term becomes a feature if `min_share` of
    the confirmed documents hold it (which the words of one much copied document do not reach),
    most documents with it look toxic and chance (`min_deviations` standard errors) cannot
    explain it.
    Without confirmed documents every text scores `class_prior`. Repeated ids in `confirmed`
    count once.
    """
    class_prior = min(max(class_prior, 1e-4), 0.5)
    toxic = (
        confirmed.select("doc_id")
        .where(F.col("doc_id").isNotNull())
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_positive)
        .withColumn("positive", F.lit(True))
    )
    texts = documents.select("doc_id", "text")
    sample = (
        texts.join(F.broadcast(toxic), "doc_id", "left")  # at most max_positive ids
        .withColumn("unlabelled", hash_share("doc_id", share_for(texts, max_unlabelled)))
        .where("positive or unlabelled")
        .select("text", F.coalesce("positive", F.lit(False)).alias("positive"), "unlabelled")
    )
    totals = sample.agg(F.count_if("positive"), F.count_if("unlabelled")).first()
    positives, unlabelled = (total or 0 for total in totals)
    if not positives or not unlabelled:
        logit = np.log(class_prior / (1 - class_prior))
        return ToxicityModel({}, np.zeros((1, 0)), np.array([logit]))

    in_toxic, in_any = F.sum("positive") / positives, F.sum("unlabelled") / unlabelled
    telling = (
        sample.mapInPandas(count_terms, "term string, positive long, unlabelled long")
        .groupBy("term")
        .agg(in_toxic.alias("in_toxic"), in_any.alias("in_any"))
        .withColumn("excess", F.col("in_toxic") - F.col("in_any"))
        .withColumn("chance", F.sqrt(F.greatest("in_any", F.lit(1 / unlabelled)) / positives))
        .where(f"in_toxic >= {min_share} and {class_prior} * in_toxic >= 0.5 * in_any and excess >= {min_deviations} * chance")
        .orderBy(F.desc("excess"), "term")
        .limit(max_words)
        .collect()
    )
    words = {row.term: column for column, row in enumerate(telling)}

    def find_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = [[words[term] for term in words.keys() & terms(text)] for text in batch["text"]]
            yield batch[["positive", "unlabelled"]].assign(columns=columns)

    rows = sample.mapInPandas(
        find_words, "positive boolean, unlabelled boolean, columns array<int>"
    ).collect()
    features = np.zeros((len(rows), len(words)), dtype=np.float32)
    for at, row in enumerate(rows):
        features[at, row.columns] = 1.0
    positive = features[[row.positive for row in rows]]
    mixed = features[[row.unlabelled for row in rows]]
    fitted = [
        fit_positive_unlabelled(positive, mixed, class_prior, seed=seed)
        for seed in range(classifiers)
    ]
    return ToxicityModel(
        words, np.stack([w for w, _ in fitted]), np.array([bias for _, bias in fitted])
    )


def fit_positive_unlabelled(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    class_prior: float,
    seed: int = 0,
    steps: int = 400,
    rate: float = 0.05,
    decay: float = 1e-5,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk of a linear classifier on resampled rows (Adam)."""
    random = np.random.default_rng(seed)
    weights = np.zeros(positive.shape[1] + 1)
    weights[-1] = np.log(class_prior / (1 - class_prior))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    p, u = (
        np.hstack([rows, np.ones((len(rows), 1))])[random.integers(0, len(rows), len(rows))]
        for rows in (positive, unlabelled)
    )
    for step in range(1, steps + 1):
        toxic_p, toxic_u = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (p, u))
        # Logistic loss: -log(prob) for toxic, -log(1 - prob) for clean.
        as_clean = -np.log1p(-toxic_u + 1e-12).mean() + class_prior * np.log1p(-toxic_p + 1e-12).mean()
        clean_slope = toxic_u @ u / len(u) - class_prior * (toxic_p @ p) / len(p)
        if as_clean >= 0:
            slope = class_prior * ((toxic_p - 1) @ p) / len(p) + clean_slope
        else:
            slope = -clean_slope
        slope[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score of each whole text, 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model.score).astype("float64")

    return score(text)
