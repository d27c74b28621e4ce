"""Document quality from a conditional random field over the lines of a text.

Each line is good or bad. A linear-chain conditional random field scores a line by its own
features and those of its neighbours, and adjacent labels influence each other; the
forward-backward marginals, weighted by line length, give the document's quality.

Only documents are labelled, so every line of a training document takes its label.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, log1p
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.sampling import hash_share

LINE_FEATURES = 10
STRETCH = 200  # training splits longer texts into chains of this many lines


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(lines x features, characters per line) of the non-blank lines of a whole text."""
    rows, sizes, previous = [], [], None
    for line in (text or "").split("\n"):
        words = line.split()
        if not words:
            continue
        size, count = len(line), len(words)
        plain = sum(map(str.isalpha, words))
        rows.append((
            plain / count,  # words of letters only
            sum(map(str.isupper, words)) / count,
            1 - len(set(words)) / count,
            sum(map(eq, words, words[1:])) / count,  # a word right after itself
            (line.count("|") + line.count("\t")) / count,
            (line.count("!") + line.count("#") + line.count("$") + line.count("%")
             + line.count("&") + line.count("*")) / count,
            min((size - count + 1) / count / 10, 3.0),  # mean word length
            min(log1p(count) / 5, 2.0),
            float(line == previous),
            float(line[-1:] in ".!?\"'"),
        ))
        sizes.append(size)
        previous = line
    return np.array(rows, np.float64).reshape(-1, LINE_FEATURES), np.array(sizes, np.float64)


def with_neighbours(lines: np.ndarray) -> np.ndarray:
    """Features of the previous line, the line, the next line, and a constant."""
    edge = np.zeros((1, lines.shape[1]))
    before, after = np.vstack([edge, lines[:-1]]), np.vstack([lines[1:], edge])
    return np.hstack([lines, before, after, np.ones((len(lines), 1))])


class QualityModel(NamedTuple):
    """`weights` give the log-odds of a good line, `same` the reward for equal neighbours."""

    weights: np.ndarray
    same: float
    unknown: float  # score of texts without any line

    def line_marginals(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each non-blank line is good, and the line lengths."""
        lines, sizes = line_features(text)
        if not len(lines):
            return np.zeros(0), sizes
        odds = with_neighbours(lines) @ self.weights
        forward = messages(odds.tolist(), self.same)
        backward = messages(odds[::-1].tolist(), self.same)[::-1]
        return 1 / (1 + np.exp(-np.clip(odds + forward + backward, -500, 500))), sizes

    def score(self, text: str | None) -> float:
        """Share of a whole text's characters that lie in good lines."""
        good, sizes = self.line_marginals(text)
        return float(good @ sizes / sizes.sum()) if len(good) else self.unknown


def messages(odds: list[float], same: float) -> list[float]:
    """Log-odds that each line receives from the lines before it."""
    received, message = [], 0.0
    for own in odds:
        received.append(message)
        total = max(min(own + message, 500.0), -500.0)
        message = softplus(total + same) - softplus(total - same) - same
    return received


def softplus(x: float) -> float:
    return x if x > 35 else log1p(exp(x))


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_documents: int = 4_000, max_stretches: int = 16, steps: int = 150
) -> QualityModel:
    """Train on documents(doc_id, text) with labels(doc_id, quality 0 or 1).

    A hash sample of about `max_documents` per class, and `max_stretches` evenly spread stretches
    of lines from each of them, bound the training. Without labelled documents every text scores 1.
    """
    known = labels.select("doc_id", "quality").where("quality is not null")
    sizes = {row.quality: row["count"] for row in known.groupBy("quality").count().collect()}
    sampled = F.lit(False)
    for quality, rows in sizes.items():
        share = min(1.0, max_documents / rows)
        sampled |= (F.col("quality") == quality) & hash_share("doc_id", share)
    chosen = known.where(sampled).dropDuplicates(["doc_id"])

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, quality in zip(batch["text"], batch["quality"]):
                lines, _ = line_features(text)
                starts = range(0, len(lines), STRETCH)
                stretches = [lines[at : at + STRETCH] for at in starts[:: -(-len(starts) // max_stretches) or 1]]
                used = sum(map(len, stretches))
                rows = [(stretch.astype(np.float32).tobytes(), quality, used) for stretch in stretches]
                yield pd.DataFrame(rows, columns=["lines", "quality", "of"])

    packed = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # about 2 * max_documents ids
        .select("text", "quality")
        .mapInPandas(features, "lines binary, quality int, of int")
        .collect()
    )
    chains = [np.frombuffer(row.lines, np.float32).reshape(-1, LINE_FEATURES) for row in packed]
    quality = np.array([row.quality for row in packed], np.float64)
    importance = np.array([1 / row.of for row in packed])
    total = sum(sizes.values())
    prior = sizes.get(1, 0) / total if total else 1.0
    if len(set(quality)) < 2:
        return QualityModel(np.zeros(3 * LINE_FEATURES + 1), 0.0, prior)
    weights, same = fit_field(chains, quality, importance, steps)
    return QualityModel(weights, same, prior)


def fit_field(
    chains: list[np.ndarray], quality: np.ndarray, importance: np.ndarray, steps: int
) -> tuple[np.ndarray, float]:
    """Maximise the conditional likelihood of the line labels (Adam on all chains at once).

    `quality` labels all lines of a chain; `importance` is what each of its lines counts.
    """
    order = np.argsort([-len(chain) for chain in chains], kind="stable")
    chains = [with_neighbours(chains[at]) for at in order]
    quality, importance = quality[order], importance[order]
    sizes = np.array([len(chain) for chain in chains])
    # Rows go by position in the chain: first all first lines, then all second lines, ...
    active = [int((sizes > at).sum()) for at in range(sizes[0])]
    lines = np.vstack([chains[doc][at] for at in range(sizes[0]) for doc in range(active[at])])
    starts = np.concatenate([[0], np.cumsum(active)])
    truth = np.concatenate([quality[:count] for count in active])
    importance = np.concatenate([importance[:count] for count in active])
    importance /= importance.sum()

    parameters = np.zeros(lines.shape[1] + 1)
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        odds, same = lines @ parameters[:-1], parameters[-1]
        forward, backward = np.zeros(len(odds)), np.zeros(len(odds))

        def passed(total: np.ndarray) -> np.ndarray:
            return np.logaddexp(0, total + same) - np.logaddexp(0, total - same) - same

        for at in range(1, len(active)):
            now, last = slice(starts[at], starts[at + 1]), slice(starts[at - 1], starts[at - 1] + active[at])
            forward[now] = passed(odds[last] + forward[last])
        for at in range(len(active) - 1, 0, -1):
            now, last = slice(starts[at], starts[at + 1]), slice(starts[at - 1], starts[at - 1] + active[at])
            backward[last] = passed(odds[now] + backward[now])
        good = 1 / (1 + np.exp(-(odds + forward + backward)))
        slope = np.zeros_like(parameters)
        slope[:-1] = ((good - truth) * importance) @ lines
        for at in range(1, len(active)):
            now, last = slice(starts[at], starts[at + 1]), slice(starts[at - 1], starts[at - 1] + active[at])
            left, right = odds[last] + forward[last], odds[now] + backward[now]
            both = np.logaddexp(same, left + right + same)
            differ = np.logaddexp(left - same, right - same)
            # Neighbours of one document always agree in training; the model expects fewer.
            slope[-1] -= ((1 - np.tanh((both - differ) / 2)) / 2 * importance[now]).sum()
        slope += 1e-4 * parameters
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope**2
        parameters -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        parameters[-1] = np.clip(parameters[-1], 0.0, 2.0)
    return parameters[:-1], float(parameters[-1])


def quality_score(model: QualityModel, text: Column) -> Column:
    """Quality of each whole text, 0 to 1; texts without a line score the share of good labels."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model.score).astype("float64")

    return score(text)
