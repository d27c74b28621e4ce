"""Approximate answers meet their error bounds; models match exact solutions."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest

from tests.builders import flights, places
from wayfare.operators import models, sketches
from wayfare.plans import model_queries


def _rank_ok(values, v, p, eps=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= (p + eps) * n and at_most >= (p - eps) * n


def test_approx_quantiles_within_rank_error(spark, sf001, duck001):
    values = [r[0] for r in duck001.execute(
        "SELECT CarrierDelay FROM flights WHERE CarrierDelay IS NOT NULL").fetchall()]
    v = model_queries.approx_carrier_delay_p95(spark, sf001).first()[0]
    assert _rank_ok(values, v, 0.95)
    by_origin = collections.defaultdict(list)
    for origin, d in duck001.execute("SELECT Origin, DepDelay FROM flights").fetchall():
        by_origin[origin].append(d)
    rows = model_queries.approx_departure_delay_quantiles_by_origin(spark, sf001).collect()
    assert {r["Origin"] for r in rows} == set(by_origin)
    for r in rows:
        vals = [x for x in by_origin[r["Origin"]] if x is not None]
        if not vals:
            assert r["p50"] is None and r["p90"] is None
            continue
        assert _rank_ok(vals, r["p50"], 0.5) and _rank_ok(vals, r["p90"], 0.9)


def test_approx_distinct_tails_within_five_percent(spark, sf001, duck001):
    exact = dict(duck001.execute(
        "SELECT UniqueCarrier, count(DISTINCT CASE WHEN TailNum <> '' THEN TailNum END) FROM flights GROUP BY 1"
    ).fetchall())
    got = dict(model_queries.approx_distinct_aircraft_by_carrier(spark, sf001).collect())
    assert got.keys() == exact.keys()
    for k, e in exact.items():
        assert (got[k] == 0) if e == 0 else abs(got[k] - e) <= 0.05 * e


def test_frequent_words_bounds(spark, sf001, duck001):
    names = [r[0] for r in duck001.execute("SELECT name FROM places").fetchall()]
    counts = collections.Counter(w for n in names if n for w in n.split(" ") if w)
    total = sum(counts.values())
    got = dict(model_queries.approx_frequent_place_words(spark, sf001).collect())
    for w, c in counts.items():
        if c >= 0.001 * total:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= 0.0005 * total
        assert abs(est - counts[w]) <= 0.0005 * total


def test_frequent_words_among_very_many(spark):
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(1.2))}" for _ in range(20_000)]
    df = places(spark, *[{"name": " ".join(words[i:i + 20])} for i in range(0, len(words), 20)])
    got = dict(sketches.approx_frequent_place_words(df.repartition(4), support=0.01, error=0.005).collect())
    truth = collections.Counter(words)
    t = len(words)
    for w, c in truth.items():
        if c >= 0.01 * t:
            assert w in got and abs(got[w] - c) <= 0.005 * t
    assert all(truth[w] >= 0.005 * t for w in got)
    assert sketches.approx_frequent_place_words(df.limit(0)).count() == 0


def test_linear_model_matches_least_squares(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(300):
        dep, taxi, dist = rng.randint(-20, 200), rng.randint(3, 40), rng.randint(100, 3000)
        rows.append({"DepDelay": dep, "TaxiOut": taxi, "Distance": dist,
                     "ArrDelay": int(dep + 0.5 * taxi - 0.001 * dist + rng.gauss(0, 5))})
    rows += [{"DepDelay": 5, "TaxiOut": None, "Distance": 10, "ArrDelay": 999},
             {"DepDelay": 5, "TaxiOut": 5, "Distance": 10, "ArrDelay": 999, "Cancelled": 1},
             {"DepDelay": 5, "TaxiOut": 5, "Distance": 10, "ArrDelay": 999, "Diverted": 1}]
    got = dict(models.arrival_delay_linear_model(flights(spark, *rows)).collect())
    data = rows[:300]
    a = np.array([[1, r["DepDelay"], r["TaxiOut"], r["Distance"]] for r in data], dtype=float)
    y = np.array([r["ArrDelay"] for r in data], dtype=float)
    beta = np.linalg.lstsq(a, y, rcond=None)[0]
    for name, value in zip(["intercept", "DepDelay", "TaxiOut", "Distance"], beta):
        assert got[name] == pytest.approx(value, rel=1e-6, abs=1e-8)


def test_logistic_model_matches_newton_solution(spark):
    rng = random.Random(5)
    rows = []
    for carrier, base in [("AA", 0.05), ("BB", 0.2), ("CC", 0.01)]:
        for month in (1, 2, 3):
            for _ in range(80):
                rows.append({"UniqueCarrier": carrier, "Month": month,
                             "Cancelled": int(rng.random() < base * month)})
    got = {(r["UniqueCarrier"], r["Month"]): r["probability"]
           for r in models.cancellation_probability_model(flights(spark, *rows)).collect()}
    carriers, months = ["AA", "BB", "CC"], [1, 2, 3]
    x = np.array([[1] + [c == k for k in carriers] + [m == k for k in months]
                  for c, m in ((r["UniqueCarrier"], r["Month"]) for r in rows)], dtype=float)
    y = np.array([r["Cancelled"] for r in rows], dtype=float)
    penalty = np.eye(x.shape[1]) * 2 * 0.0005
    penalty[0, 0] = 0
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - y) / len(y) + penalty @ w
        hess = (x.T * (p * (1 - p))) @ x / len(y) + penalty
        w -= np.linalg.solve(hess, grad)
    for (c, m), prob in got.items():
        z = w[0] + w[1 + carriers.index(c)] + w[4 + months.index(m)]
        assert prob == pytest.approx(1 / (1 + np.exp(-z)), abs=1e-6)
    assert len(got) == 9
