"""Exact discrete percentiles against a sort in Python, with and without histogram narrowing rounds.

The values are made up for the test: repeats, negatives, NULL values and a NULL group included.
"""

from __future__ import annotations

import math
import random

import pytest

from ecopulse.operators.quantiles import discrete_percentiles

PERCENTS = {"p10": 10, "p50": 50, "p90": 90, "p100": 100}


def _brute(rows):
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    out = {}
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        out[g] = tuple(vals[max(0, math.ceil(p * n / 100) - 1)] for p in PERCENTS.values())
    return out


@pytest.mark.parametrize("max_values", [None, 1_000_000, 5, 1])
@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_matches_sorting(spark, max_values, kind):
    rng = random.Random(3)
    rows = []
    for g, size in (("a", 400), ("b", 7), (None, 50), ("c", 1)):
        for _ in range(size):
            v = rng.choice([rng.randint(-10**12, 10**12), rng.randint(0, 20), 5, None])
            rows.append((g, None if v is None else (float(v) / 7 if kind == "double" else v)))
    rows.append(("d", None))
    df = spark.createDataFrame(rows, f"g string, v {kind}")
    got = {r["g"]: tuple(r[n] for n in PERCENTS)
           for r in discrete_percentiles(df, ["g"], "v", PERCENTS, bins=4, max_values=max_values).collect()}
    assert got == _brute(rows)
