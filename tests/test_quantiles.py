"""Exact percentiles agree with numpy, also in a group of millions of rows."""

import random

import numpy as np
import pytest

from tableload.operators.quantiles import exact_percentiles


def test_exact_percentiles(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 50))) for g in range(3) for _ in range([1, 2, 57][g])]
    rows.append((1, None))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    for g in range(3):
        values = np.array([v for gg, v in rows if gg == g and v is not None])
        assert got[g]["n"] == len(values)
        assert got[g]["p50"] == pytest.approx(np.percentile(values, 50))
        assert got[g]["p95"] == pytest.approx(np.percentile(values, 95))


def test_one_large_group_gives_the_same_exact_median_twice(spark):
    n = 2_000_001
    df = spark.range(n).selectExpr("0 AS g", "(id * 7919) % 2000001 AS v")
    for _ in range(2):
        row = exact_percentiles(df, ["g"], "v", {"p50": 0.5}).collect()
        assert [(r["n"], r["p50"]) for r in row] == [(n, (n - 1) / 2)]
