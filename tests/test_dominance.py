"""The distributed dominance count against a brute-force count."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tableload.operators.dominance import count_dominating, global_rank


def brute(rows):
    out = {}
    for g, x, y in rows:
        out[(g, x)] = sum(1 for g2, x2, y2 in rows if g2 == g and x2 > x and y2 < y)
    return out


def run(spark, rows, width):
    df = spark.createDataFrame(rows, "g int, x string, y int")
    got = count_dominating(df, ["g"], "x", "y", partitions=3, width=width).collect()
    return {(r["g"], r["x"]): r["n_dominating"] for r in got}


def test_random_groups_small_buckets(spark):
    rng = random.Random(7)
    rows = []
    for g in range(3):
        n = [1, 37, 120][g]
        names = rng.sample(range(10_000), n)
        for v in names:
            rows.append((g, f"f{v:05d}", rng.randint(0, 40)))  # many ties in y
    assert run(spark, rows, width=4) == brute(rows)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 60), st.integers(0, 9)), max_size=40))
def test_property_matches_brute_force(spark, triples):
    seen = set()
    rows = []
    for g, x, y in triples:
        if (g, x) not in seen:
            seen.add((g, x))
            rows.append((g, f"n{x:03d}", y))
    if not rows:
        return
    assert run(spark, rows, width=3) == brute(rows)


def test_ranks_of_a_large_sort_are_unique(spark):
    n = 2_000_000
    ranked = global_rank(spark.range(n).selectExpr("(id * 7919) % 2000000 AS v"), ["v"], 11)
    assert ranked.where("_grank != v").count() == 0 and ranked.count() == n
