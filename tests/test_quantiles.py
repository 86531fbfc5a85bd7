"""The exact median equals a brute-force median."""

from __future__ import annotations

import random
import statistics

from wellspring.functions.quantiles import exact_median


def test_exact_median_matches_brute_force_with_a_hot_group(spark):
    rnd = random.Random(3)
    rows = []
    # one group holds most rows; others are small, one has an even count,
    # one a single value, and some values repeat
    rows += [("hot", float(rnd.randint(0, 500))) for _ in range(500)] + [("hot", 0.0)] * 4500
    rows += [("even", v) for v in (1.0, 2.0, 3.0, 10.0)]
    rows += [("one", 7.5)]
    rows += [("dups", v) for v in (2.0, 2.0, 2.0, 9.0)]
    rows += [("nulls", None), ("nulls", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    # a group in which all values differ, over many orders of magnitude
    rows += [("wide", rnd.choice((-1, 1)) * 10 ** rnd.uniform(-9, 9)) for _ in range(3001)]
    df = spark.createDataFrame(rows, "g string, v double")
    want = {}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        want[g] = float(statistics.median(vals))
    assert {r.g: r.median for r in exact_median(df, ["g"], "v").collect()} == want
