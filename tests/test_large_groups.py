"""Windows over groups of which one holds most rows."""

import random

import numpy as np
import pytest

from foldwise.operators.ordering import assign_buckets, split_large_groups
from foldwise.operators.panel import neighbour_deltas
from foldwise.operators.profile import exact_quantiles


@pytest.fixture(scope="module")
def rows():
    # Made-up payments: holder "a" has most of them, times repeat and some amounts are missing.
    rng = random.Random(5)
    out = [(i, rng.choice("aaaaaabc") if i % 50 else None, rng.randrange(90), rng.choice([None, *range(200)])) for i in range(1500)]
    return [(i, k, t, None if x is None else float(x)) for i, k, t, x in out]


def test_large_groups_are_cut_and_others_are_not(spark, rows):
    df = split_large_groups(spark.createDataFrame(rows, "id int, k string, t int, x double"), ["k"], "t", "part")
    found = df.groupBy("k", "part").count().collect()
    assert len(found) > 6 and {r["part"] for r in found if r["k"] is None} == {0}
    assert max(r["count"] for r in found) < 300


def test_neighbours_across_parts(spark, rows):
    df = spark.createDataFrame(rows, "id int, k string, t int, x double")
    found = {r["id"]: (r["prev_amt"], r["next_amt"]) for r in neighbour_deltas(df, ["k"], ["t", "id"], "x", "t").collect()}
    expected = {}
    for k in ("a", "b", "c", None):
        own = sorted((r for r in rows if r[1] == k), key=lambda r: (r[2], r[0]))
        values = [None, *(r[3] for r in own), None]
        expected |= {r[0]: (values[n], values[n + 2]) for n, r in enumerate(own)}
    assert found == expected


def test_quantiles_across_parts(spark, rows):
    df = spark.createDataFrame(rows, "id int, k string, t int, x double")
    for r in exact_quantiles(df, "x", [0.1, 0.5, 0.9], ["k"], few_groups=False).collect():
        own = [x for _, k, _, x in rows if k == r["k"] and x is not None]
        assert r["n"] == len(own)
        assert [r["q0"], r["q1"], r["q2"]] == pytest.approx(np.quantile(own, [0.1, 0.5, 0.9]))


@pytest.mark.parametrize("buckets", [2, 3, 8, 33])
def test_ranges_follow_the_order(spark, buckets):
    df = spark.createDataFrame([(float(i),) for i in range(500)] + [(None,), (float("nan"),)], "x double")
    found = sorted((r["x"], r["_fw_bucket"]) for r in assign_buckets(df, "x", buckets=buckets).collect() if r["x"] is not None and r["x"] == r["x"])
    ranges = [b for _, b in found]
    assert ranges == sorted(ranges) and set(ranges) == set(range(buckets))
