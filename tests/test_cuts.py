"""Cut points on a score against trying every choice."""

import random
from itertools import combinations_with_replacement

import pytest

from foldwise.operators.train import kappa_from_counts, optimize_cuts


@pytest.mark.parametrize("seed", range(4))
def test_no_choice_of_cuts_is_better(spark, seed):
    # Made-up scores with ties, of which some say nothing about the label.
    rng = random.Random(seed)
    rows = [(round(y * rng.random() * 1.5 + rng.random(), 1), y) for y in rng.choices(range(4), k=60)]
    df = spark.createDataFrame([*rows, (None, 3), (2.0, None)], "s double, y int")
    cuts, base, kappa = optimize_cuts(df, "s", "y")
    counts = [(s, y, 1) for s, y in rows]
    places = [-1.0, *sorted({s for s, _ in rows})]
    assert kappa == pytest.approx(max(kappa_from_counts(counts, c) for c in combinations_with_replacement(places, 3)))
    assert kappa == pytest.approx(kappa_from_counts(counts, cuts))
    assert base == pytest.approx(kappa_from_counts(counts, [0.5, 1.5, 2.5]))


def test_cuts_without_a_choice(spark):
    start = [0.5, 1.5, 2.5]
    assert optimize_cuts(spark.createDataFrame([], "s double, y int"), "s", "y") == (start, 0.0, 0.0)
    assert optimize_cuts(spark.createDataFrame([(1.0, 2), (1.0, 2)], "s double, y int"), "s", "y") == (start, 0.0, 0.0)
    cuts, _, kappa = optimize_cuts(spark.createDataFrame([(-9.0, 0), (-8.0, 3)], "s double, y int"), "s", "y")
    assert kappa == 1.0 and all(-9 <= c < -8 for c in cuts)
