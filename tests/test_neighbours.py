"""Nearest-neighbour distance sums against a brute force over all out-of-fold pairs."""

import math
import random

from foldwise.operators.neighbours import class_distance_sums, first_width

LARGEST_BROADCAST = "spark.sql.maxBroadcastTableSize"


def brute_force(rows, k, classes):
    out = {}
    for key, x, label, fold in rows:
        feats = {}
        for c in classes:
            ds = sorted(math.dist(x, y) for _, y, lab, f in rows if lab == c and f != fold)
            for j in range(1, k + 1):
                feats[f"d_{c}_{j}"] = sum(ds[:j]) if len(ds) >= j else None
        out[key] = feats
    return out


def check(spark, rows, k=3, classes=(0, 1), **kw):
    df = spark.createDataFrame([(key, *x, label, fold) for key, x, label, fold in rows],
                               "id long, a double, b double, c double, label int, fold int")
    got = {r["id"]: r.asDict() for r in class_distance_sums(df, "id", ["a", "b", "c"], "label", "fold",
                                                             list(classes), k=k, **kw).collect()}
    want = brute_force(rows, k, classes)
    assert set(got) == set(want)
    for key, feats in want.items():
        for name, v in feats.items():
            g = got[key][name]
            assert (g is None) == (v is None), (key, name, g, v)
            if v is not None:
                assert math.isclose(g, v, rel_tol=1e-9, abs_tol=1e-12), (key, name, g, v)


def test_clustered_points_with_copies_and_a_scarce_class(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        # Most rows crowd near the origin, a few are far out; copies share one vector.
        if i % 10 == 0:
            x = (rng.random(), rng.random(), rng.random())
        elif i % 7 == 0:
            x = (0.01, 0.0, 0.02)
        else:
            x = (rng.random() * 0.02, rng.random() * 0.02, 0.0)
        rows.append((i, x, 0, i % 5))
    # Class 1 has three rows, all in fold 0, so fold-0 rows find none and others at most 3.
    rows += [(1000, (1.0, 1.0, 1.0), 1, 0), (1001, (0.0, 0.0, 0.0), 1, 0), (1002, (0.0, 0.0, 0.0), 1, 0)]
    check(spark, rows, start_width=1 / 64)


def test_ties_and_a_single_fold_class(spark):
    # Equal distances in every direction, and class 1 living in one fold only.
    rows = [(1, (0.5, 0.5, 0.5), 0, 0), (2, (0.4, 0.5, 0.5), 0, 1), (3, (0.6, 0.5, 0.5), 0, 2),
            (4, (0.5, 0.4, 0.5), 0, 3), (5, (0.5, 0.6, 0.5), 0, 4), (6, (0.5, 0.5, 0.5), 1, 1),
            (7, (0.5, 0.5, 0.5), 1, 1)]
    check(spark, rows, start_width=1 / 16)


def test_one_class_only(spark):
    rows = [(i, (i / 10, 0.0, 1.0), 0, i % 2) for i in range(11)]
    check(spark, rows, k=2, classes=(0, 1))


def test_questions_and_their_copies_stay_off_the_driver(spark):
    # 27 copies of each of 6,000 questions take more than the 4 MB that a broadcast may have here.
    rng = random.Random(3)
    rows = [(i, (rng.random(), rng.random(), rng.random()), i % 2, i % 5) for i in range(3000)]
    df = spark.createDataFrame([(key, *x, label, fold) for key, x, label, fold in rows],
                               "id long, a double, b double, c double, label int, fold int")
    spark.conf.set(LARGEST_BROADCAST, "4m")
    try:
        got = {r["id"]: r for r in class_distance_sums(df, "id", ["a", "b", "c"], "label", "fold", [0, 1]).collect()}
    finally:
        spark.conf.unset(LARGEST_BROADCAST)
    assert len(got) == len(rows)
    for key, x, _, f in rows[:50]:
        near = sorted(math.dist(x, y) for _, y, label, g in rows if label == 1 and g != f)
        assert math.isclose(got[key]["d_1_3"], sum(near[:3]), rel_tol=1e-9)


def test_first_width_follows_the_crowd(spark):
    wide = spark.createDataFrame([(i / 64,) for i in range(64)], "a double")
    dense = spark.createDataFrame([(i / 64 / 1024,) for i in range(64)], "a double")
    assert first_width(wide, ["a"]) == 1 / 4
    assert first_width(dense, ["a"]) == 1 / 4096
