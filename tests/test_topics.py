"""Topic weights of payment columns."""

import pytest

from foldwise.operators.encode import label_vocabulary
from foldwise.plans import topics
from foldwise.plans.payments import POOLED_SQL, UID2_SQL, UID3_SQL, UID_SQL
from tests.conftest import duck


def vectors(spark, tmp_path, places=topics.WORD_PLACES):
    # Made-up rows: values a and b share words, as do c and d, and e and f.
    words = {"a": "uv", "b": "uv", "c": "wx", "d": "wx", "e": "yz", "f": "yz"}
    rows = spark.createDataFrame([(v, w) for v, own in words.items() for w in own for _ in range(10)], "left string, right string")
    return topics.word_vectors(topics.seen_together(rows, ["left", "right"]), label_vocabulary(rows, ["left", "right"]), str(tmp_path / "words"), places)


def test_values_with_the_same_words_share_a_topic(spark, tmp_path):
    found = topics.topic_weights(vectors(spark, tmp_path), ["left", "right"]).where("value_column = 'left'").collect()
    main = {r["value"]: max(range(3), key=lambda i: r[f"topic_{i + 1}"]) for r in found}
    assert main["a"] == main["b"] and main["c"] == main["d"] and main["e"] == main["f"]
    assert len(set(main.values())) == 3


def test_vectors_hold_every_word_in_bounded_places(spark, tmp_path):
    for places, size in ((100, 6), (4, 4)):
        found = vectors(spark, tmp_path / str(places), places).where("value_column = 'left'").collect()
        assert len(found) == 6
        for r in found:
            assert r["features"].size == size and sum(r["features"].values) == r["payments"] == 20


def test_every_value_gets_weights_by_every_other_column(spark, odd_dir):
    found = topics.payment_topic_features(spark, odd_dir).collect()
    keys = {"uid": UID_SQL, "uid2": UID2_SQL, "uid3": UID3_SQL}
    con = duck(odd_dir)
    expected = {}
    for c in topics.COLUMNS:
        value = keys.get(c, f"coalesce(CAST({c} AS VARCHAR), 'nan')")
        for v, n in con.sql(f"WITH pooled AS ({POOLED_SQL}) SELECT {value}, count(*) FROM pooled GROUP BY 1").fetchall():
            expected |= {(c, w, v): n for w in topics.COLUMNS if w != c}
    assert {(r["value_column"], r["word_column"], r["value"]): r["payments"] for r in found} == expected
    assert len(found) == len(expected)
    for r in found:
        weights = [r["topic_1"], r["topic_2"], r["topic_3"]]
        assert min(weights) >= 0 and sum(weights) == pytest.approx(1, abs=1e-6)
