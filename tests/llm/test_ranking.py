"""Ranked search against scores added up in whole numbers, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from foldwise.llm import ranking

WORDS = "the Cat sat-on a mat, été 12 _x_ Ünder RAIN\nfell over quiet hills".split(" ")
TERM = re.compile("[0-9a-z\x80-\U0010ffff]+")
LOWER = {b: b + 32 for b in range(65, 91)}


def plain_ranks(docs, items, k):
    held = [(d, Counter(TERM.findall((text or "").translate(LOWER)))) for d, text in docs]
    held = [(d, c) for d, c in held if c]
    n, total, df = len(held), sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    for item, text in items:
        asked, scores = Counter(TERM.findall((text or "").translate(LOWER))).items(), []
        for d, c in held:
            m = 75 + 25 * c.total() * n // total
            scores.append((sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, q in asked), d))
        best = sorted((s for s in scores if s[0]), key=lambda s: (-s[0], s[1] is None, s[1]))
        yield from ((item, rank + 1, d, s) for rank, (s, d) in enumerate(best[:k]))


@pytest.mark.parametrize("block_chars", [3_000_000, 1 << 23])
def test_ranks_and_scores_are_exact(spark, monkeypatch, block_chars):
    monkeypatch.setattr(ranking, "DOC_TILE", 16)
    rng = random.Random(2)
    docs = [(d, " ".join(rng.choices(WORDS, k=rng.randrange(40)))) for d in range(150)]
    docs += [(d, docs[3][1]) for d in range(200, 260)] + [(None, docs[3][1]), (900, None), (901, "--- !"), (902, "cat " * 50_000)]  # ties, odd rows
    items = [(i, " ".join(rng.choices(WORDS, k=12))) for i in range(30)] + [(40, None), (41, "unheard"), (42, docs[3][1]), (43, "hills " * 900_000)]
    found = ranking.rank_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, ids int").repartition(3), spark.createDataFrame(items, "item_id long, text string"), 7, block_chars
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_ranks(docs, items, 7), key=str)


def test_nothing_finds_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ranking.rank_documents(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
