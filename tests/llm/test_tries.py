"""The prefix trie of conversations against one built node by node.  All turns are made up for the tests."""

import random
from collections import defaultdict

import pytest

from foldwise.llm.tries import conversation_trie, gather_turns, path_keys

ROWS = "conv_id long, turn long, role string, text string, node_key int"


def plain_trie(paths: dict[int, tuple]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
            if d:
                children[path[: d - 1]].add(path[:d])
    found = {}
    for node in sorted(members, key=len, reverse=True):
        below = [found[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        found[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *found[n], tuple(sorted(c for c in m if paths[c] == n)))
        for n, m in members.items()
    }


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", None, "assistant"]), rng.choice(["yes", "no", None, ""])) for c in range(60) for t in range(rng.randrange(1, 7))]
    rows += [(c, t, "user", "again") for c in range(100, 140) for t in range(3)]  # copies
    rows += [(c, t, "user", f"turn {t if t < 37 else c}") for c in (200, 201) for t in range(50)]  # long, with a long common start
    return [*rows, (300, None, "user", "first"), (300, 0, "user", "yes"), (300, 0, "user", "no"), (None, 0, "user", "nobody's")]


@pytest.mark.parametrize("shard_turns", [5, 1 << 20])
def test_trie_equals_one_built_node_by_node(spark, turns, shard_turns):
    paths = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            paths[conv].append((-1 if turn is None else turn, role or "", text or ""))
    expected = plain_trie({c: tuple(t[1:] for t in sorted(own)) for c, own in paths.items()})
    conversations = gather_turns(spark.createDataFrame([(*r, 1) for r in turns], ROWS))
    ends = defaultdict(list)
    for r in path_keys(conversations).collect():
        ends[r["path_key"]].append(r["conv_id"])
    found = {(*r[:-1], tuple(sorted(ends[r[-1]])) if r[-1] else ()) for r in conversation_trie(conversations, shard_turns).collect()}
    assert found == expected


def test_conversations_without_turns_end_at_the_root(spark):
    nothing = gather_turns(spark.createDataFrame([], ROWS))
    assert conversation_trie(nothing).count() == 0
    silent = spark.createDataFrame([(7, []), (8, [])], nothing.schema)
    assert [tuple(r)[:-1] for r in conversation_trie(silent).collect()] == [(7, 0, None, 2, 0, 1, 0)]
