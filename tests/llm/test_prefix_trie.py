"""Prefix trees against one built from lists of turns; all conversations are made up here."""

import hashlib
import random
from collections import defaultdict

import pytest

from statframe.llm.prefix_trie import shared_openings

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def expected(conversations):
    """Nodes from a dict of conv_id to its list of (role, text)."""
    members, out = defaultdict(list), []
    for conv in sorted(conversations):
        for d in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:d])].append(conv)
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        parents = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(path))
        out.append((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), sum(len(p) == len(path) + 1 for p in below),
                    sum(p not in parents for p in below), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def table(spark, conversations):
    rows = [(c, k, role, text, "x", 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.mark.parametrize("shard", [1, 7, 4096])
def test_tree_equals_one_built_from_lists(spark, shard):
    draw = random.Random(shard)
    words = ["", "yes", "no, thanks", "naïve \U0001f600", "x" * 3000]
    conversations = {c * 3 - 200: [(draw.choice(["user", "assistant"]), draw.choice(words)) for _ in range(draw.choice([0, 1, 2, 3, 5]))]
                     for c in range(150)}
    conversations |= {1000 + c: [("user", "hello"), ("assistant", "hello to you")] for c in range(100)}
    found = shared_openings(*table(spark, conversations), shard=shard).collect()
    assert sorted(map(tuple, found), key=str) == expected(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x", 1), (1, 2, "user", "b", "x", 1), (1, 2, "user", "b", "x", 1), (2, 5, "", "", "x", 1),
            (None, 1, "user", "lost", "x", 1), (3, 1, "use", "rb", "x", 1)]
    found = shared_openings(spark.createDataFrame(rows, SCHEMA)).collect()
    want = expected({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")], 3: [("use", "rb")]})
    assert sorted(map(tuple, found), key=str) == want
    assert shared_openings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_long_conversation_needs_no_deep_stack(spark):
    turns = spark.range(20_000).selectExpr("id % 2 as conv_id", "id as turn", "'user' as role", "cast(id div 2 as string) as text")
    tree = shared_openings(turns)
    assert tree.count() == 10_001 and tree.where("depth = 0").first().saved_tokens == sum(len(str(k)) for k in range(10_000))
