import hashlib
import random

import pytest

from lakeshelf.llm import jobs, prefixes

SCHEMA = "conv_id long, turn long, role string, text string, path string, node long"


def expected(conversations):
    """The tree from its definition; ``conversations`` maps identifiers to lists of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    least = {node: min((i for i in ids if i is not None), default=None) for node, ids in members.items()}
    inner = {node[:-1] for node in members if node}
    out = []
    for node, ids in members.items():
        subtree = [other for other in members if other[:len(node)] == node]
        ends = sorted((i for i in ids if len(conversations[i]) == len(node)), key=lambda i: (i is not None, i or 0))
        out.append((least[node], len(node), least[node[:-1]] if node else None, len(ids), sum(n[:-1] == node for n in subtree if n),
                    sum(n not in inner for n in subtree), sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
                    hashlib.sha256(",".join("" if i is None else str(i) for i in ends).encode()).hexdigest()))
    return sorted(out, key=repr)


def found(spark, conversations):
    rows = [(conv_id, i, role, text, "x", 1) for conv_id, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations] * 2, "conv_id long")
    return sorted(map(tuple, jobs.conversation_tree(spark.createDataFrame(rows, SCHEMA), ids).collect()), key=repr)


def made_up(seed, n, longest=6):
    """Made-up conversations of few different turns, so that many start alike; some have no turns."""
    r = random.Random(seed)
    return {i * 7 - 50: [("u" if d % 2 else "a", r.choice(["", "é", "yes", "no no"])) for d in range(r.randint(0, longest))] for i in range(n)}


@pytest.mark.parametrize("light", [1, 5, 2048])
def test_tree_matches_its_definition(spark, monkeypatch, light):
    monkeypatch.setattr(prefixes, "LIGHT", light)
    conversations = made_up(light, 300) | {None: [("a", "yes")], 10**12: [("a", "yes")] * 40}
    assert found(spark, conversations) == expected(conversations)


def test_lists_of_equal_conversations_are_joined_in_order(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "LIST_BYTES", 30)
    conversations = {i: [("u", "hi"), ("a", "hi")] for i in range(-40, 400)} | {None: []}
    assert found(spark, conversations) == expected(conversations)


def test_no_conversations(spark):
    assert found(spark, {}) == []
    assert found(spark, {3: []}) == expected({3: []})


def test_missing_values_ties_and_long_texts(spark):
    # Made-up turns: null numbers come first, null roles and texts are empty, and turns of one number are ordered alike.
    rows = [(1, None, None, None), (1, 2, "u", "b"), (1, 2, "u", "a"), (2, 2, "u", "a"), (2, 2, "u", "b"), (2, 0, "", ""), (3, 1, "", ""),
            (3, 5, "a", "x" * 3_000_000), (4, 1, "", None), (4, 1, "", None)]
    tree = prefixes.prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.depth, r.conv_id, r.n_convs, r.n_leaves) for r in tree.collect()) == [
        (0, 1, 4, 3), (1, 1, 4, 3), (2, 1, 2, 1), (2, 3, 1, 1), (2, 4, 1, 1), (3, 1, 2, 1)]
