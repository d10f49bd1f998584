"""The tree of shared turns, and sums over subtrees, against plain recursion."""

import random
from collections import defaultdict

from tarnwatch.llm.contraction import subtree_sums
from tarnwatch.llm.trie import prefix_trie


def plain_trie(conversations):
    """(depth, prefix) -> the columns of ``prefix_trie``, for conv_id -> list of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    totals, out = {}, []
    for prefix in sorted(members, key=len, reverse=True):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        below = [totals[c] for c in children[prefix]]
        totals[prefix] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
        ended = sorted(c for c in members[prefix] if len(conversations[c]) == len(prefix)) or None
        above = min(members[prefix[:-1]]) if prefix else None
        out.append((min(members[prefix]), len(prefix), above, len(members[prefix]), len(children[prefix]), *totals[prefix], ended))
    return sorted(out, key=repr)


def test_trie_equals_recursion(spark):
    random.seed(6)
    # Made-up conversations of few different turns, so that many begin alike; one is long, some have no turn.
    talks = {c: [(random.choice(["user", "assistant"]), random.choice(["hi", "é", ""])) for _ in range(random.randint(0, 6))] for c in range(150)}
    talks[200] = [("user", str(k % 3)) for k in range(300)]
    talks[201] = talks[200][:290] + [("user", "other")]
    rows = [(c, k, role or None, text or None, "x") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    everyone = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = sorted((tuple(r) for r in prefix_trie(turns, everyone).collect()), key=repr)
    assert found == plain_trie(talks)


def test_missing_turn_numbers_come_first_and_repeated_rows_count(spark):
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (2, 5, "user", "a"), (2, 5, "user", "a")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    talks = {1: [("user", "a"), ("user", "b")], 2: [("user", "a"), ("user", "a")]}
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_trie(talks)


def test_no_conversation_gives_no_node(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(empty).collect() == []


def test_sums_over_any_forest(spark):
    random.seed(7)
    for shape in (lambda k: k - 1, lambda k: random.randrange(k), lambda k: max(0, k - random.randint(1, 3)), lambda k: 0):
        parent = [None, *(shape(k) for k in range(1, 120)), None]
        depth = [0] * len(parent)
        for k, above in enumerate(parent):
            depth[k] = 0 if above is None else depth[above] + 1
        want = [k * k for k in range(len(parent))]
        for k in sorted(range(len(parent)), key=lambda k: -depth[k]):
            if parent[k] is not None:
                want[parent[k]] += want[k]
        tree = spark.createDataFrame([(k, p, depth[k], k * k) for k, p in enumerate(parent)], "node long, parent long, depth long, v long")
        assert {r.node: r.v for r in subtree_sums(tree, ["v"]).collect()} == dict(enumerate(want))
