"""Prefix trees against a plain tree of tuples. The conversations are made up for the test."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tarmac.llm.conversation_trie import conversation_prefixes, prefix_tree, subtree_sums
from tarmac.llm.tables import stored


def test_subtree_sums():
    r = random.Random(6)
    for n in (0, 1, 2, 3, 10, 400):
        for reach in (1, 3, 10**6):
            parent = [-1 if r.random() < 0.02 or v == 0 else r.randrange(max(0, v - reach), v) for v in range(n)]
            value = [r.randrange(9) for _ in range(n)]
            want = value[:]
            for v in range(n - 1, 0, -1):
                if parent[v] >= 0:
                    want[parent[v]] += want[v]
            assert subtree_sums(parent, [value, [1] * n])[0] == want


@pytest.mark.parametrize("part_size", [20_000, 15])
def test_tree_equals_plain_tree(spark, part_size):
    r = random.Random(2)
    convs, first = {}, [("user", "hello"), ("assistant", "")]
    for c in range(150):
        length = 40 if c == 7 else r.randint(0, 6)
        convs[c] = (first if r.random() < 0.7 else []) + [(r.choice(["user", None]), r.choice(["x", "yé", None])) for _ in range(length)]
    rows = [(c, k, role, text) for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("node", F.lit("clash"))
    conversations = spark.createDataFrame([(c,) for c in [*convs, 500, 500]], "conv_id long")
    prefixes = stored(conversation_prefixes(turns, conversations, [F.col("turn")]), "prefixes")
    got = {(x.conv_id, x.depth): x for x in prefix_tree(prefixes, part_size).collect()}

    members = defaultdict(list)
    for c, t in [*convs.items(), (500, [])]:
        for d in range(len(t) + 1):
            members[tuple((a or "", b or "") for a, b in t[:d])].append(c)
    assert len(got) == len(members)
    children = defaultdict(int)
    for key in members:
        if key:
            children[key[:-1]] += 1
    for key, convs_here in members.items():
        x = got[min(convs_here), len(key)]
        under = [k for k in members if k[: len(key)] == key]
        assert x.n_convs == len(convs_here) and x.n_children == children[key]
        assert x.parent_conv_id == (min(members[key[:-1]]) if key else None)
        assert x.n_leaves == sum(not children[k] for k in under)
        assert x.saved_bytes == sum((len(members[k]) - 1) * len(k[-1][1].encode()) for k in under if k)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree(conversation_prefixes(turns, turns.select("conv_id"), [F.col("turn")])).count() == 0
