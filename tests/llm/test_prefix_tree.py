"""The tree of shared beginnings against a plain dictionary of all beginnings."""

import hashlib

import numpy as np
import pytest

from tabloom.llm import prefix_tree

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_tree(conversations):
    """Every beginning with its members, then each count from its definition."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
    rows = []
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        childless = [x for x in below if not any(y[:-1] == x and y for y in members)]
        ends = ",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(node))))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                     sum(1 for x in members if x and x[:-1] == node), len(childless),
                     sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def rows_of(df):
    return sorted((tuple(r[c] for c in COLUMNS) for r in df.collect()), key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_match_a_plain_dictionary(spark, seed):
    rng = np.random.default_rng(seed)
    roles, texts = ["user", "assistant", ""], ["", "hi", "hé", "go on", "stop"]
    turns = lambda n: tuple((roles[rng.integers(3)], texts[rng.integers(5)]) for _ in range(n))
    common = turns(3)
    conversations = {int(c): (common if rng.random() < 0.4 else ()) + turns(rng.integers(0, 4)) for c in rng.choice(500_000, 150, replace=False)}
    conversations |= {-c: common for c in range(1, 40)} | {10**9: turns(60), 10**9 + 1: ()}
    rows = [(c, i, r or None, t or None, "x") for c, own in conversations.items() for i, (r, t) in enumerate(own)]
    rng.shuffle(rows)
    rows = [(int(c), None if i == "0" else int(i), r, t, x) for c, i, r, t, x in rows]
    df = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    assert rows_of(prefix_tree.build_prefix_tree(df, ids)) == plain_tree(conversations)


def test_no_conversations_give_no_nodes_and_one_without_turns_gives_the_root(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_tree.build_prefix_tree(none).count() == 0
    assert rows_of(prefix_tree.build_prefix_tree(none, spark.createDataFrame([(7,)], "conv_id long"))) == plain_tree({7: ()})


def test_the_double_array_finds_all_rows_and_no_others():
    rng = np.random.default_rng(3)
    rows = [tuple(rng.integers(0, 300, rng.integers(0, 5)).tolist()) for _ in range(2000)]
    lengths = np.array([len(r) for r in rows])
    ids = np.array([x for r in rows for x in r])
    trie, reached = prefix_tree.pack(ids, np.cumsum(lengths) - lengths, lengths)
    beginnings = {r[:d + 1] for r in rows for d in range(len(r))}
    assert len(np.unique(reached)) == len(beginnings) and trie.end < 1.2 * len(beginnings) + 300

    def find(row):
        state = np.array([0])
        for x in row:
            state = trie.child(state, np.array([x]))
            if state[0] < 0:
                return None
        return int(state[0])

    asked = [tuple(rng.integers(0, 300, 2).tolist()) for _ in range(500)] + rows[:200]
    assert all((find(r) is not None) == (r in beginnings or r == ()) for r in asked)
