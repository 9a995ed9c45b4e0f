"""The tree of shared beginnings against building it node by node, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from ecopulse.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, n bigint, key string, depth int"


def by_hand(conversations):
    """``conversations`` maps each id to its list of (role, text)."""
    members: dict[tuple, list] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(path))))
        out.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below),
                    sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in below) for p in below),
                    sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def built(df):
    return sorted(map(tuple, df.select(COLUMNS).collect()), key=repr)


@pytest.mark.parametrize("block", [1, 3])
def test_matches_building_node_by_node(spark, block):
    rng = random.Random(2)
    made_up: dict[int, list] = {}
    for conv in rng.sample(range(1000), 150):
        base = rng.choice(list(made_up.values())) if made_up and rng.random() < 0.8 else []
        more = [(rng.choice(["user", "", "bot"]), rng.choice(["hi", "yes", "né", ""])) for _ in range(rng.randrange(5))]
        made_up[conv] = base[: rng.randrange(len(base) + 2)] + more
    rows = [(c, t, role, text, 1, "k", 2) for c, turns in made_up.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in made_up] + [(None,), (min(made_up),)], "conv_id bigint")
    assert built(conversation_trie(spark.createDataFrame(rows, SCHEMA), ids, block)) == by_hand(made_up)


def test_odd_turns(spark):
    rows = [(1, None, "user", "a"), (1, 0, None, None), (2, -5, "user", "a"), (2, 9, "", ""), (None, 1, "user", "a"), (3, 1, "a", "b"), (3, 1, "a", "b"),
            (4, 1, "", "ab"), (5, 1, "user", "long " * 50_000)]
    expected = {1: [("user", "a"), ("", "")], 2: [("user", "a"), ("", "")], 3: [("a", "b")] * 2, 4: [("", "ab")], 5: [("user", "long " * 50_000)]}
    got = conversation_trie(spark.createDataFrame([(*r, 1, "k", 2) for r in rows], SCHEMA))
    assert built(got) == by_hand(expected)


def test_empty_table_has_no_nodes(spark):
    assert built(conversation_trie(spark.createDataFrame([], SCHEMA))) == []
