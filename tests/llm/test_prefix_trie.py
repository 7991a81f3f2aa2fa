"""The tree of conversation openings against one built from all openings."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from reelroute.llm import count_min, prefix_trie, turn_order


def _tree(told: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(set), defaultdict(set)
    for conv, turns in told.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    def below(node: tuple) -> tuple[int, int]:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        sums = [below(child) for child in children[node]]
        return sum(leaves for leaves, _ in sums) or 1, (len(members[node]) - 1) * words + sum(saved for _, saved in sums)

    rows = set()
    for node in list(members):
        ends = ",".join(str(conv) for conv in sorted(members[node]) if len(told[conv]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), *below(node), sha256(ends.encode()).hexdigest()))
    return rows


def _conversations(n: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(n)
    turns = [("user", "Hi there"), ("assistant", "Hello. How are you?"), ("user", ""), ("", "a\tb"), ("userH", "i there")]
    return {conv: [rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 2, 4, 9]))] for conv in range(n)} | {n: [turns[0]] * 40, n + 1: [turns[0]] * 37}


@pytest.mark.parametrize("n,cells", [(60, None), (60, 4), (0, None)])
def test_tree_equals_one_built_from_all_openings(spark, monkeypatch, n, cells):
    if cells:  # so small a sketch proves little, and mistakes most openings for shared ones
        monkeypatch.setattr(count_min, "cells_for", lambda n_keys: cells)
        monkeypatch.setattr(prefix_trie, "in_order", lambda turns: turn_order.in_order(turns.repartition(7)))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # conversations then spread over partitions
    told = _conversations(n)
    rows = [(conv, nth or None, role or None, text or None, 1) for conv, own in told.items() for nth, (role, text) in enumerate(own)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth long")
    ids = spark.createDataFrame([(conv,) for conv in told], "conv_id long")
    got = [tuple(row) for row in prefix_trie.prefix_trie(table, ids).collect()]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(set(got)) and set(got) == _tree(told)


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(table).count() == 0


def test_repeated_rows_and_no_id(spark):
    rows = [(None, 1, "user", "a b"), (None, 1, "user", "a b"), (3, 1, "user", "a b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(row.depth, row.conv_id): row for row in prefix_trie.prefix_trie(table).collect()}
    assert {key: row.n_convs for key, row in got.items()} == {(0, 3): 2, (1, 3): 2, (2, None): 1}
    assert got[0, 3].saved_tokens == 2


def test_sketch_never_calls_a_repeated_key_single(spark):
    keys = np.random.default_rng(3).integers(0, 2**63, (500, 2)).astype("<u8")
    twice = [bytes(key.tobytes()) for key in [*keys, *keys[:200]]]
    sketch = count_min.count(spark.createDataFrame([(key,) for key in twice], "key binary").repartition(5), 4096)
    once = count_min.seen_once(sketch, keys)
    assert not once[:200].any() and once[200:].mean() > 0.8
