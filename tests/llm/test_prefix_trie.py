"""The trie of shared beginnings against plain Python; all turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from hirestream.llm import prefix_trie
from hirestream.llm.range_minimum import RangeMinimum

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, key string, part int"


def trie_by_prefixes(rows):
    """Every distinct prefix, with what it holds, by looking at all of them."""
    conversations = [(c, tuple((r or "", t or "") for r, t in turns or ())) for c, turns in rows if c is not None]
    members = {}
    for c, turns in conversations:
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((c, turns))
    out = []
    for prefix, own in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(c for c, turns in own if turns == prefix))
        parent = min(c for c, _ in members[prefix[:-1]]) if prefix else None
        out.append((min(c for c, _ in own), len(prefix), parent, len(own), len(children), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("seed, part_turns", [(0, 500_000), (1, 9), (2, 25), (3, 60)])
def test_every_prefix_is_counted(spark, monkeypatch, seed, part_turns):
    monkeypatch.setattr(prefix_trie, "PART_TURNS", part_turns)
    rnd = random.Random(seed)
    said = [("user", "one two"), ("user", " three\n"), (None, "x"), ("assistant", None), ("", "x")]
    rows = [(i, [rnd.choice(said[:rnd.choice([1, 2, 5])]) for _ in range(rnd.choice([0, 1, 2, 3, 6]))]) for i in range(70)]
    rows += [(100, None), (7, rows[7][1]), (None, [("user", "left out")]), (101, [said[0]] * 300), (102, [said[0]] * 299)]
    found = prefix_trie.prefix_trie(spark.createDataFrame([(*row, "k", 1) for row in rows], SCHEMA).repartition(3))
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                             "ends_sha256"]
    assert Counter(map(tuple, found.collect())) == Counter(trie_by_prefixes(rows))


def test_without_conversations_there_is_no_node(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ranges_reach_as_far_as_a_scan():
    values = np.random.default_rng(3).integers(0, 6, 90)
    start, floor = np.arange(90).repeat(6), np.tile(np.arange(6), 90)
    minimum = RangeMinimum(values)
    right, left = minimum.reach_right(start, floor), minimum.reach_left(start, floor)
    for at, low, r, l in zip(start, floor, right, left, strict=True):
        assert (values[at + 1:r + 1] >= low).all() and (r == 89 or values[r + 1] < low)
        assert (values[l + 1:at + 1] >= low).all() and (l == 0 or values[l] < low)
        assert minimum.least(np.array([l]), np.array([at]))[0] == values[l:at + 1].min()
