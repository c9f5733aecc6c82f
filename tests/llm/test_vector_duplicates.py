"""Pairs of similar vectors against comparing all of them; vectors are random."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from hirestream.llm import cover_tree, vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, n long, unit string"


def groups_of(near: np.ndarray) -> np.ndarray:
    label = np.arange(len(near))
    while True:
        new = np.array([min(label[i], label[near[i]].min(initial=len(near))) for i in range(len(near))])
        if (new == label).all():
            return label
        label = new


def clustered(seed: int, n: int, size: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, size))
    return np.concatenate([rng.normal(size=(n // 3, size)), centres[rng.integers(0, 5, n - n // 3)]
                           + rng.normal(size=(n - n // 3, size)) * rng.choice([0.01, 0.3], (n - n // 3, 1))])


@pytest.mark.parametrize("size", [2, 3, 16])
@pytest.mark.parametrize("cosine", [0.9, 0.5])
def test_trees_find_every_pair(size, cosine):
    points = clustered(size, 900, size)
    points /= np.linalg.norm(points, axis=1)[:, None]
    weights = np.random.default_rng(4).integers(1, 5, 900)
    near = points @ points.T >= cosine
    np.fill_diagonal(near, False)
    for split in [900, 350]:
        if split == 900:
            total, label = cover_tree.linked(points, weights, cosine)
        else:
            near[:split, :split] = near[split:, split:] = False
            total, label = cover_tree.linked(points[:split], weights[:split], cosine, points[split:], weights[split:])
        assert (total == near @ weights).all()
        want = groups_of(near)
        assert len({*zip(label.tolist(), want.tolist(), strict=True)}) == len(set(label.tolist())) == len(set(want.tolist()))


@pytest.mark.parametrize("block", [4096, 25])
def test_links_and_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK_POINTS", block)
    monkeypatch.setattr(vector_duplicates, "MOST_CENTRES", 6)
    vectors = clustered(1, 300, 4).astype(np.float32)
    vectors[::10] *= 50
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[7].tolist()) for i in range(60)]
    rows += [(5, vectors[20].tolist()), (2000, [1.0, 0.0]), (2001, [2.0, 0.0]), (2002, None), (2003, [0.0] * 4),
             (2004, [float("nan"), 1.0, 1.0, 1.0]), (2005, [None, 1.0, 1.0, 1.0]), (2006, []), (2007, [float("inf")] * 4)]
    usable = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v) for _, v in rows]
    near = np.zeros((len(rows), len(rows)), bool)
    for length in [2, 4]:
        own = np.array([i for i, (_, v) in enumerate(rows) if usable[i] and len(v) == length])
        exact = np.array([rows[i][1] for i in own], np.float64)
        exact /= np.linalg.norm(exact, axis=1)[:, None]
        near[np.ix_(own, own)] = exact @ exact.T >= 0.9
    np.fill_diagonal(near, False)
    group, ids = groups_of(near), np.array([i for i, _ in rows])
    least = [int(ids[group == g].min()) for g in group]
    want = Counter((int(i), int(n), c, i == c) for i, n, c in zip(ids, near.sum(1), least, strict=True))
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(4)
    assert Counter(map(tuple, vector_duplicates.similar_vectors(frame).collect())) == want


def test_tables_without_usable_vectors(spark):
    assert vector_duplicates.similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert vector_duplicates.similar_vectors(spark.createDataFrame([(1, None, 1, "x")], SCHEMA)).first() == (1, 0, 1, True)
