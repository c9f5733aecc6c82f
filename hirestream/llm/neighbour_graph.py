"""A robust-pruned directed graph over vectors, built and searched in numpy.

Points enter in batches.  A greedy beam search over the graph so far proposes neighbours
for each; pruning then keeps the nearest and drops every candidate that a kept one is
clearly nearer to, so that the few edges left point in diverse directions.
"""

from __future__ import annotations

import numpy as np

#: Edges of a point, width of the beam, and how much nearer (in squared distance) a kept
#: neighbour must be to a candidate than the point itself to make it superfluous.
EDGES, BEAM, RELAX = 24, 64, 1.44
BATCH = 256


def _distances(points: np.ndarray, ids: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distances of ``points[ids]`` (rows of ids) to one vector per row."""
    away = points[ids] - to[:, None, :]
    return np.einsum("ijk,ijk->ij", away, away)


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray,
                beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Ids and squared distances of the nearest points found for each query, nearest
    first; missing ones have id -1."""
    n, rows = len(queries), np.arange(len(queries))
    ids = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, np.float32)
    done = np.ones((n, beam), bool)
    seen = np.zeros((n, len(points) + 1), bool)  # the last column stands for no point
    ids[:, 0], done[:, 0], seen[:, start], seen[:, -1] = start, False, True, True
    far[:, 0] = _distances(points, ids[:, :1], queries)[:, 0]
    while len(active := np.flatnonzero(~done.all(1))):
        best = np.argmax(~done[active], 1)  # beams are sorted, so the first is the nearest
        done[active, best] = True
        near = edges[ids[active, best]]
        new = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        away = np.where(new, _distances(points, near, queries[active]), np.inf).astype(np.float32)
        all_ids = np.concatenate([ids[active], np.where(new, near, -1)], 1)
        all_far = np.concatenate([far[active], away], 1)
        all_done = np.concatenate([done[active], ~new], 1)
        order = np.argsort(all_far, 1, kind="stable")[:, :beam]
        at = rows[:len(active), None]
        ids[active], far[active], done[active] = all_ids[at, order], all_far[at, order], all_done[at, order]
    return ids, far


def prune(points: np.ndarray, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The edges of the points ``of``, chosen among rows of candidates (-1: none)."""
    candidates = np.where(candidates == of[:, None], -1, candidates)
    away = np.where(candidates >= 0, _distances(points, candidates, points[of]), np.inf)
    order = np.argsort(away, 1, kind="stable")
    rows = np.arange(len(of))
    candidates, away = np.take_along_axis(candidates, order, 1), np.take_along_axis(away, order, 1)
    vectors = points[candidates]
    squares = np.einsum("ijk,ijk->ij", vectors, vectors)
    between = squares[:, :, None] + squares[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
    kept = np.full((len(of), EDGES), -1)
    open_ = candidates >= 0
    for i in range(EDGES):
        first = np.argmax(open_, 1)
        some = open_[rows, first]
        if not some.any():
            break
        kept[some, i] = candidates[rows, first][some]
        open_ &= ~((RELAX * between[rows, first] <= away) & some[:, None])
        open_ &= candidates != np.where(some, kept[:, i], -2)[:, None]
    return kept


def offer_back(points: np.ndarray, edges: np.ndarray, batch: np.ndarray) -> None:
    """Offer every edge of the points ``batch`` to its other end.  A point with many offers
    takes them in several rounds, so that the rows to prune stay narrow."""
    to, back = edges[batch].ravel(), np.repeat(batch, EDGES)
    to, back = to[to >= 0], back[to >= 0]
    by_end = np.argsort(to, kind="stable")
    back = back[by_end]
    ends, begins, sizes = np.unique(to[by_end], return_index=True, return_counts=True)
    for done in range(0, int(sizes.max(initial=0)), 2 * EDGES):
        left = sizes > done
        some, first, n = ends[left], begins[left] + done, np.minimum(sizes[left] - done, 2 * EDGES)
        nth = np.arange(int(n.max()))
        offered = np.where(nth < n[:, None], back[np.minimum(first[:, None] + nth, len(back) - 1)], -1)
        for a in range(0, len(some), 2048):
            own = some[a:a + 2048]
            edges[own] = prune(points, own, np.concatenate([edges[own], offered[a:a + 2048]], 1))


def build_graph(points: np.ndarray, seed: int = 1) -> tuple[np.ndarray, int]:
    """Edges of every point (-1: none) and the point where searches start."""
    n = len(points)
    random = np.random.default_rng(seed)
    start = int(np.argmin(((points - points.mean(0)) ** 2).sum(1)))
    edges = np.full((n, EDGES), -1)
    edges[:, :EDGES // 2] = random.integers(0, n, (n, EDGES // 2))
    order = random.permutation(n)
    for first in range(0, n, BATCH):
        batch = order[first:first + BATCH]
        found, _ = beam_search(points, edges, start, points[batch])
        edges[batch] = prune(points, batch, np.concatenate([found, edges[batch]], 1))
        offer_back(points, edges, batch)
    return edges, start
