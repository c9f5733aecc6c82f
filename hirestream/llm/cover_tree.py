"""Cover trees over unit vectors, and all pairs within a distance by walking two at once.

Each level covers the points of a node by balls of half its radius.  Two nodes whose balls
are further apart than the wanted distance hold no pair; two whose balls lie within it hold
nothing but pairs, which are counted without comparing them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hirestream.llm.components import Groups

#: Points of a node that is not divided, and how many centres are tried at once.
LEAF, TRIED = 64, 256
#: Room for rounding when a bound alone decides.
SLACK = 1e-6


class Node(NamedTuple):
    first: int  # the node's points are those from first to last, the centre being the first
    last: int
    radius: float  # of its points around the centre
    children: list[Node]


def _balls(points: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Places of points, dealt to centres that are more than ``radius`` apart; each centre
    leads its own."""
    left = np.arange(len(points))
    near = 1 - radius * radius / 2
    while len(left):
        close = points[left[:TRIED]] @ points[left].T >= near
        free = np.ones(len(left), bool)
        for i in range(len(close)):
            if free[i]:
                close[i, i] = True
                own = np.flatnonzero(close[i] & free)
                free[own] = False
                yield left[np.concatenate([[i], own[own != i]])]
        left = left[free]


class CoverTree:
    """``order`` lists the places of the given points as the tree has them."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.points = points
        # Levels are built one after another, from the whole sphere down.
        self.root = self._node(0, len(points), 2.0)
        self.points = points[self.order]

    def _node(self, first: int, last: int, cover: float) -> Node:
        own = self.points[self.order[first:last]]
        radius = float(np.sqrt(np.maximum(2 - 2 * (own @ own[0]), 0)).max())
        children: list[Node] = []
        if last - first > LEAF and radius > SLACK and cover:
            while cover / 2 >= radius:
                cover /= 2
            places = self.order[first:last].copy()
            balls = [*_balls(own, cover / 2)]
            # Balls of few points are one leaf together: comparing them takes less time than
            # ruling them out one by one.
            small = [ball for ball in balls if len(ball) <= LEAF]
            large = [(ball, cover / 2) for ball in balls if len(ball) > LEAF]
            leaf = [(np.concatenate(small), 0.0)] if small else []
            at = first  # the part with the node's own centre comes first
            for ball, within in [*leaf, *large] if len(balls[0]) <= LEAF else [*large, *leaf]:
                self.order[at:at + len(ball)] = places[ball]
                children.append(self._node(at, at + len(ball), within))
                at += len(ball)
        return Node(first, last, radius, children)


def linked(points: np.ndarray, weights: np.ndarray, cosine: float, others: np.ndarray | None = None,
           other_weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(total weight of each point's partners, label of its group) for all pairs of different
    points with at least ``cosine``; with ``others``, for pairs of a point and one of those,
    which follow the points in both results."""
    tree = CoverTree(points)
    twin = tree if others is None else CoverTree(others)
    shift = 0 if others is None else len(points)
    size = len(points) + (0 if others is None else len(others))
    far = float(np.sqrt(2 - 2 * cosine))
    total, groups = np.zeros(size, np.int64), Groups(size)
    place = [tree.order, twin.order + shift]
    mass = [weights[tree.order], (weights if others is None else other_weights)[twin.order]]

    def all_pairs(a: Node, b: Node) -> None:
        x, y = place[0][a.first:a.last], place[1][b.first:b.last]
        total[x] += mass[1][b.first:b.last].sum()
        if a is b:
            total[x] -= mass[0][a.first:a.last]
        else:
            total[y] += mass[0][a.first:a.last].sum()
        groups.link(np.concatenate([x, y]), np.full(len(x) + len(y), x[0]))

    def compare(a: Node, b: Node) -> None:
        for start in range(a.first, a.last, 1024):
            end = min(start + 1024, a.last)
            near = tree.points[start:end] @ twin.points[b.first:b.last].T >= cosine
            if a is b:
                near[np.arange(end - start), np.arange(start - a.first, end - a.first)] = False
            total[place[0][start:end]] += near @ mass[1][b.first:b.last]
            if a is not b:
                total[place[1][b.first:b.last]] += mass[0][start:end] @ near
            i, j = np.nonzero(near)
            groups.link(place[0][start + i], place[1][b.first + j])

    todo = [(tree.root, twin.root)]
    while todo:
        a, b = todo.pop()
        if a is b and 2 * a.radius <= far - SLACK:
            all_pairs(a, b)
            continue
        if not a.children and not b.children:
            compare(a, b)
            continue
        # The node with the larger ball is opened, or one node against itself.
        if a is b:
            left = right = a.children
        else:
            open_a = bool(a.children) and (not b.children or a.radius >= b.radius)
            open_b = bool(b.children) and (not a.children or b.radius >= a.radius)
            left, right = a.children if open_a else [a], b.children if open_b else [b]
        radius = [np.array([n.radius for n in nodes]) for nodes in (left, right)]
        centre = [np.array([n.first for n in nodes]) for nodes in (left, right)]
        between = np.sqrt(np.maximum(2 - 2 * (tree.points[centre[0]] @ twin.points[centre[1]].T), 0))
        reach = radius[0][:, None] + radius[1][None]
        maybe = between <= reach + far + SLACK
        surely = between + reach <= far - SLACK
        if a is b:
            maybe = np.triu(maybe)  # each pair of children once
        for i, j in zip(*np.nonzero(maybe), strict=True):
            if surely[i, j] and left[i] is not right[j]:
                all_pairs(left[i], right[j])
            else:
                todo.append((left[i], right[j]))
    return total, groups.label
