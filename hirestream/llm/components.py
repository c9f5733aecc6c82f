"""Connected components of a link table by alternating stars.

Each step replaces links by links to the smallest neighbour, first for the larger
neighbours of every node, then for the smaller ones, until every component is a star
around its smallest node.  What a task holds at once is joined there already, so most
components need few steps.  Every step is written, so a lost executor never repeats the
steps before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestream.session import materialize

#: Links that a task joins at once.
JOINED_LINKS = 1_000_000


class Groups:
    """Nodes 0 to n - 1 that are linked, directly or over others: equal labels, the
    smallest node of each group."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.label[a], self.label[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while (self.label[self.label] != self.label).any():
                self.label = self.label[self.label]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same components with every node linked to the smallest one known in this task."""
    def star(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b = (np.concatenate([batch[i].to_numpy() for batch in held]) for i in (0, 1))
        nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        groups = Groups(len(nodes))
        groups.link(place[:len(a)], place[len(a):])
        inner = groups.label != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[inner]), pa.array(nodes[groups.label[inner]])], ["a", "b"])

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= JOINED_LINKS:
            yield star(held)
            held, rows = [], 0
    if rows:
        yield star(held)


def _toward_smallest(links: DataFrame) -> DataFrame:
    """(a, b, m) with m the smallest of a's neighbours and a itself, for all neighbours."""
    low = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("hub"), F.least("a", "m").alias("m"))
    return links.join(low, F.col("a") == F.col("hub")).drop("hub")


def _settled(links: DataFrame) -> bool:
    """Whether every component is one star: no node has two links up, or links both ways."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    of_node = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return not of_node.filter("up > 1 or up = 1 and least = 0").count()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has columns a and b, long and never null.  Returns node and component (the
    component's smallest node) for every node that is linked with another; a link of a node
    with itself is ignored."""
    def stars(pairs: DataFrame) -> DataFrame:
        return materialize(pairs.filter("a != b").mapInArrow(_stars, "a long, b long").distinct(), "links")

    now = stars(links.select("a", "b"))
    while not _settled(now):
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        down = _toward_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = _toward_smallest(down)
        now = stars(small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                   F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("link"))
                    .select("link.*"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
