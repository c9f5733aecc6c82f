"""Near-identical vectors: all pairs above a cosine, by cover trees.

The upper level of the cover is shared by all tasks: a bounded number of centres, each with
the points nearest to it.  A point visits the cells that may hold a partner, judged by the
cell's radius and by how far it stands beyond the plane between the two centres.  Cells and
visitors are dealt into blocks of bounded size, and each pair of blocks is one task, which
walks two cover trees.  Equal vectors are one point, and links leave a task as counts and
one group per point, so a dense cluster costs no more rows than it has points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestream.llm.components import connected_components
from hirestream.llm.cover_tree import linked
from hirestream.llm.vector_search import usable
from hirestream.session import materialize

#: Points of a block, and the most centres of one vector length (they go to every task).
BLOCK_POINTS, MOST_CENTRES = 4096, 1024
#: Room for rounding in bounds.
SLACK = 1e-6


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * points @ centres.T, 0))


def _nearest_centre(centres: np.ndarray):
    """Add to each point its cell and the distance to the cell's centre."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = _distances(_matrix(batch["unit"]), centres)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(away.argmin(1)), pa.array(away.min(1))],
                                                 [*batch.schema.names, "cell", "away"])
    return run


def _cells_to_visit(centres: np.ndarray, radius: np.ndarray, far: float):
    """Add to each point the cells before its own that may hold a partner of it."""
    between = _distances(centres, centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away, own = _distances(_matrix(batch["unit"]), centres), batch["cell"].to_numpy()
            mine = away[np.arange(len(own)), own][:, None]
            beyond = (away ** 2 - mine ** 2) / (2 * np.maximum(between[own], SLACK))
            may = (away <= radius + far + SLACK) & (beyond <= far + SLACK) & (np.arange(len(centres)) < own[:, None])
            ends = np.concatenate([[0], np.cumsum(may.sum(1))]).astype(np.int32)
            visits = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(may)[1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, visits], [*batch.schema.names, "visits"])
    return run


def _compare(cosine: float):
    """Links within a block, or between a block and its visitors."""
    def run(block: pa.Table) -> pa.Table:
        home = block["home"].to_numpy()
        order = np.argsort(~home, kind="stable")
        point, n = (block[c].to_numpy()[order] for c in ("point", "n"))
        units, members = _matrix(block["unit"])[order], int(home.sum())
        if block["alone"][0].as_py():
            total, label = linked(units, n, cosine)
        elif 0 < members < len(home):
            total, label = linked(units[:members], n[:members], cosine, units[members:], n[members:])
        else:
            total, label = np.zeros(len(n), np.int64), np.arange(len(n))
        some = total > 0
        return pa.table({"point": point[some], "links": total[some], "with": point[label[some]]})
    return run


def _links(points: DataFrame, length: int, cosine: float) -> DataFrame:
    """point, links (weight of its partners found in one task), with (a point of its group)
    for all points of one length."""
    points = points.filter(F.size("unit") == length)
    count = points.count()
    wanted = min(MOST_CENTRES, 1 + count // BLOCK_POINTS)
    centres = np.array([row.unit for row in points.orderBy(F.xxhash64("unit"), "point").limit(wanted).select("unit").collect()])
    far = float(np.sqrt(2 - 2 * cosine))
    kind = "point long, n long, unit array<double>"
    placed = materialize(points.select("point", "n", "unit").mapInArrow(
        _nearest_centre(centres), f"{kind}, cell long, away double"), "cells")
    cells = {row.cell: row for row in placed.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("n")).collect()}
    radius = np.array([cells[i].radius if i in cells else -np.inf for i in range(len(centres))])
    going = materialize(placed.drop("away").mapInArrow(
        _cells_to_visit(centres, radius, far), f"{kind}, cell long, visits array<long>"), "visits")
    guests = {row.to: row["n"] for row in going.select(F.explode("visits").alias("to")).groupBy("to").agg(
        F.count("*").alias("n")).collect()}

    def parts(counts: dict[int, int]) -> Column:  # blocks of each cell, as an array by cell
        return F.array(*[F.lit(1 + counts.get(i, 0) // BLOCK_POINTS) for i in range(len(centres))])

    blocks, slices = parts({i: row["n"] for i, row in cells.items()}), parts(guests)
    place = F.abs(F.hash("point")).cast("long")
    own = going.withColumn("block", place % F.get(blocks, F.col("cell")))
    columns = ["point", "n", "unit", "cell", "block"]

    def to_each(n: Column, name: str) -> Column:
        return F.explode(F.filter(F.sequence(F.lit(0).cast("long"), n), lambda i: i < n)).alias(name)

    # Blocks alone; blocks of one cell with each other; blocks with guests from other cells.
    alone = own.select(*columns, F.lit(-1).cast("long").alias("guests"), F.lit(True).alias("home"), F.lit(True).alias("alone"))
    within = own.select(*columns, to_each(F.get(blocks, F.col("cell")), "other")).filter("other != block").select(
        "point", "n", "unit", "cell", F.least("block", "other").alias("block"), (-2 - F.greatest("block", "other")).alias("guests"),
        (F.col("block") < F.col("other")).alias("home"), F.lit(False).alias("alone"))
    hosts = own.filter(F.array_contains(F.array(*[F.lit(i) for i in guests] or [F.lit(-1)]), F.col("cell").cast("int"))).select(
        *columns, to_each(F.get(slices, F.col("cell")), "guests"), F.lit(True).alias("home"), F.lit(False).alias("alone"))
    visitors = going.select("point", "n", "unit", F.explode("visits").alias("cell")).select(
        "*", to_each(F.get(blocks, F.col("cell")), "block"), (place % F.get(slices, F.col("cell"))).alias("guests"),
        F.lit(False).alias("home"), F.lit(False).alias("alone"))
    return (alone.unionByName(within).unionByName(hosts).unionByName(visitors)
            .groupBy("cell", "block", "guests").applyInArrow(_compare(cosine), "point long, links long, with long"))


def similar_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links (other rows with at
    least ``cosine``), component_id (smallest vec_id reachable over links, itself included),
    kept (it is that one).

    Vectors that are null, empty, zero or hold null or non-finite components are linked with
    nothing, and vectors of different lengths not with each other.  Rows that repeat a vector
    are linked like any other pair.
    """
    rows = vectors.select("vec_id", F.when(usable(F.col("embedding")), F.col("embedding").cast("array<double>")).alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    points = materialize(rows.filter("vector is not null").groupBy("vector").agg(F.count("*").alias("n"), F.min("vec_id").alias("least"))
                         .withColumn("length", length).select(
        "*", F.transform("vector", lambda x: x / F.col("length")).alias("unit"), F.monotonically_increasing_id().alias("point")), "points")
    found = None
    for row in points.select(F.size("unit").alias("length")).distinct().orderBy("length").collect():
        own = _links(points, row.length, cosine)
        found = own if found is None else found.unionByName(own)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = materialize(found, "vector-links")
    joined = connected_components(found.select(F.col("point").alias("a"), F.col("with").alias("b")))
    totals = found.groupBy("point").agg(F.sum("links").alias("links"))
    whole = (points.select("vector", "n", "least", "point").join(totals, "point", "left")
             .join(joined.withColumnRenamed("node", "point"), "point", "left")
             .withColumn("component", F.coalesce("component", "point")))
    smallest = whole.groupBy("component").agg(F.min("least").alias("component_id"))
    named = whole.join(smallest, "component").select(
        "vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
