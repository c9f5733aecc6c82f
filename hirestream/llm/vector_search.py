"""Approximate nearest neighbours by inner product, over a graph for each shard.

Equal vectors are one point of a graph, so any number of copies costs no more than one.
Shards hold a bounded number of points; every query searches every shard, and the
candidates found are scored exactly on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestream.llm.neighbour_graph import beam_search, build_graph
from hirestream.session import materialize

SHARD_POINTS, BLOCK_QUERIES = 8192, 4096


def usable(vector: Column) -> Column:
    """Whether a vector can take part: finite, without nulls, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, k: int, shard_points: int = SHARD_POINTS) -> DataFrame:
    """One row per shard: shard, length (of its vectors), points, edges, start, and the
    ids of each point, the smallest ``k`` + 1 (no query needs more)."""
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    points = materialize(vectors.withColumn("nth", F.row_number().over(by_id)).filter(F.col("nth") <= k + 1)
                         .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "points")
    shards = 1 + points.count() // shard_points

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        exact = np.array(shard["vector"].tolist())
        # One more dimension makes the nearest point the one with the largest product.
        squares = (exact ** 2).sum(1)
        scale = np.sqrt(squares.max())
        spread = np.concatenate([exact, np.sqrt(squares.max() - squares)[:, None]], 1) / scale
        edges, start = build_graph(spread.astype(np.float32))
        ids = np.full((len(shard), k + 1), -1)
        for row, own in zip(ids, shard["ids"], strict=True):
            row[:len(own)] = own
        return pd.DataFrame([{"shard": shard["shard"][0], "length": exact.shape[1], "points": exact.tobytes(),
                              "edges": edges.astype(np.int32).tobytes(), "start": start, "ids": ids.tobytes()}])

    return (points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
            .groupBy("shard", F.size("vector").alias("length"))
            .applyInPandas(build, "shard long, length int, points binary, edges binary, start int, ids binary"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``, itself left out:
    query_id, rank (from 1), vec_id, score (inner product in double precision).

    Both have vec_id (long) and embedding.  Rows without an id, and vectors that are
    null, empty, zero or hold null or non-finite components, take no part; vectors of
    different lengths are never compared.  Ties go to the smaller vec_id.  Repeated rows
    count once.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return (rows.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).distinct())

    index = materialize(build_index(clean(vectors), k), "vector-index")
    asked = clean(queries).withColumn("length", F.size("vector"))
    blocks = 1 + queries.count() // BLOCK_QUERIES
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).join(
        index.select(F.col("shard").alias("in_shard"), F.col("length").alias("of_length")),
        F.col("length") == F.col("of_length")).drop("of_length")  # every query goes to every shard
    dealt = index.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))

    def search(shards: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        for shard in shards.itertuples() if len(asked) else ():
            exact = np.frombuffer(shard.points).reshape(-1, shard.length)
            squares = (exact ** 2).sum(1)
            spread = np.concatenate([exact, np.sqrt(squares.max() - squares)[:, None]], 1) / np.sqrt(squares.max())
            edges = np.frombuffer(shard.edges, np.int32).reshape(len(exact), -1)
            ids = np.frombuffer(shard.ids, np.int64).reshape(len(exact), -1)
            for first in range(0, len(asked), 256):
                part = asked.iloc[first:first + 256]
                wanted = np.array(part["vector"].tolist())
                unit = wanted / np.sqrt((wanted ** 2).sum(1))[:, None]
                found, _ = beam_search(spread.astype(np.float32), edges, shard.start,
                                       np.pad(unit, ((0, 0), (0, 1))).astype(np.float32), 4 * k + 80)
                query, place = np.nonzero(found >= 0)
                point = found[query, place]
                score = np.einsum("ij,ij->i", wanted[query], exact[point])
                rows = pd.DataFrame({"query_id": np.repeat(part["vec_id"].to_numpy()[query], ids.shape[1]),
                                     "vec_id": ids[point].ravel(), "score": np.repeat(score, ids.shape[1])})
                rows = rows[(rows["vec_id"] >= 0) & (rows["vec_id"] != rows["query_id"])]
                out.append(rows.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                           .groupby("query_id").head(k))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (dealt.groupBy("shard", "length", "block").cogroup(asked.groupBy("in_shard", "length", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
