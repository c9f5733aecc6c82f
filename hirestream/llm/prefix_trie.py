"""The trie of shared conversation beginnings, from sorted conversations.

A conversation becomes the sequence of its turns' hashes.  In sorted order, all that begin
alike stand in a row, and the common prefixes of neighbours tell how far: each prefix finds
the ends of its row by binary search over range minima, on its own.  Sorted conversations
are dealt into parts of bounded size.  Everything counted for a prefix is a sum over the
parts, so prefixes that cross from one part to the next are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestream.llm.range_minimum import RangeMinimum
from hirestream.session import materialize

#: Turns of a part (a conversation is never split).
PART_TURNS = 500_000
#: Crossing prefixes up to which they are sent to every task; more are joined by key.
BROADCAST_PREFIXES = 200_000

BREAKS = r"[\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODES = ("depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "parent_conv_id long, parent_key binary, key binary, end_key string")


def _sequences(conversations: DataFrame) -> DataFrame:
    """conv_id, the turns' 16-byte hashes in one value, their word counts, and end_key."""
    def turn_hash(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.md5(F.concat(F.length(role), F.lit(":"), role, text))

    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    words = F.transform(turns, lambda t: F.size(F.array_remove(F.split(F.coalesce(t["text"], F.lit("")), BREAKS), "")))
    return (conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long"), words.alias("words"),
                                 F.unhex(F.array_join(F.transform(turns, turn_hash), "")).alias("sequence"))
            .withColumn("end_key", F.md5("sequence")))


def neighbour_prefixes(sequences: list[bytes], lengths: np.ndarray) -> np.ndarray:
    """How many turns each sequence shares with the one before it; -1 for the first."""
    shared = np.full(len(sequences), -1)
    turns = np.frombuffer(b"".join(sequences), np.uint64).reshape(-1, 2)
    starts = np.cumsum(lengths) - lengths
    common = np.minimum(lengths[:-1], lengths[1:])
    pair = np.repeat(np.arange(len(common)), common)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(common) - common, common)
    differ = np.flatnonzero((turns[starts[pair] + place] != turns[starts[pair + 1] + place]).any(1))
    shared[1:] = common
    first, at = np.unique(pair[differ], return_index=True)
    shared[first + 1] = place[differ[at]]
    return shared


def _prefix_keys(sequence: bytes, depth: int) -> Iterator[bytes]:
    """A hash of each of the prefixes with 0 to ``depth`` turns."""
    so_far = hashlib.md5()
    yield so_far.digest()
    for i in range(depth):
        so_far.update(sequence[16 * i:16 * i + 16])
        yield so_far.digest()


def part_nodes(part: pa.Table) -> pa.Table:
    """The nodes of one part of the sorted sequences.  Rows with n = 0 are the neighbours
    right before and after the part.  A node has a ``key`` if it crosses into them."""
    part = part.sort_by("sequence")
    real = part["n"].to_numpy() > 0
    sequences, before = part["sequence"].to_pylist(), not real[0]
    sizes = np.array([len(s) // 16 for s in sequences])
    shared = neighbour_prefixes(sequences, sizes)
    after = -1 if real[-1] else int(shared[-1])
    crossing = int(shared[1]) if before else -1  # turns shared with what stands before the part
    part, sizes, shared = part.filter(pa.array(real)), sizes[real], shared[real]
    sequences = [s for s, own in zip(sequences, real, strict=True) if own]
    shared[0] = -1
    rows = len(sizes)

    made = sizes - shared  # nodes that begin with each sequence
    begin = np.concatenate([[0], np.cumsum(made)])
    at = np.repeat(np.arange(rows), made)
    depth = np.arange(begin[-1]) - begin[at] + shared[at] + 1
    new = ((at > 0) | (depth > crossing)).astype(np.int64)

    minimum = RangeMinimum(shared)
    last = minimum.reach_right(at, depth)
    convs = np.concatenate([[0], np.cumsum(part["n"].to_numpy())])
    n_convs = convs[last + 1] - convs[at]
    conv_id = RangeMinimum(part["conv_id"].to_numpy()).least(at, last)

    parent = np.arange(begin[-1]) - 1
    opening = begin[1:-1]  # the first new node of each sequence branches off an earlier one
    holder = minimum.reach_left(np.arange(1, rows), shared[1:])
    parent[opening] = begin[holder] + shared[1:] - shared[holder] - 1
    n_children = np.bincount(parent[1:], new[1:], begin[-1]).astype(np.int64)

    flat = part["words"].combine_chunks()
    words = np.zeros(begin[-1], np.int64)
    word_starts = np.cumsum(sizes) - sizes
    inner = depth > 0
    words[inner] = flat.flatten().to_numpy()[word_starts[at[inner]] + depth[inner] - 1]
    ends = depth == sizes[at]
    longer = np.append(shared[1:], after)  # turns shared with the next sequence
    leaf = ends & (longer[at] < sizes[at])

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[begin[last + 1]] - total[:-1]

    key = np.full(begin[-1], None, object)
    for i, keys in enumerate(_prefix_keys(sequences[0], crossing) if crossing >= 0 else ()):
        key[i] = keys
    if after >= 0:
        path = [int(begin[-1]) - 1]
        while parent[path[-1]] >= 0:
            path.append(int(parent[path[-1]]))
        for node, own in zip(reversed(path), _prefix_keys(sequences[-1], after), strict=False):
            key[node] = own
    has_parent = parent >= 0
    parent_key = np.where(has_parent, key[parent], None)
    local = has_parent & np.array([k is None for k in parent_key], bool)
    return pa.table({
        "depth": depth, "conv_id": conv_id, "n_convs": n_convs, "n_children": n_children,
        "n_leaves": below(leaf.astype(np.int64)), "saved_tokens": below((n_convs - new) * words),
        "parent_conv_id": pa.array(conv_id[parent], mask=~local), "parent_key": pa.array(parent_key, pa.binary()),
        "key": pa.array(key, pa.binary()),
        "end_key": pa.array(np.array(part["end_key"].to_pylist(), object)[at], pa.string(), mask=~ends)})


def _end_hashes(sequences: DataFrame) -> DataFrame:
    """end_key and the hash of the ids of all conversations with exactly that sequence.

    The ids are sorted and joined piece by piece, so that a sequence with any number of
    conversations needs no more memory than one piece."""
    pieces = (sequences.select("end_key", "conv_id").repartitionByRange("end_key", "conv_id")
              .groupBy("end_key", F.spark_partition_id().alias("piece"))
              .agg(F.min("conv_id").alias("first"), F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, so_far, done = None, hashlib.sha256(), []
        for batch in batches:
            for key, ids in zip(batch["end_key"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if key != now:
                    if now is not None:
                        done.append((now, so_far.hexdigest()))
                    now, so_far = key, hashlib.sha256()
                else:
                    so_far.update(b",")
                so_far.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.string()),
                                              pa.array([h for _, h in done], pa.string())], ["end", "ends_sha256"])
            done = []
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([so_far.hexdigest()])], ["end", "ends_sha256"])

    return (pieces.repartition("end_key").sortWithinPartitions("end_key", "first").select("end_key", "ids")
            .mapInArrow(run, "end string, ends_sha256 string"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one (depth 0):
    conv_id (the smallest that begins so), depth, parent_conv_id (null at depth 0), n_convs,
    n_children, n_leaves (nodes below without children, itself included), saved_tokens (words
    that need not be read again if shared beginnings are read once, over all nodes below) and
    ends_sha256 (of the sorted ids of conversations that end here).

    ``conversations`` has conv_id and turns, an array of structs with role and text; other
    columns are ignored.  Null turns are no turns, null roles and texts are empty.  Rows that
    repeat a conv_id are conversations of their own, rows without one are left out.  Without conversations there is no node.
    """
    every = materialize(_sequences(conversations), "sequences")
    distinct = every.groupBy("sequence", "end_key").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("words").alias("words"))
    turns = every.agg(F.sum(F.size("words"))).first()[0] or 0
    parts = materialize(distinct.repartitionByRange(1 + turns // PART_TURNS, "sequence")
                        .withColumn("part", F.spark_partition_id()), "parts")
    order = Window.orderBy("part")  # one row per part
    ends = parts.groupBy("part").agg(F.min("sequence").alias("first"), F.max("sequence").alias("last")).select(
        "part", F.array(F.lag("last").over(order), F.lead("first").over(order)).alias("beside"))
    beside = ends.select("part", F.explode("beside").alias("sequence")).filter("sequence is not null").withColumn("n", F.lit(0).cast("long"))
    nodes = materialize(parts.unionByName(beside, allowMissingColumns=True).groupBy("part").applyInArrow(part_nodes, NODES),
                        "nodes")

    crossing = materialize(nodes.filter("key is not null").groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ["n_convs", "n_children", "n_leaves", "saved_tokens"]],
        F.max("parent_key").alias("parent_key"), F.max("end_key").alias("end_key")), "crossing")
    parents = crossing.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("of_parent"))
    if crossing.count() <= BROADCAST_PREFIXES:
        parents = F.broadcast(parents)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "end_key"]
    inner = nodes.filter("key is null")
    below = inner.filter("parent_key is not null").drop("parent_conv_id").unionByName(crossing, allowMissingColumns=True)
    whole = inner.filter("parent_key is null").select(*columns).unionByName(
        below.join(parents, "parent_key", "left").withColumnRenamed("of_parent", "parent_conv_id").select(*columns))
    hashed = whole.filter("end_key is not null").join(_end_hashes(every), F.col("end_key") == F.col("end"))
    return (whole.filter("end_key is null").withColumn("ends_sha256", F.lit(NO_ENDS)).drop("end_key")
            .unionByName(hashed.drop("end_key", "end")))
