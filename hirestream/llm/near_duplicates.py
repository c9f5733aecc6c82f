"""Near-duplicate documents by a chosen-path set similarity join.

Texts become sets of hashed word shingles with a MinHash signature.  Several random
trees branch the documents: at every node a few signature positions are chosen, and
documents with the same token there go down together, so similar documents meet in some
small node with high probability.  Small nodes are compared exhaustively by signature.
What that links loosely is then compared on the full shingle sets, which alone decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestream.llm.components import connected_components
from hirestream.llm.shingles import BASE, mix, shingle_sets
from hirestream.llm.words import text_key
from hirestream.session import materialize

#: Signature positions, independent trees, and documents of a node that is compared.
POSITIONS, TREES, SMALL_NODE = 64, 12, 200
#: A node that is still large this deep holds near-identical documents; it is linked
#: whole and left to the comparison of full sets.
DEEPEST = 6
#: How far a signature's estimate may lie below the wanted similarity.
MARGIN = 0.2
#: Shingles of a block of documents that are compared in one task.
BLOCK_SHINGLES = 3_000_000

SEEDS = mix(np.arange(1000, 1000 + POSITIONS, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The top 32 bits of the smallest hash of a set under each of the seeds."""
    least = np.full(POSITIONS, ~np.uint64(0))
    for i in range(0, len(shingles), 4096):
        part = shingles[i:i + 4096]
        least = np.minimum(least, (mix(part)[None, :] * SEEDS[:, None]).min(1))
    return (least >> np.uint64(32)).astype(np.uint32)


def profiles(docs: DataFrame, words: int) -> DataFrame:
    """Per row: doc_id, text_key, n_shingles, set_key (equal for equal sets, null for
    empty ones) and the set's signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for shingles in shingle_sets(batch["text"], words):
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "text_key", "n_shingles", "set_key", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text").mapInArrow(
        run, f"doc_id {kind}, text_key long, n_shingles long, set_key binary, signature binary")


def groups_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The groups of rows with one key, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1][key][-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            if a and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


class Forest:
    """Components of a few documents, as labels that are merged in place."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, i: int, others: np.ndarray) -> list[int]:
        """Join ``others`` with ``i``; returns those that were apart from it."""
        new = []
        for j in others:
            if self.label[j] != self.label[i]:
                self.label[self.label == self.label[j]] = self.label[i]
                new.append(int(j))
        return new


def _loose_links(least: float):
    """Link the documents of each small node whose signatures agree in ``least``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for node in groups_of(batches, "path"):
            if node.num_rows < 2:
                continue
            keys = node["set"].to_numpy()
            tokens = np.frombuffer(b"".join(node["signature"].to_pylist()), np.uint32).reshape(len(keys), POSITIONS)
            forest = Forest(len(keys))
            for i in range(len(keys) - 1):
                agree = (tokens[i + 1:] == tokens[i]).sum(1)
                for j in forest.join(i, np.flatnonzero(agree >= least * POSITIONS) + i + 1):
                    a.append(keys[i])
                    b.append(keys[j])
            if len(a) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def chosen_paths(share: float):
    """Send each document of a node down by the token at one chosen position, and with
    probability 1 / share - 1 by a second, so pairs at that similarity do not die out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            path = batch["path"].to_numpy().astype(np.uint64)
            tokens = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, POSITIONS)
            rows = np.arange(len(path))
            for nth in range(2):
                seed = mix(path * BASE + np.uint64(nth))
                goes = rows if not nth else rows[(mix(seed) >> np.uint64(11)) / 2.0**53 < 1 / share - 1]
                place = (seed % np.uint64(POSITIONS)).astype(np.int64)
                child = mix(seed + tokens[rows, place])[goes].astype(np.int64)
                taken = batch.take(pa.array(goes))
                yield pa.RecordBatch.from_arrays([pa.array(child), taken["set"], taken["signature"]],
                                                 ["path", "set", "signature"])
    return run


def candidate_links(sets: DataFrame, share: float) -> DataFrame:
    """Links (a, b of set) that connect whatever may be similar: more than that,
    but with few exceptions in ``TREES`` trees no less.

    Only the sizes of nodes are shuffled at every level.  The rows of small nodes meet once,
    at the end; those of large ones go on where they are."""
    kind = "path long, set long, signature binary"
    node = sets.select(F.explode(F.expr(f"sequence(1L, {TREES}L)")).alias("path"), "set", "signature")
    small, whole = [], None
    for depth in range(1, DEEPEST + 1):
        node = materialize(node.mapInArrow(chosen_paths(share), kind), "nodes")
        large = materialize(node.groupBy("path").agg(F.count("*").alias("n"), F.min("set").alias("first"))
                            .filter(F.col("n") > SMALL_NODE).select("path", "first"), "large-nodes")
        small.append(node.join(large, "path", "left_anti"))
        if large.isEmpty():
            break
        node = node.join(large, "path")
        if depth == DEEPEST:
            whole = node.select(F.col("set").alias("a"), F.col("first").alias("b"))
        node = node.select("path", "set", "signature")
    links = (reduce(DataFrame.union, small).repartition("path").sortWithinPartitions("path")
             .mapInArrow(_loose_links(share - MARGIN), "a long, b long"))
    return links if whole is None else links.union(whole)


def similar(group: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of a group of sets that connect all sets with 100 * intersection >=
    percent * union; pairs inside a component that is already connected are left out."""
    sizes = np.array([len(x) for x in group])
    flat = np.unique(np.concatenate(group), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(int(flat.max()) + 1, bool)
    forest = Forest(len(group))
    for i in range(len(group) - 1):
        fits = (100 * np.minimum(sizes[i + 1:], sizes[i]) >= percent * np.maximum(sizes[i + 1:], sizes[i]))
        others = np.flatnonzero(fits & (forest.label[i + 1:] != forest.label[i])) + i + 1
        if not len(others):
            continue
        own = flat[starts[i]:starts[i + 1]]
        marked[own] = True
        ends = np.cumsum(sizes[others])
        places = np.arange(ends[-1]) + np.repeat(starts[others] - (ends - sizes[others]), sizes[others])
        common = np.add.reduceat(marked[flat[places]].astype(np.int64), ends - sizes[others])
        marked[own] = False
        for j in forest.join(i, others[100 * common >= percent * (sizes[others] + sizes[i] - common)]):
            yield i, j


def confirmed_links(docs: DataFrame, sets: DataFrame, loose: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that full sets confirm, enough to connect all that are similar.

    ``loose`` gives the loosely connected component of each set.  Its documents are
    dealt into blocks by size, and each pair of blocks is one group to compare, so that
    a component of any size is compared in whole by tasks of bounded memory.
    """
    members = sets.join(loose, sets.set == loose.node).select(
        "doc_id", "text_key", "set", "component", "n_shingles")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks")) \
        .withColumnRenamed("component", "of")
    placed = members.join(blocks, F.col("component") == F.col("of")).withColumn(
        "own", F.pmod(F.xxhash64("set"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = placed.select("doc_id", "text_key", "set", "component", "own", other.alias("other")).select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "set",
        F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, "block"):
            keys = group["set"].to_numpy()
            pairs = [*similar([*shingle_sets(group["text"].combine_chunks(), words)], percent)]
            yield pa.RecordBatch.from_arrays([pa.array([keys[i] for i, _ in pairs], pa.int64()),
                                              pa.array([keys[j] for _, j in pairs], pa.int64())], ["a", "b"])

    return (texts.join(dealt, same).select("block", "set", "text").repartition("block")
            .sortWithinPartitions("block").mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, n_shingles, component_id (smallest
    doc_id among all documents reachable over similar pairs), kept (it is that one).

    Similar means 100 * intersection >= percent * union of the sets of ``words``-word
    shingles.  Equal sets are joined first and compared once, so any number of copies
    costs no more than one.  Null, empty and blank texts are linked with nothing.
    """
    rows = materialize(profiles(docs, words), "profiles")
    first = F.min(F.struct("doc_id", "text_key"))
    sets = materialize(rows.filter("set_key is not null").groupBy("set_key").agg(
        first.alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
        .select("set_key", "first.*", "n_shingles", "signature", F.monotonically_increasing_id().alias("set")), "sets")
    loose = materialize(connected_components(candidate_links(sets, percent / 100)), "loose")
    joined = connected_components(confirmed_links(docs, sets, loose, words, percent))
    of_set = materialize(sets.join(joined, sets.set == joined.node, "left").select(
        "set_key", "doc_id", F.coalesce("component", "set").alias("component")), "components")
    smallest = of_set.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = of_set.select("set_key", "component").join(smallest, "component").select("set_key", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return rows.join(named, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the
    smallest doc_id, and all that are linked with nothing.  All columns stay; a row that
    repeats another's id and text goes."""
    kept = near_duplicates(docs, words, percent).filter("kept").select("doc_id", "text_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key(F.col("text")).alias("key"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "key"]).select("row.*")
