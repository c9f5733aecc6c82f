"""Removal of long passages that occur more than once in a corpus, byte for byte.

Every passage of 200 bytes belongs to the block of passages around its anchor.  Blocks
that occur twice as a whole are repeated without a further look.  Different blocks around
equal anchors may still share some passages if the bytes next to the anchor agree; these are found by merging the
Burrows-Wheeler transforms of such blocks.  An anchor in a frequent line may have any
number of different blocks; beyond what is merged at once, they are cut into short pieces,
and only different pieces that agree in all but a few bytes are merged.  Should even those be
too many, their passages are counted one by one, by hash, so that no task holds all blocks
of an anchor.  Blocks around anchors that occur once, most of a corpus, hold nothing that is
repeated and are never moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestream.llm.anchors import GRAM, PASSAGE, REACH, STRETCHES, pieces_of, text_blocks
from hirestream.llm.near_duplicates import groups_of
from hirestream.llm.shingles import mix, text_bytes
from hirestream.llm.suffix_merge import repeated_starts
from hirestream.llm.words import text_key
from hirestream.session import materialize

#: Bytes of blocks whose transforms are merged at once; blocks of one anchor stay together.
MERGED_BYTES = 60_000
#: Different blocks of one anchor that surely fit in there.
MERGED_BLOCKS = MERGED_BYTES // (2 * PASSAGE - GRAM)
#: Passages of a piece of a crowded block.
PIECE_PASSAGES = REACH // 4
#: Passages of crowded blocks whose pieces are compared within a task before they are dealt out.
MET_PASSAGES = 1 << 20
PIECES = ("anchor long, whole long, text_key long, first long, count long, known boolean, sure boolean, "
          "bytes binary")


def corpus_blocks(texts: DataFrame) -> DataFrame:
    """text_key, anchor, block (a hash of anchor and bytes), at (first, count and lead in
    one number) and cores of every block of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                data, offsets = text_bytes(part["text"])
                found = [text_blocks(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                anchor, whole, first, count, lead, cores = (np.concatenate(x) for x in zip(*found, strict=True))
                block = mix(anchor.view(np.uint64) ^ (whole.view(np.uint64) << np.uint64(1))).view(np.int64)
                keys = np.repeat(part["text_key"].to_numpy(), [len(x.first) for x in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.astype(np.int64)) for x in (keys, anchor, block, (first << 16) + (count << 8) + lead, cores)],
                    ["text_key", "anchor", "block", "at", "cores"])
    return texts.select("text_key", "text").mapInArrow(run, "text_key long, anchor long, block long, at long, cores long")


def marked_blocks(texts: DataFrame) -> DataFrame:
    """Per text_key the blocks around anchors that occur twice: marks, an array of anchor,
    at, known (the whole block is repeated), compare (with other blocks, one of which has an
    equal core) and crowded (these are too many to be merged)."""
    blocks = corpus_blocks(texts)
    kinds = blocks.groupBy("anchor", "block").agg(F.count("*").alias("n"), F.min("text_key").alias("example"),
                                                    F.min("cores").alias("cores"))
    cores = [F.shiftright("cores", 16 * k).bitwiseAND(65535) for k in range(STRETCHES)]
    # A block that is known to be repeated is only there for one that isn't.
    alike = [Window.partitionBy("anchor", core) for core in cores]
    met = reduce(or_, [(core > 0) & (F.count("*").over(own) > 1) & (F.min("n").over(own) == 1)
                       for core, own in zip(cores, alike, strict=True)])
    repeated = (kinds.withColumn("kinds", F.count("*").over(Window.partitionBy("anchor")))
                .filter("kinds > 1 or n > 1").withColumn("compare", met)
                .select(F.col("block").alias("same"), "example", (F.col("n") > 1).alias("known"), "compare",
                        (F.col("kinds") > MERGED_BLOCKS).alias("crowded"))
                .filter("known or compare"))
    compare = F.col("compare") & (F.col("text_key") == F.col("example"))
    return (blocks.join(repeated, F.col("block") == F.col("same"))
            .select("text_key", F.struct("anchor", "at", "known", compare.alias("compare"), "crowded").alias("mark"))
            .filter("mark.known or mark.compare").groupBy("text_key").agg(F.collect_set("mark").alias("marks")))


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the blocks that are to be merged."""
    for batch in batches:
        for row in range(batch.num_rows):
            text = batch["text"][row].as_py().encode()
            marks = batch["marks"][row].as_py()
            first = [mark["at"] >> 16 for mark in marks]
            count = [mark["at"] >> 8 & 255 for mark in marks]
            yield pa.RecordBatch.from_arrays(
                [pa.array([mark["anchor"] for mark in marks], pa.int64()),
                 pa.array([batch["text_key"][row].as_py()] * len(marks), pa.int64()),
                 pa.array(first, pa.int64()), pa.array(count, pa.int64()), pa.array([mark["known"] for mark in marks], pa.bool_()),
                 pa.array([text[a:a + n + PASSAGE - 1] for a, n in zip(first, count, strict=True)], pa.binary())],
                ["anchor", "text_key", "first", "count", "known", "bytes"])


def _pieces(blocks: Iterator[tuple[int, int, int, bool, bytes]], width: int) -> Iterator[pa.RecordBatch]:
    """Blocks (text_key, first, lead, known and bytes) in pieces of up to ``width`` passages,
    with the hash of the core as anchor.  Of equal pieces that meet here, runs are sure to be
    repeated, and one goes on to be compared with the pieces of other tasks."""
    def met(held: list[tuple[np.ndarray, ...]], data: list[bytes]) -> pa.RecordBatch:
        core, whole, key, start, count, known, block, at = (np.concatenate(x) for x in zip(*held, strict=True))
        _, one, same, n = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
        sure = np.flatnonzero((n[same] > 1) & ~known)
        end = start + count
        new = np.concatenate([[True], (start[sure][1:] != end[sure][:-1]) | (np.diff(key[sure]) != 0)])[:len(sure)]
        first, last = sure[new], sure[np.append(new[1:], True)[:len(sure)]]
        # Single passages are told apart by their hashes.
        own = [data[i][a:a + size + PASSAGE - 1] if width > 1 else None
               for i, a, size in zip(block[one], at[one], count[one], strict=True)]
        # A run needs no partner, so its text deals it out.
        return pa.RecordBatch.from_arrays(
            [*(pa.array(np.concatenate(x)) for x in (
                (core[one], key[first]), (whole[one], key[first]), (key[one], key[first]), (start[one], start[first]),
                (count[one], end[last] - start[first]), (known[one] | (n > 1), np.zeros(len(first), bool)),
                (np.zeros(len(one), bool), np.ones(len(first), bool)))),
             pa.array(own + [None] * len(first), pa.binary())],
            ["anchor", "whole", "text_key", "first", "count", "known", "sure", "bytes"])

    held, data, size = [], [], 0
    for key, first, lead, known, block in blocks:
        at, count, core, whole = pieces_of(np.frombuffer(block, np.uint8), lead, width)
        held.append((core, whole, np.full(len(at), key), first + at, count, np.full(len(at), known),
                     np.full(len(at), len(data)), at))
        data.append(block)
        size += len(block) - PASSAGE + 1
        if size > MET_PASSAGES:
            yield met(held, data)
            held, data, size = [], [], 0
    if held:
        yield met(held, data)


def _block_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of crowded blocks."""
    def blocks() -> Iterator[tuple[int, int, int, bool, bytes]]:
        for batch in batches:
            for key, text, marks in zip(batch["text_key"], batch["text"], batch["marks"], strict=True):
                data = text.as_py().encode()
                for mark in sorted(marks.as_py(), key=lambda mark: mark["at"]):
                    first, count, lead = mark["at"] >> 16, mark["at"] >> 8 & 255, mark["at"] & 255
                    yield key.as_py(), first, lead, mark["known"], data[first:first + count + PASSAGE - 1]
    return _pieces(blocks(), PIECE_PASSAGES)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single passages of pieces."""
    return _pieces(((row["text_key"], row["first"], 0, row["known"], row["bytes"])
                    for batch in batches for row in batch.to_pylist()), 1)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of blocks that are covered by passages shared with other blocks."""
    def ranges(blocks: pa.Table) -> pa.RecordBatch:
        counts = blocks["count"].to_numpy()
        found = repeated_starts([np.frombuffer(x, np.uint8) for x in blocks["bytes"].to_pylist()], counts, PASSAGE)
        out = []
        for key, first, known, starts in zip(blocks["text_key"].to_pylist(), blocks["first"].to_pylist(),
                                             blocks["known"].to_pylist(), found, strict=True):
            if not known and starts.any():
                edges = np.flatnonzero(np.diff(np.concatenate([[0], starts.view(np.int8), [0]])))
                out += [(key, first + int(a), first + int(b) + PASSAGE - 1)
                        for a, b in zip(edges[::2], edges[1::2], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in range(3)],
                                          ["text_key", "start", "end"])

    held, size = [], 0
    for group in groups_of(batches, "anchor"):
        own = group["bytes"].nbytes
        if held and size + own > MERGED_BYTES:
            yield ranges(pa.concat_tables(held))
            held, size = [], 0
        held.append(group)
        size += own
    if held:
        yield ranges(pa.concat_tables(held))


def _marked(texts: DataFrame, marks: DataFrame, crowded: bool) -> DataFrame:
    """The texts with blocks to compare, and the marks of these."""
    chosen = F.filter("marks", lambda mark: mark["compare"] & (mark["crowded"] == crowded))
    return texts.join(marks.select("text_key", chosen.alias("marks")).filter(F.size("marks") > 0), "text_key")


def merged_blocks(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """anchor, text_key, first, count, known and bytes of the blocks that are to be merged."""
    return _marked(texts, marks, crowded=False).mapInArrow(
        _contents, "anchor long, text_key long, first long, count long, known boolean, bytes binary")


def crowded_pieces(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """The pieces of crowded blocks that are repeated as a whole, and one of each kind that has
    to be compared: with others of equal core (anchor), one of which isn't known to be
    repeated.  large says that these are too many to be merged."""
    core, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "whole")
    return (_marked(texts, marks, crowded=True).mapInArrow(_block_pieces, PIECES).repartition("anchor")
            .withColumn("n", F.count("*").over(same))
            .withColumn("one", (F.row_number().over(same.orderBy("text_key", "first")) == 1) & ~F.col("sure"))
            .withColumn("repeated", F.expr("sure or n > 1 and not known"))
            .withColumn("known", F.expr("known or n > 1"))
            .withColumn("compare", F.col("one") & (F.count_if("one").over(core) > 1)
                        & (F.count_if(F.expr("one and not known")).over(core) > 0))
            .withColumn("large", F.sum(F.expr("if(one, length(bytes), 0)")).over(core) > MERGED_BYTES)
            .filter("repeated or compare").drop("whole", "n", "one", "sure"))


def crowded_repeats(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """text_key, start and end of what is covered by passages that crowded blocks share."""
    pieces = materialize(crowded_pieces(texts, marks), "crowded-pieces")
    merged = (pieces.filter("compare and not large").repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_shared, "text_key long, start long, end long"))
    passages = (pieces.filter("compare and large").mapInArrow(_passages, PIECES)
                .withColumn("n", F.count("*").over(Window.partitionBy("whole"))).filter("sure or n > 1 and not known"))
    whole = pieces.filter("repeated").select("text_key", "first", "count").union(passages.select("text_key", "first", "count"))
    return whole.select("text_key", F.col("first").alias("start"), (F.col("first") + F.col("count") + PASSAGE - 1).alias("end")).union(merged)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated passages, as bytes."""
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for text, runs in zip(batch["text"], batch["runs"], strict=True):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if runs.is_valid:
                np.add.at(edges, runs.values.field("start").to_numpy(), 1)
                np.subtract.at(edges, runs.values.field("end").to_numpy(), 1)
            gone = np.cumsum(edges[:-1]) > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
            kept.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["text_key"], *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
            ["text_key", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per different text: text_key, n_bytes, n_removed, n_spans (runs of removed
    bytes) and kept, the bytes that are left.

    A byte goes if any passage of 200 bytes around it also starts elsewhere, in the same
    text or another; passages never run on from one text to the next.  Null counts as
    empty.  Rows that repeat a text repeat all its passages.
    """
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", text_key(F.col("text")))
    marks = materialize(marked_blocks(rows), "marked-blocks")
    # All uses below share one shuffle of the texts.
    texts = rows.groupBy("text_key").agg(F.first("text").alias("text"))
    shared = (merged_blocks(texts, marks).repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_shared, "text_key long, start long, end long"))
    first, count = F.shiftright("mark.at", 16), F.shiftright("mark.at", 8).bitwiseAND(255)
    known = (marks.select("text_key", F.explode("marks").alias("mark")).filter("mark.known")
             .select("text_key", first.alias("start"), (first + count + PASSAGE - 1).alias("end")))
    runs = known.union(shared).union(crowded_repeats(texts, marks)).groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    return texts.join(runs, "text_key", "left").mapInArrow(
        _cut, "text_key long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    found = without_repeats(docs).select("text_key", "n_bytes", "n_removed", "n_spans",
                                         F.sha2("kept", 256).alias("kept_sha256"))
    return (docs.select("doc_id", text_key(F.coalesce("text", F.lit(""))).alias("text_key"))
            .join(found, "text_key").drop("text_key"))
