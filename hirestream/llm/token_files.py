"""Token-id files: tokenized documents, Huffman-coded by the corpus's own id counts.

A folder of token files holds two Parquet datasets.  ``code`` has the code length of each
id that occurs (id, length).  ``documents`` has one row per document, in ascending doc_id
order over its part files: doc_id, part, start (its first id's position in the part),
n_tokens, bits and marks, the bit offset of every 256th id, from each of which decoding
can begin.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirestream.llm.huffman import Code, code_lengths
from hirestream.session import materialize

#: Words that a task remembers the ids of, and the longest of them.
REMEMBERED, LONGEST_WORD = 700_000, 40


def byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the other bytes take letters from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(i if i in plain else next(others)) for i in range(256))


class _Words(dict):
    """The ids of texts, as bytes, looked up after the first time."""

    LETTERS = byte_letters()

    def __init__(self, tokenizer, before: str = ""):
        super().__init__()
        self.tokenizer, self.model, self.before = tokenizer, tokenizer.model, before
        self.letters_before = before.translate(self.LETTERS)
        self.endings = _Words(tokenizer) if before else None  # of symbols, which take no space before them

    def _ids(self, word: str) -> list[int]:
        if word.isalpha():  # one unit, which goes to the model at once
            if word.isascii():
                return [token.id for token in self.model.tokenize(self.letters_before + word)]
            if max(word) <= "\u07ff":
                letters = word.encode().decode("latin-1").translate(self.LETTERS)
                return [token.id for token in self.model.tokenize(self.letters_before + letters)]
        return self.tokenizer.encode(self.before + word, add_special_tokens=False).ids

    def _keep(self, word: str, ids: bytes) -> bytes:
        if len(word) <= LONGEST_WORD:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        bare = word.rstrip(punctuation)
        if len(bare) < len(word) and bare[-1:].isalpha():  # a unit of letters ends before these
            known = bare in self
            endings = self if self.endings is None else self.endings
            ids = self[bare] + endings[word[len(bare):]]
            return self._keep(word, ids) if known else ids  # a known word may well return with its ending
        return self._keep(word, array("I", self._ids(word)).tobytes())


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer whose words take the space before
    them.  Such a word's ids never depend on its neighbours, so each is encoded once."""

    BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        tokenizer = self.tokenizer = Tokenizer.from_str(definition)
        names = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values() if token.content]
        self.named = re.compile("|".join(names) or r"(?!)")
        self.first, self.spaced = _Words(tokenizer), _Words(tokenizer, " ")

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self.named.search(text):  # tokens that may take up parts of words and gaps
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if " ".join(text.split()) != text.replace("\n", " "):  # more than single gaps between words
            return b"".join([self.first[part] for part in self.BEFORE_WORD.split(text)])
        lines, spaced = [], self.spaced
        for line in text.split("\n"):
            first, *others = line.split(" ")
            lines.append(self.first[first] + b"".join([spaced[word] for word in others]))
        return self.first["\n"].join(lines)


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """doc_id and ids (little-endian; two bytes each if the ids allow) of every text,
    with ``end_id`` after each."""
    from tokenizers import Tokenizer
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    kind = _id_kind(Tokenizer.from_str(definition).get_vocab_size(), end_id)
    shipped, end = docs.sparkSession.sparkContext.broadcast(definition), np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shipped.value)  # goes with its words when the task ends, as idle workers live on
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [np.frombuffer(encoder.encode(text or "") + end, "<u4").astype(kind).tobytes()
                       for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_kind}, ids binary")


def _id_kind(vocabulary: int, end_id: int) -> str:
    return "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4"


def id_counts(ids: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs in all documents; one row per id reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                found = np.bincount(np.frombuffer(b"".join(batch["ids"].slice(first, 500).to_pylist()), kind))
                found[:len(counts)] += counts[:len(found)]
                counts = np.concatenate([found, counts[len(found):]])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    rows = ids.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Tokenize ``docs`` and write them as token files into a new ``folder``.

    Null texts count as empty and hold only the end id.  Documents without an id come
    first; rows with one id follow each other in the order of their length and bits.
    """
    spark = docs.sparkSession
    ids = materialize(tokenized(docs, tokenizer_path, end_id), "token-ids", compression="zstd")
    from tokenizers import Tokenizer
    kind = _id_kind(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id)
    lengths = code_lengths(id_counts(ids, kind))
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id int, length int").coalesce(1).write.parquet(
        f"{folder}/code")
    shipped = spark.sparkContext.broadcast(lengths.astype(np.uint8))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(shipped.value.astype(np.int64))
        for batch in batches:
            for first in range(0, batch.num_rows, 100):
                part = batch.slice(first, 100)
                raw = part["ids"].to_pylist()
                sizes = np.array([len(x) for x in raw], np.int64) // np.dtype(kind).itemsize
                bits, marks = code.encode(np.frombuffer(b"".join(raw), kind), sizes)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["range"], pa.array(sizes), pa.array(bits, pa.binary()), pa.array(marks, pa.binary())],
                    ["doc_id", "range", "n_tokens", "bits", "marks"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch["n_tokens"].to_numpy()
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(len(sizes), part, np.int32)), pa.array(starts),
                 *(batch[name] for name in ("n_tokens", "bits", "marks"))],
                ["doc_id", "part", "start", "n_tokens", "bits", "marks"])

    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    coded = (ids.select("doc_id", "ids", _range_of(ids, ranges).alias("range"))
             .mapInArrow(encode, f"doc_id {doc_kind}, range int, n_tokens long, bits binary, marks binary"))
    (coded.repartitionById(ranges, "range").drop("range").sortWithinPartitions("doc_id", "n_tokens", "bits")
     .mapInArrow(place, f"doc_id {doc_kind}, part int, start long, n_tokens long, bits binary, marks binary")
     .write.option("compression", "none").parquet(f"{folder}/documents"))


def _range_of(docs: DataFrame, ranges: int) -> Column:
    """Which of ``ranges`` ascending ranges of doc_id, about equal in rows, holds a row.

    Only the ids are read and sorted for it, so nothing else is computed twice, as a
    sort by range of the rows themselves would do to sample them.  The driver gets the
    first id of each range.
    """
    firsts = (docs.select("doc_id").repartitionByRange(ranges, "doc_id")
              .groupBy(F.spark_partition_id().alias("range")).agg(F.min("doc_id").alias("first"))
              .filter("first IS NOT NULL").select("first").toPandas()["first"])
    starts = F.array(*(F.lit(first) for first in sorted(firsts.tolist())[1:])).cast(
        f"array<{docs.schema['doc_id'].dataType.simpleString()}>")
    return F.size(F.filter(starts, lambda start: start <= F.col("doc_id")))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files: doc_id, start (ids of all documents
    before it), n_tokens, ids (little-endian unsigned 32-bit integers)."""
    rows = spark.read.parquet(f"{folder}/code").toPandas()  # one row per id of the vocabulary
    lengths = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    lengths[rows["id"]] = rows["length"]
    shipped = spark.sparkContext.broadcast(lengths.astype(np.uint8))
    documents = spark.read.parquet(f"{folder}/documents")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(shipped.value.astype(np.int64))
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                sizes = part["n_tokens"].to_numpy()
                ids = code.decode(part["bits"].to_pylist(), part["marks"].to_pylist(), sizes).astype("<u4")
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [*(part[name] for name in ("doc_id", "start", "n_tokens")),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends - sizes, ends, strict=True)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    doc_kind = documents.schema["doc_id"].dataType.simpleString()
    # How many ids the parts before each one hold: one row per part file, so a broadcast
    # stays small however many documents there are.
    before = Window.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (documents.groupBy(F.col("part").alias("of_part")).agg(F.sum("n_tokens").alias("n"))
             .select("of_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    placed = documents.join(F.broadcast(parts), F.col("part") == F.col("of_part")).select(
        "doc_id", (F.col("earlier") + F.col("start")).alias("start"), "n_tokens", "bits", "marks")
    return placed.mapInArrow(decode, f"doc_id {doc_kind}, start long, n_tokens long, ids binary")


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """What a folder of token files holds: doc_id, start, n_tokens, ids_crc32."""
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
