"""Words of a text as native column expressions, and windows of consecutive words.

A word is a run of ASCII letters and digits and of any characters beyond ASCII;
A-Z are lower-cased, other letters stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def word_array(text: Column) -> Column:
    """The words of a text in order; null has none."""
    words = F.array_remove(F.split(lower_ascii(text), WORD_BREAKS), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def hash_of(words: Column, start: Column, length: int) -> Column:
    """A hash of ``length`` words from zero-based ``start``; words past the end count
    as absent."""
    return F.xxhash64(*[F.get(words, start + i) for i in range(length)])


def text_key(text: Column) -> Column:
    """A hash that tells rows with one id and different texts apart."""
    return F.xxhash64(text)


def word_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """One row per start and window length: doc_id, text_key, words, at, length, hash.

    Splitting, unnesting and hashing stay in one generated function per task, so a
    broadcast join right after it shuffles only the windows that match.
    """
    words = docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                        word_array(F.col("text")).alias("words"))
    last = F.greatest(F.size("words") - min(lengths), F.lit(0))
    starts = words.select("*", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    if len(lengths) == 1:
        return starts.select("*", F.lit(lengths[0]).alias("length"),
                             hash_of(F.col("words"), F.col("at"), lengths[0]).alias("hash"))
    sized = F.array(*[F.struct(F.lit(n).alias("length"), hash_of(F.col("words"), F.col("at"), n).alias("hash"))
                      for n in sorted(lengths)])
    return starts.select("*", F.explode(sized).alias("sized")).select("doc_id", "text_key", "words", "at", "sized.*")


def matching_windows(docs: DataFrame, patterns: DataFrame, lengths: list[int],
                     broadcast_rows: int = 1_000_000) -> DataFrame:
    """Places where a pattern's words stand in a document: doc_id, text_key, at and
    the pattern's own columns.

    ``patterns`` has length, hash (of its first ``length`` words) and words (array) as
    ``pattern``.  It is broadcast in parts of about ``broadcast_rows`` rows, each one
    joined with every document, so its size never decides which windows are found.
    """
    parts = 1 + patterns.count() // broadcast_rows
    windows = word_windows(docs, lengths)
    same_words = F.slice("words", F.col("at") + 1, F.size("pattern")) == F.col("pattern")
    found = [windows.join(F.broadcast(patterns.filter(F.pmod("hash", F.lit(parts)) == part)), ["length", "hash"])
             .filter(same_words).drop("words", "hash", "pattern") for part in range(parts)]
    return reduce(DataFrame.unionByName, found)


def with_summary(docs: DataFrame, summary: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text_key, ...) with its summary's columns, null
    where it has none.  Rows that repeat an id and text each get the same ones."""
    own = summary.withColumnsRenamed({"doc_id": "summary_id", "text_key": "summary_key"})
    same = F.col("doc_id").eqNullSafe(F.col("summary_id")) & F.col("text_key").eqNullSafe(F.col("summary_key"))
    return docs.join(own, same, "left").drop("summary_id", "summary_key")
