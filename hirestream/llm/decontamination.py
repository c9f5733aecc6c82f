"""Benchmark decontamination: find, cut out or drop training text that holds test items.

Every run of ``window`` consecutive words of a test item (the whole item if it is
shorter) is hashed; the hashes are broadcast, and every window of every document is
looked up while the documents are scanned.  Hits are confirmed word by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestream.llm.words import hash_of, matching_windows, text_key, with_summary, word_array

WINDOW = 10
#: What separates words in a text that isn't lower-cased.
BETWEEN_WORDS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: item (its id as text, 'null' without one),
    length, hash, pattern.  Items without words have none."""
    words = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"),
                         word_array(F.col("text")).alias("words")).filter(F.size("words") > 0)
    size = F.size("words")
    starts = words.select("item", "words", F.least(size, F.lit(window)).alias("length"),
                          F.explode(F.sequence(F.lit(0), F.greatest(size - window, F.lit(0)))).alias("at"))
    pattern = starts.select("item", "length", F.expr("slice(words, at + 1, length)").alias("pattern")).distinct()
    return pattern.withColumn("hash", hash_of(F.col("pattern"), F.lit(0), window))


def contaminated_windows(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each place where an item's window stands in a document: doc_id, text_key, at
    (first word, from 0), length, item."""
    windows = item_windows(items, window)
    lengths = [row.length for row in windows.select("length").distinct().collect()]  # at most ``window`` rows
    return matching_windows(docs, windows, lengths or [window])


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document with a hit: doc_id, text_key, n_hit (words inside any hit window),
    found (sorted ids of the items), runs (array of the covered word ranges)."""
    one_text = Window.partitionBy("doc_id", "text_key").orderBy("at", "length")
    until = F.max(F.col("at") + F.col("length")).over(one_text.rowsBetween(Window.unboundedPreceding, -1))
    start = F.greatest("at", F.coalesce(until, F.lit(0)))
    end = F.greatest(F.col("at") + F.col("length"), start)
    return (contaminated_windows(docs, items, window)
            .select("*", start.alias("start"), end.alias("end"))
            .groupBy("doc_id", "text_key")
            .agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"),
                 F.array_sort(F.collect_set("item")).alias("found"),
                 F.collect_set(F.when(F.col("end") > F.col("start"), F.struct("start", "end"))).alias("runs")))


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit, n_items, items_sha256 (of
    the found item ids, comma-joined), contaminated.

    A null or empty text has no words and no hits.  Rows that repeat a document are
    each reported.  Items with one id count as one item.
    """
    sizes = docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                        F.size(word_array(F.col("text"))).cast("long").alias("n_words"))
    found = F.coalesce("found", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return with_summary(sizes, contamination(docs, items, window).drop("runs")).select(
        "doc_id", "n_words", n_hit.cast("long").alias("n_hit"), F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(found, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a window of an item.  All columns stay."""
    hit = contaminated_windows(docs, items, window).select("doc_id", "text_key").distinct()
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (text_key(F.col("row.text")) == F.col("text_key"))
    return rows.join(hit, same, "left_anti").select("row.*")


def without_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the hit words, and what separates each from the next word, cut out
    of their texts.  Documents without a hit keep their text unchanged."""
    hits = contamination(docs, items, window).select("doc_id", "text_key", "runs")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_key(F.col("text")).alias("text_key"))
    words = F.array_remove(F.split("row.text", rf"[{BETWEEN_WORDS}]+"), "")
    breaks = F.split("row.text", rf"[^{BETWEEN_WORDS}]+")
    hit = lambda i: F.exists("runs", lambda run: (run["start"] <= i) & (i < run["end"]))
    kept = F.transform(words, lambda word, i: F.when(hit(i), F.lit("")).otherwise(F.concat(word, F.get("breaks", i + 1))))
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(
        F.concat(F.get("breaks", F.lit(0)), F.array_join(kept, "")))
    return (with_summary(rows, hits).withColumn("breaks", breaks)
            .select(F.col("row").withField("text", text).alias("row")).select("row.*"))
