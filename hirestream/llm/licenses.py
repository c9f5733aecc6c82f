"""License scans by diagonal voting.

Each license template is a word sequence.  Every rolling word gram of a document is
joined with the template positions that hold the same gram; matches vote for the
diagonal (document position minus template position) on which the template would lie.
Neighbouring diagonals of one template, split by inserted or missing words, are merged,
and a span counts when enough of the template's grams stand in it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirestream.llm.words import hash_of, matching_windows, text_key, with_summary, word_array


class Template(NamedTuple):
    """A label and its words; ``gram`` words vote together, ``share`` of the grams must
    vote, and diagonals up to ``slack`` words apart are merged."""

    label: str
    text: str
    gram: int = 2
    share: float = 1.0
    slack: int = 0


#: Names that always give their label, exactly as written.
PHRASES = (Template("mit", "mit license"), Template("apache", "apache license"),
           Template("gpl", "general public license"))

#: Names and notices of further licenses, and the standard notices of the above.
NOTICES = (
    Template("bsd", "bsd license"),
    Template("cc", "creative commons"),
    Template("cc-by", "licensed under cc by"),
    Template("cc-by-nc", "licensed under cc by nc"),
    Template("mpl", "mozilla public license"),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this "
             "software and associated documentation files", 4, 0.6, 3),
    Template("apache-notice", "you may not use this file except in compliance with the license you may obtain a "
             "copy of the license at", 4, 0.6, 3),
    Template("gpl-notice", "you can redistribute it and or modify it under the terms of the gnu general public "
             "license as published by the free software foundation", 4, 0.6, 3),
    Template("bsd-text", "redistribution and use in source and binary forms with or without modification are "
             "permitted provided that the following conditions are met", 4, 0.6, 3),
)

#: All grams are looked up by their first words.
LOOKUP_WORDS = 2


def template_grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """The template positions: label, position, length, hash and pattern of each gram."""
    rows = [(t.label, i, LOOKUP_WORDS, words[i:i + t.gram], len(words) - t.gram + 1, t.share, t.slack)
            for t in templates for words in [t.text.split()] for i in range(len(words) - t.gram + 1)]
    grams = spark.createDataFrame(rows, "label string, position int, length int, pattern array<string>, "
                                        "grams int, share double, slack int")
    return grams.withColumn("hash", hash_of(F.col("pattern"), F.lit(0), LOOKUP_WORDS))


def license_spans(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """Each verified span: doc_id, text_key, label, start (first word, from 0), coverage."""
    votes = matching_windows(docs, template_grams(docs.sparkSession, templates), [LOOKUP_WORDS])
    diagonals = (votes.groupBy("doc_id", "text_key", "label", "grams", "share", "slack",
                               (F.col("at") - F.col("position")).alias("diagonal"))
                 # Rows that repeat a document vote again for the same positions.
                 .agg(F.count_distinct("position").alias("votes"), F.min("at").alias("start"),
                      F.max("at").alias("end")))
    in_order = Window.partitionBy("doc_id", "text_key", "label").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.col("slack")
    merged = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("span", F.sum("apart").over(in_order))
              .groupBy("doc_id", "text_key", "label", "grams", "share", "slack", "span")
              .agg(F.least(F.lit(1.0), F.sum("votes") / F.first("grams")).alias("coverage"),
                   F.min("start").alias("start"), F.max("end").alias("end")))
    fits = F.col("end") - F.col("start") < F.col("grams") + 4 * F.col("slack") + 1
    return (merged.filter((F.col("coverage") >= F.col("share")) & fits)
            .select("doc_id", "text_key", "label", "start", "coverage"))


def license_report(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES,
                   notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_base (places of the phrases),
    first_word and last_word (their first and last start, null without one),
    base_labels and labels (sorted, comma-joined), score (best coverage, else 0).

    Null and empty texts have no words and no labels.
    """
    base = F.col("label").isin([t.label for t in phrases])
    found = license_spans(docs, phrases + notices).groupBy("doc_id", "text_key").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("coverage").alias("score"))
    sizes = docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                        F.size(word_array(F.col("text"))).cast("long").alias("n_words"))
    return with_summary(sizes, found).select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
