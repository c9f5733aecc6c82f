"""The corpus pipeline: raw documents in, token files for training out.

Each stage works on all that the one before it kept and takes (spark, docs, folder),
where the folder holds the tables that a stage needs besides the documents.  All but the
last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirestream.llm import decontamination, mixing, near_duplicates, queries, token_files, toxicity
from hirestream.session import materialize, scratch_path
from hirestream.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on ``labels`` doesn't find toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(table_path(folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles agree in 0.8 or more."""
    return near_duplicates.one_of_each(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without ten words in a row from ``benchmark``."""
    return decontamination.without_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as its source's target weight asks for, or not at all."""
    return mixing.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the corpus; returns each document's place in them, as read back."""
    out = scratch_path(spark, "token-files")
    token_files.write_token_files(docs, out, queries.tokenizer_path(), queries.END_ID)
    return token_files.token_report(spark, out)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage in turn, from the folder's documents; each one's result is written
    before the next reads it."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
