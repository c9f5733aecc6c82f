"""Every operator applied to the tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hirestream.llm import decontamination, licenses, mixing, perspectives, toxicity, vector_duplicates, vector_search
from hirestream.llm import near_duplicates as copies
from hirestream.llm import personal_data as personal
from hirestream.llm import repeated_passages as repeats
from hirestream.llm import source_divergence as divergence
from hirestream.llm import token_files as tokens
from hirestream.session import scratch_path
from hirestream.sources.tables import table_path

#: The id that ends each document of the token files.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path() -> str:
    """The tokenizer of the token files, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation, rendered once for each of its speakers."""
    return perspectives.rotate_perspectives(_table(spark, folder, "conversations"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    return licenses.license_report(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items whose text stands in each document."""
    return decontamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    return copies.near_duplicates(_table(spark, folder, "documents"), words=3, percent=85).drop("text_key")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a model trained on the labelled ones."""
    return toxicity.toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files, and what reading those back gives."""
    out = scratch_path(spark, "token-files")
    tokens.write_token_files(_table(spark, folder, "documents"), out, tokenizer_path(), END_ID)
    return tokens.token_report(spark, out)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The e-mail addresses, IP addresses, cards and phone numbers in each document."""
    return personal.personal_data(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere, too."""
    return repeats.repeat_report(_table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which ones."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-identical vectors that each vector belongs to."""
    return vector_duplicates.similar_vectors(_table(spark, folder, "embeddings"))
