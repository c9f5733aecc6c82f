"""Versions of a posting over time, and the one valid at a given moment."""

from __future__ import annotations

import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestream.schemas import KEY

VALUES = ["title", "location", "url", "posted_at"]


def posting_versions(listed: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per version of each key: its values, valid_from, valid_to, runs.

    ``listed`` has one row per run and key, with run_ord; ``runs`` has run_ord (without
    gaps) and started_at.  A version lasts while run after run lists the key with the same
    values.  It ends at the first run that doesn't; the latest run's versions have no end.
    """
    by_key = Window.partitionBy(*KEY).orderBy("run_ord")
    before = F.lag(F.struct("run_ord", *VALUES)).over(by_key)
    goes_on = reduce(and_, [before[c].eqNullSafe(F.col(c)) for c in VALUES], before["run_ord"] == F.col("run_ord") - 1)
    numbered = (listed.select(*KEY, "run_ord", *VALUES)
                .withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
                .withColumn("version", F.sum("starts").over(by_key)))
    spans = numbered.groupBy(*KEY, "version").agg(
        F.first(F.struct(*VALUES)).alias("v"), F.min("run_ord").alias("first"), F.max("run_ord").alias("last"),
        F.count("*").alias("runs"))
    starts = runs.select(F.col("run_ord").alias("first"), F.col("started_at").alias("valid_from"))
    ends = runs.select((F.col("run_ord") - 1).alias("last"), F.col("started_at").alias("valid_to"))
    return (spans.join(starts, "first").join(ends, "last", "left")
            .select(*KEY, "version", "v.*", "valid_from", "valid_to", "runs"))


def valid_at(moment: datetime.datetime | Column) -> Column:
    """Whether a version is the one valid at ``moment``: a time, or a column of rows that
    the versions were joined with by key."""
    at = moment if isinstance(moment, Column) else F.lit(moment)
    return (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
