"""Readers of the stored tables, each with a declared schema.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hirestream import schemas
from hirestream.functions.columns import iso_from_millis


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """The table's path as a glob, so a stream source accepts both a landing folder
    of files and a single file (a plain path must be a folder)."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema; a missing table is an error."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet dataset that may be absent; absent means empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_optional(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table that may be absent; absent means empty."""
    return read_or_empty(spark, table_path(root, name), schemas.TABLES[name])


def read_scraped_json(spark: SparkSession, path: str) -> DataFrame:
    """Scraped rows landed as JSON lines by an external scraper (company, title,
    location, url, posted_at); a malformed line fails the read."""
    return (spark.read.schema("company string, title string, location string, url string, posted_at string")
            .option("mode", "FAILFAST").json(path))


def read_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Every watchlist entry unchanged, with feed_id as its position.  A missing
    watchlist fails the run."""
    return read_table(spark, root, "watchlist")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The seen-key ledger as a set of keys; blank lines and repeats are skipped,
    a missing ledger is empty."""
    return ledger_keys(read_optional(spark, root, "seen_ledger"))


def ledger_keys(ledger: DataFrame) -> DataFrame:
    return (ledger.filter(~((F.col("company") == "") & (F.col("external_id") == "")))
            .select("company", "external_id").distinct())


def ledger_lines(ledger: DataFrame) -> DataFrame:
    """Ledger rows that are keys (blank lines removed), repeats kept.  Semi and
    anti joins need no distinct pass."""
    return (ledger.filter(~((F.col("company") == "") & (F.col("external_id") == "")))
            .select("company", "external_id"))


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scan_runs")


def runs_in_order(runs: DataFrame) -> DataFrame:
    """Scan runs with their order number (1 = first by started_at) and clock.

    The run table has one row per scan (a dozen a day), so numbering it in one
    window is cheap; it never grows with the posting data.
    """
    from pyspark.sql import Window
    ms = F.unix_millis("started_at")
    return (runs.select("run_id", "started_at", "max_age_days", "rule_set")
            .withColumn("run_ord", F.row_number().over(Window.orderBy("started_at", "run_id")))
            .withColumn("clock_ms", ms)
            .withColumn("clock", iso_from_millis(ms)))


def latest_run(runs: DataFrame):
    """(run_id, clock_ms, max_age_days) of the latest run, or None for no runs."""
    row = (runs.select("run_id", F.unix_millis("started_at").alias("clock_ms"), "max_age_days")
           .orderBy(F.col("clock_ms").desc(), F.col("run_id").desc()).limit(1).collect())
    return (row[0].run_id, row[0].clock_ms, row[0].max_age_days) if row else None
