"""When postings were open on their boards, from the answers that the boards gave."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestream.operators.adapters import spread_narrow_scan, with_items
from hirestream.schemas import API_SOURCES

BOARD = ["feed_id", "company"]


def board_answers(payloads: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per board and run that it answered in, with the keys it listed (maybe none).
    Failed fetches and bodies without a whole posting array are no answers."""
    rows = payloads.filter(F.col("ats").isin(API_SOURCES)).select("payload_id", "run_id", *BOARD, "ats", "body", "error")
    listed = F.transform(F.filter("items", lambda x: x["keep"]), lambda x: x["external_id"])
    # Failures become null here and go below: as a filter on the parsed body they would move
    # under the exchange that spreads the scan.
    keys = with_items(spread_narrow_scan(rows)).select("run_id", *BOARD, F.when(F.col("failure").isNull(), listed).alias("keys"))
    return (keys.groupBy("run_id", *BOARD).agg(F.collect_list("keys").alias("answers")).filter(F.size("answers") > 0)
            .select("run_id", *BOARD, F.array_distinct(F.flatten("answers")).alias("keys"))
            .join(runs.select("run_id", "run_ord"), "run_id"))


def posting_openings(payloads: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per opening: a series of a board's successive answers that all list a posting.

    Runs without an answer prove nothing and don't end it (``bridged`` counts them);
    ``closed_run`` is the first answer without the posting, null while it is open.
    """
    by_board = Window.partitionBy(*BOARD).orderBy("run_ord")
    answers = (board_answers(payloads, runs).withColumn("nth", F.row_number().over(by_board))
               .withColumn("next_run", F.lead("run_id").over(by_board)))
    listed = answers.select(*BOARD, "run_id", "run_ord", "nth", "next_run", F.explode("keys").alias("external_id"))
    by_key = Window.partitionBy(*BOARD, "external_id").orderBy("nth")
    series = listed.withColumn("series", F.col("nth") - F.row_number().over(by_key)).groupBy(*BOARD, "external_id", "series").agg(
        F.min(F.struct("nth", "run_ord", "run_id")).alias("first"),
        F.max(F.struct("nth", "run_ord", "run_id", "next_run")).alias("last"), F.count("*").alias("listed"))
    order = Window.partitionBy(*BOARD, "external_id").orderBy("first")
    return series.select(
        *BOARD, "external_id", F.row_number().over(order).cast("long").alias("opening"),
        F.col("first.run_id").alias("first_run"), F.col("last.run_id").alias("last_run"), "listed",
        (F.col("last.run_ord") - F.col("first.run_ord") + 1 - F.col("listed")).cast("long").alias("bridged"),
        F.col("last.next_run").alias("closed_run"))
