"""From stored career pages to newly admitted postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirestream.functions.columns import resolve_relative_date, stable_id
from hirestream.operators import filters, state
from hirestream.operators.page_cards import page_cards
from hirestream.plans.feed import Feed
from hirestream.schemas import KEY
from hirestream.session import scratch_path
from hirestream.sources import tables

#: Pages read of a company in one run, and postings kept of them.
PAGES, POSTINGS = 3, 50


def admitted_from_pages(pages: DataFrame, feed: Feed, ledger: DataFrame) -> DataFrame:
    """Postings on ``pages`` whose key isn't in the ``ledger``: each once, from the first run
    whose pages show it, with its date resolved at that run's clock."""
    cards = page_cards(pages.filter(F.col("page_no") <= PAGES))
    kept = filters.filter_with_exceptions(cards, feed.scrape_rules)
    order = Window.partitionBy("run_id", "company").orderBy("page_no", "page_id", "pos")
    capped = kept.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= POSTINGS).drop("nth")
    found = (capped.join(feed.runs.select("run_id", "run_ord", "clock", "clock_ms"), "run_id")
             .withColumn("external_id", stable_id("url")))
    return (state.admit_unseen(found, ledger, ["run_ord", "page_no", "page_id", "pos"])
            .select(*KEY, "run_id", "page_id", "title", "location", "url",
                    resolve_relative_date("posted_at", "clock_ms").alias("posted_at"), "discovered_at"))


def career_page_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Admit the postings of all stored career pages.  Rows are appended to
    ``out/admitted`` and their keys, after that, to ``out/ledger``; what either holds from
    an earlier call counts as known, so a repeated call admits nothing twice."""
    out = out or scratch_path(spark, "career-scan")
    feed = Feed(spark, root)
    schema = ("company string, external_id string, run_id string, page_id long, title string, location string, "
              "url string, posted_at string, discovered_at string")
    before = tables.read_or_empty(spark, f"{out}/admitted", schema)
    known = feed.ledger.unionByName(before.select(*KEY))
    admitted_from_pages(tables.read_table(spark, root, "career_pages"), feed, known).write.mode("append").parquet(f"{out}/admitted")
    written = spark.read.schema(schema).parquet(f"{out}/admitted")
    listed = tables.read_or_empty(spark, f"{out}/ledger", "company string, external_id string")
    written.select(*KEY).join(listed, KEY, "left_anti").write.mode("append").parquet(f"{out}/ledger")
    return written
