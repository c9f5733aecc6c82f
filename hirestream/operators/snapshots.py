"""Full snapshots of scan runs out of what landed in them and the state left before.

A snapshot has three parts: rows of the posting APIs, which are listed in every run that
answers with them, and postings admitted once, from the SmartRecruiters scan and from
scraped pages.  Each part's keys join the ledger before the next part is read, so a key
is announced by the very first row that names it, over all runs and parts.  That makes
one window per key out of a loop over runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirestream.operators import filters
from hirestream.functions.rules import RuleSet
from hirestream.schemas import API_SOURCES, KEY

POSTING = ["title", "location", "url", "posted_at", "source"]
SNAPSHOT = ["run_id", *KEY, "title", "location", "url", "posted_at", "discovered_at", "source", "is_new"]
SNAPSHOT_SCHEMA = ", ".join(f"{c} {'boolean' if c == 'is_new' else 'string'}" for c in SNAPSHOT)

API, SMARTRECRUITERS, SCRAPED = 0, 1, 2


def candidate_rows(raw: DataFrame, scraped: DataFrame | None, rules: RuleSet, runs: DataFrame) -> DataFrame:
    """Filtered postings of all parts, with ``part`` and their order of arrival in it
    (``a``, ``b``).  ``raw`` comes from normalize_payloads, ``scraped`` from
    normalize_scraped; ``runs`` has run_id, started_at and max_age_days."""
    def of_part(rows: DataFrame, part: int, a: str, b: str | None) -> DataFrame:
        return rows.select("run_id", *KEY, F.lit(part).alias("part"), F.col(a).alias("a"),
                           (F.col(b) if b else F.lit(0)).cast("int").alias("b"), *POSTING)

    api = filters.filter_api(raw.filter(F.col("source").isin(API_SOURCES)), rules, runs)
    slow = filters.filter_strict(raw.filter(F.col("source") == "smartrecruiters"), rules, runs)
    rows = of_part(api, API, "payload_id", "pos").unionByName(of_part(slow, SMARTRECRUITERS, "payload_id", "pos"))
    if scraped is None:
        return rows
    return rows.unionByName(of_part(filters.filter_scraped(scraped, rules), SCRAPED, "scrape_id", None))


def scan_snapshots(candidates: DataFrame, runs: DataFrame, ledger: DataFrame,
                   previous: DataFrame | None = None) -> DataFrame:
    """Every run's snapshot: SNAPSHOT columns, one row per run and key.

    ``candidates`` come from candidate_rows, ``runs`` has run_id, run_ord (without gaps) and
    clock, ``ledger`` the keys seen before the first of them.  ``previous`` is the snapshot
    of the run right before that one.  discovered_at is carried while a key stays in the
    snapshot from run to run, whichever part it came from.
    """
    rows = candidates.join(runs.select("run_id", "run_ord", "clock"), "run_id")
    if previous is not None:
        before = runs.agg((F.min("run_ord") - 1).alias("run_ord"))
        seed = previous.select(*KEY, F.lit(API).alias("part"), F.lit(-1).cast("long").alias("a"),
                               F.col("discovered_at").alias("clock"))
        rows = rows.unionByName(seed.join(F.broadcast(before)), allowMissingColumns=True)
    known = ledger.select(*KEY).distinct().withColumn("known", F.lit(True))
    by_key = Window.partitionBy(*KEY).orderBy("run_ord", "part", "a", "b")
    in_run = Window.partitionBy(*KEY, "run_ord")
    listed = (rows.join(known, KEY, "left")
              .withColumn("announces", F.col("known").isNull() & (F.row_number().over(by_key) == 1))
              .withColumn("nth", F.row_number().over(in_run.orderBy("part", "a", "b")))
              .filter((F.col("nth") == 1) & ((F.col("part") == API) | F.col("announces"))))
    last = F.lag("run_ord").over(Window.partitionBy(*KEY).orderBy("run_ord"))
    starts = F.when(last.isNull() | (last != F.col("run_ord") - 1), F.col("clock"))
    running = Window.partitionBy(*KEY).orderBy("run_ord").rowsBetween(Window.unboundedPreceding, 0)
    return (listed.withColumn("starts", starts)
            .withColumn("discovered_at", F.last("starts", ignorenulls=True).over(running))
            .filter(F.col("run_id").isNotNull())
            .select(*[F.col("announces").alias(c) if c == "is_new" else F.col(c) for c in SNAPSHOT]))
