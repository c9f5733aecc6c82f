"""The scheduled scan, call by call.

A call takes up the runs that have landed since the last one, reads their landings only,
and starts from what the call before left under ``out``:

* ``audit/raw``, ``audit/deferred``, ``audit/errors``: each run's unfiltered postings, the
  feeds left to scraping, and the fetches and bodies that failed.
* ``quarantine``: scraped rows without a company, URL or title.
* ``snapshots``: each run's full snapshot.
* ``ledger``: the keys that each run saw first, written after its snapshot.
* ``finished``: the runs of finished calls, written last.

All are dealt by run.  A call that stopped midway is repeated: it starts again after the
last finished run, replaces what the stopped one left, and ignores its ledger keys.  One
call for each run and one call for many give the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestream.operators import adapters, feeds
from hirestream.operators.snapshots import SNAPSHOT, SNAPSHOT_SCHEMA, candidate_rows, scan_snapshots
from hirestream.plans import filtering, ingest, scans
from hirestream.plans.feed import Feed
from hirestream.schemas import KEY, LEDGER
from hirestream.session import materialize, scratch_path
from hirestream.sinks import writers
from hirestream.sources import tables
from hirestream.sources.fetch import replay_feeds

#: Runs of a catch-up call; a scan on schedule finds one run waiting.
RUNS_PER_CALL = 168


@dataclass(frozen=True)
class Landings:
    """What landed, for any runs: payload rows, and scraped rows if pages are scraped."""

    payloads: DataFrame
    scraped: DataFrame | None = None


def finished_runs(spark: SparkSession, out: str) -> DataFrame:
    return tables.read_or_empty(spark, f"{out}/finished", "run_id string")


def waiting_runs(spark: SparkSession, runs: DataFrame, out: str, most: int) -> tuple[str | None, list[str]]:
    """The last finished run and up to ``most`` runs after it, by start time."""
    order = runs.select("run_id", "run_ord")
    last = order.join(finished_runs(spark, out), "run_id", "left_semi").agg(
        F.max_by("run_id", "run_ord"), F.max("run_ord")).first()
    after = order.filter(F.col("run_ord") > (last[1] or 0)).orderBy("run_ord").limit(most).collect()
    return last[0], [row.run_id for row in after]


def scan_call(feed: Feed, landings: Landings, runs: DataFrame, out: str, most: int = 1) -> list[str]:
    """One call: scan the next ``most`` waiting runs of ``runs`` (from runs_in_order) and
    return them; none when all are finished."""
    spark = feed.spark
    before, ids = waiting_runs(spark, runs, out, most)
    if not ids:
        return ids
    own = F.col("run_id").isin(ids)
    now = runs.filter(own)

    read = adapters.with_items(adapters.spread_narrow_scan(
        landings.payloads.filter(own).select("payload_id", "run_id", "company", "ats", "body", "error")))
    read = materialize(read.withColumn("body", F.when(F.col("failure") == "parse", F.col("body"))), "landed")
    writers.write_runs(adapters.item_rows(read), f"{out}/audit/raw", ids)
    writers.write_runs(adapters.error_rows(read), f"{out}/audit/errors", ids)
    deferred = feeds.route_feeds(feed.watchlist).filter(F.col("route") == "deferred").select(
        "feed_id", "name", "ats", "careers_url", "reason")
    writers.write_runs(deferred.withColumn("run_id", F.explode(F.array(*map(F.lit, ids)))), f"{out}/audit/deferred", ids)
    scraped = None
    if landings.scraped is not None:
        rows = landings.scraped.filter(own)
        writers.write_runs(adapters.validate_scraped(rows).filter(F.col("status") != "ok"), f"{out}/quarantine", ids)
        scraped = adapters.normalize_scraped(rows)

    ledger = feed.ledger.unionByName(
        tables.read_or_empty(spark, f"{out}/ledger", f"{LEDGER}, run_id string")
        .join(finished_runs(spark, out), "run_id", "left_semi").select(*KEY))
    previous = None if before is None else snapshots_of(spark, out).filter(F.col("run_id") == before)
    candidates = candidate_rows(adapters.item_rows(read), scraped, feed.rules, now)
    writers.write_runs(scan_snapshots(candidates, now, ledger, previous), f"{out}/snapshots", ids)

    seen_first = snapshots_of(spark, out).filter(own & F.col("is_new")).select("run_id", *KEY)
    writers.write_runs(seen_first, f"{out}/ledger", ids)
    spark.createDataFrame([(i,) for i in ids], "run_id string").coalesce(1).write.mode("append").parquet(f"{out}/finished")
    return ids


def snapshots_of(spark: SparkSession, out: str) -> DataFrame:
    return tables.read_or_empty(spark, f"{out}/snapshots", SNAPSHOT_SCHEMA).select(*SNAPSHOT)


def scheduled_scan(spark: SparkSession, root: str, out: str | None = None,
                   runs_per_call: int = RUNS_PER_CALL) -> DataFrame:
    """Every run's full snapshot: calls are made until no run waits.  With the ``out`` of
    earlier calls, only new runs are scanned."""
    out = out or scratch_path(spark, "scheduled-scan")
    feed = Feed(spark, root)
    while scan_call(feed, Landings(feed.payloads, feed.scraped), feed.runs, out, runs_per_call):
        pass
    return snapshots_of(spark, out)


def watchlist_scan(spark: SparkSession, root: str, out: str | None = None,
                   runs_per_call: int = RUNS_PER_CALL) -> DataFrame:
    """The scan from the watchlist itself: every feed is requested once per run, answers
    become the run's snapshot, and failed fetches are kept as its errors."""
    out = out or scratch_path(spark, "watchlist-scan")
    feed = Feed(spark, root)
    responses = tables.read_table(spark, root, "feed_responses")
    answered = feed.runs_raw.join(responses.select("run_id").distinct(), "run_id", "left_semi")
    requests = feeds.build_requests(feed.watchlist).filter(F.col("name") != "")
    landed = replay_feeds(requests, responses, answered).withColumn("payload_id", F.col("feed_id"))
    while scan_call(feed, Landings(landed), tables.runs_in_order(answered), out, runs_per_call):
        pass
    return snapshots_of(spark, out)


# Reference SQL (DuckDB, tables as views under their names) -----------------------

SCANNED_SNAPSHOTS_SQL = f"""
WITH candidates AS (
  SELECT run_id, company, external_id, 0 AS part, payload_id AS a, pos AS b, title, location, url, posted_at, source
  FROM ({filtering.API_PROFILE_SQL}) WHERE source IN ('greenhouse', 'ashby', 'lever')
  UNION ALL
  SELECT run_id, company, external_id, 1, payload_id, pos, title, location, url, posted_at, source
  FROM ({filtering.STRICT_PROFILE_SQL})
  UNION ALL
  SELECT run_id, company, external_id, 2, scrape_id, 0, title, location, url, posted_at, 'playwright'
  FROM ({filtering.SCRAPED_PROFILE_SQL})
), ordered AS (
  SELECT c.*, r.run_ord, r.clock,
         row_number() OVER (PARTITION BY company, external_id, run_ord ORDER BY part, a, b) AS nth_in_run,
         row_number() OVER (PARTITION BY company, external_id ORDER BY run_ord, part, a, b) = 1
           AND NOT EXISTS (SELECT 1 FROM seen_ledger l WHERE l.company = c.company AND l.external_id = c.external_id
                           AND NOT (l.company = '' AND l.external_id = '')) AS is_new
  FROM candidates c JOIN ({scans.RUN_ORDER_SQL}) r USING (run_id)
), listed AS (
  SELECT *, run_ord - row_number() OVER (PARTITION BY company, external_id ORDER BY run_ord) AS streak
  FROM ordered WHERE nth_in_run = 1 AND (part = 0 OR is_new)
)
SELECT run_id, company, external_id, title, location, url, posted_at,
       first_value(clock) OVER (PARTITION BY company, external_id, streak ORDER BY run_ord) AS discovered_at, source, is_new
FROM listed
"""

# The same over recorded answers in place of payloads, and over the runs that have any.
WATCHLIST_SCAN_SQL = f"""
WITH scan_runs AS (
  SELECT * FROM main.scan_runs WHERE run_id IN (SELECT run_id FROM feed_responses)
), scraped_rows AS (
  SELECT * FROM main.scraped_rows WHERE false
), payloads AS (
  SELECT q.feed_id AS payload_id, r.run_id, q.feed_id, q.name AS company, q.provider AS ats, a.body, NULL::VARCHAR AS error
  FROM ({ingest.FEED_REQUESTS_SQL}) q CROSS JOIN scan_runs r
  JOIN (SELECT *, row_number() OVER (PARTITION BY run_id, request ORDER BY response_id) AS nth FROM feed_responses) a
    ON a.run_id = r.run_id AND a.request = q.request AND a.nth = 1
  WHERE q.name <> '' AND a.elapsed_ms <= 15000 AND a.error IS NULL AND a.http_status BETWEEN 200 AND 299
)
{SCANNED_SNAPSHOTS_SQL.strip().replace("WITH candidates", ", candidates", 1)}
"""
