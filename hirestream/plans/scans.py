"""Scan jobs over every run at once: snapshots, new keys, admissions and the ledger.

A run's result depends on earlier runs only through keys seen before, which the
operators express as per-key aggregates over run order.  So the result does not
depend on how runs are batched, and recomputing a run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestream.operators import adapters, dedup, feeds, filters, state
from hirestream.plans import filtering, ingest
from hirestream.plans.feed import Feed
from hirestream.schemas import KEY

SNAPSHOT_COLUMNS = ["run_id", "company", "external_id", "title", "location", "url", "posted_at",
                    "discovered_at", "source"]


def first_per_run(spark: SparkSession, root: str) -> DataFrame:
    """The first arriving filtered row per key within each run."""
    feed = Feed(spark, root)
    kept = filters.filter_api(feed.raw, feed.rules, feed.runs_raw)
    return dedup.dedup_first(kept, ["run_id", *KEY], ["payload_id", "pos"]).select(
        "run_id", "company", "external_id", "payload_id", "pos", "title", "location", "url",
        "posted_at", "source")


def latest_observation(spark: SparkSession, root: str) -> DataFrame:
    """The latest observation of every key over all landed payloads, unfiltered."""
    return dedup.dedup_last(Feed(spark, root).raw, KEY, ["payload_id", "pos"]).select(
        "company", "external_id", "payload_id", "pos", "run_id", "title", "location", "url",
        "posted_at", "source")


def api_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every run's API snapshot with discovery times carried while listed."""
    return Feed(spark, root).carry.select(*SNAPSHOT_COLUMNS)


def first_seen_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the snapshot keys never seen before (in the ledger or earlier runs)."""
    return Feed(spark, root).new_keys.select("run_id", *KEY)


def unseen_admissions(spark: SparkSession, root: str) -> DataFrame:
    """SmartRecruiters postings admitted once each against the ledger."""
    return Feed(spark, root).admitted_unseen.select(
        *KEY, "run_id", "payload_id", "pos", "title", "location", "url", "posted_at",
        "discovered_at", "source")


def api_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every run's API snapshot, flagging keys announced as new in that run."""
    feed = Feed(spark, root)
    flagged = feed.new_keys.select("run_id", *KEY, F.lit(True).alias("is_new"))
    return (feed.carry.join(flagged, ["run_id", *KEY], "left")
            .select(*SNAPSHOT_COLUMNS, F.coalesce("is_new", F.lit(False)).alias("is_new")))


def smartrecruiters_scan(spark: SparkSession, root: str) -> DataFrame:
    """SmartRecruiters postings admitted per run, against the ledger, the API scan's
    new keys up to the run and earlier admissions.

    in_snapshot is always true: a key in the run's API snapshot was either in
    the ledger or announced at its first listing, and both drop the candidate.
    """
    a = Feed(spark, root).admitted_smartrecruiters
    return a.select(*KEY, "run_id", "title", "location", "url", "posted_at", "discovered_at",
                    F.lit(True).alias("in_snapshot"))


def scraped_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Scraped postings admitted per run against everything announced before."""
    a = Feed(spark, root).admitted_scraped
    return a.select(*KEY, "run_id", "scrape_id", "title", "location", "url", "posted_at", "discovered_at")


def latest_snapshot_with_admissions(spark: SparkSession, root: str) -> DataFrame:
    """The latest run's API snapshot plus its admitted SmartRecruiters rows, existing
    rows winning."""
    feed = Feed(spark, root)
    latest = feed.latest
    run_id = latest[0] if latest else None
    existing = feed.carry.filter(F.col("run_id") == F.lit(run_id))
    added = feed.admitted_unseen.filter(F.col("run_id") == F.lit(run_id))
    return state.append_distinct(existing, added, ["payload_id", "pos"])


def grown_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger grown by every key announced by the API scan or admitted."""
    feed = Feed(spark, root)
    announced = (feed.new_keys.select(*KEY, "run_ord", "run_id")
                 .unionByName(feed.admitted_unseen.select(*KEY, "run_ord", "run_id")))
    return state.extend_ledger(feed.ledger, announced)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: active postings, companies, new keys per origin, failed payloads and
    deferred feeds."""
    feed = Feed(spark, root)
    runs = feed.runs_raw.select("run_id")
    active = feed.carry.groupBy("run_id").agg(F.count(F.lit(1)).alias("active"),
                                              F.count_distinct("company").alias("companies"))

    def per_run(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))

    deferred = feeds.route_feeds(feed.watchlist).filter(F.col("route") == "deferred").agg(
        F.count(F.lit(1)).alias("deferred"))
    deferred_n = deferred.first()["deferred"]
    out = (runs.join(active, "run_id", "left")
           .join(per_run(feed.new_keys, "new_api"), "run_id", "left")
           .join(per_run(feed.admitted_unseen, "new_smartrecruiters"), "run_id", "left")
           .join(per_run(feed.admitted_scraped, "new_scraped"), "run_id", "left")
           .join(per_run(adapters.payload_errors(feed.payloads), "errors"), "run_id", "left"))
    counts = ["active", "companies", "new_api", "new_smartrecruiters", "new_scraped", "errors"]
    return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
                      F.lit(deferred_n).cast("long").alias("deferred"))


def smartrecruiters_feed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per SmartRecruiters feed and run: postings fetched and newly admitted."""
    return feed_counts(Feed(spark, root))


def feed_counts(feed: Feed) -> DataFrame:
    sr_payloads = feed.payloads.filter(F.col("ats") == "smartrecruiters")
    fetched = feed.smartrecruiters_counts.groupBy("run_id", "feed_id").agg(F.sum("postings").alias("fetched"),
                                                    F.max("company").alias("company"))
    owner = sr_payloads.select("payload_id", "feed_id")
    admitted = (feed.admitted_unseen.select("run_id", "payload_id").join(owner, "payload_id")
                .groupBy("run_id", "feed_id").agg(F.count(F.lit(1)).alias("admitted")))
    return (fetched.join(admitted, ["run_id", "feed_id"], "left")
            .select("run_id", "feed_id", "company", F.col("fetched").cast("long"),
                    F.coalesce("admitted", F.lit(0)).cast("long").alias("admitted")))


# Reference SQL (DuckDB, tables as views under their names) -----------------------

RUN_ORDER_SQL = """
SELECT run_id, row_number() OVER (ORDER BY started_at, run_id) AS run_ord, epoch_ms(started_at) AS clock_ms,
       strftime(make_timestamp(epoch_ms(started_at) * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS clock
FROM scan_runs
"""

FIRST_PER_RUN_SQL = f"""
SELECT run_id, company, external_id, payload_id, pos, title, location, url, posted_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, company, external_id ORDER BY payload_id, pos) AS rn
  FROM ({filtering.API_PROFILE_SQL}))
WHERE rn = 1
"""

LATEST_OBSERVATION_SQL = f"""
SELECT company, external_id, payload_id, pos, run_id, title, location, url, posted_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY company, external_id ORDER BY payload_id DESC, pos DESC) AS rn
  FROM ({ingest.NORMALIZED_PAYLOADS_SQL}))
WHERE rn = 1
"""

# Every run's API snapshot with its run order and the carried discovery time:
# consecutive listings of a key form one streak, whose first run's clock is kept.
CARRY_SQL = f"""
WITH api AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, company, external_id ORDER BY payload_id, pos) AS rn
    FROM ({filtering.API_PROFILE_SQL}) WHERE source IN ('greenhouse', 'ashby', 'lever'))
  WHERE rn = 1
), listed AS (
  SELECT a.*, r.run_ord, r.clock_ms, r.clock,
         r.run_ord - row_number() OVER (PARTITION BY a.company, a.external_id ORDER BY r.run_ord) AS streak
  FROM api a JOIN ({RUN_ORDER_SQL}) r USING (run_id)
)
SELECT *, first_value(clock) OVER (PARTITION BY company, external_id, streak ORDER BY run_ord) AS discovered_at
FROM listed
"""

API_SNAPSHOTS_SQL = f"""
SELECT run_id, company, external_id, title, location, url, posted_at, discovered_at, source FROM ({CARRY_SQL})
"""

_LEDGER_SQL = "SELECT company, external_id FROM seen_ledger WHERE NOT (company = '' AND external_id = '')"

NEW_KEYS_SQL = f"""
SELECT run_id, company, external_id, run_ord, clock_ms, source FROM (
  SELECT *, row_number() OVER (PARTITION BY company, external_id ORDER BY run_ord) AS first_listing
  FROM ({CARRY_SQL})) c
WHERE first_listing = 1
  AND NOT EXISTS (SELECT 1 FROM ({_LEDGER_SQL}) l WHERE l.company = c.company AND l.external_id = c.external_id)
"""

FIRST_SEEN_KEYS_SQL = f"SELECT run_id, company, external_id FROM ({NEW_KEYS_SQL})"

API_SCAN_SQL = f"""
SELECT c.run_id, c.company, c.external_id, c.title, c.location, c.url, c.posted_at, c.discovered_at, c.source,
       EXISTS (SELECT 1 FROM ({NEW_KEYS_SQL}) n WHERE n.run_id = c.run_id AND n.company = c.company
               AND n.external_id = c.external_id) AS is_new
FROM ({CARRY_SQL}) c
"""

_SR_CANDIDATES_SQL = f"""
SELECT s.*, r.run_ord, r.clock_ms, r.clock FROM ({filtering.STRICT_PROFILE_SQL}) s JOIN ({RUN_ORDER_SQL}) r USING (run_id)
"""

# Admission against the ledger alone: the first candidate of a key, by run and
# arrival, is its only admission.
UNSEEN_ADMISSIONS_FULL_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY company, external_id ORDER BY run_ord, payload_id, pos) AS rn
  FROM ({_SR_CANDIDATES_SQL}) c
  WHERE NOT EXISTS (SELECT 1 FROM ({_LEDGER_SQL}) l WHERE l.company = c.company AND l.external_id = c.external_id))
WHERE rn = 1
"""

UNSEEN_ADMISSIONS_SQL = f"""
SELECT company, external_id, run_id, payload_id, pos, title, location, url, posted_at, clock AS discovered_at, source
FROM ({UNSEEN_ADMISSIONS_FULL_SQL})
"""

# The SmartRecruiters scan also treats keys announced by the API scan in the same
# or an earlier run as seen.
SMARTRECRUITERS_ADMITTED_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY company, external_id ORDER BY run_ord, payload_id, pos) AS rn
  FROM ({_SR_CANDIDATES_SQL}) c
  WHERE NOT EXISTS (SELECT 1 FROM ({_LEDGER_SQL}) l WHERE l.company = c.company AND l.external_id = c.external_id)
    AND NOT EXISTS (SELECT 1 FROM ({NEW_KEYS_SQL}) n WHERE n.company = c.company
                    AND n.external_id = c.external_id AND n.run_ord <= c.run_ord))
WHERE rn = 1
"""

SMARTRECRUITERS_SCAN_SQL = f"""
SELECT a.company, a.external_id, a.run_id, a.title, a.location, a.url, a.posted_at, a.clock AS discovered_at,
       NOT EXISTS (SELECT 1 FROM ({CARRY_SQL}) c WHERE c.run_id = a.run_id AND c.company = a.company
                   AND c.external_id = a.external_id) AS in_snapshot
FROM ({SMARTRECRUITERS_ADMITTED_SQL}) a
"""

SCRAPED_ADMITTED_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY company, external_id ORDER BY run_ord, scrape_id) AS rn
  FROM (SELECT s.*, r.run_ord, r.clock_ms, r.clock
        FROM ({filtering.SCRAPED_PROFILE_SQL}) s JOIN ({RUN_ORDER_SQL}) r USING (run_id)) c
  WHERE NOT EXISTS (SELECT 1 FROM ({_LEDGER_SQL}) l WHERE l.company = c.company AND l.external_id = c.external_id)
    AND NOT EXISTS (SELECT 1 FROM ({NEW_KEYS_SQL}) n WHERE n.company = c.company
                    AND n.external_id = c.external_id AND n.run_ord <= c.run_ord)
    AND NOT EXISTS (SELECT 1 FROM ({SMARTRECRUITERS_ADMITTED_SQL}) a WHERE a.company = c.company
                    AND a.external_id = c.external_id AND a.run_ord <= c.run_ord))
WHERE rn = 1
"""

SCRAPED_INGEST_SQL = f"""
SELECT company, external_id, run_id, scrape_id, title, location, url, posted_at, clock AS discovered_at
FROM ({SCRAPED_ADMITTED_SQL})
"""

_LATEST_RUN_SQL = "SELECT run_id FROM scan_runs ORDER BY started_at DESC, run_id DESC LIMIT 1"

LATEST_SNAPSHOT_WITH_ADMISSIONS_SQL = f"""
WITH existing AS (
  SELECT company, external_id, title, location, url, posted_at, discovered_at, source
  FROM ({CARRY_SQL}) WHERE run_id = ({_LATEST_RUN_SQL})
), added AS (
  SELECT company, external_id, title, location, url, posted_at, discovered_at, source
  FROM ({UNSEEN_ADMISSIONS_SQL}) WHERE run_id = ({_LATEST_RUN_SQL})
)
SELECT *, 'existing' AS origin FROM existing
UNION ALL
SELECT *, 'added' FROM added a
WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.company = a.company AND e.external_id = a.external_id)
"""

GROWN_LEDGER_SQL = f"""
WITH announced AS (
  SELECT company, external_id, run_ord, run_id FROM ({NEW_KEYS_SQL})
  UNION ALL
  SELECT company, external_id, run_ord, run_id FROM ({UNSEEN_ADMISSIONS_FULL_SQL})
), first_announced AS (
  SELECT company, external_id, arg_min(run_id, run_ord) AS run_id FROM announced GROUP BY ALL
), old AS (SELECT DISTINCT company, external_id FROM ({_LEDGER_SQL}))
SELECT company, external_id, NULL::VARCHAR AS added_run FROM old
UNION ALL
SELECT f.company, f.external_id, f.run_id FROM first_announced f
WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.company = f.company AND o.external_id = f.external_id)
"""

RUN_SUMMARY_SQL = f"""
WITH carry AS ({CARRY_SQL}),
deferred AS (SELECT count(*) AS n FROM ({ingest.ROUTED_FEEDS_SQL}) WHERE route = 'deferred')
SELECT r.run_id,
  (SELECT count(*) FROM carry c WHERE c.run_id = r.run_id)::BIGINT AS active,
  (SELECT count(DISTINCT company) FROM carry c WHERE c.run_id = r.run_id)::BIGINT AS companies,
  (SELECT count(*) FROM ({NEW_KEYS_SQL}) n WHERE n.run_id = r.run_id)::BIGINT AS new_api,
  (SELECT count(*) FROM ({UNSEEN_ADMISSIONS_SQL}) a WHERE a.run_id = r.run_id)::BIGINT AS new_smartrecruiters,
  (SELECT count(*) FROM ({SCRAPED_INGEST_SQL}) s WHERE s.run_id = r.run_id)::BIGINT AS new_scraped,
  (SELECT count(*) FROM ({ingest.FAILED_PAYLOADS_SQL}) e WHERE e.run_id = r.run_id)::BIGINT AS errors,
  (SELECT n FROM deferred)::BIGINT AS deferred
FROM scan_runs r
"""

SMARTRECRUITERS_FEED_COUNTS_SQL = f"""
WITH sr AS (SELECT payload_id, run_id, feed_id, company FROM payloads WHERE ats = 'smartrecruiters'),
fetched AS (SELECT payload_id, count(*) AS n FROM ({ingest.NORMALIZED_SMARTRECRUITERS_SQL}) GROUP BY payload_id),
admitted AS (SELECT payload_id, count(*) AS n FROM ({UNSEEN_ADMISSIONS_SQL}) GROUP BY payload_id)
SELECT sr.run_id, sr.feed_id, max(sr.company) AS company, coalesce(sum(f.n), 0)::BIGINT AS fetched,
       coalesce(sum(a.n), 0)::BIGINT AS admitted
FROM sr LEFT JOIN fetched f USING (payload_id) LEFT JOIN admitted a USING (payload_id)
GROUP BY sr.run_id, sr.feed_id
"""

STREAMED_NEW_KEYS_SQL = f"SELECT company, external_id FROM ({NEW_KEYS_SQL})"
