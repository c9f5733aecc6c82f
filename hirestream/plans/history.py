"""History jobs: merge, fold, refresh, clean-up of the latest snapshot, changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestream.functions.columns import sql_instant_millis
from hirestream.operators import filters, history, ordering, reports, state, versions
from hirestream.operators.openings import posting_openings
from hirestream.plans import filtering as filtering_plans, ingest, scans
from hirestream.plans.feed import Feed
from hirestream.schemas import HISTORY, HISTORY_COLUMNS, KEY
from hirestream.session import scratch_path
from hirestream.sinks import writers
from hirestream.sources import tables

SNAPSHOT_OUT = ["company", "external_id", "title", "location", "url", "posted_at", "discovered_at", "source"]


def _latest_run_id(feed: Feed):
    return feed.latest[0] if feed.latest else None


def merged_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history with the latest run's API snapshot upserted, per-key action."""
    feed = Feed(spark, root)
    new = feed.carry.filter(F.col("run_id") == F.lit(_latest_run_id(feed)))
    return state.merge_history(feed.history, new).select(
        "company", "external_id", "title", "location", "url", "posted_at", "discovered_at",
        "source", "last_seen_at", "action")


def merge_figures(spark: SparkSession, root: str) -> DataFrame:
    """Keys added and refreshed by the latest merge, and the resulting size."""
    merged = merged_history(spark, root)
    a = F.col("action")
    return merged.agg(F.count_if(a == "insert").cast("long").alias("added"),
                      F.count_if(a == "update").cast("long").alias("refreshed"),
                      F.count(F.lit(1)).cast("long").alias("total"))


def folded_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every run's API snapshot folded into one row per key in a single pass."""
    return state.fold_observations(Feed(spark, root).carry, "run_ord").select(
        "company", "external_id", "title", "location", "url", "posted_at", "discovered_at",
        "source", "last_seen_at")


def refreshed_history(spark: SparkSession, root: str) -> DataFrame:
    """The history after upserting every run's full snapshot in order, cleaning
    after each merge."""
    return Feed(spark, root).refreshed_history.select(
        "company", "external_id", "title", "location", "url", "posted_at", "discovered_at",
        "source", "last_seen_at")


def latest_full_snapshot(feed: Feed) -> DataFrame:
    run_id = _latest_run_id(feed)
    return feed.snapshot_rows.filter(F.col("run_id") == F.lit(run_id))


def cleaned_latest_snapshot(feed: Feed) -> DataFrame:
    """The latest full snapshot, gated the older way and pruned of stale rows."""
    snap = latest_full_snapshot(feed)
    gated = filters.clean_snapshot(snap, feed.snapshot_gate).filter(F.col("drop_reason").isNull())
    latest = feed.latest
    as_of, days = (latest[1], latest[2]) if latest else (None, None)
    return filters.prune_stale(gated, as_of, days)


def refreshed_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The latest full snapshot cleaned, pruned and in canonical order."""
    feed = Feed(spark, root)
    kept = cleaned_latest_snapshot(feed).select(*SNAPSHOT_OUT)
    return ordering.with_position(kept, ordering.canonical_order()).select("position", *SNAPSHOT_OUT)


def published_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose copy count differs between the published stored history and the
    published refreshed history."""
    feed = Feed(spark, root)
    old = reports.to_published(feed.history)
    new = reports.to_published(feed.refreshed_history)
    cols = ["company", "external_id", "title", "location", "url", "source", "posted_at",
            "discovered_at", "last_seen_at"]
    return state.multiset_changes(old, new, cols)


def latest_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Latest discovery time recorded in the stored history, for the digest header."""
    feed = Feed(spark, root)
    return reports.latest_discovery(feed.history, feed.latest_clock)



def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each API posting, with the time it was valid."""
    feed = Feed(spark, root)
    return versions.posting_versions(feed.carry, feed.runs)


def history_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What each scan run changed in the history, written by run so that consumers read
    only the runs they haven't applied yet."""
    feed = Feed(spark, root)
    out = out or scratch_path(spark, "history-changes")
    changes = history.history_changes(feed.history, feed.snapshot_rows, feed.history_gate).join(
        feed.runs.select("run_id", "run_ord"), "run_ord")
    writers.write_run_partitions(changes.drop("run_ord"), out)
    schema = "change string, " + HISTORY + ", run_id string"
    return tables.read_or_empty(spark, out, schema).select("run_id", "change", *KEY, *[c for c in HISTORY_COLUMNS if c not in KEY])


def openings(spark: SparkSession, root: str) -> DataFrame:
    """When each posting of the API boards was open, without taking a failed fetch for a
    removal."""
    feed = Feed(spark, root)
    return posting_openings(feed.payloads, feed.runs)


# Reference SQL (DuckDB, tables as views under their names) -----------------------

_H = "company, external_id, title, location, url, posted_at, discovered_at, source, last_seen_at"
_LATEST_RUN_SQL = "(SELECT run_id FROM scan_runs ORDER BY started_at DESC, run_id DESC LIMIT 1)"


def _merge_select_sql(old: str, new: str) -> str:
    """Upsert ``new`` rows (snapshot columns) into ``old`` rows (history columns),
    field by field, with the action of each key."""
    def changing(c: str) -> str:
        return (f"CASE WHEN o.company IS NULL THEN n.{c} WHEN n.company IS NULL THEN o.{c} "
                f"WHEN coalesce(n.{c}, '') <> '' THEN n.{c} ELSE o.{c} END AS {c}")
    return f"""
SELECT coalesce(o.company, n.company) AS company, coalesce(o.external_id, n.external_id) AS external_id,
       {changing('title')}, {changing('location')}, {changing('url')}, {changing('posted_at')},
       CASE WHEN o.company IS NULL THEN n.discovered_at ELSE o.discovered_at END AS discovered_at,
       CASE WHEN o.company IS NULL THEN n.source ELSE o.source END AS source,
       CASE WHEN o.company IS NULL THEN n.discovered_at WHEN n.company IS NULL THEN o.last_seen_at
            ELSE coalesce(nullif(n.discovered_at, ''), nullif(o.last_seen_at, ''), nullif(o.discovered_at, ''))
       END AS last_seen_at,
       CASE WHEN o.company IS NULL THEN 'insert' WHEN n.company IS NULL THEN 'keep' ELSE 'update' END AS action
FROM ({old}) o FULL OUTER JOIN ({new}) n ON o.company = n.company AND o.external_id = n.external_id
"""


MERGED_HISTORY_SQL = _merge_select_sql(
    ingest.STORED_HISTORY_SQL,
    f"SELECT * FROM ({scans.CARRY_SQL}) WHERE run_id = {_LATEST_RUN_SQL}")

MERGE_FIGURES_SQL = f"""
SELECT count(*) FILTER (WHERE action = 'insert')::BIGINT AS added,
       count(*) FILTER (WHERE action = 'update')::BIGINT AS refreshed, count(*)::BIGINT AS total
FROM ({MERGED_HISTORY_SQL})
"""

FOLDED_SNAPSHOTS_SQL = f"""
WITH c AS ({scans.CARRY_SQL})
SELECT company, external_id,
  coalesce(arg_max(title, run_ord) FILTER (WHERE coalesce(title, '') <> ''), arg_min(title, run_ord)) AS title,
  coalesce(arg_max(location, run_ord) FILTER (WHERE coalesce(location, '') <> ''),
           arg_min(location, run_ord)) AS location,
  coalesce(arg_max(url, run_ord) FILTER (WHERE coalesce(url, '') <> ''), arg_min(url, run_ord)) AS url,
  coalesce(arg_max(posted_at, run_ord) FILTER (WHERE coalesce(posted_at, '') <> ''),
           arg_min(posted_at, run_ord)) AS posted_at,
  arg_min(discovered_at, run_ord) AS discovered_at, arg_min(source, run_ord) AS source,
  arg_max(discovered_at, run_ord) FILTER (WHERE coalesce(discovered_at, '') <> '') AS last_seen_at
FROM c GROUP BY company, external_id
"""

LATEST_DISCOVERY_SQL = f"""
SELECT coalesce(
  (SELECT max(discovered_at) FROM ({ingest.STORED_HISTORY_SQL}) WHERE coalesce(discovered_at, '') <> ''),
  (SELECT strftime(make_timestamp(epoch_ms(started_at) * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z'
   FROM scan_runs ORDER BY started_at DESC, run_id DESC LIMIT 1)) AS latest
"""

# Every run's full snapshot: API rows, admitted SmartRecruiters rows and admitted
# scraped rows.
FULL_SNAPSHOTS_SQL = f"""
SELECT run_ord, run_id, company, external_id, title, location, url, posted_at, discovered_at, source
FROM ({scans.CARRY_SQL})
UNION ALL
SELECT run_ord, run_id, company, external_id, title, location, url, posted_at, clock, 'smartrecruiters'
FROM ({scans.SMARTRECRUITERS_ADMITTED_SQL})
UNION ALL
SELECT run_ord, run_id, company, external_id, title, location, url, posted_at, clock, 'playwright'
FROM ({scans.SCRAPED_ADMITTED_SQL})
"""

# The history refresh as the literal sequence: start from the stored history and,
# run after run, upsert that run's full snapshot and drop every row the history
# gate rejects.  A marker row carries the step number through empty states.
_HISTORY_STEPS_SQL = f"""
WITH RECURSIVE
snap AS ({FULL_SNAPSHOTS_SQL}),
last_step AS (SELECT count(*) AS n FROM scan_runs),
h(step, marker, company, external_id, title, location, url, posted_at, discovered_at, source, last_seen_at) AS (
  SELECT 0, false, {_H} FROM ({ingest.STORED_HISTORY_SQL})
  UNION ALL
  SELECT 0, true, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  UNION ALL
  SELECT step, marker, {_H} FROM (
    SELECT (SELECT step FROM h WHERE marker) + 1 AS step, false AS marker, {_H}
    FROM ({_merge_select_sql(
        "SELECT * FROM h WHERE NOT marker",
        "SELECT * FROM snap WHERE run_ord = (SELECT step FROM h WHERE marker) + 1")}) r
    WHERE {filtering_plans.HISTORY_GATE_REASON_SQL} IS NULL
    UNION ALL
    SELECT step + 1, true, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM h WHERE marker
  ) WHERE (SELECT step FROM h WHERE marker) < (SELECT n FROM last_step)
)
"""

REFRESHED_HISTORY_SQL = f"""{_HISTORY_STEPS_SQL}
SELECT company, external_id, title, location, url, posted_at, discovered_at, source, last_seen_at
FROM h WHERE NOT marker AND step = (SELECT n FROM last_step)
"""

_PUBLISHED_SQL_COLUMNS = (
    "company, external_id, title, location, url, source, "
    + ", ".join(f"make_timestamp({sql_instant_millis(c)} * 1000) AS {c}"
                for c in ["posted_at", "discovered_at", "last_seen_at"]))

PUBLISHED_CHANGES_SQL = f"""
WITH old AS (SELECT {_PUBLISHED_SQL_COLUMNS} FROM ({ingest.STORED_HISTORY_SQL})),
new AS (SELECT {_PUBLISHED_SQL_COLUMNS} FROM ({REFRESHED_HISTORY_SQL})),
d AS (
  SELECT company, external_id, title, location, url, source, posted_at, discovered_at, last_seen_at,
         sum(delta) AS delta
  FROM (SELECT *, -1 AS delta FROM old UNION ALL SELECT *, 1 FROM new)
  GROUP BY ALL HAVING sum(delta) <> 0
)
SELECT CASE WHEN delta > 0 THEN 'added' ELSE 'removed' END AS side, abs(delta)::BIGINT AS n,
       company, external_id, title, location, url, source, posted_at, discovered_at, last_seen_at
FROM d
"""

_CANONICAL_ORDER_SQL = ("coalesce(discovered_at, '') DESC, coalesce(posted_at, '') DESC, "
                        "coalesce(company, '') ASC, coalesce(external_id, '') ASC")

REFRESHED_SNAPSHOT_SQL = f"""
WITH latest AS (SELECT epoch_ms(started_at) AS clock, max_age_days AS days, run_id FROM scan_runs
                ORDER BY started_at DESC, run_id DESC LIMIT 1),
s AS (SELECT r.* FROM ({FULL_SNAPSHOTS_SQL}) r JOIN latest USING (run_id)
      WHERE {filtering_plans.SNAPSHOT_GATE_REASON_SQL} IS NULL),
kept AS (
  SELECT s.* FROM s, latest
  WHERE latest.days = 0
     OR {sql_instant_millis("coalesce(nullif(s.posted_at, ''), s.discovered_at)")} IS NULL
     OR {sql_instant_millis("coalesce(nullif(s.posted_at, ''), s.discovered_at)")}
        >= latest.clock - latest.days * 86400000)
SELECT row_number() OVER (ORDER BY {_CANONICAL_ORDER_SQL}) AS position,
       company, external_id, title, location, url, posted_at, discovered_at, source
FROM kept
"""

VERSION_HISTORY_SQL = f"""
WITH runs AS (SELECT r.run_ord, s.started_at FROM ({scans.RUN_ORDER_SQL}) r JOIN scan_runs s USING (run_id)),
listed AS (SELECT * FROM ({scans.CARRY_SQL})),
starts AS (
  SELECT c.*, NOT EXISTS (
    SELECT 1 FROM listed b WHERE b.company = c.company AND b.external_id = c.external_id AND b.run_ord = c.run_ord - 1
      AND b.title IS NOT DISTINCT FROM c.title AND b.location IS NOT DISTINCT FROM c.location
      AND b.url IS NOT DISTINCT FROM c.url AND b.posted_at IS NOT DISTINCT FROM c.posted_at) AS is_start
  FROM listed c),
numbered AS (
  SELECT *, count(*) FILTER (WHERE is_start) OVER (PARTITION BY company, external_id ORDER BY run_ord) AS version FROM starts)
SELECT company, external_id, version, title, location, url, posted_at,
       (SELECT started_at FROM runs WHERE runs.run_ord = v.first_ord) AS valid_from,
       (SELECT started_at FROM runs WHERE runs.run_ord = v.last_ord + 1) AS valid_to, n AS runs
FROM (SELECT company, external_id, version, title, location, url, posted_at, min(run_ord) AS first_ord,
             max(run_ord) AS last_ord, count(*) AS n FROM numbered GROUP BY ALL) v
"""

# The steps of the refresh compared with each other.
HISTORY_CHANGES_SQL = f"""{_HISTORY_STEPS_SQL}
, rows AS (SELECT * FROM h WHERE NOT marker),
changed AS (
  SELECT coalesce(n.step, o.step + 1) AS step,
         CASE WHEN o.company IS NULL THEN 'insert' WHEN n.company IS NULL THEN 'delete' ELSE 'update' END AS change,
         {", ".join(f"CASE WHEN n.company IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in _H.split(", "))}
  FROM rows o FULL JOIN rows n ON n.step = o.step + 1 AND n.company = o.company AND n.external_id = o.external_id
  WHERE coalesce(n.step, o.step + 1) BETWEEN 1 AND (SELECT n FROM last_step)
    AND ({" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in _H.split(", "))}))
SELECT r.run_id, change, {_H} FROM changed c JOIN ({scans.RUN_ORDER_SQL}) r ON r.run_ord = c.step
"""

OPENINGS_SQL = f"""
WITH bodies AS (
  SELECT payload_id, feed_id, company, run_id, {ingest.ELEMENT_ARRAY_SQL} AS arr
  FROM payloads WHERE error IS NULL AND body IS NOT NULL AND json_valid(body) AND ats IN ('greenhouse', 'ashby', 'lever')
), answers AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, company ORDER BY run_ord) AS nth FROM (
    SELECT DISTINCT feed_id, company, run_id, run_ord FROM bodies JOIN ({scans.RUN_ORDER_SQL}) USING (run_id)
    WHERE arr IS NOT NULL AND NOT list_contains(list_transform(json_extract(arr, '$[*]'), lambda x: json_type(x)), 'NULL'))
), listed AS (
  SELECT DISTINCT a.*, r.external_id FROM ({ingest.NORMALIZED_PAYLOADS_SQL}) r JOIN bodies b USING (payload_id)
  JOIN answers a ON a.feed_id = b.feed_id AND a.company = b.company AND a.run_id = b.run_id
), series AS (
  SELECT *, nth - row_number() OVER (PARTITION BY feed_id, company, external_id ORDER BY nth) AS series FROM listed
), spans AS (
  SELECT feed_id, company, external_id, min(nth) AS first_nth, max(nth) AS last_nth, arg_min(run_id, nth) AS first_run,
         arg_max(run_id, nth) AS last_run, count(*) AS listed, max(run_ord) - min(run_ord) + 1 - count(*) AS bridged
  FROM series GROUP BY feed_id, company, external_id, series)
SELECT feed_id, company, external_id, row_number() OVER (PARTITION BY feed_id, company, external_id ORDER BY first_nth) AS opening,
       first_run, last_run, listed, bridged,
       (SELECT run_id FROM answers a WHERE a.feed_id = s.feed_id AND a.company = s.company AND a.nth = s.last_nth + 1) AS closed_run
FROM spans s
"""
