"""Feed analytics over the whole window: posting lifetimes, feed health, daily new
postings, title changes, repost candidates, distinct keys per day and discovery lag.

Per-key work groups at most one row per run for a key, so no group grows with
the data beyond the number of runs.  Per-day and per-source statistics use
mergeable sketches (HLL for distinct keys, Greenwald-Khanna for quantiles): each
task sends one small sketch per group instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirestream.functions.columns import HOUR_MS, instant_millis, utc_date_from_millis
from hirestream.operators import adapters
from hirestream.plans import ingest, scans
from hirestream.plans.feed import Feed
from hirestream.plans.history import REFRESHED_HISTORY_SQL
from hirestream.schemas import KEY

# White space for text normalization: the Unicode White_Space property.
UNICODE_WHITE_SPACE = r"\p{IsWhite_Space}"


def posting_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """Per API posting: first and last listing run, runs listed, listing streaks
    and hours between the first and last listing."""
    carry = Feed(spark, root).carry
    g = carry.groupBy(*KEY).agg(
        F.min(F.struct("run_ord", "run_id", "source", "clock_ms")).alias("f"),
        F.max(F.struct("run_ord", "run_id", "clock_ms")).alias("l"),
        F.count(F.lit(1)).alias("runs_listed"),
        F.count_distinct("streak").alias("streaks"))
    return g.select(*KEY, F.col("f.source").alias("source"), F.col("f.run_id").alias("first_run"),
                    F.col("l.run_id").alias("last_run"), F.col("runs_listed").cast("long"),
                    F.col("streaks").cast("long"),
                    ((F.col("l.clock_ms") - F.col("f.clock_ms")) / F.lit(float(HOUR_MS))).alias("listed_hours"))


def feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Per fetched feed: fetches, fetch and body failures, postings yielded, error
    rate and the latest run without a failure."""
    rows = adapters.posting_counts(Feed(spark, root).payloads)
    kind = F.col("failure")
    g = rows.groupBy("feed_id").agg(
        F.max("company").alias("company"), F.max("ats").alias("ats"),
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(kind == "fetch").alias("fetch_errors"),
        F.count_if(kind == "parse").alias("parse_errors"),
        F.count_if(kind == "null_element").alias("null_elements"),
        F.sum("postings").alias("postings"),
        F.max(F.when(kind.isNull(), F.col("run_id"))).alias("last_ok_run"))
    failed = F.col("fetch_errors") + F.col("parse_errors") + F.col("null_elements")
    return g.select("feed_id", "company", "ats",
                    *[F.col(c).cast("long") for c in ["fetches", "fetch_errors", "parse_errors",
                                                      "null_elements", "postings"]],
                    (failed / F.col("fetches")).cast("double").alias("error_rate"), "last_ok_run")


def company_daily_new(spark: SparkSession, root: str) -> DataFrame:
    """Postings newly discovered per company, UTC day of the run clock, and source."""
    feed = Feed(spark, root)
    first = feed.carry.groupBy(*KEY).agg(F.min(F.struct("run_ord", "clock_ms", "source")).alias("f"))
    api = (first.join(feed.ledger, KEY, "left_anti")
           .select(*KEY, F.col("f.clock_ms").alias("clock_ms"), F.col("f.source").alias("source")))
    sr = feed.admitted_smartrecruiters.select(*KEY, "clock_ms", F.lit("smartrecruiters").alias("source"))
    sc = feed.admitted_scraped.select(*KEY, "clock_ms", F.lit("playwright").alias("source"))
    new = api.unionByName(sr).unionByName(sc)
    return (new.groupBy("company", utc_date_from_millis("clock_ms").alias("day"), "source")
            .agg(F.count(F.lit(1)).cast("long").alias("n")))


def title_changes(spark: SparkSession, root: str) -> DataFrame:
    """API postings whose title differs between consecutive listings, with the
    first and last titles and the number of changes."""
    carry = Feed(spark, root).carry
    title = F.coalesce(F.col("title"), F.lit(""))
    prev = F.lag(title).over(Window.partitionBy(*KEY).orderBy("run_ord"))
    marked = carry.select(*KEY, "run_ord", "title",
                          (prev.isNotNull() & (prev != title)).cast("int").alias("changed"))
    g = marked.groupBy(*KEY).agg(
        F.min(F.struct("run_ord", "title")).alias("f"), F.max(F.struct("run_ord", "title")).alias("l"),
        F.sum("changed").alias("changes"))
    return g.filter(F.col("changes") > 0).select(
        *KEY, F.col("f.title").alias("first_title"), F.col("l.title").alias("last_title"),
        F.col("changes").cast("long"))


def normalized_text(c: str):
    """Lower-cased, white-space runs collapsed to one space, trimmed; null as ''."""
    collapsed = F.regexp_replace(F.lower(F.coalesce(F.col(c), F.lit(""))), f"{UNICODE_WHITE_SPACE}+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def repost_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of refreshed-history postings of one company sharing a normalized title
    and location under two or more ids."""
    h = Feed(spark, root).refreshed_history
    g = (h.select("company", "external_id", "discovered_at", normalized_text("title").alias("title_norm"),
                  normalized_text("location").alias("location_norm"))
         .groupBy("company", "title_norm", "location_norm")
         .agg(F.count_distinct("external_id").alias("n"),
              F.min("discovered_at").alias("first_discovered"),
              F.sort_array(F.collect_set("external_id")).alias("ids")))
    return g.filter(F.col("n") >= 2).select("company", "title_norm", "location_norm",
                                            F.col("n").cast("long"), "ids", "first_discovered")


# HLL sketch precision: 2^16 registers give about 0.4% standard error, so 3% is
# more than seven standard errors; small sets stay in the sketch's exact list mode.
HLL_LG_CONFIG_K = 16


def distinct_postings_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct posting keys listed per UTC day of the run clock."""
    feed = Feed(spark, root)
    clocks = feed.runs.select("run_id", "clock_ms")
    raw = feed.raw.select("run_id", "company", "external_id").join(clocks, "run_id")
    # Length-prefixed, so distinct pairs never encode to the same text.
    key = F.concat(F.length("company").cast("string"), F.lit(":"), F.col("company"), F.col("external_id"))
    return (raw.groupBy(utc_date_from_millis("clock_ms").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, HLL_LG_CONFIG_K)).cast("long").alias("approx_keys")))


QUANTILE_ACCURACY = 10_000


def discovery_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per source, quantiles of hours between a new posting's own date and its
    discovery, with the exact number of lags."""
    feed = Feed(spark, root)
    new = feed.new_keys.select("run_id", *KEY)
    rows = feed.carry.join(new, ["run_id", *KEY], "left_semi")
    lag = ((instant_millis("discovered_at") - instant_millis("posted_at")) / F.lit(float(HOUR_MS)))
    lags = rows.select("source", lag.alias("lag")).filter(F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = lags.groupBy("source").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
    return g.select("source", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))



# Reference SQL (DuckDB, tables as views under their names) -----------------------

POSTING_LIFETIMES_SQL = f"""
SELECT company, external_id, arg_min(source, run_ord) AS source, arg_min(run_id, run_ord) AS first_run,
       arg_max(run_id, run_ord) AS last_run, count(*)::BIGINT AS runs_listed,
       count(DISTINCT streak)::BIGINT AS streaks, (max(clock_ms) - min(clock_ms)) / 3600000.0 AS listed_hours
FROM ({scans.CARRY_SQL}) GROUP BY company, external_id
"""

FEED_HEALTH_SQL = f"""
WITH e AS (SELECT payload_id, kind FROM ({ingest.FAILED_PAYLOADS_SQL})),
n AS (SELECT payload_id, count(*) AS postings FROM ({ingest.NORMALIZED_PAYLOADS_SQL}) GROUP BY payload_id),
rows AS (SELECT p.feed_id, p.company, p.ats, p.run_id, e.kind, coalesce(n.postings, 0) AS postings
         FROM payloads p LEFT JOIN e USING (payload_id) LEFT JOIN n USING (payload_id))
SELECT feed_id, max(company) AS company, max(ats) AS ats, count(*)::BIGINT AS fetches,
       count(*) FILTER (WHERE kind = 'fetch')::BIGINT AS fetch_errors,
       count(*) FILTER (WHERE kind = 'parse')::BIGINT AS parse_errors,
       count(*) FILTER (WHERE kind = 'null_element')::BIGINT AS null_elements,
       sum(postings)::BIGINT AS postings,
       (count(kind))::DOUBLE / count(*) AS error_rate,
       max(run_id) FILTER (WHERE kind IS NULL) AS last_ok_run
FROM rows GROUP BY feed_id
"""

COMPANY_DAILY_NEW_SQL = f"""
SELECT company, CAST(make_timestamp(clock_ms * 1000) AS DATE) AS day, source, count(*)::BIGINT AS n FROM (
  SELECT company, clock_ms, source FROM ({scans.NEW_KEYS_SQL})
  UNION ALL SELECT company, clock_ms, 'smartrecruiters' FROM ({scans.SMARTRECRUITERS_ADMITTED_SQL})
  UNION ALL SELECT company, clock_ms, 'playwright' FROM ({scans.SCRAPED_ADMITTED_SQL}))
GROUP BY ALL
"""

TITLE_CHANGES_SQL = f"""
SELECT company, external_id, arg_min(title, run_ord) AS first_title, arg_max(title, run_ord) AS last_title,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> coalesce(title, ''))::BIGINT AS changes
FROM (SELECT *, lag(coalesce(title, '')) OVER (PARTITION BY company, external_id ORDER BY run_ord) AS prev
      FROM ({scans.CARRY_SQL}))
GROUP BY company, external_id HAVING changes > 0
"""

_UNICODE_WHITE_SPACE_SQL = "[\\t\\n\\x{0B}\\f\\r\\x{85}\\p{Z}]+"


def _norm_sql(c: str) -> str:
    return (f"regexp_replace(regexp_replace(lower(coalesce({c}, '')), '{_UNICODE_WHITE_SPACE_SQL}', ' ', 'g'),"
            f" '^ | $', '', 'g')")


REPOST_CANDIDATES_SQL = f"""
SELECT company, title_norm, location_norm, count(DISTINCT external_id)::BIGINT AS n,
       list_sort(list(DISTINCT external_id)) AS ids, min(discovered_at) AS first_discovered
FROM (SELECT *, {_norm_sql('title')} AS title_norm, {_norm_sql('location')} AS location_norm
      FROM ({REFRESHED_HISTORY_SQL}))
GROUP BY company, title_norm, location_norm HAVING count(DISTINCT external_id) >= 2
"""
