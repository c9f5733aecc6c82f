"""Jobs that read the watchlist, landed payloads, scraped rows and stored state.

Each job takes a session and a table folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestream.functions.columns import first_non_empty, join_location, resolve_relative_date, stable_id
from hirestream.operators import adapters, dedup, feeds
from hirestream.plans.feed import Feed
from hirestream.schemas import HISTORY_COLUMNS, RAW_COLUMNS
from hirestream.sources import tables
from hirestream.sources.fetch import replay_feeds


def _provider(spark: SparkSession, root: str, provider: str) -> DataFrame:
    return adapters.normalize_payloads(Feed(spark, root).payloads, (provider,)).select(*RAW_COLUMNS)


def normalized_greenhouse(spark: SparkSession, root: str) -> DataFrame:
    """Greenhouse payload bodies as raw postings."""
    return _provider(spark, root, "greenhouse")


def normalized_ashby(spark: SparkSession, root: str) -> DataFrame:
    """Ashby payload bodies as raw postings."""
    return _provider(spark, root, "ashby")


def normalized_lever(spark: SparkSession, root: str) -> DataFrame:
    """Lever payload bodies (bare arrays) as raw postings."""
    return _provider(spark, root, "lever")


def normalized_smartrecruiters(spark: SparkSession, root: str) -> DataFrame:
    """SmartRecruiters payload bodies as raw postings, with derived ids."""
    return _provider(spark, root, "smartrecruiters")


def normalized_payloads(spark: SparkSession, root: str) -> DataFrame:
    """All landed payloads of every provider as one raw posting table."""
    return Feed(spark, root).raw.select(*RAW_COLUMNS)


def failed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads that yield no postings: fetch errors, unparseable bodies and
    posting arrays holding a null element."""
    return adapters.payload_errors(Feed(spark, root).payloads)


def scraped_status(spark: SparkSession, root: str) -> DataFrame:
    """Each scraped row with its validation status; non-'ok' rows are the quarantine."""
    return adapters.validate_scraped(Feed(spark, root).scraped).select(
        "scrape_id", "run_id", "company", "title", "url", "status")


def normalized_scraped(spark: SparkSession, root: str) -> DataFrame:
    """Validated scraped rows as raw postings with URL-derived ids."""
    return Feed(spark, root).raw_scraped


def all_raw_postings(spark: SparkSession, root: str) -> DataFrame:
    """Raw postings of payloads and scraped rows as one bag."""
    feed = Feed(spark, root)
    return adapters.union_feeds(feed.raw, feed.raw_scraped)


def location_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct SmartRecruiters location object and its joined text."""
    locs = adapters.smartrecruiters_locations(Feed(spark, root).payloads)
    return locs.withColumn("location", join_location("city", "region", "country"))


def scraped_url_ids(spark: SparkSession, root: str) -> DataFrame:
    """The short stable id of each distinct scraped URL."""
    urls = Feed(spark, root).scraped.select("url").filter(F.col("url").isNotNull()).distinct()
    return urls.select("url", stable_id("url").alias("id"))


def resolved_scraped_dates(spark: SparkSession, root: str) -> DataFrame:
    """Relative posting dates of scraped rows ('3 days ago', 'today') as ISO text
    at the run clock; other text unchanged, missing as ''."""
    feed = Feed(spark, root)
    rows = feed.scraped.join(feed.runs.select("run_id", "clock_ms"), "run_id", "left")
    resolved = resolve_relative_date("posted_at", "clock_ms")
    return rows.select("scrape_id", "posted_at", resolved.alias("resolved"))


def capped_scraped(spark: SparkSession, root: str) -> DataFrame:
    """Scraped rows limited to three pages and fifty rows per company and run."""
    return dedup.cap_per_company(Feed(spark, root).scraped).select(
        "scrape_id", "run_id", "company", F.col("rank").cast("int"), "title", "url")


def watchlist_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every watchlist entry, unchanged, by position."""
    return tables.read_watchlist(spark, root)


def routed_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Usable watchlist entries routed to an ATS API or deferred, with a reason."""
    return feeds.route_feeds(tables.read_watchlist(spark, root))


def smartrecruiters_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Feeds served by SmartRecruiters, with the slug taken from the careers URL."""
    return feeds.smartrecruiters_targets(tables.read_watchlist(spark, root))


def feed_requests(spark: SparkSession, root: str) -> DataFrame:
    """The API request of each API feed, or the missing-slug error replacing it."""
    return feeds.build_requests(tables.read_watchlist(spark, root))


def fetched_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Every feed's answer or failure in each run with recorded responses."""
    return replay_feeds(feed_requests(spark, root), tables.read_table(spark, root, "feed_responses"),
                        tables.read_table(spark, root, "scan_runs"))


def ledger_keys(spark: SparkSession, root: str) -> DataFrame:
    """The seen-key ledger as a set."""
    return tables.read_ledger(spark, root)


def stored_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history, one row per key (the last stored row wins)."""
    return Feed(spark, root).history.select(*HISTORY_COLUMNS)


def first_time_value(spark: SparkSession, root: str) -> DataFrame:
    """Per key, the first present of last_seen_at, discovered_at, posted_at."""
    h = Feed(spark, root).history
    return h.select("company", "external_id",
                    first_non_empty("last_seen_at", "discovered_at", "posted_at").alias("value"))



# Reference SQL (DuckDB, tables as views under their names) -----------------------

ELEMENT_ARRAY_SQL = """
    CASE ats
      WHEN 'greenhouse' THEN CASE WHEN json_type(body, '$.jobs') = 'ARRAY' THEN json_extract(body, '$.jobs') END
      WHEN 'ashby' THEN CASE WHEN json_type(body, '$.jobs') = 'ARRAY' THEN json_extract(body, '$.jobs') END
      WHEN 'lever' THEN CASE WHEN json_type(body) = 'ARRAY' THEN CAST(body AS JSON) END
      WHEN 'smartrecruiters' THEN CASE WHEN json_type(body) = 'ARRAY' THEN CAST(body AS JSON)
                                       WHEN json_type(body, '$.content') = 'ARRAY'
                                       THEN json_extract(body, '$.content') END
    END"""

PAYLOAD_ELEMENTS_SQL = f"""
WITH usable AS (
  SELECT payload_id, run_id, company, ats, {ELEMENT_ARRAY_SQL} AS arr
  FROM payloads WHERE error IS NULL AND body IS NOT NULL AND json_valid(body)
),
listed AS (
  SELECT *, json_extract(arr, '$[*]') AS els FROM usable WHERE arr IS NOT NULL
),
whole AS (
  SELECT * FROM listed WHERE NOT list_contains(list_transform(els, lambda x: json_type(x)), 'NULL')
)
SELECT payload_id, run_id, company, ats, CAST(p - 1 AS INT) AS pos, el
FROM (SELECT payload_id, run_id, company, ats, unnest(els) AS el, generate_subscripts(els, 1) AS p FROM whole)
"""

_SR_URL = "coalesce(nullif(el->>'applyUrl', ''), nullif(el->>'postingUrl', ''), nullif(el->>'ref', ''), '')"
_SR_TITLE = "coalesce(el->>'name', '')"

NORMALIZED_PAYLOADS_SQL = f"""
WITH e AS ({PAYLOAD_ELEMENTS_SQL})
SELECT payload_id, pos, run_id, company, coalesce(el->>'title', '') AS title,
       coalesce(el->'location'->>'name', '') AS location, el->>'absolute_url' AS url,
       coalesce(nullif(el->>'first_published', ''), nullif(el->>'updated_at', '')) AS posted_at,
       'greenhouse' AS source, coalesce(el->>'id', el->>'internal_job_id', el->>'absolute_url') AS external_id
FROM e WHERE ats = 'greenhouse' AND coalesce(el->>'absolute_url', '') <> ''
UNION ALL
SELECT payload_id, pos, run_id, company, coalesce(el->>'title', ''), coalesce(el->>'location', ''),
       el->>'jobUrl', coalesce(nullif(el->>'publishedAt', ''), nullif(el->>'updatedAt', '')),
       'ashby', coalesce(el->>'id', el->>'jobUrl', el->>'title')
FROM e WHERE ats = 'ashby' AND coalesce(el->>'jobUrl', '') <> ''
UNION ALL
SELECT payload_id, pos, run_id, company, coalesce(el->>'text', ''), coalesce(el->'categories'->>'location', ''),
       el->>'hostedUrl',
       CASE WHEN coalesce(try_cast(el->>'createdAt' AS BIGINT), 0) <> 0
            THEN strftime(make_timestamp(try_cast(el->>'createdAt' AS BIGINT) * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z'
       END,
       'lever', coalesce(el->>'id', el->>'hostedUrl', el->>'text')
FROM e WHERE ats = 'lever' AND coalesce(el->>'hostedUrl', '') <> ''
UNION ALL
SELECT payload_id, pos, run_id, company, {_SR_TITLE},
       concat_ws(', ', nullif(el->'location'->>'city', ''), nullif(el->'location'->>'region', ''),
                 nullif(el->'location'->>'country', '')),
       {_SR_URL},
       coalesce(nullif(el->>'releasedDate', ''), nullif(el->>'createdOn', ''), ''),
       'smartrecruiters',
       coalesce(nullif(el->>'id', ''), nullif(el->>'uuid', ''), nullif(el->>'refNumber', ''),
                CASE WHEN {_SR_URL} <> '' THEN left(sha1({_SR_URL}), 12) ELSE left(sha1({_SR_TITLE}), 12) END)
FROM e WHERE ats = 'smartrecruiters'
"""


def _one_provider_sql(provider: str) -> str:
    return f"SELECT * FROM ({NORMALIZED_PAYLOADS_SQL}) WHERE source = '{provider}'"


NORMALIZED_GREENHOUSE_SQL = _one_provider_sql("greenhouse")
NORMALIZED_ASHBY_SQL = _one_provider_sql("ashby")
NORMALIZED_LEVER_SQL = _one_provider_sql("lever")
NORMALIZED_SMARTRECRUITERS_SQL = _one_provider_sql("smartrecruiters")

FAILED_PAYLOADS_SQL = f"""
SELECT payload_id, run_id, company, ats, kind,
       CASE kind WHEN 'fetch' THEN error WHEN 'parse' THEN
            CASE WHEN body IS NULL THEN 'empty body' ELSE 'invalid JSON' END
            ELSE 'null element in posting array' END AS message
FROM (
  SELECT *, CASE
    WHEN error IS NOT NULL THEN 'fetch'
    WHEN body IS NULL OR NOT json_valid(body) THEN 'parse'
    WHEN list_contains(list_transform(json_extract({ELEMENT_ARRAY_SQL}, '$[*]'), lambda x: json_type(x)), 'NULL')
      THEN 'null_element' END AS kind
  FROM payloads)
WHERE kind IS NOT NULL
"""

SCRAPED_STATUS_SQL = """
SELECT scrape_id, run_id, company, title, url,
       CASE WHEN coalesce(company, '') = '' THEN 'no_company' WHEN coalesce(url, '') = '' THEN 'no_url'
            WHEN coalesce(title, '') = '' THEN 'no_title' ELSE 'ok' END AS status
FROM scraped_rows
"""

NORMALIZED_SCRAPED_SQL = """
SELECT scrape_id, run_id, company, title, coalesce(location, '') AS location, url,
       nullif(posted_at, '') AS posted_at, 'playwright' AS source, left(sha1(url), 12) AS external_id
FROM scraped_rows
WHERE coalesce(company, '') <> '' AND coalesce(title, '') <> '' AND coalesce(url, '') <> ''
"""

ALL_RAW_POSTINGS_SQL = f"""
SELECT 'payload' AS origin, payload_id AS row_id, pos, run_id, company, title, location, url, posted_at,
       source, external_id FROM ({NORMALIZED_PAYLOADS_SQL})
UNION ALL
SELECT 'scrape', scrape_id, 0, run_id, company, title, location, url, posted_at, source, external_id
FROM ({NORMALIZED_SCRAPED_SQL})
"""

LOCATION_TEXTS_SQL = f"""
SELECT DISTINCT el->'location'->>'city' AS city, el->'location'->>'region' AS region,
       el->'location'->>'country' AS country,
       concat_ws(', ', nullif(el->'location'->>'city', ''), nullif(el->'location'->>'region', ''),
                 nullif(el->'location'->>'country', '')) AS location
FROM ({PAYLOAD_ELEMENTS_SQL}) WHERE ats = 'smartrecruiters'
"""

SCRAPED_URL_IDS_SQL = """
SELECT DISTINCT url, left(sha1(url), 12) AS id FROM scraped_rows WHERE url IS NOT NULL
"""

RESOLVED_SCRAPED_DATES_SQL = """
WITH s AS (
  SELECT s.scrape_id, s.posted_at, epoch_ms(r.started_at) AS clock,
         regexp_replace(s.posted_at, '^[\\s\\x{FEFF}\\p{Z}]+|[\\s\\x{FEFF}\\p{Z}]+$', '', 'g') AS p
  FROM scraped_rows s LEFT JOIN scan_runs r USING (run_id)
), n AS (
  SELECT *, CASE WHEN lower(p) = 'today' THEN 0
                 WHEN regexp_full_match(p, '(?i)(?:posted )?(\\d+)\\+? days? ago')
                 THEN try_cast(regexp_extract(p, '(?i)^(?:posted )?(\\d+)', 1) AS BIGINT) END AS days
  FROM s
)
SELECT scrape_id, posted_at,
       CASE WHEN coalesce(p, '') = '' THEN ''
            WHEN days IS NOT NULL AND clock IS NOT NULL
            THEN strftime(make_timestamp((clock - days * 86400000) * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z'
            ELSE posted_at END AS resolved
FROM n
"""

CAPPED_SCRAPED_SQL = """
SELECT scrape_id, run_id, company, CAST(rank AS INT) AS rank, title, url FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, company ORDER BY page_no, card_pos, scrape_id) AS rank
  FROM scraped_rows WHERE company IS NOT NULL AND page_no <= 3)
WHERE rank <= 50
"""

WATCHLIST_ENTRIES_SQL = "SELECT feed_id, name, ats, slug, careers_url, enabled FROM watchlist"

ROUTED_FEEDS_SQL = """
SELECT feed_id, name, ats, slug, careers_url, route, reason,
       route = 'deferred' AND coalesce(careers_url, '') <> '' AS needs_scrape
FROM (
  SELECT *, CASE WHEN lower(ats) IN ('greenhouse', 'ashby', 'lever') THEN 'api' ELSE 'deferred' END AS route,
         CASE WHEN lower(ats) IN ('greenhouse', 'ashby', 'lever') THEN NULL
              WHEN coalesce(ats, '') = '' THEN 'no ats'
              WHEN lower(ats) NOT IN ('workday', 'smartrecruiters') THEN 'unknown ats: ' || ats
              ELSE 'scrape' END AS reason
  FROM watchlist WHERE coalesce(name, '') <> '' AND enabled IS DISTINCT FROM false)
"""

SMARTRECRUITERS_FEEDS_SQL = """
SELECT feed_id, name, slug FROM (
  SELECT feed_id, name, regexp_extract(careers_url, '(?i)smartrecruiters\\.[^/?#]*/([^/?#]+)', 1) AS slug
  FROM watchlist WHERE careers_url IS NOT NULL)
WHERE slug <> ''
"""

FEED_REQUESTS_SQL = f"""
WITH f AS (
  SELECT feed_id, name, lower(ats) AS provider, slug FROM ({ROUTED_FEEDS_SQL}) WHERE route = 'api'
  UNION ALL
  SELECT feed_id, name, 'smartrecruiters', slug FROM ({SMARTRECRUITERS_FEEDS_SQL})
)
SELECT feed_id, name, provider, slug,
       CASE WHEN coalesce(slug, '') <> '' THEN
         CASE provider WHEN 'smartrecruiters' THEN 'smartrecruiters:' || slug || ':limit=100'
                       ELSE provider || ':' || slug END END AS request,
       CASE WHEN coalesce(slug, '') = '' THEN provider || ': missing slug' END AS error
FROM f
"""

LEDGER_KEYS_SQL = """
SELECT DISTINCT company, external_id FROM seen_ledger WHERE NOT (company = '' AND external_id = '')
"""

STORED_HISTORY_SQL = """
SELECT company, title, location, url, posted_at, discovered_at, source, external_id, last_seen_at FROM (
  SELECT *, row_number() OVER (PARTITION BY company, external_id ORDER BY stored DESC) AS newest
  FROM (SELECT *, row_number() OVER () AS stored FROM posting_history))
WHERE newest = 1
"""

FIRST_TIME_VALUE_SQL = f"""
SELECT company, external_id,
       coalesce(nullif(last_seen_at, ''), nullif(discovered_at, ''), nullif(posted_at, '')) AS value
FROM ({STORED_HISTORY_SQL})
"""
