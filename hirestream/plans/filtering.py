"""Filter, gate and search jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestream.functions.columns import contains_any, sql_instant_millis
from hirestream.operators import dedup, filters, reports
from hirestream.operators import rule_impact as impact
from hirestream.plans.feed import Feed
from hirestream.plans.ingest import NORMALIZED_PAYLOADS_SQL, NORMALIZED_SCRAPED_SQL, STORED_HISTORY_SQL
from hirestream.schemas import KEY, RAW_COLUMNS

GATE_REASONS = ["no_location", "loc_neg", "no_loc_match", "title_neg", "no_title_pos"]


def title_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Raw postings whose title passes the default include and exclude terms."""
    feed = Feed(spark, root)
    return filters.filter_title(feed.raw, feed.rules).select(
        "payload_id", "pos", "company", "title", "location", "external_id")


def location_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Raw postings whose location passes (empty locations pass)."""
    feed = Feed(spark, root)
    return filters.filter_location(feed.raw, feed.rules).select(
        "payload_id", "pos", "company", "title", "location", "external_id")


def age_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Raw postings within their run's age limit, with the run clock."""
    feed = Feed(spark, root)
    return filters.filter_max_age(feed.raw, feed.runs_raw).select(
        "payload_id", "pos", "company", "external_id", "posted_at",
        F.timestamp_millis("as_of_ms").alias("as_of"))


def api_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw postings kept by the API scan profile (title, location, age)."""
    feed = Feed(spark, root)
    return filters.filter_api(feed.raw, feed.rules, feed.runs_raw).select(*RAW_COLUMNS)


def strict_profile(spark: SparkSession, root: str) -> DataFrame:
    """SmartRecruiters postings kept by the strict profile."""
    feed = Feed(spark, root)
    return filters.filter_strict(feed.raw_smartrecruiters, feed.rules, feed.runs_raw).select(*RAW_COLUMNS)


def scraped_profile(spark: SparkSession, root: str) -> DataFrame:
    """Scraped postings kept by the scraped-row profile."""
    feed = Feed(spark, root)
    return filters.filter_scraped(feed.raw_scraped, feed.rules)


def scrape_time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Scraped postings kept by the scrape-time rules with waived exclusions."""
    feed = Feed(spark, root)
    return filters.filter_with_exceptions(feed.raw_scraped, feed.scrape_rules).select(
        "scrape_id", "company", "title", "location", "external_id")


def snapshot_gate(spark: SparkSession, root: str) -> DataFrame:
    """History rows classified by the older snapshot gate."""
    feed = Feed(spark, root)
    return filters.clean_snapshot(feed.history, feed.snapshot_gate).select(
        "company", "external_id", "title", "location", "drop_reason")


def history_gate(spark: SparkSession, root: str) -> DataFrame:
    """History rows classified by the current history gate."""
    feed = Feed(spark, root)
    return filters.clean_history(feed.history, feed.history_gate).select(
        "company", "external_id", "title", "location", "drop_reason")


def gate_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total, kept and per-reason counts of the history gate."""
    feed = Feed(spark, root)
    return reports.count_reasons(filters.clean_history(feed.history, feed.history_gate), GATE_REASONS)


def fresh_history(spark: SparkSession, root: str) -> DataFrame:
    """History rows not stale at the latest run clock."""
    feed = Feed(spark, root)
    latest = feed.latest
    as_of, days = (latest[1], latest[2]) if latest else (None, None)
    return filters.prune_stale(feed.history, as_of, days).select(
        "company", "external_id", "title", "location", "url", "posted_at", "discovered_at",
        "source", "last_seen_at")


def search_results(spark: SparkSession, root: str, query: str = " Remote ") -> DataFrame:
    """Published postings whose company, title or location contains the query."""
    published = reports.to_published(Feed(spark, root).history)
    return filters.search_postings(published, query).select(
        "company", "external_id", "title", "location", "url")


def title_hits(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct history title and whether it hits an include term."""
    feed = Feed(spark, root)
    titles = feed.history_raw.select("title").distinct()
    return titles.select("title", contains_any("title", feed.rules.title.positive).alias("hit"))



def rule_impact(spark: SparkSession, root: str) -> DataFrame:
    """What each default term does to the latest observation of every posting."""
    feed = Feed(spark, root)
    latest = dedup.dedup_last(feed.raw.select(*KEY, "payload_id", "pos", "title", "location"), KEY, ["payload_id", "pos"])
    return impact.term_impact(latest, feed.terms.filter(F.col("rule_set") == "default"))


# Reference SQL (DuckDB, tables as views under their names) -----------------------

_WHITE_SPACE_SQL = "[\\s\\p{Z}\\x{FEFF}]"


def _terms_sql(rule_sets: str, field: str, polarity: str) -> str:
    return (f"SELECT lower(term) AS term, lower(unless_term) AS unless FROM filter_terms "
            f"WHERE rule_set IN ({rule_sets}) AND field = '{field}' AND polarity = '{polarity}'")


def _hit_sql(value: str, rule_sets: str, field: str, polarity: str, applying: bool = False) -> str:
    v = f"lower(coalesce({value}, ''))"
    waived = " AND (t.unless IS NULL OR NOT contains(" + v + ", t.unless))" if applying else ""
    return (f"EXISTS (SELECT 1 FROM ({_terms_sql(rule_sets, field, polarity)}) t "
            f"WHERE contains({v}, t.term){waived})")


def _has_sql(rule_sets: str, field: str, polarity: str) -> str:
    return f"EXISTS ({_terms_sql(rule_sets, field, polarity)})"


_D = "'default'"
_TITLE_OK_SQL = (f"(NOT {_hit_sql('r.title', _D, 'title', 'negative')} AND "
                 f"(NOT {_has_sql(_D, 'title', 'positive')} OR {_hit_sql('r.title', _D, 'title', 'positive')}) AND "
                 f"(coalesce(r.title, '') <> '' OR NOT {_has_sql(_D, 'title', 'positive')}))")
_LOCATION_PASSES_SQL = (f"(NOT {_hit_sql('r.location', _D, 'location', 'negative')} AND "
                        f"(NOT {_has_sql(_D, 'location', 'positive')} OR "
                        f"{_hit_sql('r.location', _D, 'location', 'positive')}))")
_LOCATION_OK_SQL = f"(coalesce(r.location, '') = '' OR {_LOCATION_PASSES_SQL})"
_AGE_OK_SQL = (f"(k.max_age_days IS NULL OR k.max_age_days <= 0 OR {sql_instant_millis('r.posted_at')} IS NULL "
               f"OR k.started_at IS NULL "
               f"OR (epoch_ms(k.started_at) - {sql_instant_millis('r.posted_at')}) / 86400000.0 <= k.max_age_days)")
_RAW_COLUMNS_SQL = "r.payload_id, r.pos, r.run_id, r.company, r.title, r.location, r.url, r.posted_at, r.source, r.external_id"

TITLE_FILTERED_SQL = f"""
SELECT r.payload_id, r.pos, r.company, r.title, r.location, r.external_id
FROM ({NORMALIZED_PAYLOADS_SQL}) r WHERE {_TITLE_OK_SQL}
"""

LOCATION_FILTERED_SQL = f"""
SELECT r.payload_id, r.pos, r.company, r.title, r.location, r.external_id
FROM ({NORMALIZED_PAYLOADS_SQL}) r WHERE {_LOCATION_OK_SQL}
"""

AGE_FILTERED_SQL = f"""
SELECT r.payload_id, r.pos, r.company, r.external_id, r.posted_at,
       make_timestamp(epoch_ms(k.started_at) * 1000) AS as_of
FROM ({NORMALIZED_PAYLOADS_SQL}) r LEFT JOIN scan_runs k USING (run_id) WHERE {_AGE_OK_SQL}
"""

API_PROFILE_SQL = f"""
SELECT {_RAW_COLUMNS_SQL}
FROM ({NORMALIZED_PAYLOADS_SQL}) r LEFT JOIN scan_runs k USING (run_id)
WHERE {_TITLE_OK_SQL} AND {_LOCATION_OK_SQL} AND {_AGE_OK_SQL}
"""

STRICT_PROFILE_SQL = f"""
SELECT {_RAW_COLUMNS_SQL}
FROM ({NORMALIZED_PAYLOADS_SQL}) r LEFT JOIN scan_runs k USING (run_id)
WHERE r.source = 'smartrecruiters' AND {_TITLE_OK_SQL} AND {_LOCATION_PASSES_SQL} AND {_AGE_OK_SQL}
"""

SCRAPED_PROFILE_SQL = f"""
SELECT r.* FROM ({NORMALIZED_SCRAPED_SQL}) r
WHERE {_hit_sql('r.title', _D, 'title', 'positive')} AND NOT {_hit_sql('r.title', _D, 'title', 'negative')}
  AND {_LOCATION_OK_SQL}
"""

_S = "'scrape'"
SCRAPE_TIME_PROFILE_SQL = f"""
SELECT r.scrape_id, r.company, r.title, r.location, r.external_id FROM ({NORMALIZED_SCRAPED_SQL}) r
WHERE regexp_replace(coalesce(r.location, ''), '{_WHITE_SPACE_SQL}', '', 'g') <> ''
  AND {_hit_sql('r.title', _S, 'title', 'positive')} AND NOT {_hit_sql('r.title', _S, 'title', 'negative', True)}
  AND {_hit_sql('r.location', _S, 'location', 'positive')}
  AND NOT {_hit_sql('r.location', _S, 'location', 'negative', True)}
"""


def gate_reason_sql(alias: str, extra_rule_set: str, miss_reason: str, dropped_term: str | None) -> str:
    """DuckDB CASE expression giving the quality gate's first failing reason for
    the row ``alias`` (title and location columns), or NULL when it passes."""
    title_negatives = f"{_D}, '{extra_rule_set}'"
    drop = f" AND t.term <> '{dropped_term}'" if dropped_term else ""
    title_neg_hit = (f"EXISTS (SELECT 1 FROM ({_terms_sql(title_negatives, 'title', 'negative')}) t "
                     f"WHERE contains(lower(coalesce({alias}.title, '')), t.term){drop})")
    return f"""CASE
  WHEN regexp_replace(lower(coalesce({alias}.location, '')), '{_WHITE_SPACE_SQL}', '', 'g') = '' THEN 'no_location'
  WHEN {_hit_sql(f'{alias}.location', _D, 'location', 'negative')} THEN 'loc_neg'
  WHEN {_has_sql(_D, 'location', 'positive')} AND NOT {_hit_sql(f'{alias}.location', _D, 'location', 'positive')}
    THEN '{miss_reason}'
  WHEN {title_neg_hit} THEN 'title_neg'
  WHEN {_has_sql(_D, 'title', 'positive')} AND NOT {_hit_sql(f'{alias}.title', _D, 'title', 'positive')}
    THEN 'no_title_pos'
  END"""


HISTORY_GATE_REASON_SQL = gate_reason_sql("r", "clean_v8", "no_loc_match", None)
SNAPSHOT_GATE_REASON_SQL = gate_reason_sql("r", "clean_v7", "loc_neg", "engineer ii")


def _gate_sql(reason: str) -> str:
    return f"""
SELECT r.company, r.external_id, r.title, r.location, {reason} AS drop_reason
FROM ({STORED_HISTORY_SQL}) r
"""


SNAPSHOT_GATE_SQL = _gate_sql(SNAPSHOT_GATE_REASON_SQL)
HISTORY_GATE_SQL = _gate_sql(HISTORY_GATE_REASON_SQL)

GATE_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE drop_reason IS NULL) AS BIGINT) AS kept,
       {", ".join(f"CAST(count(*) FILTER (WHERE drop_reason = '{r}') AS BIGINT) AS {r}" for r in GATE_REASONS)}
FROM ({HISTORY_GATE_SQL})
"""

FRESH_HISTORY_SQL = f"""
WITH latest AS (SELECT epoch_ms(started_at) AS clock, max_age_days AS days FROM scan_runs
                ORDER BY started_at DESC, run_id DESC LIMIT 1)
SELECT h.company, h.external_id, h.title, h.location, h.url, h.posted_at, h.discovered_at, h.source,
       h.last_seen_at
FROM ({STORED_HISTORY_SQL}) h LEFT JOIN latest ON true
WHERE latest.days IS NULL OR latest.days = 0
   OR {sql_instant_millis("coalesce(nullif(h.posted_at, ''), h.discovered_at)")} IS NULL
   OR {sql_instant_millis("coalesce(nullif(h.posted_at, ''), h.discovered_at)")}
      >= latest.clock - latest.days * 86400000
"""

SEARCH_RESULTS_SQL = f"""
SELECT company, external_id, title, location, url FROM ({STORED_HISTORY_SQL})
WHERE contains(lower(company), 'remote') OR contains(lower(title), 'remote') OR contains(lower(location), 'remote')
"""

TITLE_HITS_SQL = f"""
SELECT title, {_hit_sql('r.title', _D, 'title', 'positive')} AS hit
FROM (SELECT DISTINCT title FROM posting_history) r
"""

# Each posting judged with all terms and again without each one in turn.
TERM_IMPACT_SQL = f"""
WITH latest AS (
  SELECT lower(coalesce(title, '')) AS title, lower(coalesce(location, '')) AS location, count(*) AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY company, external_id ORDER BY payload_id DESC, pos DESC) AS rn
    FROM ({NORMALIZED_PAYLOADS_SQL})) WHERE rn = 1 GROUP BY ALL
), terms AS (SELECT term_id, field, polarity, term, lower(term) AS low FROM filter_terms WHERE rule_set = 'default'
), texts AS (SELECT DISTINCT 'title' AS field, title AS text FROM latest UNION SELECT DISTINCT 'location', location FROM latest
), without AS (SELECT term_id AS out_id, field AS out_field FROM terms UNION ALL SELECT -1, ''
), judged AS (
  SELECT x.field, x.text, w.out_id, count(*) FILTER (WHERE t.polarity = 'negative' AND contains(x.text, t.low)) = 0 AND
         (count(*) FILTER (WHERE t.polarity = 'positive') = 0
          OR x.text <> '' AND count(*) FILTER (WHERE t.polarity = 'positive' AND contains(x.text, t.low)) > 0)
         OR x.field = 'location' AND x.text = '' AS ok
  FROM texts x JOIN without w ON w.out_field IN (x.field, '') LEFT JOIN terms t ON t.field = x.field AND t.term_id <> w.out_id
  GROUP BY x.field, x.text, w.out_id
), changed AS (
  SELECT b.field, b.text, b.out_id FROM judged a JOIN judged b USING (field, text) WHERE a.out_id = -1 AND a.ok <> b.ok
)
SELECT t.term_id, t.field, t.polarity, t.term,
  coalesce((SELECT sum(n) FROM latest l WHERE contains(CASE t.field WHEN 'title' THEN l.title ELSE l.location END, t.low)), 0)::BIGINT AS hits,
  coalesce((SELECT sum(n) FROM latest l
            JOIN changed c ON c.text = CASE c.field WHEN 'title' THEN l.title ELSE l.location END
            JOIN judged o ON o.out_id = -1 AND o.field <> c.field
                         AND o.text = CASE o.field WHEN 'title' THEN l.title ELSE l.location END
            WHERE c.out_id = t.term_id AND o.ok), 0)::BIGINT AS decisive
FROM terms t
"""
