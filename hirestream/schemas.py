"""Declared schemas (Spark DDL) of the stored tables and of the provider JSON bodies."""

from __future__ import annotations

WATCHLIST = ("feed_id bigint, name string, ats string, slug string, careers_url string, enabled boolean")

PAYLOADS = ("payload_id bigint, run_id string, fetched_at timestamp, feed_id bigint, company string, "
    "ats string, slug string, http_status int, body string, error string")

SCRAPED_ROWS = ("scrape_id bigint, run_id string, scraped_at timestamp, company string, page_no int, "
    "card_pos int, title string, location string, url string, posted_at string")

CAREER_PAGES = ("page_id bigint, run_id string, fetched_at timestamp, company string, url string, "
    "page_no int, html string")

HISTORY = ("company string, title string, location string, url string, posted_at string, "
    "discovered_at string, source string, external_id string, last_seen_at string")

LEDGER = ("company string, external_id string")

FILTER_TERMS = ("term_id bigint, rule_set string, field string, polarity string, term string, unless_term string")

SCAN_RUNS = ("run_id string, started_at timestamp, finished_at timestamp, max_age_days double, rule_set string")

FEED_RESPONSES = ("response_id bigint, run_id string, request string, elapsed_ms int, http_status int, "
    "body string, error string")

TABLES = {
    "watchlist": WATCHLIST,
    "payloads": PAYLOADS,
    "scraped_rows": SCRAPED_ROWS,
    "career_pages": CAREER_PAGES,
    "posting_history": HISTORY,
    "seen_ledger": LEDGER,
    "filter_terms": FILTER_TERMS,
    "scan_runs": SCAN_RUNS,
    "feed_responses": FEED_RESPONSES,
}

# Provider body shapes.  Ids are read as text so numbers keep their decimal form.
GREENHOUSE_ELEMENT = (
    "struct<id: string, internal_job_id: string, title: string, "
    "location: struct<name: string>, absolute_url: string, first_published: string, "
    "updated_at: string>")
ASHBY_ELEMENT = (
    "struct<id: string, title: string, location: string, jobUrl: string, "
    "publishedAt: string, updatedAt: string>")
LEVER_ELEMENT = (
    "struct<id: string, text: string, categories: struct<location: string>, "
    "hostedUrl: string, createdAt: string>")
SMARTRECRUITERS_ELEMENT = (
    "struct<id: string, uuid: string, refNumber: string, name: string, "
    "location: struct<city: string, region: string, country: string>, applyUrl: string, "
    "postingUrl: string, ref: string, releasedDate: string, createdOn: string>")

# One raw posting as every adapter emits it.
RAW_COLUMNS = ["payload_id", "pos", "run_id", "company", "title", "location", "url",
               "posted_at", "source", "external_id"]
HISTORY_COLUMNS = ["company", "title", "location", "url", "posted_at", "discovered_at",
                   "source", "external_id", "last_seen_at"]
PUBLISHED_COLUMNS = ["company", "title", "location", "url", "source", "external_id",
                     "posted_at", "discovered_at", "last_seen_at"]
KEY = ["company", "external_id"]
API_SOURCES = ["greenhouse", "ashby", "lever"]
