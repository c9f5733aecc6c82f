"""Watchlist routing and API request building."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestream.functions.columns import is_empty, is_present

API_PROVIDERS = ["greenhouse", "ashby", "lever"]
# Named systems that are scraped rather than reported as unknown.
SCRAPED_SYSTEMS = ["workday", "smartrecruiters"]

# Slug of a SmartRecruiters careers URL: the path segment after the host.
SMARTRECRUITERS_SLUG = r"(?i)smartrecruiters\.[^/?#]*/([^/?#]+)"


def route_feeds(watchlist: DataFrame) -> DataFrame:
    """Usable entries (named, not disabled) with route 'api' or 'deferred', a
    reason for deferral and whether the entry has a careers page to scrape."""
    a = F.lower(F.col("ats"))
    usable = watchlist.filter(is_present("name") & ~F.col("enabled").eqNullSafe(F.lit(False)))
    route = F.when(a.isin(API_PROVIDERS), F.lit("api")).otherwise(F.lit("deferred"))
    reason = (F.when(a.isin(API_PROVIDERS), F.lit(None).cast("string"))
              .when(is_empty("ats"), F.lit("no ats"))
              .when(~a.isin(SCRAPED_SYSTEMS), F.concat(F.lit("unknown ats: "), F.col("ats")))
              .otherwise(F.lit("scrape")))
    return usable.select("feed_id", "name", "ats", "slug", "careers_url", route.alias("route"),
                         reason.alias("reason"),
                         ((route == "deferred") & is_present("careers_url")).alias("needs_scrape"))


def smartrecruiters_targets(watchlist: DataFrame) -> DataFrame:
    """Entries whose careers URL is on SmartRecruiters, with the slug; enabled and
    ats are ignored."""
    slug = F.regexp_extract(F.coalesce("careers_url", F.lit("")), SMARTRECRUITERS_SLUG, 1)
    return (watchlist.select("feed_id", "name", slug.alias("slug"))
            .filter(F.col("slug") != ""))


ENDPOINTS = {
    "greenhouse": "greenhouse:{}",
    "ashby": "ashby:{}",
    "lever": "lever:{}",
    "smartrecruiters": "smartrecruiters:{}:limit=100",
}


def build_requests(watchlist: DataFrame) -> DataFrame:
    """One request per API-routed feed and per SmartRecruiters feed; a missing slug
    gives the error '<provider>: missing slug' instead."""
    api = route_feeds(watchlist).filter(F.col("route") == "api").select(
        "feed_id", "name", F.lower("ats").alias("provider"), "slug")
    sr = smartrecruiters_targets(watchlist).select(
        "feed_id", "name", F.lit("smartrecruiters").alias("provider"), "slug")
    both = api.unionByName(sr)
    endpoint = F.lit(None).cast("string")
    for provider, pattern in ENDPOINTS.items():
        before, after = pattern.split("{}")
        endpoint = F.when(F.col("provider") == provider,
                          F.concat(F.lit(before), F.col("slug"), F.lit(after))).otherwise(endpoint)
    missing = is_empty("slug")
    return both.select("feed_id", "name", "provider", "slug",
                       F.when(~missing, endpoint).alias("request"),
                       F.when(missing, F.concat(F.col("provider"), F.lit(": missing slug"))).alias("error"))
