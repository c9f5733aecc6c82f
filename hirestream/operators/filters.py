"""Keyword, age and quality filters.

The scan profiles differ on purpose and are presets of the same predicates:

=============================  =========  ==========  ===========
case                           api        strict      scraped
=============================  =========  ==========  ===========
location null or ''            keep       must match  keep
no title include terms         keep       keep        drop all
age test                       yes        yes         no
=============================  =========  ==========  ===========
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestream.functions.columns import (age_days, blank_as_empty, first_non_empty, instant_millis,
                                          is_empty, strip_white_space)
from hirestream.functions.rules import RuleSet, gate_reason


def title_ok(rules: RuleSet, title: str | Column = "title") -> Column:
    """Exclusion wins; an empty title passes only when there are no include terms."""
    t = F.col(title) if isinstance(title, str) else title
    return F.when(is_empty(t), F.lit(not rules.title.positive)).otherwise(rules.title.passes(t))


def location_ok(rules: RuleSet, location: str | Column = "location") -> Column:
    """Empty locations pass; anything else (white space included) is matched as text."""
    loc = F.col(location) if isinstance(location, str) else location
    return F.when(is_empty(loc), F.lit(True)).otherwise(rules.location.passes(loc))


def strict_location_ok(rules: RuleSet, location: str | Column = "location") -> Column:
    """An empty location is '' and must pass like any other value."""
    loc = F.col(location) if isinstance(location, str) else location
    return rules.location.passes(blank_as_empty(loc))


def age_ok(posted_at: str | Column, as_of_ms: str | Column, days: str | Column) -> Column:
    """Posting date within ``days`` fractional days of the clock.  Missing,
    unparseable and future dates pass; a limit of zero or less disables the test."""
    t = instant_millis(posted_at)
    d = F.col(days) if isinstance(days, str) else days
    clock = F.col(as_of_ms) if isinstance(as_of_ms, str) else as_of_ms
    return (d.isNull() | (d <= 0) | t.isNull() | clock.isNull()
            | (age_days(t, clock) <= d))


def with_run_clock(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach each row's run clock (as_of_ms) and age limit (max_age_days).

    The run table is small and fixed per scan, so adaptive execution broadcasts
    it by its measured size; rows of unknown runs keep a null clock.
    """
    clocks = runs.select("run_id", F.unix_millis("started_at").alias("as_of_ms"), "max_age_days")
    return df.join(clocks, "run_id", "left")


def filter_title(raw: DataFrame, rules: RuleSet) -> DataFrame:
    return raw.filter(title_ok(rules))


def filter_location(raw: DataFrame, rules: RuleSet) -> DataFrame:
    return raw.filter(location_ok(rules))


def filter_max_age(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows within their own run's age limit, with the run clock as ``as_of_ms``."""
    return (with_run_clock(raw, runs)
            .filter(age_ok("posted_at", "as_of_ms", "max_age_days")))


def filter_api(raw: DataFrame, rules: RuleSet, runs: DataFrame) -> DataFrame:
    """API scan profile: title, location and age rules together."""
    cols = raw.columns
    return (with_run_clock(raw.filter(title_ok(rules) & location_ok(rules)), runs)
            .filter(age_ok("posted_at", "as_of_ms", "max_age_days")).select(*cols))


def filter_strict(raw: DataFrame, rules: RuleSet, runs: DataFrame) -> DataFrame:
    """SmartRecruiters profile: like filter_api, but an empty location must match."""
    cols = raw.columns
    title = blank_as_empty("title")
    keep = ~rules.title.hits_negative(title)
    if rules.title.positive:
        keep = keep & rules.title.hits_positive(title)
    return (with_run_clock(raw.filter(keep & strict_location_ok(rules)), runs)
            .filter(age_ok("posted_at", "as_of_ms", "max_age_days")).select(*cols))


def filter_scraped(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Scraped profile: a title include hit is mandatory; no age test."""
    keep = rules.title.hits_positive("title") & ~rules.title.hits_negative("title")
    return raw.filter(keep & location_ok(rules))


def filter_with_exceptions(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Scrape-time profile: the location must be non-blank, and both fields must hit
    an include term and no applying exclusion (an exclusion is waived when its
    'unless' term also occurs)."""
    keep = ((strip_white_space("location") != "")
            & rules.title.hits_positive("title") & ~rules.title.hits_negative("title")
            & rules.location.hits_positive("location") & ~rules.location.hits_negative("location"))
    return raw.filter(keep)


def classify(df: DataFrame, rules: RuleSet, location_miss_reason: str = "no_loc_match") -> DataFrame:
    """Add ``drop_reason``: the first failing quality check, null when kept."""
    return df.withColumn("drop_reason", gate_reason(rules, "title", "location", location_miss_reason))


def clean_history(df: DataFrame, rules: RuleSet) -> DataFrame:
    return classify(df, rules, "no_loc_match")


def clean_snapshot(df: DataFrame, rules: RuleSet) -> DataFrame:
    return classify(df, rules, "loc_neg")


def prune_stale(df: DataFrame, as_of_ms: int | None, days: float | None) -> DataFrame:
    """Keep rows whose posting date, or discovery date when the posting date is
    missing, is no older than ``days`` before the clock.  Unparseable dates stay;
    a limit of 0 keeps everything, a negative one moves the cutoff ahead."""
    if as_of_ms is None or days is None or days == 0:
        return df
    t = instant_millis(F.coalesce(first_non_empty("posted_at"), F.col("discovered_at")))
    cutoff = F.lit(float(as_of_ms) - float(days) * 86_400_000.0)
    return df.filter(t.isNull() | (t.cast("double") >= cutoff))


def search_postings(df: DataFrame, query: str = " Remote ") -> DataFrame:
    """Rows whose company, title or location (each on its own) contains the trimmed,
    lower-cased query as a literal substring; a blank query matches everything."""
    s = query.strip()
    if not s:
        return df
    needle = F.lower(F.lit(s))
    hit = (F.lower("company").contains(needle) | F.lower("title").contains(needle)
           | F.lower("location").contains(needle))
    return df.filter(F.coalesce(hit, F.lit(False)))
