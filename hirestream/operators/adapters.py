"""Provider adapters: landed payload bodies and scraped rows to raw postings.

Each payload body is parsed once, by the schema of its provider, inside a single
projection; elements are mapped to one common struct with higher-order functions
and unnested with ``posexplode``.  No Python touches the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestream import schemas
from hirestream.session import spread_narrow_scan
from hirestream.functions.columns import (first_non_empty, is_present, iso_from_millis,
                                          join_location, stable_id)

PROVIDERS = ("greenhouse", "ashby", "lever", "smartrecruiters")


def _item(title: Column, location: Column, url: Column, posted_at: Column,
          external_id: Column, keep: Column) -> Column:
    return F.struct(title.alias("title"), location.alias("location"), url.alias("url"),
                    posted_at.alias("posted_at"), external_id.alias("external_id"),
                    keep.alias("keep"))


def _greenhouse(x: Column) -> Column:
    url = x["absolute_url"]
    return _item(F.coalesce(x["title"], F.lit("")), F.coalesce(x["location"]["name"], F.lit("")),
                 url, first_non_empty(x["first_published"], x["updated_at"]),
                 F.coalesce(x["id"], x["internal_job_id"], url), is_present(url))


def _ashby(x: Column) -> Column:
    url = x["jobUrl"]
    return _item(F.coalesce(x["title"], F.lit("")), F.coalesce(x["location"], F.lit("")),
                 url, first_non_empty(x["publishedAt"], x["updatedAt"]),
                 F.coalesce(x["id"], url, x["title"]), is_present(url))


def _lever(x: Column) -> Column:
    url = x["hostedUrl"]
    created = x["createdAt"].try_cast("long")
    # Times outside the years 1 to 9999 have no ISO text.
    created = F.when(created.between(-62135596800000, 253402300799999), created)
    posted = F.when(created.isNotNull() & (created != 0), iso_from_millis(created))
    return _item(F.coalesce(x["text"], F.lit("")),
                 F.coalesce(x["categories"]["location"], F.lit("")),
                 url, posted, F.coalesce(x["id"], url, x["text"]), is_present(url))


def _smartrecruiters(x: Column) -> Column:
    title = F.coalesce(F.nullif(x["name"], F.lit("")), F.lit(""))
    url = F.coalesce(first_non_empty(x["applyUrl"], x["postingUrl"], x["ref"]), F.lit(""))
    loc = x["location"]
    derived = F.when(url != "", stable_id(url)).otherwise(stable_id(title))
    return _item(title, join_location(loc["city"], loc["region"], loc["country"]), url,
                 F.coalesce(first_non_empty(x["releasedDate"], x["createdOn"]), F.lit("")),
                 F.coalesce(first_non_empty(x["id"], x["uuid"], x["refNumber"]), derived),
                 F.lit(True))


def _bare_array(body: Column) -> Column:
    return body.rlike(r"^\s*\[")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _read(body: Column, shape: str) -> Column:
    """The body as ``shape``; null unless it is one whole JSON value.  Parts of another
    type are null."""
    whole = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{shape}>", {"allowSingleQuotes": "false"})
    return _with(whole, lambda values: F.when(F.size(values) == 1, values[0]))


def body_is_json(body: Column) -> Column:
    whole = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(whole) == 1, F.lit(False))


def _elements(body: Column, field: str | None, element: str) -> Column:
    """The elements of a body's posting array (the body itself without a field name).

    A body is read once.  Only when that leaves elements null are they read one by one,
    which tells null elements (they stay null) from those that are no objects (they become
    elements without values).
    """
    def array_of(kind: str) -> Column:
        return _read(body, f"struct<{field}: array<{kind}>>")[field] if field else _read(body, f"array<{kind}>")

    def one_by_one() -> Column:
        empty = F.from_json(F.lit("{}"), element)
        return F.transform(array_of("string"),
                           lambda x: F.when(x.isNotNull(), F.coalesce(F.from_json(x, element), empty)))

    return _with(array_of(element), lambda read: F.when(
        read.isNotNull() & ~F.exists(read, lambda x: x.isNull()), read).otherwise(one_by_one()))


def _smartrecruiters_elements(body: Column) -> Column:
    return F.when(_bare_array(body), _elements(body, None, schemas.SMARTRECRUITERS_ELEMENT)) \
        .otherwise(_elements(body, "content", schemas.SMARTRECRUITERS_ELEMENT))


def provider_items(ats: Column, body: Column) -> Column:
    """The posting elements of a body as array<struct<title, location, url, posted_at,
    external_id, keep>>; null when the body has no posting array of the provider's
    shape.  Null elements stay null."""
    def items(elements: Column, mapper: Callable[[Column], Column]) -> Column:
        return F.transform(elements, lambda x: F.when(x.isNotNull(), mapper(x)))

    return (F.when(ats == "greenhouse", items(_elements(body, "jobs", schemas.GREENHOUSE_ELEMENT), _greenhouse))
            .when(ats == "ashby", items(_elements(body, "jobs", schemas.ASHBY_ELEMENT), _ashby))
            .when((ats == "lever") & _bare_array(body), items(_elements(body, None, schemas.LEVER_ELEMENT), _lever))
            .when(ats == "smartrecruiters", items(_smartrecruiters_elements(body), _smartrecruiters)))


def with_items(payloads: DataFrame) -> DataFrame:
    """Payload rows with ``items`` (see provider_items) and ``failure`` (fetch,
    parse, null_element or null).  Bodies of another shape have no items and no
    failure."""
    body, fetched = F.col("body"), F.col("error").isNull()

    def outcome(items: Column) -> Column:
        failure = (F.when(~fetched, F.lit("fetch"))
                   .when(items.isNull() & ~F.coalesce(body_is_json(body), F.lit(False)), F.lit("parse"))
                   .when(F.exists(items, lambda x: x.isNull()), F.lit("null_element")))
        return F.struct(items.alias("items"), failure.alias("failure"))

    read = _with(F.when(fetched, provider_items(F.col("ats"), body)), outcome)
    return payloads.withColumn("read", read).select(*payloads.columns, "read.items", "read.failure")


def normalize_payloads(payloads: DataFrame, providers: tuple[str, ...] = PROVIDERS) -> DataFrame:
    """Raw postings of every usable payload, one row per kept element.

    Output: payload_id, pos (zero-based element index), run_id, company, title,
    location, url, posted_at, source, external_id.  Failed payloads give no rows.
    """
    scoped = payloads.filter(F.col("ats").isin(list(providers)))
    return item_rows(with_items(spread_narrow_scan(
        scoped.select("payload_id", "run_id", "company", "ats", "body", "error"))))


def item_rows(read: DataFrame) -> DataFrame:
    """One row per kept element of payloads that were read by with_items."""
    # The outer form keeps rows without items until here: a filter on them would move
    # below the exchange that spreads the scan, and bodies would be parsed there as well.
    usable = F.when(F.col("failure").isNull(), F.col("items"))
    return (read.select("payload_id", "run_id", "company", "ats", F.posexplode_outer(usable).alias("pos", "it"))
            .filter(F.col("it.keep"))
            .select("payload_id", F.col("pos").cast("int").alias("pos"), "run_id", "company",
                    F.col("it.title").alias("title"), F.col("it.location").alias("location"),
                    F.col("it.url").alias("url"), F.col("it.posted_at").alias("posted_at"),
                    F.col("ats").alias("source"), F.col("it.external_id").alias("external_id")))


def payload_errors(payloads: DataFrame) -> DataFrame:
    """One row per payload that yields no postings because its fetch or body failed."""
    return error_rows(with_items(spread_narrow_scan(
        payloads.select("payload_id", "run_id", "company", "ats", "body", "error"))))


def error_rows(read: DataFrame) -> DataFrame:
    """The failures among payloads that were read by with_items."""
    message = (F.when(F.col("failure") == "fetch", F.col("error"))
               .when((F.col("failure") == "parse") & F.col("body").isNull(), F.lit("empty body"))
               .when(F.col("failure") == "parse", F.lit("invalid JSON"))
               .otherwise(F.lit("null element in posting array")))
    failed = F.when(F.col("failure").isNotNull(), F.array(F.struct(F.col("failure").alias("kind"),
                                                                   message.alias("message"))))
    return (read.select("payload_id", "run_id", "company", "ats", F.explode_outer(failed).alias("failed"))
            .filter(F.col("failed").isNotNull())  # the outer form, as in item_rows
            .select("payload_id", "run_id", "company", "ats", "failed.kind", "failed.message"))


def posting_counts(payloads: DataFrame) -> DataFrame:
    """Per payload row: failure kind and the number of postings it yields, without
    unnesting the elements."""
    return count_rows(with_items(spread_narrow_scan(
        payloads.select("payload_id", "run_id", "feed_id", "company", "ats", "body", "error"))))


def count_rows(read: DataFrame) -> DataFrame:
    """The posting_counts of payloads that were read by with_items."""
    n = F.when(F.col("failure").isNull(),
               F.coalesce(F.size(F.filter(F.col("items"), lambda x: x["keep"])), F.lit(0)))
    return read.select("payload_id", "run_id", "feed_id", "company", "ats", "error", "failure",
                       F.coalesce(F.when(F.col("items").isNotNull(), n), F.lit(0)).cast("long").alias("postings"))


def smartrecruiters_locations(payloads: DataFrame) -> DataFrame:
    """Distinct (city, region, country) location objects of SmartRecruiters elements."""
    body = F.col("body")
    elements = _smartrecruiters_elements(body)
    return (payloads.filter(F.col("ats") == "smartrecruiters")
            .select(F.when(F.col("error").isNull(), elements).alias("els"))
            .filter(F.col("els").isNotNull() & ~F.exists("els", lambda x: x.isNull()))
            .select(F.explode("els").alias("e"))
            .select(F.col("e.location.city").alias("city"), F.col("e.location.region").alias("region"),
                    F.col("e.location.country").alias("country"))
            .distinct())


# Scraped rows ---------------------------------------------------------------------

def validate_scraped(scraped: DataFrame) -> DataFrame:
    """Status of each scraped row: 'ok', or the first failing check of
    no_company, no_url, no_title (white space counts as content)."""
    status = (F.when(~is_present("company"), F.lit("no_company"))
              .when(~is_present("url"), F.lit("no_url"))
              .when(~is_present("title"), F.lit("no_title"))
              .otherwise(F.lit("ok")))
    return scraped.withColumn("status", status)


def normalize_scraped(scraped: DataFrame) -> DataFrame:
    """Raw postings of validated scraped rows; the id derives from the URL as given."""
    ok = scraped.filter(is_present("company") & is_present("url") & is_present("title"))
    return ok.select("scrape_id", "run_id", "company", "title",
                     F.coalesce("location", F.lit("")).alias("location"), "url",
                     first_non_empty("posted_at").alias("posted_at"),
                     F.lit("playwright").alias("source"), stable_id("url").alias("external_id"))


def union_feeds(raw_payloads: DataFrame, raw_scraped: DataFrame) -> DataFrame:
    """All raw postings of both origins as one bag; repeats stay."""
    cols = ["run_id", "company", "title", "location", "url", "posted_at", "source", "external_id"]
    a = raw_payloads.select(F.lit("payload").alias("origin"), F.col("payload_id").alias("row_id"),
                            "pos", *cols)
    b = raw_scraped.select(F.lit("scrape").alias("origin"), F.col("scrape_id").alias("row_id"),
                           F.lit(0).alias("pos"), *cols)
    return a.unionByName(b)
