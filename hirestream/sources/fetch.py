"""Fetching provider feeds for one scan run and landing each response as a payload row.

``transport(provider, slug)`` performs one request and returns
``(http_status, body, error)``: a body on success, ``error`` such as
``'timeout after 15000ms'`` or ``'HTTP 404'`` otherwise.  It is injected, so jobs
can use an HTTP client, a recorded-response store or an in-process fake.

Requests run inside ``mapInPandas`` tasks; the number of request partitions is the
I/O concurrency.  A task retry repeats its requests, so the caller must land the
result once (write it) before anything else reads it.

``replay_feeds`` lands the same rows out of recorded responses, without a transport.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestream import schemas

TIMEOUT_MS = 15_000
Transport = Callable[[str, str], tuple]


def fetch_feeds(requests: DataFrame, run_id: str, transport: Transport, concurrency: int = 8) -> DataFrame:
    """One payload row per request of ``requests`` (columns of build_requests) for
    the run ``run_id``.  A request that carries an error (a missing slug) lands as
    that error without being sent; a failed request lands with its error."""

    def land(batches):
        import pandas as pd
        for b in batches:
            out = []
            for feed_id, name, provider, slug, request, error in zip(
                    b["feed_id"], b["name"], b["provider"], b["slug"], b["request"], b["error"]):
                status, body, err = (None, None, error) if request is None else transport(provider, slug)
                fetched = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
                out.append((run_id, fetched, feed_id, name, provider, slug, status, body, err))
            yield pd.DataFrame(out, columns=["run_id", "fetched_at", "feed_id", "company", "ats", "slug",
                                             "http_status", "body", "error"])

    landed_schema = ", ".join(c for c in schemas.PAYLOADS.split(", ") if not c.startswith("payload_id"))
    landed = (requests.select("feed_id", "name", "provider", "slug", "request", "error")
              .repartition(concurrency).mapInPandas(land, landed_schema))
    payload_id = F.xxhash64(F.col("run_id"), F.col("feed_id"), F.col("ats"))
    return landed.select(payload_id.alias("payload_id"), *[c.split()[0] for c in landed_schema.split(", ")])


def replay_feeds(requests: DataFrame, responses: DataFrame, runs: DataFrame) -> DataFrame:
    """One payload row per request of ``requests`` and run of ``runs`` that has recorded
    ``responses``.  A request is sent once, so the first answer recorded counts.  Missing
    and late answers, failed connections and HTTP errors land as errors without a body."""
    recorded = runs.join(responses.select("run_id").distinct(), "run_id", "left_semi").select("run_id", "started_at")
    first = responses.groupBy("run_id", "request").agg(
        F.min_by(F.struct("elapsed_ms", "http_status", "body", "error"), "response_id").alias("answer"))
    sent = (requests.select("feed_id", F.col("name").alias("company"), F.col("provider").alias("ats"), "slug",
                            "request", F.col("error").alias("unsent"))
            .crossJoin(recorded).join(first, ["run_id", "request"], "left"))
    waited, status = F.coalesce("answer.elapsed_ms", F.lit(0)), F.col("answer.http_status")
    late = waited > TIMEOUT_MS
    error = (F.when(F.col("unsent").isNotNull(), F.col("unsent"))
             .when(F.col("answer").isNull(), "no recorded response")
             .when(late, f"timeout after {TIMEOUT_MS}ms")
             .when(F.col("answer.error").isNotNull(), F.col("answer.error"))
             .when(status.isNull(), "no HTTP status")
             .when(~status.between(200, 299), F.concat(F.lit("HTTP "), status)))
    return sent.select(
        F.xxhash64("run_id", "feed_id", "ats").alias("payload_id"), "run_id",
        F.timestamp_micros(F.unix_micros("started_at") + F.least(waited, F.lit(TIMEOUT_MS)) * 1000).alias("fetched_at"),
        "feed_id", "company", "ats", "slug", F.when(~late, status).alias("http_status"),
        F.when(error.isNull(), F.col("answer.body")).alias("body"), error.alias("error"))
