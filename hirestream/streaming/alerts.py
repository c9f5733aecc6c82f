"""Alerts for saved searches: each posting that was never seen before is announced once
to every search that it matches, as payloads land.

A micro-batch writes its new postings and then their alerts, each under the batch's id.
Postings are new if neither the ledger nor an earlier batch holds their key, so a batch
that is replayed after a stop finds the same ones and replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestream.operators.adapters import normalize_payloads
from hirestream.operators.text_match import matching_terms
from hirestream.schemas import KEY
from hirestream.session import scratch_path
from hirestream.sources.tables import read_or_empty

POSTING = ("company", "external_id", "run_id", "title", "location", "url")
POSTINGS = ", ".join(f"{c} string" for c in POSTING)
ALERTS = f"search string, {POSTINGS}"


def matching_searches(postings: DataFrame, searches: DataFrame) -> DataFrame:
    """One row per ``search`` and posting whose company, title or location contains it.

    Case doesn't matter, and no match runs on from one field to the next.  Null and empty
    searches match nothing.  ``postings`` holds each key once.
    """
    fields = F.array(*[F.lower(c) for c in ("company", "title", "location")])
    texts = postings.select(*POSTING, F.explode(F.array_distinct(fields)).alias("text"))
    terms = searches.select("search", F.lower("search").alias("term")).filter("search <> ''").distinct()
    return (texts.join(matching_terms(texts, terms), "text").join(terms, "term")
            .dropDuplicates(["search", *KEY]).select("search", *POSTING))


def unseen_postings(payloads: DataFrame, *seen: DataFrame) -> DataFrame:
    """The first posting, by payload and place in it, of each key that is in no ``seen``."""
    rest = F.struct("payload_id", "pos", *[c for c in POSTING if c not in KEY])
    found = normalize_payloads(payloads).groupBy(*KEY).agg(F.min(rest).alias("first")).select(*KEY, "first.*")
    for keys in seen:
        known = keys.select(*[F.col(c).alias(f"known_{c}") for c in KEY])
        same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in KEY]
        found = found.join(known, same, "left_anti")
    return found.select(*POSTING)


def alert_searches(spark: SparkSession, payloads: DataFrame, searches: DataFrame, ledger: DataFrame,
                   out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Process the rows of the stream ``payloads`` that have landed since the last call
    with the same ``out``, then stop; return all alerts so far.

    The rows may land in any number of portions, as long as they land in the order of
    their payload_id.  A search alerts from the call on that first holds it.
    """
    out = out or scratch_path(spark, "alerts")

    def announce(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = read_or_empty(session, f"{out}/postings", f"{POSTINGS}, batch_id long").filter(F.col("batch_id") < batch_id)
        new = f"{out}/postings/batch_id={batch_id}"
        unseen_postings(batch, ledger, earlier).write.mode("overwrite").parquet(new)
        alerts = matching_searches(session.read.schema(POSTINGS).parquet(new), searches)
        alerts.write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")

    query = (payloads.writeStream.foreachBatch(announce).option("checkpointLocation", checkpoint or f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_or_empty(spark, f"{out}/alerts", ALERTS).select("search", *POSTING)
