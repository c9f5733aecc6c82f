"""The scheduled scan-and-publish job: every step's output written in order, once.

Order of writes, each to its own folder under ``out``:

1. ``audit/{raw,deferred,errors,counts}`` per run (partitioned by run_id).
2. ``quarantine``: scraped rows that cannot form a key, with their status, per run.
3. ``snapshots``: each run's full snapshot (API rows, admitted SmartRecruiters rows,
   admitted scraped rows), partitioned by run_id.
4. ``ledger``: keys announced by those runs, appended only after the snapshots
   holding them are written, and only when not already present.
5. ``committed_runs``: the runs whose snapshot and ledger writes are done.
6. ``history/<version>``, ``digest/<version>``, ``published/<version>``: the
   refreshed history, its digest and the published dataset with its manifest, each
   in a new folder.

Scan results do not depend on how runs are batched, so a rerun after a stop
recomputes every run's rows and writes only the runs not yet committed; runs
already committed are neither repeated nor lost, and the ledger gets no key twice.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestream import schemas
from hirestream.operators import adapters, ordering, reports
from hirestream.plans import digests, history, outputs, publish
from hirestream.plans.feed import Feed, LandedFeed
from hirestream.schemas import KEY
from hirestream.session import scratch_path
from hirestream.sinks import writers
from hirestream.sources import tables

LOG = logging.getLogger(__name__)

SNAPSHOT_COLUMNS = ["run_id", "company", "external_id", "title", "location", "url", "posted_at",
                    "discovered_at", "source"]


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def committed_runs(spark: SparkSession, out: str) -> DataFrame:
    return _read_or_empty(spark, f"{out}/committed_runs", "run_id string")


def run_scans(spark: SparkSession, root: str, out: str, feed: Feed | None = None) -> DataFrame:
    """Write audits, quarantine, snapshots and ledger appends for every run not yet
    committed under ``out``; return per run: snapshot rows, new keys and quarantined
    rows written by this call."""
    feed = feed or LandedFeed(spark, root)
    done = committed_runs(spark, out)
    pending = feed.runs_raw.select("run_id").join(done, "run_id", "left_anti")
    if pending.isEmpty():
        return spark.createDataFrame([], "run_id string, snapshot_rows long, new_keys long, quarantined long")

    def only_pending(df: DataFrame) -> DataFrame:
        return df.join(pending, "run_id", "left_semi")

    for name, df in outputs.audit_tables(feed).items():
        writers.write_run_partitions(only_pending(df), f"{out}/audit/{name}")
    quarantine = adapters.validate_scraped(feed.scraped).filter(F.col("status") != "ok")
    writers.write_run_partitions(only_pending(quarantine), f"{out}/quarantine")

    snapshots = only_pending(feed.snapshot_rows).select(*SNAPSHOT_COLUMNS)
    writers.write_run_partitions(snapshots, f"{out}/snapshots")

    ledger_path = f"{out}/ledger"
    existing = tables.ledger_keys(_read_or_empty(spark, ledger_path, schemas.LEDGER)
                                  .unionByName(feed.ledger))
    announced = only_pending(outputs.announced_keys(feed).join(
        feed.runs.select("run_id", "run_ord"), "run_ord"))
    fresh = announced.join(existing, KEY, "left_anti").groupBy(*KEY).agg(F.min("run_id").alias("run_id"))
    fresh_path = scratch_path(spark, "fresh-keys")
    fresh.write.parquet(fresh_path)
    fresh = spark.read.parquet(fresh_path)
    writers.append_ledger(fresh.select(*KEY), ledger_path)

    pending.write.mode("append").parquet(f"{out}/committed_runs")

    # Without rows a partitioned write leaves no file to read a schema from.
    written = spark.read.schema("run_id string").parquet(f"{out}/snapshots").join(pending, "run_id", "left_semi")
    counts = (pending
              .join(written.groupBy("run_id").agg(F.count(F.lit(1)).alias("snapshot_rows")), "run_id", "left")
              .join(fresh.groupBy("run_id").agg(F.count(F.lit(1)).alias("new_keys")), "run_id", "left")
              .join(spark.read.schema("run_id string").parquet(f"{out}/quarantine").groupBy("run_id")
                    .agg(F.count(F.lit(1)).alias("quarantined")), "run_id", "left"))
    return counts.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ["snapshot_rows", "new_keys", "quarantined"]])


def refresh_and_publish(spark: SparkSession, root: str, out: str, feed: Feed | None = None) -> dict:
    """Write the refreshed history, its digest and the published dataset to new
    versioned folders; return their paths and the merge figures."""
    feed = feed or Feed(spark, root)
    version = uuid.uuid4().hex
    history_path = f"{out}/history/{version}"
    hist = feed.refreshed_history
    hist.orderBy(*ordering.canonical_order()).write.parquet(history_path)
    hist = spark.read.parquet(history_path)
    old_keys = feed.history.select(*KEY)
    figures = (hist.select(*KEY, F.lit(1).alias("new")).join(old_keys.withColumn("old", F.lit(1)), KEY, "full_outer")
               .agg(F.count_if(F.col("old").isNull()).alias("added"),
                    F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()).alias("refreshed"),
                    F.count_if(F.col("new").isNull()).alias("dropped")).first().asDict())
    LOG.info("history %s: %d added, %d refreshed, %d dropped", version, figures["added"],
             figures["refreshed"], figures["dropped"])
    digest_path = f"{out}/digest/{version}"
    writers.write_text(digests.fill_template(hist, feed.latest_clock), digest_path)
    published_path = f"{out}/published/{version}"
    publish.publish_history(hist, published_path)
    publish.manifest_of(spark, published_path, feed.latest_clock, history_path).coalesce(1).write.json(
        f"{published_path}_manifest")
    return {"history": history_path, "digest": digest_path, "published": published_path, **figures}


def refresh_snapshot_outputs(spark: SparkSession, root: str, out: str) -> dict:
    """The older post-processing of the latest snapshot: write the cleaned, pruned
    snapshot in canonical order, its newest-first digest sections and a manifest of
    scan time, row count and company count, each to a new versioned folder."""
    feed = Feed(spark, root)
    version = uuid.uuid4().hex
    kept = history.cleaned_latest_snapshot(feed).select(*history.SNAPSHOT_OUT)
    snapshot_path = f"{out}/snapshot/{version}"
    (ordering.with_position(kept, ordering.canonical_order()).select("position", *history.SNAPSHOT_OUT)
     .orderBy("position").write.parquet(snapshot_path))
    written = spark.read.parquet(snapshot_path)
    digest_path = f"{out}/snapshot_digest/{version}"
    sections = reports.digest_by_posted(written.withColumn("payload_id", F.col("position"))
                                        .withColumn("pos", F.lit(0)))
    sections.orderBy("company_pos").select("section").coalesce(1).write.text(digest_path)
    manifest_path = f"{out}/snapshot_manifest/{version}"
    (written.agg(F.count(F.lit(1)).cast("long").alias("job_count"),
                 F.count_distinct("company").cast("long").alias("company_count"))
     .select(F.lit(feed.latest_clock).cast("string").alias("last_scan_at"), "job_count", "company_count")
     .coalesce(1).write.json(manifest_path))
    return {"snapshot": snapshot_path, "digest": digest_path, "manifest": manifest_path}


def scan_and_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole scheduled job over a table folder; per run, what the scans wrote."""
    out = out or scratch_path(spark, "pipeline")
    feed = LandedFeed(spark, root)  # what the scans have read and found, the refresh needs again
    written = run_scans(spark, root, out, feed)
    written_path = scratch_path(spark, "pipeline-runs")
    written.write.parquet(written_path)
    refresh_and_publish(spark, root, out, feed)
    return spark.read.parquet(written_path)

