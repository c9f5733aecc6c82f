"""Structured Streaming jobs over landed payloads and scraped rows.

* :func:`ingest` normalizes and filters each landed payload with its own run's
  clock (a stateless stream with a stream-static join to the run table) into an
  exactly-once Parquet file sink.
* :func:`announce_new_keys` emits each API key once, ever: a stream-static anti
  join with the ledger, then ``dropDuplicates`` on the key with no watermark, so
  the emitted-key state lives in the checkpoint and survives restarts.
* :func:`maintain_history` and :func:`maintain_snapshot` stage every micro-batch
  under its batch id (a replayed batch overwrites its own folder) and fold each
  complete run in run order into a committed state: the history, the seen keys
  (ledger plus every announced key), the last run's API snapshot (so discovery times
  carry across batches) and the applied runs.  A state is written to a new folder and
  then committed by one appended marker file, so a stop in between leaves the state
  before it in force.

A run is complete when the landing clock (the latest landing time seen) has passed
its end (``finished_at``, else the next run's start) plus a lateness allowance
(96 hours by default), and every run is complete once an ``availableNow`` drain has
ended.  Rows that land for a run already applied reopen it: folding starts again from
the newest earlier state without that run, over all staged rows, so the result equals
the batch job however late rows land, and a replayed batch only repeats that fold.
All jobs process what has landed and stop; rerunning with the same checkpoint resumes
after the last committed batch.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from hirestream import schemas
from hirestream.functions.columns import instant_millis, sql_instant_millis
from hirestream.functions.rules import RuleSet
from hirestream.operators import adapters, filters
from hirestream.plans.feed import Feed
from hirestream.plans.scans import CARRY_SQL
from hirestream.schemas import API_SOURCES, HISTORY_COLUMNS, KEY
from hirestream.session import scratch_path
from hirestream.sources import tables


def payload_stream(spark: SparkSession, path: str) -> DataFrame:
    """Payload rows as a stream, read with the declared schema."""
    return spark.readStream.schema(schemas.PAYLOADS).parquet(path)


def scraped_stream(spark: SparkSession, path: str) -> DataFrame:
    return spark.readStream.schema(schemas.SCRAPED_ROWS).parquet(path)


def api_rows(payloads: DataFrame, rules: RuleSet, runs: DataFrame) -> DataFrame:
    """Raw postings of the payloads kept by the API scan profile."""
    return filters.filter_api(adapters.normalize_payloads(payloads), rules, runs)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream landed payloads through normalization and the API profile into ``out``;
    return everything the sink holds."""
    out = out or scratch_path(spark, "ingest")
    checkpoint = checkpoint or f"{out}_checkpoint"
    feed = Feed(spark, root)
    rows = api_rows(payload_stream(spark, tables.stream_path(root, "payloads")), feed.rules, feed.runs_raw)
    query = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start(out))
    _drain(query)
    return spark.read.schema(", ".join(f"{c} {t}" for c, t in rows.dtypes)).parquet(out)


def announce_new_keys(spark: SparkSession, root: str, out: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Stream landed API postings and emit each key not in the ledger exactly once."""
    out = out or scratch_path(spark, "new-keys")
    checkpoint = checkpoint or f"{out}_checkpoint"
    feed = Feed(spark, root)
    rows = api_rows(payload_stream(spark, tables.stream_path(root, "payloads")), feed.rules, feed.runs_raw)
    keys = (rows.filter(F.col("source").isin(API_SOURCES)).select(*KEY)
            .join(feed.ledger, KEY, "left_anti")
            .dropDuplicates(KEY))
    query = (keys.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start(out))
    _drain(query)
    return spark.read.schema(schemas.LEDGER).parquet(out)


# Staged landings -------------------------------------------------------------------

def landing_stream(spark: SparkSession, root: str) -> DataFrame:
    """Payload and scraped rows as one stream; ``kind`` tells them apart."""
    p = payload_stream(spark, tables.stream_path(root, "payloads")).withColumn("kind", F.lit("payload"))
    s = scraped_stream(spark, tables.stream_path(root, "scraped_rows")).withColumn("kind", F.lit("scraped"))
    return p.unionByName(s, allowMissingColumns=True)


def late_payload_stream(spark: SparkSession, root: str) -> DataFrame:
    """Payload rows that landed in a table of their own after their runs, in the
    columns of :func:`landing_stream`."""
    late = payload_stream(spark, tables.stream_path(root, "late_payloads")).withColumn("kind", F.lit("payload"))
    both = landing_stream(spark, root).schema
    return late.select(*(F.col(f.name) if f.name in late.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in both))


def stage_batch(batch: DataFrame, batch_id: int | str, staged: str) -> None:
    """Write one micro-batch under its id; a replay overwrites the same folder."""
    batch.write.mode("overwrite").parquet(f"{staged}/batch_id={batch_id}")


def staged_tables(spark: SparkSession, staged: str) -> dict[str, DataFrame]:
    rows = spark.read.parquet(staged)
    payload_cols = [c.split()[0] for c in schemas.PAYLOADS.split(", ")]
    scraped_cols = [c.split()[0] for c in schemas.SCRAPED_ROWS.split(", ")]
    return {"payloads": rows.filter(F.col("kind") == "payload").select(*payload_cols),
            "scraped_rows": rows.filter(F.col("kind") == "scraped").select(*scraped_cols)}


LATENESS_HOURS = 96.0


def complete_runs(runs: DataFrame, landed: dict[str, DataFrame], drained: bool,
                  lateness_hours: float = LATENESS_HOURS) -> DataFrame:
    """Runs whose rows have all landed: every run after a drain; otherwise runs whose
    end (``finished_at``, else the next run's start) plus the lateness allowance
    lies before the latest landing time seen."""
    if drained:
        return runs
    clock = (landed["payloads"].select(F.col("fetched_at").alias("t"))
             .unionByName(landed["scraped_rows"].select(F.col("scraped_at").alias("t")))
             .agg(F.max("t").alias("landed_until")))
    ends = runs.withColumn("_end", F.coalesce(
        "finished_at", F.lead("started_at").over(Window.orderBy("started_at", "run_id"))))
    allowance = F.make_dt_interval(secs=F.lit(lateness_hours * 3600.0))
    return (ends.crossJoin(clock).filter(F.col("_end") + allowance <= F.col("landed_until"))
            .drop("_end", "landed_until"))


# Committed state of the incremental jobs -------------------------------------------
#
# state/<version>/history        the history after the applied runs
# state/<version>/seen           the ledger plus every key announced by applied runs
# state/<version>/last_snapshot  the last applied run's API snapshot
# state/<version>/applied        the applied runs
# state/commits                  one row per commit, appended after its state: the
#                                states that hold every row landed for their runs,
#                                oldest first, each with the last run it applied

COMMITS = "number long, states array<struct<version string, started_at timestamp, run_id string>>"

STATE_PARTS = {
    "history": schemas.HISTORY,
    "seen": schemas.LEDGER,
    "last_snapshot": "run_id string, company string, external_id string, title string, location string, "
                     "url string, posted_at string, discovered_at string, source string",
    "applied": "run_id string, started_at timestamp",
}


def initial_state(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    feed = Feed(spark, root)
    return {"history": feed.history_raw, "seen": feed.ledger,
            "last_snapshot": spark.createDataFrame([], STATE_PARTS["last_snapshot"]),
            "applied": spark.createDataFrame([], STATE_PARTS["applied"])}


def last_commit(spark: SparkSession, out: str) -> tuple[int, list[Row]]:
    """Number and valid states of the last commit under ``out``; (0, []) without one."""
    try:
        row = spark.read.schema(COMMITS).parquet(f"{out}/state/commits").orderBy(F.desc("number")).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return 0, []
        raise
    return (row.number, row.states) if row else (0, [])


def stored_state(spark: SparkSession, root: str, out: str, states: list[Row]) -> dict[str, DataFrame]:
    """The newest of some committed states, or the stored history and ledger."""
    if not states:
        return initial_state(spark, root)
    return {name: spark.read.schema(ddl).parquet(f"{out}/state/{states[-1].version}/{name}")
            for name, ddl in STATE_PARTS.items()}


def committed_state(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """The last committed state under ``out``, or the stored history and ledger."""
    return stored_state(spark, root, out, last_commit(spark, out)[1])


def advance(spark: SparkSession, root: str, current: dict[str, DataFrame], landed: dict[str, DataFrame],
            apply: DataFrame, with_history: bool = True) -> dict[str, DataFrame]:
    """The state after applying the runs ``apply`` (run table rows, all later than
    every applied run) to ``current``, from the landed rows of those runs.  Without
    ``with_history`` the history part is left empty (the active-set job needs only
    the seen keys and the last snapshot)."""
    runs = tables.read_runs(spark, root)
    last = current["last_snapshot"].select("run_id").distinct()
    ids = apply.select("run_id")
    applied = apply.select("run_id", "started_at")
    replaced = {name: df.join(ids, "run_id", "left_semi") for name, df in landed.items()}
    replaced["scan_runs"] = runs.join(ids.unionByName(last), "run_id", "left_semi")
    replaced["posting_history"] = current["history"]
    replaced["seen_ledger"] = current["seen"]
    feed = Feed(spark, root, replaced, carry_seed=current["last_snapshot"])
    latest = feed.runs.join(ids, "run_id", "left_semi").agg(F.max(F.struct("run_ord", "run_id")).alias("l"))
    snapshot = feed.carry.join(latest, F.col("run_id") == F.col("l.run_id"), "left_semi")
    announced = (feed.new_keys.select(*KEY).unionByName(feed.admitted_smartrecruiters.select(*KEY))
                 .unionByName(feed.admitted_scraped.select(*KEY)))
    hist = (feed.refreshed_history.select(*HISTORY_COLUMNS) if with_history
            else spark.createDataFrame([], STATE_PARTS["history"]))
    return {"history": hist,
            "seen": current["seen"].unionByName(announced),
            "last_snapshot": snapshot.select(*[c.split()[0] for c in STATE_PARTS["last_snapshot"].split(", ")]),
            "applied": current["applied"].unionByName(applied)}


def commit_state(spark: SparkSession, state: dict[str, DataFrame], out: str,
                 after: list[Row] | None = None) -> dict[str, DataFrame]:
    """Write ``state`` to a new folder and commit it as the one that follows the states
    ``after`` (by default, all valid ones); return the written state."""
    number, states = last_commit(spark, out)
    version = uuid.uuid4().hex
    for name, df in state.items():
        df.write.parquet(f"{out}/state/{version}/{name}")
    applied = spark.read.schema(STATE_PARTS["applied"]).parquet(f"{out}/state/{version}/applied")
    last = applied.agg(F.max(F.struct("started_at", "run_id")).alias("last")).first().last
    new = Row(version=version, started_at=last.started_at, run_id=last.run_id)
    states = [*(states if after is None else after), new]
    spark.createDataFrame([(number + 1, states)], COMMITS).coalesce(1).write.mode("append").parquet(f"{out}/state/commits")
    return stored_state(spark, "", out, states)


def pending_runs(spark: SparkSession, root: str, current: dict[str, DataFrame], landed: dict[str, DataFrame],
                 drained: bool, lateness_hours: float = LATENESS_HOURS,
                 reopened: DataFrame | None = None) -> DataFrame:
    """The complete runs after the last applied one, up to the first incomplete run.
    Runs in ``reopened`` were complete before, and stay so."""
    runs = tables.read_runs(spark, root)
    complete = complete_runs(runs, landed, drained, lateness_hours).select("run_id")
    if reopened is not None:
        complete = complete.unionByName(reopened.select("run_id")).distinct()
    marked = (runs.join(current["applied"], "run_id", "left_anti")
              .join(complete.withColumn("ok", F.lit(True)), "run_id", "left")
              .select("run_id", "started_at", F.coalesce("ok", F.lit(False)).alias("ok")))
    first_open = marked.filter(~F.col("ok")).agg(F.min("started_at").alias("open"))
    return (runs.join(marked.filter("ok").crossJoin(first_open)
                      .filter(F.col("open").isNull() | (F.col("started_at") < F.col("open")))
                      .select("run_id"), "run_id", "left_semi"))


def _maintain(spark: SparkSession, root: str, out: str, checkpoint: str, with_history: bool = True,
              lateness_hours: float = LATENESS_HOURS, landings: DataFrame | None = None,
              name: str = "batch") -> dict[str, DataFrame]:
    """Stage ``landings`` (by default, payload and scraped rows) per micro-batch, as
    ``name`` and its number, and apply each run once it is complete; after the drain,
    apply every remaining run.  Rows for applied runs reopen those."""
    staged = f"{out}/staged"

    def step(drained: bool, batch: DataFrame | None = None) -> None:
        states = last_commit(spark, out)[1]
        current = stored_state(spark, root, out, states)
        applied = current["applied"]
        if batch is not None and states:
            first = applied.join(batch, "run_id", "left_semi").agg(
                F.min(F.struct("started_at", "run_id")).alias("run")).first().run
            if first is not None:
                states = [s for s in states if (s.started_at, s.run_id) < (first.started_at, first.run_id)]
                current = stored_state(spark, root, out, states)
        landed = staged_tables(spark, staged)
        apply = pending_runs(spark, root, current, landed, drained, lateness_hours, applied)
        if not apply.isEmpty():
            commit_state(spark, advance(spark, root, current, landed, apply, with_history), out, states)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        stage_batch(batch, f"{name}-{batch_id}", staged)
        step(drained=False, batch=batch)

    landings = landing_stream(spark, root) if landings is None else landings
    query = (landings.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _drain(query)
    step(drained=True)
    return committed_state(spark, root, out)


HISTORY_OUT = ["company", "external_id", "title", "location", "url", "posted_at", "discovered_at", "source",
               "last_seen_at"]


def maintain_history(spark: SparkSession, root: str, out: str | None = None,
                     checkpoint: str | None = None) -> DataFrame:
    """Keep the history current as scans land; the committed history after the drain."""
    out = out or scratch_path(spark, "history-stream")
    state = _maintain(spark, root, out, checkpoint or f"{out}_checkpoint")
    return state["history"].select(*HISTORY_OUT)


def maintain_history_with_late_payloads(spark: SparkSession, root: str, out: str | None = None,
                                        checkpoint: str | None = None) -> DataFrame:
    """Keep the history current as scans land, then merge the rows of ``late_payloads``
    into the runs they belong to; the history equals one built from all rows at once."""
    out = out or scratch_path(spark, "history-stream")
    checkpoint = checkpoint or f"{out}_checkpoint"
    maintain_history(spark, root, out, checkpoint)
    state = _maintain(spark, root, out, f"{checkpoint}_late", landings=late_payload_stream(spark, root), name="late")
    return state["history"].select(*HISTORY_OUT)


SNAPSHOT_OUT = ["company", "external_id", "title", "location", "url", "posted_at", "discovered_at", "source"]


def active_set(spark: SparkSession, root: str, snapshot: DataFrame) -> DataFrame:
    """The last applied run's API snapshot without stale rows (prune rule at that
    run's clock and age limit)."""
    runs = tables.read_runs(spark, root).select(
        "run_id", F.unix_millis("started_at").alias("clock_ms"), "max_age_days")
    rows = snapshot.join(runs, "run_id")
    d = F.coalesce(F.nullif(F.col("posted_at"), F.lit("")), F.col("discovered_at"))
    t = instant_millis(d)
    days = F.col("max_age_days")
    cutoff = F.col("clock_ms").cast("double") - days * F.lit(86_400_000.0)
    keep = (days == 0) | t.isNull() | (t.cast("double") >= cutoff)
    return rows.filter(keep).select(*SNAPSHOT_OUT)


def maintain_snapshot(spark: SparkSession, root: str, out: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Keep the active posting set current as scans land; the set after the drain."""
    out = out or scratch_path(spark, "snapshot-stream")
    state = _maintain(spark, root, out, checkpoint or f"{out}_checkpoint", with_history=False)
    latest = tables.read_runs(spark, root).agg(F.max(F.struct("started_at", "run_id")).alias("l"))
    snapshot = state["last_snapshot"].join(latest, F.col("run_id") == F.col("l.run_id"), "left_semi")
    return active_set(spark, root, snapshot)


# Reference SQL (DuckDB, tables as views under their names) -----------------------

ACTIVE_SET_SQL = f"""
WITH latest AS (SELECT run_id, epoch_ms(started_at) AS clock, max_age_days AS days FROM scan_runs
                ORDER BY started_at DESC, run_id DESC LIMIT 1)
SELECT c.company, c.external_id, c.title, c.location, c.url, c.posted_at, c.discovered_at, c.source
FROM ({CARRY_SQL}) c JOIN latest USING (run_id)
WHERE latest.days = 0
   OR {sql_instant_millis("coalesce(nullif(c.posted_at, ''), c.discovered_at)")} IS NULL
   OR {sql_instant_millis("coalesce(nullif(c.posted_at, ''), c.discovered_at)")}
      >= latest.clock - latest.days * 86400000
"""
