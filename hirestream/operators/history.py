"""The history refresh: upsert every run's snapshot in order, cleaning after each merge.

Sequentially, each run merges its snapshot into the history and then the quality
gate removes every failing row; a removed key that is listed again later is
inserted anew.  Here all runs are processed at once with per-key windows:

* Per key, the stored row (step 0) and the key's snapshot rows (step = run order)
  form a sequence of at most one row per run.
* ``G`` is the running fold of title and location over that sequence.  When the
  key's current life started with a row that itself passed the gate, that row's
  title and location are non-empty, so they shadow everything earlier and the
  state's title and location equal ``G``.  Hence "passes after an update" is
  ``U = gate(G)``, and "passes after an insert" is ``I = gate(row)``.
* An insert that passes also passes as an update (``I`` implies ``U``), and a
  failed update cannot be rescued by an insert (``not U`` implies ``not I``).  So
  a row with ``not U`` or ``I`` decides presence on its own (present iff ``I``);
  any other row keeps the previous presence.  Presence is therefore the value of
  the last deciding row: a running ``last(..., ignorenulls)``.
* The key's final life starts at its last absent-to-present step; its fields are
  folded over that life only.

This needs the gate to reject empty titles (it has include terms), which
:func:`hirestream.functions.rules.empty_title_passes_gate` checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hirestream.functions.columns import first_non_empty, is_present
from hirestream.functions.rules import RuleSet, empty_title_passes_gate, gate_reason
from hirestream.schemas import HISTORY_COLUMNS, KEY

CHANGING = ["title", "location", "url", "posted_at"]


def latest_stored_rows(history: DataFrame) -> DataFrame:
    """One row per key of a stored history; the last row in stored order wins.

    Stored order is (part number, file name, row index in the file), read from the
    Parquet scan's metadata, so it does not depend on how files are split into tasks.
    """
    name = F.col("_metadata.file_name")
    part = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long")
    try:
        ordered = history.select(*HISTORY_COLUMNS, F.struct(part.alias("part"), name.alias("name")).alias("_file"),
                                 F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        # Not a file scan (an empty or derived table): rows in one partition keep
        # their order; across partitions the partition order stands in for it.
        ordered = history.select(*HISTORY_COLUMNS, F.lpad(F.spark_partition_id().cast("string"), 10, "0").alias("_file"),
                                 F.monotonically_increasing_id().alias("_row"))
    packed = F.max(F.struct("_file", "_row", *[c for c in HISTORY_COLUMNS if c not in KEY])).alias("r")
    return ordered.groupBy(*KEY).agg(packed).select(
        *[F.col(c) if c in KEY else F.col(f"r.{c}").alias(c) for c in HISTORY_COLUMNS])


def _lives(stored: DataFrame, snapshots: DataFrame, rules: RuleSet) -> DataFrame:
    """Every stored row (step 0) and listing (step run_ord) of each key, with ``present``
    (1 if the key is in the history after that step), ``starts`` (it comes in there) and
    ``life`` (counted from 1 with each start)."""
    if empty_title_passes_gate(rules):
        raise ValueError("the history refresh needs a gate that rejects empty titles")
    init = stored.select(*KEY, *CHANGING, "discovered_at", "source", "last_seen_at",
                         F.lit(0).alias("step"), F.lit(True).alias("is_init"))
    obs = snapshots.select(*KEY, *CHANGING, "discovered_at", "source",
                           F.lit(None).cast("string").alias("last_seen_at"),
                           F.col("run_ord").alias("step"), F.lit(False).alias("is_init"))
    rows = init.unionByName(obs)

    running, ordered = _so_far(), _in_order()

    def folded(c: str):
        return F.coalesce(F.last(F.when(is_present(c), F.col(c)), ignorenulls=True).over(running),
                          F.first(c).over(running))

    passes_update = gate_reason(rules, folded("title"), folded("location")).isNull()
    passes_insert = gate_reason(rules, "title", "location").isNull()
    listed_first_run = F.lead("step").over(ordered) == 1
    init_presence = F.when(listed_first_run, 1).otherwise(passes_insert.cast("int"))
    deciding = (F.when(F.col("is_init"), init_presence)
                .when(~passes_update | passes_insert, passes_insert.cast("int")))
    rows = rows.withColumn("present", F.coalesce(F.last(deciding, ignorenulls=True).over(running), F.lit(0)))
    rows = rows.withColumn("starts", (F.col("present") == 1)
                           & (F.coalesce(F.lag("present").over(ordered), F.lit(0)) == 0))
    return rows.withColumn("life", F.sum(F.col("starts").cast("int")).over(running))


def _in_order():
    """The rows of a key by step.  Windows that share this order share one sort."""
    return Window.partitionBy(*KEY).orderBy("step")


def _so_far():
    return _in_order().rowsBetween(Window.unboundedPreceding, 0)


def history_changes(stored: DataFrame, snapshots: DataFrame, rules: RuleSet) -> DataFrame:
    """What each run changed in the history that refresh_history builds: run_ord, change
    (insert, update, delete) and the row after the run, or before it for a delete.

    Applied in run order, the changes turn ``stored`` into the refreshed history.
    """
    rows = _lives(stored, snapshots, rules)
    starts, discovered = F.col("starts"), F.col("discovered_at")

    def latest(value: Column, where: Column) -> Column:
        """The value, null or not, of the last row so far that ``where`` holds for.  As it
        holds for each start of a life, nothing comes from an earlier life."""
        return F.last(F.when(where, F.struct(value.alias("value"))), ignorenulls=True).over(_so_far())["value"]

    seen = F.when(F.col("is_init"), F.col("last_seen_at")).otherwise(discovered)
    seen_after = latest(F.when(starts, first_non_empty(seen, discovered)).otherwise(discovered),
                        starts | is_present(discovered))
    values = {c: latest(F.col(c), starts | is_present(c)) for c in CHANGING}
    values |= {c: latest(F.col(c), starts) for c in ["discovered_at", "source"]}
    values["last_seen_at"] = F.when(starts, seen).otherwise(seen_after)
    fields = [c for c in HISTORY_COLUMNS if c not in KEY]
    row = F.struct(*[values[c].alias(c) for c in fields])
    states = (rows.withColumn("after", F.when(F.col("present") == 1, row))
              .withColumn("before", F.lag("after").over(_in_order())))
    # Stored rows that fail the gate go with the first run, listed there or not.
    change = (F.when(F.col("is_init"), F.when(F.col("present") == 0, "delete"))
              .when(F.col("before").isNull() & F.col("after").isNotNull(), "insert")
              .when(F.col("before").isNotNull() & F.col("after").isNull(), "delete")
              .when(~F.col("before").eqNullSafe(F.col("after")), "update"))
    shown = F.when(F.col("is_init"), F.struct(*fields)).otherwise(F.coalesce("after", "before"))
    return (states.select(*KEY, F.greatest("step", F.lit(1)).alias("run_ord"), change.alias("change"), shown.alias("row"))
            .filter("change is not null")
            .select("run_ord", "change", *[F.col(c) if c in KEY else F.col(f"row.{c}") for c in HISTORY_COLUMNS]))


def refresh_history(stored: DataFrame, snapshots: DataFrame, rules: RuleSet,
                    has_runs: bool = True) -> DataFrame:
    """The history after merging every run's snapshot in run order, cleaning after
    each merge.

    ``stored``: one row per key with the nine history columns.  ``snapshots``:
    company, external_id, title, location, url, posted_at, discovered_at, source,
    run_ord; one row per key and run.
    """
    if not has_runs:
        return stored.select(*HISTORY_COLUMNS)
    whole = Window.partitionBy(*KEY)
    rows = _lives(stored, snapshots, rules)
    rows = (rows.withColumn("last_life", F.max("life").over(whole))
            .withColumn("last_present", F.max_by("present", "step").over(whole)))
    final = rows.filter((F.col("last_present") == 1) & (F.col("life") == F.col("last_life")))

    start = F.min(F.struct(F.col("step"), "is_init", "discovered_at", "source", "last_seen_at",
                           *CHANGING)).alias("s")
    aggs = [start, F.max((~F.col("starts")).cast("int")).alias("has_after"),
            F.max_by("discovered_at", F.when(~F.col("starts") & is_present("discovered_at"),
                                             F.col("step"))).alias("seen_after")]
    for c in CHANGING:
        aggs.append(F.max_by(c, F.when(is_present(c), F.col("step"))).alias(f"last_{c}"))
    g = final.groupBy(*KEY).agg(*aggs)
    start_seen = F.when(F.col("s.is_init"), F.col("s.last_seen_at")).otherwise(F.col("s.discovered_at"))
    last_seen = F.when(F.col("has_after") == 1,
                       F.coalesce(F.col("seen_after"), first_non_empty(start_seen, F.col("s.discovered_at"))))
    last_seen = last_seen.otherwise(start_seen)
    out = {c: F.coalesce(F.col(f"last_{c}"), F.col(f"s.{c}")) for c in CHANGING}
    out["discovered_at"] = F.col("s.discovered_at")
    out["source"] = F.col("s.source")
    out["last_seen_at"] = last_seen
    return g.select(*KEY, *[out[c].alias(c) for c in HISTORY_COLUMNS if c not in KEY]).select(*HISTORY_COLUMNS)
