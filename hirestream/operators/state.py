"""Operators that carry state across scan runs: snapshots, the seen-key ledger and
the posting history.

Runs are processed as one set, never one after another: a run's order number
(``run_ord``) turns "the previous run", "an earlier run" and "the first run" into
window frames and aggregates over the key.  A key is listed at most once per run,
so every per-key window holds at most one row per run, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirestream.functions.columns import first_non_empty, is_present
from hirestream.schemas import HISTORY_COLUMNS, KEY


def carry_discovered(listed: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run's snapshot with discovery times carried while a key stays listed.

    ``listed`` holds one row per (run_id, key); ``runs`` comes from runs_in_order.
    discovered_at is the clock of the first run of the unbroken streak of
    consecutive runs, ending at this one, that list the key.  Adds run_ord,
    clock, clock_ms and streak (a per-key streak number).  Rows may carry
    ``carried_at``: a discovery time already assigned (rows of an earlier,
    already processed run), used instead of their run's clock.
    """
    rows = listed.join(runs.select("run_id", "run_ord", "clock", "clock_ms"), "run_id")
    by_key = Window.partitionBy(*KEY).orderBy("run_ord")
    rows = rows.withColumn("streak", F.col("run_ord") - F.row_number().over(by_key))
    in_streak = Window.partitionBy(*KEY, "streak")
    start = F.coalesce(F.col("carried_at"), F.col("clock")) if "carried_at" in listed.columns else F.col("clock")
    return rows.withColumn("discovered_at", F.min(F.struct(F.col("run_ord"), start.alias("t"))).over(in_streak)["t"])


def first_listing(snapshots: DataFrame) -> DataFrame:
    """Per key, the run of its first listing: company, external_id, run_ord, run_id."""
    first = F.min(F.struct("run_ord", "run_id")).alias("f")
    return snapshots.groupBy(*KEY).agg(first).select(*KEY, "f.run_ord", "f.run_id")


def new_keys(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keys never seen before: absent from the ledger and from every earlier
    snapshot, reported at their first listing."""
    return first_listing(snapshots).join(ledger.select(*KEY), KEY, "left_anti")


def admit_first(candidates: DataFrame, order: list[str]) -> DataFrame:
    """Per key, the candidate row that comes first by ``order`` (run_ord first)."""
    rest = [c for c in candidates.columns if c not in KEY and c not in order]
    packed = F.min(F.struct(*order, *rest)).alias("_row")
    return candidates.groupBy(*KEY).agg(packed).select(*KEY, *[F.col(f"_row.{c}").alias(c) for c in order + rest])


def drop_announced(rows: DataFrame, announced: DataFrame) -> DataFrame:
    """Drop rows whose key was announced (added to the ledger) in their run or an
    earlier one.  ``announced`` holds company, external_id, ann_ord with one row
    per key or more (the earliest counts)."""
    first = announced.groupBy(*KEY).agg(F.min("ann_ord").alias("ann_ord"))
    return (rows.join(first, KEY, "left")
            .filter(F.col("ann_ord").isNull() | (F.col("ann_ord") > F.col("run_ord")))
            .drop("ann_ord"))


def admit_unseen(candidates: DataFrame, ledger: DataFrame, order: list[str],
                 announced: DataFrame | None = None) -> DataFrame:
    """Admit each unseen key once, at the first run where a candidate survives.

    A candidate is dropped when its key is in the ledger or was announced in its
    run or before; admitting a key announces it for all later runs, so the first
    surviving candidate by ``order`` is the only admission.  discovered_at is the
    admitting run's clock.
    """
    rows = candidates.join(ledger.select(*KEY), KEY, "left_anti")
    if announced is not None:
        rows = drop_announced(rows, announced)
    return admit_first(rows, order).withColumn("discovered_at", F.col("clock"))


def merge_history(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert one snapshot into the history, field by field, with an action column.

    Only old: kept unchanged ('keep').  Only new: inserted with last_seen_at =
    discovered_at ('insert').  Both ('update'): title, location, url, posted_at
    take the new value when non-empty; last_seen_at is the first non-empty of the
    new discovered_at, the old last_seen_at and the old discovered_at; the rest
    stays old.
    """
    o = old.select(*KEY, *[F.col(c).alias(f"o_{c}") for c in HISTORY_COLUMNS if c not in KEY],
                   F.lit(True).alias("o_here"))
    n = new.select(*KEY, *[F.col(c).alias(f"n_{c}") for c in
                           ["title", "location", "url", "posted_at", "discovered_at", "source"]],
                   F.lit(True).alias("n_here"))
    j = o.join(n, KEY, "full_outer")
    both = F.col("o_here") & F.col("n_here")
    only_new = F.col("o_here").isNull()

    def field(c: str) -> Column:
        changed = F.when(is_present(f"n_{c}"), F.col(f"n_{c}")).otherwise(F.col(f"o_{c}"))
        return F.when(only_new, F.col(f"n_{c}")).when(both, changed).otherwise(F.col(f"o_{c}")).alias(c)

    def kept(c: str) -> Column:
        return F.when(only_new, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c)

    last_seen = (F.when(only_new, F.col("n_discovered_at"))
                 .when(both, first_non_empty("n_discovered_at", "o_last_seen_at", "o_discovered_at"))
                 .otherwise(F.col("o_last_seen_at")).alias("last_seen_at"))
    action = F.when(only_new, F.lit("insert")).when(both, F.lit("update")).otherwise(F.lit("keep"))
    return j.select(*KEY, field("title"), field("location"), field("url"), field("posted_at"),
                    kept("discovered_at"), kept("source"), last_seen, action.alias("action"))


def fold_observations(observations: DataFrame, order: str = "run_ord") -> DataFrame:
    """One row per key, equal to upserting the observations one after another into
    an empty history.

    source and discovered_at come from the first observation; each changing field
    is its latest non-empty value, else the first observation's value;
    last_seen_at is the latest non-empty discovered_at.  A plain aggregate, so it
    combines map-side and does not depend on partitioning.
    """
    o = F.col(order)
    first = F.min(F.struct(o, "source", "discovered_at", "title", "location", "url", "posted_at")).alias("first")
    aggs = [first]
    for c in ["title", "location", "url", "posted_at", "discovered_at"]:
        aggs.append(F.max_by(F.col(c), F.when(is_present(c), o)).alias(f"last_{c}"))
    g = observations.groupBy(*KEY).agg(*aggs)
    out = g.select(
        *KEY,
        *[F.when(F.col(f"last_{c}").isNotNull(), F.col(f"last_{c}")).otherwise(F.col(f"first.{c}")).alias(c)
          for c in ["title", "location", "url", "posted_at"]],
        F.col("first.discovered_at").alias("discovered_at"),
        F.col("first.source").alias("source"),
        F.col("last_discovered_at").alias("last_seen_at"))
    return out


def append_distinct(existing: DataFrame, added: DataFrame, order: list[str]) -> DataFrame:
    """Existing rows plus added rows of keys not among them; the first added row
    per key (by ``order``) wins.  Adds ``origin``."""
    cols = ["title", "location", "url", "posted_at", "discovered_at", "source"]
    first_added = admit_first(added.select(*KEY, *order, *cols), order)
    new_rows = first_added.join(existing.select(*KEY), KEY, "left_anti")
    return (existing.select(*KEY, *cols, F.lit("existing").alias("origin"))
            .unionByName(new_rows.select(*KEY, *cols, F.lit("added").alias("origin"))))


def extend_ledger(ledger: DataFrame, announced: DataFrame) -> DataFrame:
    """Every distinct key of the ledger and of the announcements; added_run is null
    for keys already in the ledger, else the earliest announcing run.

    ``announced`` holds company, external_id, run_ord, run_id.  A single
    aggregate: ledger rows rank before announcements.
    """
    old = ledger.select(*KEY, F.lit(0).alias("_from"), F.lit(None).cast("int").alias("run_ord"),
                        F.lit(None).cast("string").alias("run_id"))
    add = announced.select(*KEY, F.lit(1).alias("_from"), "run_ord", "run_id")
    best = F.min(F.struct("_from", "run_ord", "run_id")).alias("b")
    return old.unionByName(add).groupBy(*KEY).agg(best).select(*KEY, F.col("b.run_id").alias("added_run"))


def multiset_changes(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose number of copies differs between two tables (nulls equal).

    One aggregate over the union instead of two except-all passes: side is
    'added' when new holds more copies, 'removed' when old does; n is the
    difference.
    """
    tagged = (old.select(*columns, F.lit(-1).alias("_d"))
              .unionByName(new.select(*columns, F.lit(1).alias("_d"))))
    diff = tagged.groupBy(*columns).agg(F.sum("_d").alias("_d")).filter(F.col("_d") != 0)
    return diff.select(F.when(F.col("_d") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("side"),
                       F.abs("_d").cast("long").alias("n"), *columns)
