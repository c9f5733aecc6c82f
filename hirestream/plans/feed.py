"""One feed's tables and the derived DataFrames the jobs share.

A :class:`Feed` is built over a table folder.  Its properties are DataFrame plans.
Intermediates that many jobs branch from (every run's API snapshot, the
SmartRecruiters candidates, the refreshed history) are written once as Parquet
under the checkpoint folder when first asked for, so the branches of one job read
them instead of parsing the payloads again; everything else stays lazy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestream.functions import rules as rulebook
from hirestream.functions.columns import iso_text
from hirestream.operators import adapters, dedup, filters, history, state
from hirestream.schemas import API_SOURCES, KEY
from hirestream.session import materialize, spread_narrow_scan
from hirestream.sources import tables


class Feed:
    """Tables of one job-posting feed under ``root`` and their derived plans."""

    def __init__(self, spark: SparkSession, root: str, replaced: dict[str, DataFrame] | None = None,
                 carry_seed: DataFrame | None = None):
        """``replaced`` substitutes tables by name.  ``carry_seed`` holds the API
        snapshot of the run just before the runs of this feed (snapshot columns with
        run_id and discovered_at), so discovery times carry across the boundary; its
        run must be in the run table."""
        self.spark = spark
        self.root = root
        self.replaced = dict(replaced or {})
        self.carry_seed = carry_seed

    # Stored tables -------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """A stored table, or the DataFrame given in its place (such as the rows a
        stream has landed so far)."""
        if name in self.replaced:
            return self.replaced[name]
        return tables.read_table(self.spark, self.root, name)

    def optional_table(self, name: str) -> DataFrame:
        if name in self.replaced:
            return self.replaced[name]
        return tables.read_optional(self.spark, self.root, name)

    @cached_property
    def payloads(self) -> DataFrame:
        return self.table("payloads")

    @cached_property
    def scraped(self) -> DataFrame:
        return self.optional_table("scraped_rows")

    @cached_property
    def watchlist(self) -> DataFrame:
        return self.table("watchlist")

    @cached_property
    def terms(self) -> DataFrame:
        return self.table("filter_terms")

    @cached_property
    def runs_raw(self) -> DataFrame:
        return self.table("scan_runs")

    @cached_property
    def runs(self) -> DataFrame:
        """Runs with run_ord, clock_ms and clock text."""
        return tables.runs_in_order(self.runs_raw)

    @cached_property
    def latest(self):
        """(run_id, clock_ms, max_age_days) of the latest run, or None."""
        return tables.latest_run(self.runs_raw)

    @cached_property
    def latest_clock(self) -> str | None:
        return None if self.latest is None else iso_text(self.latest[1])

    @cached_property
    def ledger_raw(self) -> DataFrame:
        return self.optional_table("seen_ledger")

    @cached_property
    def ledger(self) -> DataFrame:
        """Ledger keys with blank lines removed; repeats kept (fine for semi/anti joins)."""
        return tables.ledger_lines(self.ledger_raw)

    @cached_property
    def history_raw(self) -> DataFrame:
        return self.optional_table("posting_history")

    @cached_property
    def history(self) -> DataFrame:
        """The stored history, one row per key, last stored row winning."""
        return history.latest_stored_rows(self.history_raw)

    # Rules ---------------------------------------------------------------------
    @cached_property
    def rules(self) -> rulebook.RuleSet:
        return rulebook.load_rule_set(self.terms, "default")

    @cached_property
    def scrape_rules(self) -> rulebook.RuleSet:
        return rulebook.load_rule_set(self.terms, "scrape")

    @cached_property
    def history_gate(self) -> rulebook.RuleSet:
        return rulebook.history_gate_rules(self.terms)

    @cached_property
    def snapshot_gate(self) -> rulebook.RuleSet:
        return rulebook.snapshot_gate_rules(self.terms)

    # Raw postings --------------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        return adapters.normalize_payloads(self.payloads)

    @cached_property
    def raw_api(self) -> DataFrame:
        return adapters.normalize_payloads(self.payloads, tuple(API_SOURCES))

    @cached_property
    def raw_smartrecruiters(self) -> DataFrame:
        return adapters.normalize_payloads(self.payloads, ("smartrecruiters",))

    @cached_property
    def errors(self) -> DataFrame:
        """The payloads that yield no postings as their fetch or body failed."""
        return adapters.payload_errors(self.payloads)

    @cached_property
    def smartrecruiters_counts(self) -> DataFrame:
        """The number of postings in each SmartRecruiters payload."""
        return adapters.posting_counts(self.payloads.filter(F.col("ats") == "smartrecruiters"))

    @cached_property
    def raw_scraped(self) -> DataFrame:
        return adapters.normalize_scraped(self.scraped)

    # API scan -------------------------------------------------------------------
    @cached_property
    def api_first(self) -> DataFrame:
        """First row per (run, key) of the filtered API postings."""
        kept = filters.filter_api(self.raw_api, self.rules, self.runs_raw)
        return dedup.dedup_first(kept, ["run_id", *KEY], ["payload_id", "pos"])

    @cached_property
    def carry(self) -> DataFrame:
        """Every run's API snapshot with carried discovery times (carry_discovered)."""
        listed = self.api_first
        if self.carry_seed is not None:
            seed = self.carry_seed.select(
                "run_id", *KEY, F.lit(-1).cast("long").alias("payload_id"), F.lit(-1).alias("pos"),
                "title", "location", "url", "posted_at", "source", F.col("discovered_at").alias("carried_at"))
            listed = (listed.withColumn("carried_at", F.lit(None).cast("string"))
                      .unionByName(seed, allowMissingColumns=True))
        carried = state.carry_discovered(listed, self.runs)
        if self.carry_seed is not None:
            carried = carried.filter(F.col("carried_at").isNull()).drop("carried_at")
        return materialize(carried, "api-snapshots")

    @cached_property
    def new_keys(self) -> DataFrame:
        """company, external_id, run_ord, run_id of keys first listed and never seen."""
        return state.new_keys(self.carry, self.ledger)

    # SmartRecruiters scan ----------------------------------------------------------
    @cached_property
    def smartrecruiters_candidates(self) -> DataFrame:
        kept = filters.filter_strict(self.raw_smartrecruiters, self.rules, self.runs_raw)
        return materialize(kept.join(self.runs.select("run_id", "run_ord", "clock", "clock_ms"), "run_id"),
                           "smartrecruiters-candidates")

    @cached_property
    def admitted_unseen(self) -> DataFrame:
        """SmartRecruiters keys admitted against the ledger alone (admit_unseen)."""
        return state.admit_unseen(self.smartrecruiters_candidates, self.ledger,
                                  ["run_ord", "payload_id", "pos"])

    @cached_property
    def admitted_smartrecruiters(self) -> DataFrame:
        """SmartRecruiters keys admitted by the scan, which also sees the API scan's
        new keys of the same and earlier runs (scan_smartrecruiters)."""
        announced = self.new_keys.select(*KEY, F.col("run_ord").alias("ann_ord"))
        return state.admit_unseen(self.smartrecruiters_candidates, self.ledger,
                                  ["run_ord", "payload_id", "pos"], announced)

    # Scraped rows ------------------------------------------------------------------
    @cached_property
    def scraped_candidates(self) -> DataFrame:
        kept = filters.filter_scraped(self.raw_scraped, self.rules)
        return kept.join(self.runs.select("run_id", "run_ord", "clock", "clock_ms"), "run_id")

    @cached_property
    def admitted_scraped(self) -> DataFrame:
        announced = (self.new_keys.select(*KEY, F.col("run_ord").alias("ann_ord"))
                     .unionByName(self.admitted_smartrecruiters.select(*KEY, F.col("run_ord").alias("ann_ord"))))
        return state.admit_unseen(self.scraped_candidates, self.ledger, ["run_ord", "scrape_id"], announced)

    # Full snapshots and the history ------------------------------------------------
    @cached_property
    def snapshot_rows(self) -> DataFrame:
        """Every run's full snapshot: API rows, admitted SmartRecruiters rows and
        admitted scraped rows, with run_ord and an in-run order (sub, a, b).

        Admitted keys are never in the API snapshot of their run: a listed key is
        in the ledger or was announced at its first listing, which the admission
        drops.  So each key appears once per run.
        """
        cols = ["company", "external_id", "title", "location", "url", "posted_at", "discovered_at", "source"]
        api = self.carry.select(*cols, "run_id", "run_ord", F.lit(0).alias("sub"),
                                F.col("payload_id").alias("a"), F.col("pos").cast("long").alias("b"))
        sr = self.admitted_smartrecruiters.select(
            *[c if c != "source" else F.lit("smartrecruiters").alias("source") for c in cols],
            "run_id", "run_ord", F.lit(1).alias("sub"), F.col("payload_id").alias("a"),
            F.col("pos").cast("long").alias("b"))
        sc = self.admitted_scraped.select(
            *[c if c != "source" else F.lit("playwright").alias("source") for c in cols],
            "run_id", "run_ord", F.lit(2).alias("sub"), F.col("scrape_id").alias("a"),
            F.lit(0).cast("long").alias("b"))
        return api.unionByName(sr).unionByName(sc)

    @cached_property
    def refreshed_history(self) -> DataFrame:
        has_runs = self.latest is not None
        return materialize(history.refresh_history(self.history, self.snapshot_rows, self.history_gate, has_runs),
                           "history")


class LandedFeed(Feed):
    """A feed for jobs that need all of its payloads in several ways: each body is read
    once, and what it held is kept under the checkpoint folder."""

    @cached_property
    def landed(self) -> DataFrame:
        """Every payload with the items and the failure of adapters.with_items; of bodies,
        only those that could not be parsed."""
        read = adapters.with_items(spread_narrow_scan(
            self.payloads.select("payload_id", "run_id", "feed_id", "company", "ats", "body", "error")))
        return materialize(read.withColumn("body", F.when(F.col("failure") == "parse", F.col("body"))), "landed")

    @cached_property
    def raw(self) -> DataFrame:
        return adapters.item_rows(self.landed)

    @cached_property
    def raw_api(self) -> DataFrame:
        return adapters.item_rows(self.landed.filter(F.col("ats").isin(list(API_SOURCES))))

    @cached_property
    def raw_smartrecruiters(self) -> DataFrame:
        return adapters.item_rows(self.landed.filter(F.col("ats") == "smartrecruiters"))

    @cached_property
    def errors(self) -> DataFrame:
        return adapters.error_rows(self.landed)

    @cached_property
    def smartrecruiters_counts(self) -> DataFrame:
        return adapters.count_rows(self.landed.filter(F.col("ats") == "smartrecruiters"))
