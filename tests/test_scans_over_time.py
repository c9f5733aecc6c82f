"""Scans call by call, term impact, versions and career pages, against plain Python.

Companies, titles, terms and HTML below are made up for the tests.
"""

from __future__ import annotations

import datetime
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirestream import schemas
from hirestream.operators import snapshots, text_match, versions
from hirestream.operators.page_cards import PageTree, card_details
from hirestream.operators.rule_impact import term_impact
from hirestream.plans import career_scan, scheduled
from hirestream.plans import history as history_plans
from hirestream.plans.feed import Feed
from hirestream.sources import tables

CANDIDATE = ("run_id string, company string, external_id string, part int, a long, b int, title string, "
             "location string, url string, posted_at string, source string")


def scanned_run_by_run(rows, runs, ledger):
    """The scan as a loop: every run against the snapshot before it and the ledger so far."""
    ledger, previous, out = set(ledger), {}, {}
    for run, clock in runs:
        snapshot = {}
        for part in range(3):
            own = sorted(r for r in rows if r[0] == run and r[3] == part)
            seen = set(ledger)
            for r in sorted(own, key=lambda r: (r[4], r[5])):
                key = (r[1], r[2])
                if key in snapshot or part and key in seen:
                    continue
                found = previous.get(key, clock) if part == 0 else clock
                snapshot[key] = (r[6], found, key not in seen)
                ledger.add(key)
        out |= {(run, *key): value for key, value in snapshot.items()}
        previous = {key: value[1] for key, value in snapshot.items()}
    return out


@pytest.mark.parametrize("seed", range(3))
def test_snapshots_equal_a_loop_over_runs_in_one_portion_or_two(spark, seed):
    rnd = random.Random(seed)
    runs = [(f"r{i}", f"t{i}") for i in range(8)]
    rows = [(f"r{rnd.randrange(8)}", "Acme", str(rnd.randrange(9)), rnd.randrange(3), i, 0, f"title {i}", "", "u", None, "s")
            for i in range(90)]
    ledger = [("Acme", "1"), ("Acme", "2"), ("Other", "3")]
    want = scanned_run_by_run(rows, runs, ledger)

    def scan(part, known, previous=None):
        order = spark.createDataFrame([(r, i + 1, t) for i, (r, t) in enumerate(runs) if i in part],
                                      "run_id string, run_ord int, clock string")
        keys = spark.createDataFrame([*known], "company string, external_id string")
        found = snapshots.scan_snapshots(spark.createDataFrame(rows, CANDIDATE), order, keys, previous)
        return {(r.run_id, r.company, r.external_id): (r.title, r.discovered_at, r.is_new) for r in found.collect()}

    assert scan(range(8), ledger) == want
    first = scan(range(5), ledger)
    left = spark.createDataFrame([(k[1], k[2], v[1]) for k, v in first.items() if k[0] == "r4"],
                                 "company string, external_id string, discovered_at string")
    known = {*ledger, *(k[1:] for k in first)}
    assert first | scan(range(5, 8), known, left) == want


def test_calls_for_one_run_equal_a_call_for_all_and_repeat_nothing(spark, folders):
    feed = Feed(spark, folders["sf0.01"])
    busiest = [r.run_id for r in feed.payloads.groupBy("run_id").count().orderBy(F.desc("count"), "run_id").limit(3).collect()]
    runs = tables.runs_in_order(feed.runs_raw.filter(F.col("run_id").isin(busiest)))
    landings = scheduled.Landings(feed.payloads, feed.scraped)

    def rows(out):
        return Counter(map(tuple, scheduled.snapshots_of(spark, out).collect()))

    at_once, one_by_one = tempfile.mkdtemp(prefix="scan-") + "/a", tempfile.mkdtemp(prefix="scan-") + "/b"
    assert len(scheduled.scan_call(feed, landings, runs, at_once, 10)) == 3
    assert sorted(busiest) == [scheduled.scan_call(feed, landings, runs, one_by_one)[0] for _ in busiest]
    assert rows(at_once) == rows(one_by_one) != Counter()
    assert scheduled.scan_call(feed, landings, runs, one_by_one) == []
    assert rows(at_once) == rows(one_by_one)
    raw = spark.read.parquet(f"{one_by_one}/audit/raw")
    assert {r.run_id for r in raw.select("run_id").distinct().collect()} <= set(busiest)


def test_a_call_that_stopped_midway_is_replaced(spark, folders):
    feed = Feed(spark, folders["sf0.001"])
    busiest = feed.payloads.groupBy("run_id").count().orderBy(F.desc("count"), "run_id").first().run_id
    runs = tables.runs_in_order(feed.runs_raw.filter(F.col("run_id") == busiest))
    whole, stopped = tempfile.mkdtemp(prefix="scan-") + "/a", tempfile.mkdtemp(prefix="scan-") + "/b"
    landings = scheduled.Landings(feed.payloads)
    scheduled.scan_call(feed, landings, runs, whole)
    # What a call leaves that wrote its ledger but not that it had finished.
    spark.read.parquet(f"{whole}/ledger").write.partitionBy("run_id").parquet(f"{stopped}/ledger")
    assert scheduled.scan_call(feed, landings, runs, stopped) == [busiest]
    assert Counter(map(tuple, scheduled.snapshots_of(spark, whole).collect())) == Counter(
        map(tuple, scheduled.snapshots_of(spark, stopped).collect()))


def test_terms_are_found_in_texts_like_by_searching_each(spark):
    rnd = random.Random(5)
    texts = {"".join(rnd.choices("abé .*", k=rnd.randrange(0, 14))) for _ in range(200)}
    terms = {"".join(rnd.choices("abé .*", k=rnd.randrange(0, 6))) for _ in range(60)} | {"", "zzz"}
    found = text_match.matching_terms(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"),
                                      spark.createDataFrame([(t,) for t in [*terms, None]], "term string"))
    assert Counter(map(tuple, found.collect())) == Counter((t, s) for t in texts for s in terms if s in t)


@pytest.mark.parametrize("seed", range(6))
def test_term_impact_equals_removing_each_term(spark, seed):
    rnd = random.Random(seed)
    rules = [(i, field, polarity, rnd.choice(["a", "B", "ab", "c ", "bc"]), rnd.choice([None, None, "cc"]))
             for i, (field, polarity) in enumerate(
                 (f, p) for f in ["title", "location"] for p in ["positive", "negative"] for _ in range(rnd.randrange(4)))]
    texts = [None, "", " ", "ab", "Abc", "C b", "bcc", "c a", "B"]
    rows = [(rnd.choice(texts), rnd.choice(texts)) for _ in range(80)]

    def hit(text, rule):
        low = (text or "").lower()
        return rule[3].lower() in low and not (rule[2] == "negative" and rule[4] and rule[4] in low)

    def passes(row, rules):
        for field, text in zip(["title", "location"], row, strict=True):
            wanted = [r for r in rules if r[1] == field and r[2] == "positive"]
            if field == "location" and not text:
                continue
            if any(hit(text, r) for r in rules if r[1] == field and r[2] == "negative"):
                return False
            if wanted and (not text or not any(hit(text, r) for r in wanted)):
                return False
        return True

    want = Counter((r[0], sum(r[3].lower() in (row[r[1] == "location"] or "").lower() for row in rows),
                    sum(passes(row, rules) != passes(row, [x for x in rules if x is not r]) for row in rows)) for r in rules)
    found = term_impact(spark.createDataFrame(rows, "title string, location string"), spark.createDataFrame(
        rules, "term_id long, field string, polarity string, term string, unless_term string"))
    assert Counter((r.term_id, r.hits, r.decisive) for r in found.collect()) == want


def test_versions_cover_every_listing_once(spark):
    rnd = random.Random(2)
    start = datetime.datetime(2026, 3, 1)
    runs = spark.createDataFrame([(i, start + datetime.timedelta(hours=2 * i)) for i in range(1, 13)],
                                 "run_ord int, started_at timestamp")
    listed = [(key, "1", run, rnd.choice(["a", "b", None]), "", "u", None)
              for key in ["Acme", "Zeta"] for run in range(1, 13) if rnd.random() < 0.8]
    frame = spark.createDataFrame(listed, "company string, external_id string, run_ord int, title string, "
                                          "location string, url string, posted_at string")
    found = versions.posting_versions(frame, runs)
    assert found.agg(F.sum("runs")).first()[0] == len(listed)
    at = frame.withColumnsRenamed({"title": "listed_title", "location": "l", "url": "u", "posted_at": "p"}).join(runs, "run_ord")
    same = at.join(found, ["company", "external_id"]).filter(versions.valid_at(F.col("started_at")))
    assert same.count() == len(listed) == same.filter(F.col("title").eqNullSafe(F.col("listed_title"))).count()
    gone = found.filter(versions.valid_at(start + datetime.timedelta(hours=1)))
    assert gone.count() == 0


@pytest.mark.parametrize("html, want", [
    ("<li><a href=/jobs/1>Cook</a><span class='job-loc x'> Oslo,\n Norway</span><time>3 days ago</time></li>", ("Oslo, Norway", "3 days ago")),
    ("<table><tr><td><a href=/jobs/1>Cook<td>Oslo<td>today</tr><tr><td>Other<td>Rome</table>", ("Oslo", "today")),
    ("<ul><tr><td><a href=/jobs/1>Cook</a></td><td>Oslo<td>today</tr><tr><td>Baker</td></ul>", ("Oslo", "today")),
    ("<div data-posted=2026-02-25><h3><a href=/jobs/1>Cook</a></h3><p class=location>Oslo</div><div>Rome</div>", ("Oslo", "2026-02-25")),
    ("<li><a href=/jobs/1>Cook<li><a href=/other>Rome</a><time>now</time>", ("", "")),
    ("<a href=/jobs/1>Cook", ("", "")),
    ("<tr><td><a href=/jobs/1>Cook</td><td><b>Os<script>x</script>lo", ("Oslo", "")),
])
def test_card_details(html, want):
    assert card_details(PageTree(html, "/jobs/").anchors[0]) == want


def test_career_pages_admit_each_key_once(spark, folders):
    out = tempfile.mkdtemp(prefix="career-") + "/x"
    first = Counter(map(tuple, career_scan.career_page_scan(spark, folders["sf0.1"], out).collect()))
    assert first and max(Counter((r[0], r[1]) for r in first).values()) == 1
    assert Counter(map(tuple, career_scan.career_page_scan(spark, folders["sf0.1"], out).collect())) == first
    ledger = spark.read.parquet(f"{out}/ledger")
    assert ledger.count() == len(first) == ledger.distinct().count()
    per_run = Counter((r[2], r[0]) for r in first)
    assert max(per_run.values()) <= career_scan.POSTINGS


def test_changes_applied_in_order_give_the_refreshed_history(spark, folders):
    feed = Feed(spark, folders["sf0.01"])
    rows = {(r.company, r.external_id): r[:] for r in feed.history.select(*schemas.HISTORY_COLUMNS).collect()}
    order = {r.run_id: r.run_ord for r in feed.runs.collect()}
    for r in sorted(history_plans.history_changes(spark, folders["sf0.01"]).collect(), key=lambda r: order[r.run_id]):
        key = (r.company, r.external_id)
        assert (key in rows) == (r.change != "insert")
        if r.change == "delete":
            del rows[key]
        else:
            rows[key] = tuple(r[c] for c in schemas.HISTORY_COLUMNS)
    want = {(r.company, r.external_id): r[:] for r in feed.refreshed_history.select(*schemas.HISTORY_COLUMNS).collect()}
    assert rows == want
