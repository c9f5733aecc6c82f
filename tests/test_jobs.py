"""Job-level checks: the history refresh against a plain run-by-run fold, stream
restarts, sketch accuracy, digest text, career-page cards and failure modes.

Company names, titles, URLs and HTML below are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirestream import schemas
from hirestream.functions.rules import FieldRule, RuleSet
from hirestream.operators import career_pages, history
from hirestream.plans import analytics
from hirestream.plans.feed import Feed, LandedFeed
from hirestream.sources import tables
from hirestream.streaming import jobs as streams

GATE = RuleSet(FieldRule(("engineer",), (("intern", None),)), FieldRule(("remote",), (("india", None),)))
FIELDS = ["title", "location", "url", "posted_at", "discovered_at", "source", "last_seen_at"]


def python_gate(title, location) -> bool:
    t, loc = (title or "").lower(), (location or "").lower()
    if re.sub(r"[\s ﻿]", "", loc) == "" or "india" in loc or "remote" not in loc:
        return False
    return "intern" not in t and "engineer" in t


def python_refresh(stored: dict, runs: list[dict]) -> dict:
    """Merge each run's snapshot in order, then drop rows failing the gate."""
    hist = {k: dict(v) for k, v in stored.items()}
    for snap in runs:
        for key, new in snap.items():
            if key not in hist:
                hist[key] = dict(new, last_seen_at=new["discovered_at"])
                continue
            old = hist[key]
            for c in ["title", "location", "url", "posted_at"]:
                if new[c] not in (None, ""):
                    old[c] = new[c]
            old["last_seen_at"] = next((v for v in (new["discovered_at"], old["last_seen_at"],
                                                    old["discovered_at"]) if v not in (None, "")), None)
        hist = {k: v for k, v in hist.items() if python_gate(v["title"], v["location"])}
    return hist


@pytest.mark.parametrize("seed", range(4))
def test_history_refresh_equals_run_by_run_fold(spark, seed):
    rnd = random.Random(seed)
    titles = ["Engineer", "Senior Engineer", "", None, "Intern Engineer", "Manager"]
    locations = ["Remote", "Remote US", "", None, "Remote India", " "]
    keys = [("Acme", str(i)) for i in range(6)]
    stored = {}
    for k in keys[:3]:
        stored[k] = dict(title=rnd.choice(titles), location=rnd.choice(locations), url="u", posted_at="p",
                         discovered_at="d0", source="lever", last_seen_at=rnd.choice([None, "", "s0"]))
    runs = []
    for run in range(1, 9):
        snap = {}
        for k in keys:
            if rnd.random() < 0.5:
                snap[k] = dict(title=rnd.choice(titles), location=rnd.choice(locations),
                               url=rnd.choice(["", "u2"]), posted_at=rnd.choice([None, "p2"]),
                               discovered_at=f"d{run}", source="ashby")
        runs.append(snap)
    stored_df = spark.createDataFrame(
        [(k[0], k[1], *[v[c] for c in FIELDS]) for k, v in stored.items()],
        "company string, external_id string, " + ", ".join(f"{c} string" for c in FIELDS))
    snap_rows = [(k[0], k[1], *[v[c] for c in FIELDS[:-1]], run + 1)
                 for run, snap in enumerate(runs) for k, v in snap.items()]
    snaps_df = spark.createDataFrame(
        snap_rows, "company string, external_id string, "
        + ", ".join(f"{c} string" for c in FIELDS[:-1]) + ", run_ord int")
    got = {(r.company, r.external_id): {c: r[c] for c in FIELDS}
           for r in history.refresh_history(stored_df, snaps_df, GATE).collect()}
    assert got == python_refresh(stored, runs)


def test_history_changes_sort_the_rows_of_a_key_once(spark):
    fields = ", ".join(f"{c} string" for c in FIELDS[:-1])
    stored = spark.createDataFrame([("Acme", "1", "Manager", "Remote", "u0", "p0", "d0", "lever", "s0")],
                                   f"company string, external_id string, {fields}, last_seen_at string")
    listed = spark.createDataFrame(
        [("Acme", "1", "Engineer", "Remote", "u2", "p2", "d2", "ashby", 2),
         ("Acme", "1", "Intern Engineer", "Remote", "u3", "p3", "d3", "ashby", 3),
         ("Acme", "1", "Engineer", "Remote", "", None, "", "lever", 4),
         ("Acme", "1", "", None, "u5", "", "d5", "lever", 5)],
        f"company string, external_id string, {fields}, run_ord int")
    changes = history.history_changes(stored, listed, GATE)
    assert changes._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    columns = ["run_ord", "change", "title", "location", "url", "posted_at", "discovered_at", "source", "last_seen_at"]
    # Nothing of an earlier life comes back with a key.
    assert [tuple(r) for r in changes.orderBy("run_ord").select(*columns).collect()] == [
        (1, "delete", "Manager", "Remote", "u0", "p0", "d0", "lever", "s0"),
        (2, "insert", "Engineer", "Remote", "u2", "p2", "d2", "ashby", "d2"),
        (3, "delete", "Engineer", "Remote", "u2", "p2", "d2", "ashby", "d2"),
        (4, "insert", "Engineer", "Remote", "", None, "", "lever", ""),
        (5, "update", "Engineer", "Remote", "u5", None, "", "lever", "d5")]


def test_streams_survive_a_restart_without_doubling(spark, folders):
    root = folders["sf0.001"]
    out = tempfile.mkdtemp(prefix="stream-test-") + "/ingest"
    first = streams.ingest(spark, root, out=out).count()
    again = streams.ingest(spark, root, out=out).count()
    assert first == again > 0
    keys_out = tempfile.mkdtemp(prefix="stream-test-") + "/keys"
    k1 = sorted(map(tuple, streams.announce_new_keys(spark, root, out=keys_out).collect()))
    k2 = sorted(map(tuple, streams.announce_new_keys(spark, root, out=keys_out).collect()))
    assert k1 == k2 and len(set(k1)) == len(k1)


def test_distinct_key_estimates_are_close(spark, folders):
    root = folders["sf0.1"]
    feed = Feed(spark, root)
    exact = {r.day: r.n for r in feed.raw.join(feed.runs.select("run_id", "clock_ms"), "run_id")
             .groupBy(F.to_date(F.timestamp_millis("clock_ms")).alias("day"))
             .agg(F.count_distinct("company", "external_id").alias("n")).collect()}
    approx = {r.day: r.approx_keys for r in analytics.distinct_postings_daily_approx(spark, root).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert approx[day] == n if n < 100 else abs(approx[day] - n) <= 0.03 * n


def test_lag_quantiles_are_observed_values_near_their_rank(spark, folders):
    root = folders["sf0.1"]
    feed = Feed(spark, root)
    new = feed.new_keys.select("run_id", "company", "external_id")
    from hirestream.functions.columns import instant_millis
    lags = (feed.carry.join(new, ["run_id", "company", "external_id"], "left_semi")
            .select("source", ((instant_millis("discovered_at") - instant_millis("posted_at")) / 3.6e6).alias("lag"))
            .filter(F.col("lag").isNotNull()).collect())
    by_source: dict[str, list[float]] = {}
    for r in lags:
        by_source.setdefault(r.source, []).append(r.lag)
    for row in analytics.discovery_lag_quantiles(spark, root).collect():
        values = sorted(by_source[row.source])
        assert row.n == len(values)
        for q, got in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert got in values
            ranks = [i for i, v in enumerate(values) if v == got]
            target = q * (len(values) - 1)
            assert min(abs(i - target) for i in ranks) <= max(1.0, 0.01 * len(values))


SNAPSHOT = "company string, title string, url string, location string, posted_at string, payload_id long, pos int"


def test_career_page_cards():
    html = ("<ul><li class=job><a href='/jobs/1?a=1&amp;b=2'>Backend &amp; Infra <b>Engineer</b></a>"
            "<span class=loc>Remote, USA</span><time>3 days ago</time></li>"
            "<li><a href=https://c.test/jobs/2>Platform\n  Engineer</li>"
            "<script>var s = '<a href=\"/jobs/9\">no</a>';</script>"
            "<li><a href='/about'>About</a></li><li><a href='/jobs/3'>Cut off")
    cards = career_pages.parse_cards(html, "https://c.test/careers")
    assert [(c[0], c[1], c[2]) for c in cards] == [
        (0, "Backend & Infra Engineer", "https://c.test/jobs/1?a=1&b=2"),
        (1, "Platform Engineer", "https://c.test/jobs/2"),
        (2, "Cut off", "https://c.test/jobs/3")]
    assert cards[0][3] == "Remote, USA" and cards[0][4] == "3 days ago"


@pytest.mark.parametrize("html, titles", [
    ("<div><a href='/jobs/1'><h3>Data Engineer</h3> <p>Remote</p></a></div>", ["Data Engineer Remote"]),
    ("<a href='/jobs/1'><ul><li>Day</li> <li>Night</li></ul></a>", ["Day Night"]),
    ("<li><a href='/jobs/1'>Cook<script>var x = 1</script></a></li>", ["Cook"]),
    ("<tr><td><a href='/jobs/1'>Cook<td>Oslo</tr>", ["Cook"]),
    ("<h3><a href='/jobs/1'>Cook</h3><p>Oslo</p>", ["Cook"]),
    ("<li><a href='/jobs/1'>Cook<li><a href='/jobs/2'><b>Baker</li>", ["Cook", "Baker"]),
])
def test_a_title_is_all_text_of_its_anchor(html, titles):
    assert [card[1] for card in career_pages.parse_cards(html, "https://c.test/")] == titles


def test_missing_watchlist_fails_and_corrupt_history_stops_the_job(spark):
    folder = tempfile.mkdtemp(prefix="broken-tables-")
    with pytest.raises(Exception):
        tables.read_watchlist(spark, folder).collect()
    with open(os.path.join(folder, "posting_history.parquet"), "wb") as f:
        f.write(b"not a parquet file")  # a deliberately corrupted store, made up for the test
    with pytest.raises(Exception):
        Feed(spark, folder).history.collect()


def test_fetch_lands_one_row_per_request_with_failures_as_rows(spark, folders):
    from hirestream.operators import feeds
    from hirestream.sources.fetch import fetch_feeds

    def fake_transport(provider, slug):
        # Made-up responses standing in for provider APIs.
        if slug.endswith("0"):
            return None, None, "timeout after 15000ms"
        return 200, '{"jobs": []}' if provider != "lever" else "[]", None

    requests = feeds.build_requests(tables.read_watchlist(spark, folders["sf0.1"]))
    landed = fetch_feeds(requests, "2026-03-01T00-00-00-000Z", fake_transport, concurrency=4).collect()
    want = {(r.feed_id, r.provider): r for r in requests.collect()}
    assert len(landed) == len(want) == len({r.payload_id for r in landed})
    for row in landed:
        req = want[row.feed_id, row.ats]
        if req.error is not None:
            assert row.error == req.error and row.body is None
        elif req.slug.endswith("0"):
            assert row.error == "timeout after 15000ms" and row.http_status is None
        else:
            assert row.http_status == 200 and row.error is None


def test_recorded_responses_land_once_per_request_and_run(spark):
    from datetime import datetime, timedelta

    from hirestream import schemas
    from hirestream.sources.fetch import replay_feeds

    # Made-up feeds and answers.
    requests = spark.createDataFrame(
        [(i, f"Co {i}", "lever", f"co{i}", f"lever:co{i}", None) for i in range(6)]
        + [(6, "Co 6", "lever", "", None, "lever: missing slug")],
        "feed_id long, name string, provider string, slug string, request string, error string")
    responses = spark.createDataFrame(
        [(2, "r1", "lever:co0", 90, 200, "[1]", None), (1, "r1", "lever:co0", 80, 200, "[]", None),
         (3, "r1", "lever:co1", 15001, 200, "[]", None), (4, "r1", "lever:co1", 70, 200, "[]", None),
         (5, "r1", "lever:co2", 60, 404, "gone", None), (6, "r1", "lever:co3", 50, None, None, "connection reset"),
         (7, "r1", "lever:co4", 15000, 200, "[]", None), (8, "r1", "lever:left", 50, 200, "[]", None),
         (9, "r2", "lever:co5", 50, 200, "[]", None)], schemas.FEED_RESPONSES)
    start = datetime(2026, 3, 1)
    runs = spark.createDataFrame([(x, start, start, 3.0, "default") for x in ("r1", "r2", "r3")], schemas.SCAN_RUNS)
    landed = replay_feeds(requests, responses, runs).collect()
    assert len(landed) == 14 == len({row.payload_id for row in landed})
    assert {row.feed_id: (row.http_status, row.body, row.error, row.fetched_at - start) for row in landed if row.run_id == "r1"} == {
        0: (200, "[]", None, timedelta(milliseconds=80)), 1: (None, None, "timeout after 15000ms", timedelta(seconds=15)),
        2: (404, None, "HTTP 404", timedelta(milliseconds=60)), 3: (None, None, "connection reset", timedelta(milliseconds=50)),
        4: (200, "[]", None, timedelta(seconds=15)), 5: (None, None, "no recorded response", timedelta(0)),
        6: (None, None, "lever: missing slug", timedelta(0))}


def test_payloads_read_once_give_the_same_rows(spark):
    bodies = [("greenhouse", '{"jobs": [{"id": 1, "title": "Engineer", "absolute_url": "u"}, {"id": 2}]}', None),
              ("lever", '[{"id": "a", "text": "Engineer", "hostedUrl": "u"}]', None), ("ashby", '{"jobs": [', None),
              ("smartrecruiters", '{"content": [{"id": "b", "name": "Engineer"}]}', None), ("lever", None, None),
              ("smartrecruiters", '{"content": [null]}', None), ("smartrecruiters", None, "HTTP 500"), ("other", "{}", None)]
    payloads = spark.createDataFrame([(i, "r1", None, i, "Acme", ats, "acme", 200, body, error)
                                      for i, (ats, body, error) in enumerate(bodies)], schemas.PAYLOADS)
    plain, landed = (kind(spark, "", {"payloads": payloads}) for kind in (Feed, LandedFeed))
    for name, n in {"raw": 3, "raw_api": 2, "raw_smartrecruiters": 1, "errors": 4, "smartrecruiters_counts": 3}.items():
        want, got = (Counter(map(tuple, getattr(feed, name).collect())) for feed in (plain, landed))
        assert got == want and want.total() == n, name


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_history_state_advanced_in_chunks_equals_the_batch_refresh(spark, folders, scale):
    root = folders[scale]
    out = tempfile.mkdtemp(prefix="state-test-")
    landed = {"payloads": tables.read_table(spark, root, "payloads"),
              "scraped_rows": tables.read_table(spark, root, "scraped_rows")}
    runs = tables.read_runs(spark, root).orderBy("started_at", "run_id").select("run_id", "started_at")
    cut_a, cut_b = [r.started_at for r in runs.collect()][100], [r.started_at for r in runs.collect()][101]
    state = streams.committed_state(spark, root, out)
    for chunk in [runs.filter(F.col("started_at") < cut_a), runs.filter(F.col("started_at") == cut_a),
                  runs.filter(F.col("started_at") >= cut_b)]:
        state = streams.commit_state(spark, streams.advance(spark, root, state, landed, chunk), out)
    want = Feed(spark, root).refreshed_history
    cols = ["company", "external_id", "title", "location", "url", "posted_at", "discovered_at", "source",
            "last_seen_at"]
    assert sorted(map(tuple, state["history"].select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
    latest_run = runs.orderBy(F.col("started_at").desc()).first().run_id
    batch_last = Feed(spark, root).carry.filter(F.col("run_id") == latest_run).select("company", "external_id", "discovered_at")
    assert sorted(map(tuple, state["last_snapshot"].select("company", "external_id", "discovered_at").collect())) == \
        sorted(map(tuple, batch_last.collect()))


def test_snapshot_post_processing_outputs(spark, folders):
    from hirestream.plans import history as history_plans, pipeline
    root = folders["sf0.1"]
    paths = pipeline.refresh_snapshot_outputs(spark, root, tempfile.mkdtemp(prefix="snapshot-outputs-"))
    written = spark.read.parquet(paths["snapshot"]).orderBy("position").collect()
    want = history_plans.refreshed_snapshot(spark, root).orderBy("position").collect()
    assert [tuple(r) for r in written] == [tuple(r) for r in want]
    manifest = spark.read.json(paths["manifest"]).first()
    assert manifest.job_count == len(want)


def test_scraped_json_landing_fails_on_a_bad_line(spark):
    folder = tempfile.mkdtemp(prefix="scraped-json-")
    with open(os.path.join(folder, "rows.json"), "w") as f:
        # Made-up scraped rows; the second line is deliberately broken.
        f.write('{"company": "Acme", "title": "Engineer", "url": "https://a.test/jobs/1"}\n{"company": \n')
    with pytest.raises(Exception):
        tables.read_scraped_json(spark, folder).collect()


def test_late_rows_are_merged_into_runs_already_applied(spark, folders):
    root = folders["sf0.01"]
    out = tempfile.mkdtemp(prefix="late-test-") + "/history"

    def rows(df):
        return sorted(map(tuple, df.select(*streams.HISTORY_OUT).collect()), key=str)

    in_time = rows(streams.maintain_history(spark, root, out))
    late = spark.read.schema(schemas.PAYLOADS).parquet(tables.table_path(root, "late_payloads"))
    everything = tables.read_table(spark, root, "payloads").unionByName(late)
    want = rows(Feed(spark, root, {"payloads": everything}).refreshed_history)
    assert in_time != want
    # The second call resumes after the first landing; the third finds nothing new.
    assert rows(streams.maintain_history_with_late_payloads(spark, root, out)) == want
    commits = streams.last_commit(spark, out)
    assert rows(streams.maintain_history_with_late_payloads(spark, root, out)) == want
    assert streams.last_commit(spark, out) == commits


def test_a_state_without_its_commit_is_not_in_force(spark, folders):
    root = folders["sf0.001"]
    out = tempfile.mkdtemp(prefix="commit-test-")
    applied = tables.read_runs(spark, root).select("run_id", "started_at").orderBy("started_at").limit(1)
    state = {**streams.initial_state(spark, root), "applied": applied}
    for name, df in state.items():  # as a job that stops before its commit leaves them
        df.write.parquet(f"{out}/state/stopped/{name}")
    assert streams.last_commit(spark, out) == (0, [])
    assert streams.committed_state(spark, root, out)["applied"].count() == 0
    streams.commit_state(spark, state, out)
    assert streams.committed_state(spark, root, out)["applied"].count() == 1
