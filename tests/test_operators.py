"""Hand-built cases for the adapters, rules, time values, merges and orders.

Provider bodies, titles and URLs below are made up for the tests.
"""

from __future__ import annotations

import datetime
import json
import random

import pytest
from pyspark.sql import functions as F

from hirestream import schemas
from hirestream.functions import columns as C
from hirestream.functions.rules import FieldRule, RuleSet
from hirestream.operators import adapters, filters, state



def payloads(spark, rows):
    """rows: (payload_id, ats, body, error) tuples."""
    full = [(pid, "r1", datetime.datetime(2026, 3, 1), 1, "Acme", ats, "acme", 200, body, err)
            for pid, ats, body, err in rows]
    return spark.createDataFrame(full, schemas.PAYLOADS)


def raw_of(spark, rows):
    got = adapters.normalize_payloads(payloads(spark, rows)).orderBy("payload_id", "pos").collect()
    return [(r.payload_id, r.pos, r.title, r.location, r.url, r.posted_at, r.source, r.external_id) for r in got]


def test_greenhouse_fields_fallbacks_and_dropped_urls(spark):
    body = json.dumps({"jobs": [
        {"id": 0, "title": " Backend Engineer ", "location": {"name": "Remote"}, "absolute_url": "https://x.test/1",
         "first_published": "", "updated_at": "2026-03-01T00:00:00Z"},
        {"id": None, "internal_job_id": 5, "absolute_url": "https://x.test/2"},
        {"id": 7, "absolute_url": ""},
        {},
    ]})
    assert raw_of(spark, [(1, "greenhouse", body, None)]) == [
        (1, 0, " Backend Engineer ", "Remote", "https://x.test/1", "2026-03-01T00:00:00Z", "greenhouse", "0"),
        (1, 1, "", "", "https://x.test/2", None, "greenhouse", "5"),
    ]


def test_bad_bodies_give_no_rows_and_the_right_errors(spark):
    rows = [
        (1, "greenhouse", '{"jobs": {"id": 1}}', None),            # wrong shape: no rows, no error
        (2, "greenhouse", '{"jobs": [{"absolute_url": "u"}, null]}', None),
        (3, "ashby", '{"jobs": [', None),                          # cut off
        (4, "lever", '{"ok": false, "error": "Document not found"}', None),
        (5, "lever", None, "timeout after 15000ms"),
        (6, "smartrecruiters", None, None),
    ]
    assert raw_of(spark, rows) == []
    errors = {r.payload_id: r.kind for r in adapters.payload_errors(payloads(spark, rows)).collect()}
    assert errors == {2: "null_element", 3: "parse", 5: "fetch", 6: "parse"}


def test_lever_epoch_dates_and_ashby_ids(spark):
    lever = json.dumps([{"id": "a", "text": "Platform Engineer", "categories": {"location": "USA"},
                         "hostedUrl": "https://l.test/a", "createdAt": 1781481600123},
                        {"text": "T", "hostedUrl": "https://l.test/b", "createdAt": 0}])
    ashby = json.dumps({"jobs": [{"title": "Data Engineer", "jobUrl": "https://a.test/9", "publishedAt": None,
                                  "updatedAt": "2026-03-02"}]})
    assert raw_of(spark, [(1, "lever", lever, None), (2, "ashby", ashby, None)]) == [
        (1, 0, "Platform Engineer", "USA", "https://l.test/a", "2026-06-15T00:00:00.123Z", "lever", "a"),
        (1, 1, "T", "", "https://l.test/b", None, "lever", "https://l.test/b"),
        (2, 0, "Data Engineer", "", "https://a.test/9", "2026-03-02", "ashby", "https://a.test/9"),
    ]


def test_smartrecruiters_derived_ids_and_locations(spark):
    content = json.dumps({"content": [
        {},
        {"id": "", "uuid": "u-1", "name": "SRE", "location": {"city": "Oakland", "region": "", "country": "us"},
         "applyUrl": "", "postingUrl": "https://s.test/p", "releasedDate": "2026-03-01T00:00:00.000Z"},
        {"name": "Dev", "ref": "https://example.test/jobs/1"},
    ]})
    bare = json.dumps([{"id": "42", "name": "Lead"}])
    assert raw_of(spark, [(1, "smartrecruiters", content, None), (2, "smartrecruiters", bare, None)]) == [
        (1, 0, "", "", "", "", "smartrecruiters", "da39a3ee5e6b"),
        (1, 1, "SRE", "Oakland, us", "https://s.test/p", "2026-03-01T00:00:00.000Z", "smartrecruiters", "u-1"),
        (1, 2, "Dev", "", "https://example.test/jobs/1", "", "smartrecruiters", "58f04d05347f"),
        (2, 0, "Lead", "", "", "", "smartrecruiters", "42"),
    ]


RULES = RuleSet(FieldRule(("Engineer", "RAG", "Senior"), (("Intern", None), ("Manager", None))),
                FieldRule(("Remote", "USA", "United States"), (("India", None), ("Canada", "United States"))))


def _keep(spark, predicate, values, column):
    df = spark.createDataFrame([(v,) for v in values], f"{column} string")
    return sorted((r[0] for r in df.filter(predicate).collect()), key=lambda v: (v is None, v))


def test_terms_are_literal_case_insensitive_substrings(spark):
    titles = ["Storage Specialist", "Internal Tools Engineer", "SENIOR PM", "Senior Manager", "", None,
              "Accountant"]
    assert _keep(spark, filters.title_ok(RULES), titles, "title") == ["SENIOR PM", "Storage Specialist"]


def test_location_profiles_treat_empty_and_blank_differently(spark):
    locs = ["", None, " ", "Remote - India", "Lausanne, USA-ish", "Toronto, Canada", "Canada / United States"]
    assert _keep(spark, filters.location_ok(RULES), locs, "location") == [
        "", "Canada / United States", "Lausanne, USA-ish", None]
    assert _keep(spark, filters.strict_location_ok(RULES), locs, "location") == [
        "Canada / United States", "Lausanne, USA-ish"]


@pytest.mark.parametrize("text,expected", [
    ("2026-03-01T10:00:00-04:00", "2026-03-01T14:00:00.000Z"),
    ("2026-03-01", "2026-03-01T00:00:00.000Z"),
    ("2026-03-01T12:30", "2026-03-01T12:30:00.000Z"),
    ("2026-03-01T12:30:05.123456789Z", "2026-03-01T12:30:05.123Z"),
    ("2026-02-30", None), ("12:30:00", None), ("n/a", None), ("", None), ("Invalid Date", None),
    ("2026-03-01T24:00:00Z", None), (None, None),
])
def test_instant_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(C.iso_from_millis(C.instant_millis("t"))).first()[0]
    assert got == expected


def test_stable_id_and_run_ids(spark):
    df = spark.createDataFrame([("https://example.test/jobs/1", 1781481600123)], "u string, ms long")
    row = df.select(C.stable_id("u"), C.run_id_from_iso(C.iso_from_millis("ms"))).first()
    assert tuple(row) == ("58f04d05347f", "2026-06-15T00-00-00-123Z")


def test_age_limit_boundaries(spark):
    clock = 1704844800000  # 2024-01-10T00:00:00Z
    rows = [("2024-01-07T00:00:00.000Z",), ("2024-01-06T23:59:59.999Z",), ("2024-01-06T20:00:00-04:00",),
            ("2030-01-01",), ("n/a",)]
    df = spark.createDataFrame(rows, "posted_at string")
    kept = [r[0] for r in df.filter(filters.age_ok("posted_at", F.lit(clock), F.lit(3.0))).collect()]
    assert kept == ["2024-01-07T00:00:00.000Z", "2024-01-06T20:00:00-04:00", "2030-01-01", "n/a"]


HIST = "company string, external_id string, title string, location string, url string, posted_at string, " \
       "discovered_at string, source string, last_seen_at string"
SNAP = "company string, external_id string, title string, location string, url string, posted_at string, " \
       "discovered_at string, source string"


def test_merge_updates_field_by_field(spark):
    old = spark.createDataFrame([("A", "1", "Old", "", "u", "p", "d0", "lever", None),
                                 ("A", "2", "Keep", "Remote", "u2", "p2", "d0", "lever", "s0")], HIST)
    new = spark.createDataFrame([("A", "1", "", "Remote", None, "p9", "d5", "ashby"),
                                 ("B", "3", "New", "USA", "u3", None, "d5", "ashby")], SNAP)
    got = {(r.company, r.external_id): r.asDict() for r in state.merge_history(old, new).collect()}
    assert got["A", "1"] == dict(company="A", external_id="1", title="Old", location="Remote", url="u",
                                 posted_at="p9", discovered_at="d0", source="lever", last_seen_at="d5",
                                 action="update")
    assert got["A", "2"]["action"] == "keep" and got["A", "2"]["last_seen_at"] == "s0"
    assert got["B", "3"]["last_seen_at"] == "d5" and got["B", "3"]["action"] == "insert"


def _random_observations(seed: int, runs: int = 6):
    rnd = random.Random(seed)
    values = [None, "", "a", "b", " "]
    rows = []
    for run in range(1, runs + 1):
        for key in range(4):
            if rnd.random() < 0.6:
                rows.append(("C", str(key), rnd.choice(values), rnd.choice(values), rnd.choice(values),
                             rnd.choice(values), rnd.choice(["", f"d{run}"]), rnd.choice(["lever", "ashby"]), run))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_fold_equals_merging_run_after_run(spark, seed):
    rows = _random_observations(seed)
    obs = spark.createDataFrame(rows, SNAP + ", run_ord int")
    folded = sorted(tuple(r) for r in state.fold_observations(obs).select(
        "company", "external_id", "title", "location", "url", "posted_at", "discovered_at", "source",
        "last_seen_at").collect())
    history = spark.createDataFrame([], HIST)
    for run in sorted({r[-1] for r in rows}):
        new = obs.filter(F.col("run_ord") == run).drop("run_ord")
        history = state.merge_history(history, new).drop("action")
        history = spark.createDataFrame(history.collect(), HIST)
    merged = sorted(tuple(r) for r in history.select(
        "company", "external_id", "title", "location", "url", "posted_at", "discovered_at", "source",
        "last_seen_at").collect())
    assert folded == merged


def test_multiset_changes_count_copies(spark):
    a = spark.createDataFrame([("x", None), ("x", None), ("y", "1")], "k string, v string")
    b = spark.createDataFrame([("x", None), ("z", "2"), ("z", "2")], "k string, v string")
    got = sorted(tuple(r) for r in state.multiset_changes(a, b, ["k", "v"]).collect())
    assert got == [("added", 2, "z", "2"), ("removed", 1, "x", None), ("removed", 1, "y", "1")]


def test_an_odd_element_costs_only_itself(spark):
    """Made-up bodies with a text among the postings and an impossible time."""
    bodies = [(1, "greenhouse", '{"jobs": ["odd", {"id": 7, "title": "A", "absolute_url": "u"}]}'),
              (2, "ashby", '{"jobs": [5, {"id": "7", "title": "A", "jobUrl": "u"}]}'),
              (3, "lever", '["odd", {"id": "7", "text": "A", "hostedUrl": "u", "createdAt": 9000000000000000000}]')]
    payloads = spark.createDataFrame([(i, "r", "c", ats, body, None) for i, ats, body in bodies],
                                     "payload_id long, run_id string, company string, ats string, body string, error string")
    rows = adapters.normalize_payloads(payloads).orderBy("payload_id").collect()
    assert [(r.payload_id, r.pos, r.title, r.external_id) for r in rows] == [(i, 1, "A", "7") for i in (1, 2, 3)]
    assert rows[2].posted_at is None


def test_a_date_with_a_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2026-03-01\n",), ("2026-03-01",)], "t string").select(C.instant_millis(F.col("t")).alias("ms"))
    assert [r.ms is None for r in rows.collect()] == [True, False]


def test_elements_that_are_no_objects_and_bodies_that_are_no_json(spark):
    good = '{"absolute_url": "https://x.test/1", "id": 1, "id": 2}'
    bodies = [f'{{"jobs": [{good}, "", 5, {{"absolute_url": "https://x.test/2", "location": "Oslo"}}]}}',
              f'{{"jobs": [{good}, null]}}', f'{{"jobs": [{good}]}} more', "{'jobs': []}", "5", "", '{"jobs": {"a": 1}}']
    rows = [(i, "greenhouse", body, None) for i, body in enumerate(bodies)]
    assert [(r[0], r[1], r[7]) for r in raw_of(spark, rows)] == [(0, 0, "2"), (0, 3, "https://x.test/2")]
    errors = {r.payload_id: r.kind for r in adapters.payload_errors(payloads(spark, rows)).collect()}
    assert errors == {1: "null_element", 2: "parse", 3: "parse", 5: "parse"}


@pytest.mark.parametrize("text, expected", [
    ("Posted 1 day ago", "1970-01-01T00:00:00.000Z"), (" TODAY ", "1970-01-02T00:00:00.000Z"),
    ("1000000000000 days ago", "1000000000000 days ago"), ("2000000000 days ago", "2000000000 days ago"),
    ("2026-03-01", "2026-03-01"), (None, ""), ("", "")])
def test_relative_dates(spark, text, expected):
    row = spark.createDataFrame([(text, 86_400_000)], "t string, clock long")
    assert row.select(C.resolve_relative_date("t", "clock")).first()[0] == expected


def test_terms_with_marks_of_patterns_stay_literal(spark):
    row = spark.createDataFrame([("C++ (Remote) \\d [x]",)], "t string")
    hits = [row.select(C.contains_any("t", [term])).first()[0]
            for term in ["c++", "(REMOTE)", "\\d", "[x]", "", "c.+", "remote$", "\\Q"]]
    assert hits == [True] * 5 + [False] * 3


def test_stored_parts_are_read_in_the_order_of_their_numbers(spark, tmp_path):
    from hirestream.operators import history
    for part, title in [("99999", "old"), ("100000", "new")]:
        row = spark.createDataFrame([("Acme", title, "", "", "", "", "lever", "1", "")], schemas.HISTORY)
        row.coalesce(1).write.parquet(str(tmp_path / part))
        written = next((tmp_path / part).glob("part-*.parquet"))
        (tmp_path / "all").mkdir(exist_ok=True)
        (tmp_path / "all" / f"part-{part}-x.parquet").write_bytes(written.read_bytes())
    assert history.latest_stored_rows(spark.read.parquet(str(tmp_path / "all"))).first().title == "new"
