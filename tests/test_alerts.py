"""Alerts for saved searches.  Companies, titles and searches are made up for the tests."""

from __future__ import annotations

import json
import tempfile

from hirestream import schemas
from hirestream.streaming import alerts

SEARCHES = ["engineer", "Remote", "acme", "eng", "r", "", None, "acme engineer", "é", "100%", "engineer"]


def payloads(spark, portion):
    rows = [{"payload_id": i, "run_id": f"run{i}", "company": company, "ats": "greenhouse", "body": json.dumps({"jobs": [
        {"id": key, "title": title, "location": {"name": location}, "absolute_url": f"https://jobs.example/{key}"}
        for key, title, location in jobs]})} for i, company, jobs in portion]
    return spark.createDataFrame([], schemas.PAYLOADS).unionByName(
        spark.createDataFrame(rows, "payload_id long, run_id string, company string, ats string, body string"),
        allowMissingColumns=True).select(*[c.split()[0] for c in schemas.PAYLOADS.split(", ")])


LANDINGS = [
    [(1, "Acme", [("1", "Engineer", "Remote"), ("2", "Chef", "Liège"), ("1", "Baker", "")])],
    [(2, "Acme", [("1", "Remote chef", "Paris"), ("3", "Senior ENGINEER", "")]), (3, "Bolt", [("1", "100% fun", "Remote")])],
    [(4, "Bolt", [("1", "Engineer", "Paris"), ("9", "Engineer", "Remote")]), (5, "Acme", [])],
]


def expected():
    seen, out = {("Bolt", "9")}, set()
    for i, company, jobs in [payload for portion in LANDINGS for payload in portion]:
        for key, title, location in jobs:
            if (company, key) not in seen:
                seen.add((company, key))
                out |= {(search, company, key, f"run{i}", title) for search in SEARCHES
                        if search and any(search.lower() in x.lower() for x in (company, title, location))}
    return sorted(out)


def alerted(spark, landed, out, searches=SEARCHES):
    found = alerts.alert_searches(
        spark, spark.readStream.schema(schemas.PAYLOADS).parquet(landed),
        spark.createDataFrame([(x,) for x in searches], "search string"),
        spark.createDataFrame([("Bolt", "9")], schemas.LEDGER), out)
    assert found.columns == ["search", *alerts.POSTING]
    return sorted((r.search, r.company, r.external_id, r.run_id, r.title) for r in found.collect())


def test_alerts_are_the_same_for_one_portion_and_many(spark):
    landed, out, once = (tempfile.mkdtemp(prefix="alerts-") for _ in range(3))
    for portion in LANDINGS:
        payloads(spark, portion).coalesce(1).write.mode("append").parquet(landed)
        alerted(spark, landed, out)
    assert alerted(spark, landed, out) == alerted(spark, landed, once) == expected()


def test_a_stop_between_postings_and_alerts_loses_and_repeats_nothing(spark, monkeypatch):
    landed, out = (tempfile.mkdtemp(prefix="alerts-") for _ in range(2))
    payloads(spark, LANDINGS[0]).write.mode("append").parquet(landed)
    alerted(spark, landed, out)
    for portion in LANDINGS[1:]:
        payloads(spark, portion).write.mode("append").parquet(landed)

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(alerts, "matching_searches", stopped)
        try:
            alerted(spark, landed, out)
        except Exception as error:
            assert "stopped" in str(error)
        else:
            raise AssertionError("the stream went on")
    assert alerted(spark, landed, out) == expected()


def test_without_searches_or_payloads_nobody_is_alerted(spark):
    landed, out, other = (tempfile.mkdtemp(prefix="alerts-") for _ in range(3))
    assert alerted(spark, landed, out) == []
    payloads(spark, LANDINGS[0]).write.mode("append").parquet(landed)
    assert alerted(spark, landed, other, [None, ""]) == []
