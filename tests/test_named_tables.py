"""Loads into named tables, evaluation of exports and tickets written by a model. All content is made up for the tests."""

import datetime as dt
import glob
import json
import os
import uuid

import pytest

from ticketflow.operators import exports, table_load
from ticketflow.plans import synth_jobs
from ticketflow.schemas import WAREHOUSE_BYTE_WIDTHS, WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA
from ticketflow.sinks.warehouse import CatalogTable

T0 = dt.datetime(2025, 3, 1)


def body(**changes):
    values = {n: {"double": 0.25, "timestamp_ntz": "2025-03-01T10:00:00"}.get(t.simpleString(), f"a {n}"[:20]) for n, t in WAREHOUSE_COLUMNS}
    return json.dumps(dict(reversed(list((values | changes).items()))))


def objects(spark, *bodies, day=0):
    rows = [(f"tickets/{i}.json", T0 + dt.timedelta(days=day), len(b), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "object_key string, modified_at timestamp, size_bytes long, body string")


@pytest.fixture()
def target(spark, scratch):
    table = CatalogTable(spark, f"tickets_{uuid.uuid4().hex}", f"{scratch}/table")
    yield table
    spark.sql(f"DROP TABLE IF EXISTS {table.name}")


def test_versions_are_loaded_once_and_by_name(spark, scratch, target):
    wide = "ä" * (WAREHOUSE_BYTE_WIDTHS["product"] // 2 + 1)
    batch = objects(spark, body(), body(product=wide), body(sentiment_score_mixed="n/a", response_text=None), "{broken")
    first = table_load.load_table(batch, target, f"{scratch}/load")
    assert (first.rows_read, first.rows_written, first.rows_quarantined) == (4, 1, 3)
    row = target.read().collect()
    assert len(row) == 1 and row[0].ticket_id == "a ticket_id" and row[0].processed_at == dt.datetime(2025, 3, 1, 10)
    reasons = {r.object_key: r.reasons for r in spark.read.parquet(f"{scratch}/load/refused").collect()}
    assert reasons["tickets/1.json"] == ["product:width"]
    assert reasons["tickets/2.json"] == ["response_text:null", "sentiment_score_mixed:null"] and len(reasons["tickets/3.json"]) == 19
    assert table_load.load_table(batch, target, f"{scratch}/load").status == "empty"
    table_load.load_table(objects(spark, body(subject="again"), day=1), target, f"{scratch}/load")
    assert sorted(r.subject for r in target.read().collect()) == ["a subject", "again"]


@pytest.mark.parametrize("appended", [False, True])
def test_a_stopped_load_is_finished_by_the_next_one(spark, scratch, target, monkeypatch, appended):
    def stop(*args):
        if appended:
            append(*args)
        raise OSError("stopped")

    append = table_load._append
    monkeypatch.setattr(table_load, "_append", stop)
    with pytest.raises(OSError):
        table_load.load_table(objects(spark, body(), body(subject="b")), target, f"{scratch}/load")
    monkeypatch.setattr(table_load, "_append", append)
    assert table_load.load_table(objects(spark, body(), body(subject="b")), target, f"{scratch}/load").status == "empty"
    assert target.read().count() == 2


def tickets(spark):
    reply = "Thank you for the Widget login issue.\n1. Check the API log\u2028\r\n2. Reset the \"cache\" \U0001F600"
    rows = [{"ticket_id": f"t{i}", "product": "Widget", "issue_type": "Login", "response_text": r, "processed_at": T0}
            for i, r in enumerate([reply, None, "Thank you."])]
    return spark.createDataFrame([tuple(r.get(n) for n, _ in WAREHOUSE_COLUMNS) for r in rows], WAREHOUSE_SCHEMA)


def test_exports_keep_every_value(spark, scratch):
    rows = tickets(spark)
    exports.write_export(rows, f"{scratch}/export")
    read = exports.read_processed_jsonl(spark, f"{scratch}/export", WAREHOUSE_SCHEMA)
    assert sorted(map(str, read.collect())) == sorted(map(str, rows.collect()))
    lines = [json.loads(line) for f in glob.glob(f"{scratch}/export/*.json") for line in open(f, encoding="utf-8", newline="\n")]
    assert len(lines) == 3 and all(set(line) == {n for n, _ in WAREHOUSE_COLUMNS} for line in lines)


def test_foreign_exports_blank_lines_and_malformed_ones(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.jsonl", "w") as f:
        f.write(body() + "\n\n  \n" + body(response_text=None) + "\n")
    for _ in range(2):  # a second run replaces the first one's verdicts
        report = exports.evaluate_export(spark, f"{scratch}/in", f"{scratch}/verdicts").collect()
        assert len(report) == 5 and all(r.true_count + r.false_count == 2 for r in report)
    with open(f"{scratch}/in/b.jsonl", "w") as f:
        f.write(body()[:50] + "\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        exports.evaluate_export(spark, f"{scratch}/in", f"{scratch}/verdicts")


def test_an_empty_export_has_no_rates(spark, scratch):
    exports.write_export(tickets(spark).where("false"), f"{scratch}/export")
    report = exports.evaluate_export(spark, f"{scratch}/export", f"{scratch}/verdicts").collect()
    assert [(r.true_count, r.false_count, r.percentage_true) for r in report] == [(0, 0, None)] * 5


class Judge:
    """Approves every reply that is asked about."""

    def invoke(self, prompt, context):
        return json.dumps({"output": dict.fromkeys(["contextual_relevance", "technical_accuracy", "professional_tone", "actionable_guidance"], True)})


def test_an_export_judged_by_a_model(spark, scratch):
    exports.write_export(tickets(spark), f"{scratch}/export")
    report = exports.evaluate_export(spark, f"{scratch}/export", f"{scratch}/verdicts", Judge, base_delay=0.0).collect()
    assert {(r.true_count, r.false_count, r.percentage_true) for r in report} == {(2, 1, 66.67)}


class Writer:
    """Writes a ticket about the product in the prompt; every third answer is cut short."""

    def invoke(self, prompt, context):
        if len(prompt) % 3 == 0:
            return '{"output": {"subject": "cut'
        return json.dumps({"output": {"subject": "Help", "description": prompt[-30:], "customer_contact_information": {"full_name": "Ann Example"}}})


def test_tickets_written_by_a_model(spark, data_root, scratch):
    found = synth_jobs.synthesize_tickets_with_model(spark, os.path.join(data_root, "sf0.001"), f"{scratch}/run", client=Writer, n=30,
                                                     base_delay=0.0)
    rows = found.collect()
    failures = spark.read.parquet(f"{scratch}/run/failures").collect()
    assert len(rows) + len(failures) == 30 and rows and failures and {f.stage for f in failures} == {"synthesis"}
    events = {r.key: json.loads(bytes(r.value)) for r in spark.read.parquet(f"{scratch}/run/events").collect()}
    for r in rows:
        assert r.ticket_id[4:12] == r.submitted_at[:10].replace("-", "") and 1000 <= int(r.ticket_id[13:]) <= 9999
        assert events[r.ticket_id]["data"]["customer_contact_information"] == {
            "first_name": None, "last_name": None, "full_name": "Ann Example", "email": None, "company": None}
