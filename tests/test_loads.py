"""Warehouse loads on archive listings built here (bodies made up for the tests)."""

import datetime as dt
import json
import os

import pytest

from ticketflow.operators import loads
from ticketflow.operators.warehouse import NullValuesError
from ticketflow.sinks.outbox import folder_exists
from tests.test_archive import body

T1 = dt.datetime(2025, 5, 1, 10, 0, 0)


def listing(spark, items):
    data = [(key, T1 + dt.timedelta(minutes=m), 1, json.dumps(b)) for key, m, b in items]
    return spark.createDataFrame(data, "object_key string, modified_at timestamp, size_bytes bigint, body string")


def test_strict_load_rejects_nulls_and_keeps_batch_pending(spark, scratch):
    target, bookmark = os.path.join(scratch, "wh"), os.path.join(scratch, "bm")
    bad = listing(spark, [("tickets/2025/05/01/ticket_a.json", 0, body(ticket_id="a")),
                          ("tickets/2025/05/01/ticket_b.json", 0, body(ticket_id="b", customer_email=None))])
    with pytest.raises(NullValuesError) as err:
        loads.strict_load(bad, target, os.path.join(scratch, "st1"), bookmark)
    assert err.value.report["total"] == 1 and err.value.report["columns"]["customer_email"] == 1
    assert not folder_exists(spark, bookmark)
    assert not folder_exists(spark, target)


def test_strict_load_appends_once_and_rerun_loads_nothing(spark, scratch):
    target, bookmark = os.path.join(scratch, "wh"), os.path.join(scratch, "bm")
    good = listing(spark, [("tickets/2025/05/01/ticket_a.json", 0, body(ticket_id="a")),
                           ("tickets/2025/05/01/ticket_a.json", 0, body(ticket_id="a")),
                           ("tickets/2025/05/02/ticket_b.json", 0, body(ticket_id="b"))])
    r1 = loads.strict_load(good, target, os.path.join(scratch, "st1"), bookmark)
    assert (r1.rows_read, r1.rows_written) == (2, 2)
    rewritten = good.unionByName(listing(spark, [("tickets/2025/05/01/ticket_a.json", 5, body(ticket_id="a2"))]))
    r2 = loads.strict_load(rewritten, target, os.path.join(scratch, "st2"), bookmark)
    assert (r2.rows_read, r2.rows_written, r2.status) == (0, 0, "empty")
    assert spark.read.parquet(target).count() == 2


def test_quarantine_splits_clean_and_null_rows(spark, scratch):
    objs = listing(spark, [("tickets/2025/05/01/ticket_a.json", 0, body(ticket_id="a")),
                           ("tickets/2025/05/01/ticket_b.json", 0, body(ticket_id="b", sentiment_score_mixed="n/a"))])
    r = loads.quarantine_load(objs, os.path.join(scratch, "wh"), os.path.join(scratch, "q"),
                              os.path.join(scratch, "st"))
    assert (r.rows_read, r.rows_written, r.rows_quarantined) == (2, 1, 1)
    q = spark.read.parquet(os.path.join(scratch, "q")).collect()
    assert q[0].null_columns == ["sentiment_score_mixed"]


def test_empty_input_writes_nothing(spark, scratch):
    objs = listing(spark, [])
    r = loads.quarantine_load(objs, os.path.join(scratch, "wh"), os.path.join(scratch, "q"),
                              os.path.join(scratch, "st"))
    assert (r.rows_read, r.status) == (0, "empty")
    assert not folder_exists(spark, os.path.join(scratch, "wh"))


def test_daily_gate_accepts_only_clean_days(spark, scratch):
    objs = listing(spark, [("tickets/2025/05/01/ticket_a.json", 0, body(ticket_id="a")),
                           ("tickets/2025/05/02/ticket_b.json", 0, body(ticket_id="b", priority=None))])
    gate = {str(r.day): (r.versions, r.null_values, r.accepted)
            for r in loads.daily_gated_load(objs, os.path.join(scratch, "wh"), os.path.join(scratch, "st"),
                                            os.path.join(scratch, "bm")).collect()}
    assert gate == {"2025-05-01": (1, 0, True), "2025-05-02": (1, 1, False)}
    assert [r.ticket_id for r in spark.read.parquet(os.path.join(scratch, "wh")).collect()] == ["a"]
    seen = [r.object_key for r in spark.read.parquet(os.path.join(scratch, "bm")).collect()]
    assert seen == ["tickets/2025/05/01/ticket_a.json"]
