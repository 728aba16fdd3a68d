"""Published tickets: copies in one batch and in later ones, restarts, exact values. Tickets are made up for the tests."""

import datetime as dt
import json
import math
import os
import shutil

from ticketflow.plans import stream_jobs
from ticketflow.schemas import WAREHOUSE_NAMES, WAREHOUSE_SCHEMA
from ticketflow.streaming.publisher import event_log, run_publisher


def row(ticket, at=dt.datetime(2025, 3, 1, 9, 0, 0, 120), **fields):
    values = dict.fromkeys(WAREHOUSE_NAMES) | {"ticket_id": ticket, "submitted_at": dt.datetime(2025, 3, 1), "processed_at": at}
    return tuple((values | fields)[n] for n in WAREHOUSE_NAMES)


def load(spark, folder, rows):
    spark.createDataFrame(rows, WAREHOUSE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def publish(spark, scratch, checkpoint="ck"):
    stream = spark.readStream.schema(WAREHOUSE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src")
    run_publisher(stream, f"{scratch}/events", f"{scratch}/{checkpoint}")
    return sorted((r.key, r.value) for r in event_log(spark, f"{scratch}/events").collect())


def test_a_row_is_published_once_however_late_its_copy(spark, scratch):
    a, b, undated = row("a"), row("b", subject="Grüße\n\"x\"", sentiment_score_mixed=0.1), row("c", at=None)
    load(spark, f"{scratch}/src", [a, a, b])
    first = publish(spark, scratch)
    assert [k for k, _ in first] == ["a", "b"]
    load(spark, f"{scratch}/src", [b, undated, row("a", priority="HIGH")])
    load(spark, f"{scratch}/src", [undated, a, row("a", at=dt.datetime(2025, 4, 1))])
    assert [k for k, _ in publish(spark, scratch)] == ["a", "a", "a", "b", "c"]
    again = publish(spark, scratch)
    assert [k for k, _ in again] == ["a", "a", "a", "b", "c"]
    event = json.loads(dict(again)["b"])
    assert list(event) == WAREHOUSE_NAMES and event["subject"] == "Grüße\n\"x\"" and event["sentiment_score_mixed"] == 0.1
    assert event["submitted_at"] == "2025-03-01T00:00:00" and event["processed_at"] == "2025-03-01T09:00:00.000120"


def test_a_repeated_batch_replaces_its_events(spark, scratch):
    load(spark, f"{scratch}/src", [row("a")])
    publish(spark, scratch)
    load(spark, f"{scratch}/src", [row("a"), row("b")])
    shutil.copytree(f"{scratch}/ck", f"{scratch}/stopped")  # the state before the second batch, as after a stop
    want = publish(spark, scratch)
    assert publish(spark, scratch, "stopped") == want and len(want) == 2


def test_scores_that_json_cannot_hold(spark, scratch):
    scores = [math.nan, math.inf, -math.inf, None, 0.0, -0.0, math.nan]
    load(spark, f"{scratch}/src", [row("a", sentiment_score_mixed=s) for s in scores])
    got = [json.loads(v)["sentiment_score_mixed"] for _, v in publish(spark, scratch)]
    assert sorted(got, key=str) == [0.0, None, None, None, None]


def test_events_give_the_tables_rows_back(spark, data_root):
    tables = os.path.join(data_root, "odd")
    events = stream_jobs.publish_processed_tickets(spark, tables).collect()
    back = spark.createDataFrame([(e.value.decode(),) for e in events], "j string").selectExpr(
        f"from_json(j, '{WAREHOUSE_SCHEMA.simpleString()}') AS r").select("r.*")
    want = spark.read.parquet(f"{tables}/ticket_warehouse.parquet").distinct()
    assert len(events) == want.count()
    assert back.exceptAll(want).isEmpty() and want.exceptAll(back).isEmpty()
