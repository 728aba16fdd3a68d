"""Streaming jobs: restart safety and equality with batch results.

Stream records and failures are made up for the tests.
"""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from ticketflow.sinks.stored_table import archive_table, item_table
from ticketflow.sources.tables import FAILURE_LOG_SCHEMA, STREAM_SCHEMA
from ticketflow.streaming import jobs
from tests.test_decode import event

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def write_files(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        os.utime(folder)


def stream_rows(start, n, hot=False):
    out = []
    for k in range(start, start + n):
        e = event(ticketId="TKT-20250301-1000" if hot else f"TKT-20250301-{1000 + k}")
        e["data"]["description"] = "This outage in production is unacceptable." if k % 2 else "A small question."
        out.append((k, e["ticketId"], bytearray(json.dumps(e).encode()), T0 + dt.timedelta(seconds=k)))
    return out


def test_triage_restart_gives_same_rows_and_one_alert_per_ticket(spark, scratch):
    src = os.path.join(scratch, "src")
    rows = stream_rows(0, 6) + [stream_rows(0, 1)[0]] + [(99, "k", bytearray(b"{bad"), T0)]
    write_files(spark, src, [rows[:4], rows[4:]], STREAM_SCHEMA)
    stream = spark.readStream.schema(STREAM_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    jobs.run_triage(stream, out, ck)
    jobs.run_triage(stream, out, ck)          # restart: nothing new
    result = jobs.triage_output(spark.read.parquet(os.path.join(out, "staging")))
    assert sorted(r.seq_no for r in result.collect()) == [0, 1, 2, 3, 4, 5]
    for r in result.collect():
        assert abs(r.sentiment_score_mixed + r.sentiment_score_negative + r.sentiment_score_neutral
                   + r.sentiment_score_positive - 1) < 1e-6
        assert r.response_text and r.ticket_id in r.response_text
    outbox = spark.read.parquet(os.path.join(out, "outbox")).collect()
    assert len(outbox) == len({r.key for r in outbox}) == 3
    fails = spark.read.parquet(os.path.join(out, "failures")).collect()
    assert [(f.key, f.stage) for f in fails] == [("k", "decode")]
    items = item_table(spark, os.path.join(out, "items")).read().collect()
    assert len(items) == 6 and all(sorted(i.sentiment_score) == ["Mixed", "Negative", "Neutral", "Positive"]
                                   for i in items)


def test_current_items_keep_latest_event_of_hot_id(spark, scratch):
    src = os.path.join(scratch, "src")
    write_files(spark, src, [stream_rows(0, 3, hot=True), stream_rows(3, 3, hot=True)], STREAM_SCHEMA)
    stream = spark.readStream.schema(STREAM_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    table, ck = os.path.join(scratch, "items"), os.path.join(scratch, "ck")
    jobs.run_current_items(stream, table, ck)
    items = item_table(spark, table).read().collect()
    assert [(r.ticket_id, r.seq_no) for r in items] == [("TKT-20250301-1000", 5)]


def test_failure_alarm_minutes_and_outbox_once(spark, scratch):
    src = os.path.join(scratch, "src")
    lg = dt.datetime(2025, 1, 1, 10, 5)
    f = [(1, "a", "store_item", "e", dt.datetime(2025, 1, 1, 10, 0, 59, 999999), lg),
         (2, "b", "store_item", "e", dt.datetime(2025, 1, 1, 10, 1, 0), lg),
         (2, "b", "store_item", "e", dt.datetime(2025, 1, 1, 10, 1, 0), lg),
         (3, "c", "decode", "e", dt.datetime(2025, 1, 1, 10, 1, 30), lg + dt.timedelta(hours=5))]
    write_files(spark, src, [f[:2], f[2:]], FAILURE_LOG_SCHEMA)
    stream = spark.readStream.schema(FAILURE_LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    counts, outbox, ck = (os.path.join(scratch, n) for n in ("counts", "outbox", "ck"))
    jobs.run_failure_alarm(stream, counts, outbox, ck)
    jobs.run_failure_alarm(stream, counts, outbox, ck)
    alarms = {str(r.minute_start): r.failures for r in jobs.alarm_table(spark.read.parquet(counts)).collect()}
    assert alarms == {"2025-01-01 10:00:00": 1, "2025-01-01 10:01:00": 2}
    keys = [r.key for r in spark.read.parquet(outbox).collect()]
    assert sorted(keys) == ["2025-01-01T10:00:00", "2025-01-01T10:01:00"]


def test_event_counts_match_batch_counts(spark, scratch):
    src = os.path.join(scratch, "src")
    rows = stream_rows(0, 4) + [(50, "x", bytearray(b""), T0), (51, "y", bytearray(json.dumps({"a": 1}).encode()), T0)]
    write_files(spark, src, [rows[:3], rows[3:], rows[:2]], STREAM_SCHEMA)
    stream = spark.readStream.schema(STREAM_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    jobs.run_event_counts(stream, out, ck)
    got = {r.event_name: r.records for r in jobs.current_counts(spark.read.parquet(out)).collect()}
    assert got == {"TicketSubmitted": 4, "(undecodable)": 1, "(none)": 1}


def test_items_after_many_batches_equal_those_after_one(spark, scratch):
    src = os.path.join(scratch, "src")
    write_files(spark, src, [stream_rows(0, 3), stream_rows(3, 3, hot=True), stream_rows(6, 2, hot=True)],
                STREAM_SCHEMA)
    found = []
    for name, files in (("many", 1), ("one", 100)):
        stream = spark.readStream.schema(STREAM_SCHEMA).option("maxFilesPerTrigger", files).parquet(src)
        table, ck = os.path.join(scratch, name), os.path.join(scratch, f"{name}_ck")
        jobs.run_current_items(stream, table, ck)
        found.append(sorted(map(str, item_table(spark, table).read().collect())))
    assert len(found[0]) == 3 and found[0] == found[1]


def test_two_triage_batches_leave_one_item_and_one_object_per_ticket_and_day(spark, scratch):
    src = os.path.join(scratch, "src")
    next_day = [(s, k, v, t + dt.timedelta(days=1)) for s, k, v, t in stream_rows(9, 1, hot=True)]
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for rows in (stream_rows(0, 2, hot=True) + stream_rows(2, 1), stream_rows(5, 2, hot=True) + next_day):
        write_files(spark, src, [rows], STREAM_SCHEMA)
        jobs.run_triage(spark.readStream.schema(STREAM_SCHEMA).parquet(src), out, ck)
    items = item_table(spark, f"{out}/items").read().collect()
    assert sorted((r.ticket_id, r.seq_no) for r in items) == [("TKT-20250301-1000", 9), ("TKT-20250301-1002", 2)]
    objects = archive_table(spark, f"{out}/archive").read().collect()
    assert sorted((r.object_key, r.processed_at.second) for r in objects) == [
        ("tickets/2025/03/01/ticket_TKT-20250301-1000.json", 6), ("tickets/2025/03/01/ticket_TKT-20250301-1002.json", 2),
        ("tickets/2025/03/02/ticket_TKT-20250301-1000.json", 9)]


class Replier:
    """Answers reply prompts; tickets ending in 3 get a truncated answer (made up for the test)."""

    def invoke(self, prompt, context):
        ref = prompt.split("Ticket reference: ")[1].split("\n")[0]
        if ref.endswith("3"):
            return '{"output": {"customer_response": "cut'
        return ('{"output": {"customer_response": "Dear customer, see ' + ref +
                '", "priority": "HIGH", "priority_reasoning": "client"}}')


def test_triage_with_a_reply_client(spark, scratch):
    src = os.path.join(scratch, "src")
    write_files(spark, src, [stream_rows(0, 5)], STREAM_SCHEMA)
    stream = spark.readStream.schema(STREAM_SCHEMA).parquet(src)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    jobs.run_triage(stream, out, ck, reply_client=Replier, call_options={"base_delay": 0.0})
    rows = jobs.triage_output(spark.read.parquet(os.path.join(out, "staging"))).collect()
    assert sorted(r.seq_no for r in rows) == [0, 1, 2, 4]
    assert all(r.priority == "HIGH" and r.priority_reasoning == "client" and r.ticket_id in r.response_text
               for r in rows)
    fails = spark.read.parquet(os.path.join(out, "failures")).collect()
    assert [(f.key, f.stage) for f in fails] == [("TKT-20250301-1003", "generate_response")]
    assert spark.read.parquet(os.path.join(out, "outbox")).count() == 4


class Feeling:
    """A sentiment service that refuses small questions (made up for the test)."""

    def invoke(self, prompt, context):
        if "small question" in prompt:
            return "no answer"
        return '{"Sentiment": "MIXED", "SentimentScore": {"Mixed": 0.9, "Neutral": 0.1}}'
