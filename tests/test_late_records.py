"""Records that arrive hours late, copies and restarts. Stream records and failures are made up for the tests."""

import datetime as dt
import os

from ticketflow.sources.tables import FAILURE_LOG_SCHEMA, STREAM_SCHEMA
from ticketflow.streaming import jobs
from tests.test_streaming import stream_rows, write_files


def _late_stream(spark, scratch):
    rows = stream_rows(0, 6)
    late = [(s, k, v, t - dt.timedelta(hours=30)) for s, k, v, t in rows[4:]]
    src = os.path.join(scratch, "src")
    write_files(spark, src, [rows[:2], rows[2:4] + rows[:1], late], STREAM_SCHEMA)
    return spark.readStream.schema(STREAM_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)


def test_triage_keeps_late_tickets(spark, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for _ in range(2):
        jobs.run_triage(_late_stream(spark, scratch) if not os.path.exists(ck) else
                        spark.readStream.schema(STREAM_SCHEMA).parquet(os.path.join(scratch, "src")), out, ck)
    rows = jobs.triage_output(spark.read.parquet(os.path.join(out, "staging"))).collect()
    assert sorted(r.seq_no for r in rows) == [0, 1, 2, 3, 4, 5]


def test_event_counts_include_late_records_once(spark, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    jobs.run_event_counts(_late_stream(spark, scratch), out, ck)
    counts = jobs.current_counts(spark.read.parquet(out)).collect()
    assert sorted((str(r.window_start), r.records) for r in counts) == [("2025-02-28 06:00:00", 2), ("2025-03-01 12:00:00", 4)]


def test_alarm_for_failures_logged_days_late(spark, scratch):
    day = dt.datetime(2025, 1, 5, 10, 0, 10)
    logged = dt.datetime(2025, 1, 5, 11)
    old = day - dt.timedelta(days=3)
    rows = [[(1, "a", "decode", "e", day, logged)], [(2, "b", "decode", "e", old, logged), (1, "a", "decode", "e", day, logged)],
            [(3, "c", "decode", "e", old, logged), (4, "d", "decode", "e", None, logged)]]
    src = os.path.join(scratch, "src")
    write_files(spark, src, rows, FAILURE_LOG_SCHEMA)
    stream = spark.readStream.schema(FAILURE_LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    log, outbox, ck = (os.path.join(scratch, n) for n in ("log", "outbox", "ck"))
    jobs.run_failure_alarm(stream, log, outbox, ck, threshold=1)
    assert [(str(r.minute_start), r.failures) for r in jobs.alarm_table(spark.read.parquet(log), 1).collect()] == [("2025-01-02 10:00:00", 2)]
    assert [r.key for r in spark.read.parquet(outbox).collect()] == ["2025-01-02T10:00:00"]
