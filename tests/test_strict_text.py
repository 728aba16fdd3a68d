"""Text that a lenient reader would accept. The payloads are deliberately malformed for the tests."""

import pytest
from pyspark.sql import functions as F

from ticketflow.functions.json_text import object_shaped
from ticketflow.functions.timefmt import iso_to_instant, iso_to_ntz


@pytest.mark.parametrize("text, ok", [
    ('{"a": {"b": 1}}', True), (' {"a": "}{"}\n', True), ('{}', True),
    ('{"a": 1}{"b": 2}', False), ('{"a": 1},{"b": 2}', False), ('{"a": 1} junk }', False), ("", False), (None, False)])
def test_exactly_one_object(spark, text, ok):
    assert spark.createDataFrame([(text,)], "t string").select(object_shaped(F.col("t"))).first()[0] is ok


def test_a_time_without_a_date_is_unreadable(spark):
    df = spark.createDataFrame([("10:15",), ("2025-03-01T10:15:00Z",), ("2025-03-01",), (None,)], "t string")
    rows = df.select(iso_to_instant(F.col("t")).isNotNull(), iso_to_ntz(F.col("t")).isNotNull()).collect()
    assert [tuple(r) for r in rows] == [(False, False), (True, True), (True, True), (False, False)]


def test_numbers_keep_their_spelling(spark):
    """Subjects and scores as producers might write them; made up for the test."""
    from ticketflow.operators.decode import decode_records
    from ticketflow.sources.archive import parse_archive
    spellings = ["0.00001", "1e-7", "1.50", "-2", "12345678901234567890", "3.6E+20", '"1.0E-5"', '"7"', "true", "null"]
    events = [(i, bytearray(f'{{"ticketId": 7, "data": {{"subject" : {s}}}}}'.encode())) for i, s in enumerate(spellings)]
    found = decode_records(spark.createDataFrame(events, "seq_no long, value binary")).orderBy("seq_no").collect()
    expected = [None if s == "null" else s.strip('"') for s in spellings]
    assert [r.subject for r in found] == expected and {r.ticket_id for r in found} == {"7"}
    bodies = [(str(i), f'{{"sentiment_score_mixed":\n {s}, "subject": "x"}}') for i, s in enumerate(spellings)]
    found = parse_archive(spark.createDataFrame(bodies, "object_key string, body string")).orderBy("object_key").collect()
    assert [r.sentiment_score_mixed for r in found] == expected


def test_a_lone_time_is_no_submission_date(spark, scratch):
    """An event with a time of day instead of a date; made up for the test."""
    from ticketflow.sinks.stored_table import archive_table
    from ticketflow.sources.tables import STREAM_SCHEMA
    from ticketflow.streaming import jobs
    from tests.test_streaming import stream_rows, write_files
    (seq_no, key, value, at), = stream_rows(0, 1)
    value = bytearray(bytes(value).replace(b'"submittedAt": "', b'"submittedAt": "10:15", "was": "'))
    write_files(spark, f"{scratch}/src", [[(seq_no, key, value, at)]], STREAM_SCHEMA)
    jobs.run_triage(spark.readStream.schema(STREAM_SCHEMA).parquet(f"{scratch}/src"), f"{scratch}/out", f"{scratch}/ck")
    assert [r.submitted_at for r in archive_table(spark, f"{scratch}/out/archive").read().collect()] == [None]
