"""Archive parsing, casting and the table contract (bodies made up for the tests)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ticketflow.operators.warehouse import (cast_to_warehouse, contract_violations, null_counts,
                                            null_count_report)
from ticketflow.sources.archive import archive_versions, parse_archive

MOD = dt.datetime(2025, 5, 1, 10, 0, 0)


def body(**over):
    b = {"ticket_id": "TKT-20250501-1000", "submitted_at": "2025-05-01T09:00:00",
         "customer_first_name": "Ada", "customer_last_name": "Abel", "customer_full_name": "Ada Abel",
         "customer_email": "ada@example.com", "product": "Vault Backup", "issue_type": "Timeout",
         "subject": "s", "description": "d", "response_text": "r", "sentiment": "NEUTRAL",
         "sentiment_score_mixed": 0.1, "sentiment_score_negative": 0.2,
         "sentiment_score_neutral": 0.6, "sentiment_score_positive": 0.00036001601466178074,
         "priority": "NORMAL", "priority_reasoning": "why", "processed_at": "2025-05-01T09:01:30.5"}
    b.update(over)
    return b


def objects(spark, bodies):
    data = [(f"tickets/2025/05/01/ticket_{i}.json", MOD, 1, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(data, "object_key string, modified_at timestamp, size_bytes bigint, body string")


def test_both_layouts_parse_and_numbers_keep_their_spelling(spark):
    df = objects(spark, [json.dumps(body()), json.dumps(body(), indent=2), json.dumps(body())[:40]])
    got = {r.object_key[-6:-5]: r for r in parse_archive(df).collect()}
    assert got["0"].parsed and got["1"].parsed and not got["2"].parsed
    assert got["0"].sentiment_score_positive == "0.00036001601466178074"
    assert got["1"].customer_full_name == "Ada Abel" and got["2"].ticket_id is None


def test_casting_converts_offsets_and_nulls_bad_values(spark):
    df = objects(spark, [json.dumps(body(submitted_at="2025-05-01T11:00:00+02:00",
                                         sentiment_score_mixed="n/a", sentiment_score_neutral="0.5",
                                         priority=7))])
    r = cast_to_warehouse(parse_archive(df)).collect()[0]
    assert r.submitted_at == dt.datetime(2025, 5, 1, 9, 0, 0)
    assert r.sentiment_score_mixed is None and r.sentiment_score_neutral == 0.5
    assert r.priority == "7"
    assert r.processed_at == dt.datetime(2025, 5, 1, 9, 1, 30, 500000)


def test_null_counts_include_zero_columns_and_skip_absent_ones(spark):
    df = cast_to_warehouse(parse_archive(objects(spark, [json.dumps(body(customer_email=None)),
                                                          json.dumps(body(subject=""))])))
    counts = {r.column_name: r.nulls for r in null_counts(df).collect()}
    assert len(counts) == 19 and counts["customer_email"] == 1 and counts["subject"] == 0
    partial = {r.column_name for r in null_counts(df.select("ticket_id", "priority")).collect()}
    assert partial == {"ticket_id", "priority"}
    assert null_count_report(df)["total"] == 1


def test_width_is_counted_in_bytes(spark):
    df = cast_to_warehouse(parse_archive(objects(spark, [json.dumps(body(product="é" * 26)),
                                                          json.dumps(body(ticket_id=None))])))
    got = sorted(tuple(r.v) for r in df.select(contract_violations().alias("v")).collect())
    assert got == [("product:width",), ("ticket_id:null",)]


def test_listed_twice_is_one_version(spark):
    df = objects(spark, [json.dumps(body())])
    assert archive_versions(df.unionByName(df)).count() == 1
