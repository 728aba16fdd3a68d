"""Strict decoding of stream payloads, on records built here (all made up for the tests)."""

import datetime as dt
import json

from ticketflow.operators.decode import decode_records, failure_rows, missing_fields, valid_tickets

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def event(**over):
    e = {"eventName": "TicketSubmitted", "ticketId": "TKT-20250301-1234",
         "submittedAt": "2025-03-01T11:59:00.000001",
         "data": {"subject": "Login fails", "description": "We cannot log in.",
                  "customer_contact_information": {"first_name": "Ada", "last_name": "Abel",
                                                   "full_name": "Ada Abel", "email": "ada@example.com",
                                                   "company": "Northwind"},
                  "product_issue_information": {"product": "Vault Backup", "issue_type": "Login Failure"}}}
    e.update(over)
    return e


def rows(spark, payloads):
    data = [(i, f"k{i}", bytearray(p), T0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(data, "seq_no bigint, partition_key string, value binary, arrived_at timestamp")


def test_only_strict_json_objects_decode(spark):
    good = json.dumps(event()).encode()
    payloads = [
        good,
        b"  \n" + json.dumps(event(), indent=2).encode() + b"\n",
        good[:-5],                                  # truncated
        b"{'eventName': 'TicketSubmitted'}",        # single quotes
        b"",
        b"\xff\xfe" + good,                         # not UTF-8
        b"[1, 2]",
        b"null",
        good + b" trailing",
        b'{"eventName": NaN}',
    ]
    got = {r.seq_no: r.decoded for r in decode_records(rows(spark, payloads)).collect()}
    assert got == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False, 6: False, 7: False,
                   8: False, 9: False}


def test_values_kept_exactly_and_non_strings_as_json_text(spark):
    e = event(ticketId=12345)
    e["data"]["subject"] = "  Café \U0001F642\ttab\r\nline  "
    e["data"]["customer_contact_information"]["company"] = None
    del e["data"]["customer_contact_information"]["email"]
    r = decode_records(rows(spark, [json.dumps(e).encode()])).collect()[0]
    assert r.decoded and r.ticket_id == "12345"
    assert r.subject == "  Café \U0001F642\ttab\r\nline  "
    assert r.company is None and r.email is None


def test_unexpected_kind_of_value_does_not_fail_the_record(spark):
    e = event()
    e["data"]["customer_contact_information"] = "not an object"
    r = decode_records(rows(spark, [json.dumps(e).encode()])).collect()[0]
    assert r.decoded is True
    assert r.subject == "Login fails" and r.email is None and r.product == "Vault Backup"


def test_missing_fields_in_required_order_and_failures(spark):
    no_email = event()
    del no_email["data"]["customer_contact_information"]["email"]
    no_block = event(ticketId=None)
    del no_block["data"]["product_issue_information"]
    viewed = event(eventName="TicketViewed")
    del viewed["data"]
    lower = event(eventName="ticketsubmitted")
    del lower["data"]
    payloads = [json.dumps(x).encode() for x in (event(), no_email, no_block, viewed, lower)] + [b"{bad"]
    df = rows(spark, payloads)
    missing = {r.seq_no: r.missing for r in missing_fields(decode_records(df)).collect()
               if r.decoded and r.event_name == "TicketSubmitted"}
    assert missing == {0: [], 1: ["email"], 2: ["ticketId", "product", "issue_type"]}
    fails = {r.seq_no: r.stage for r in failure_rows(decode_records(df)).collect()}
    assert fails == {1: "require_fields", 2: "require_fields", 5: "decode"}
    assert [r.seq_no for r in valid_tickets(df).collect()] == [0]


def test_redelivered_copies_count_once(spark):
    p = json.dumps(event()).encode()
    df = rows(spark, [p])
    doubled = df.unionByName(df)
    assert valid_tickets(doubled).count() == 1
