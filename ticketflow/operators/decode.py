"""Decoding raw stream records into ticket events (and failures).

Stream rows are ``(seq_no, partition_key, value, arrived_at)``; ``value`` is
the UTF-8 JSON ticket event.  A redelivered record repeats its ``seq_no`` and
all other fields, so de-duplicating on ``seq_no`` is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.json_text import number_as_written, parse_object_into, utf8_text
from ticketflow.schemas import CONTACT_FIELDS, EVENT_SCHEMA, ISSUE_FIELDS, REQUIRED_EVENT_FIELDS

EVENT_COLUMNS = ["event_name", "ticket_id", "submitted_at", "subject", "description",
                 "first_name", "last_name", "full_name", "email", "company",
                 "product", "issue_type"]

SUBMITTED = "TicketSubmitted"
DECODE_ERROR = "payload is not valid UTF-8 JSON object"
MISSING_ERROR_PREFIX = "missing required fields: "


def event_fields(event: Column, text: Column) -> list[Column]:
    """The event's fields as columns; ``text`` is its JSON text, from which numbers take their spelling."""
    data = event["data"]
    places = [(event, "eventName", "event_name"), (event, "ticketId", "ticket_id"), (event, "submittedAt", "submitted_at"),
              (data, "subject", "subject"), (data, "description", "description")]
    places += [(data["customer_contact_information"], f, f) for f in CONTACT_FIELDS]
    places += [(data["product_issue_information"], f, f) for f in ISSUE_FIELDS]
    return [number_as_written(where[name], name, text).alias(column) for where, name, column in places]


def decode_records(records: DataFrame, value_col: str = "value",
                   keep: tuple[str, ...] = ("seq_no", "partition_key", "arrived_at"),
                   base64: bool = False) -> DataFrame:
    """Add ``decoded`` and the flattened event fields to each record.

    Non-UTF-8, empty, truncated, single-quoted or non-object payloads give
    ``decoded = false`` and null fields.  Text is kept exactly.  With
    ``base64`` the payload is base64 text (as some stream consumers receive
    it) and is decoded to bytes first; bad base64 does not decode.
    """
    keep_cols = [c for c in keep if c in records.columns]
    payload = F.col(value_col)
    if base64:
        payload = F.try_to_binary(payload.cast("string"), F.lit("base64"))
    parsed = parse_object_into(records.select(*keep_cols, value_col), utf8_text(payload),
                               EVENT_SCHEMA, "decoded", "_event")
    return parsed.select(*keep_cols, "decoded", *event_fields(F.col("_event"), utf8_text(payload)))


def submitted_only(decoded: DataFrame) -> DataFrame:
    """Decoded records whose event name is exactly ``TicketSubmitted``."""
    return decoded.filter(F.col("decoded") & (F.col("event_name") == F.lit(SUBMITTED)))


def missing_fields(decoded: DataFrame) -> DataFrame:
    """Add ``missing``: required fields that are absent or null, in order."""
    checks = [F.when(F.col(col).isNull(), F.lit(name)) for name, col in REQUIRED_EVENT_FIELDS]
    return decoded.withColumn("missing", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def valid_tickets(stream: DataFrame) -> DataFrame:
    """Distinct submitted events carrying every required field.

    Copies of a record decode to equal rows, so they are removed after the
    filter, by ``seq_no``: the shuffle carries only valid events and only
    the columns later steps use (unused ones are pruned from the aggregate).
    """
    decoded = submitted_only(decode_records(stream))
    cond = F.lit(True)
    for _, col in REQUIRED_EVENT_FIELDS:
        cond = cond & F.col(col).isNotNull()
    return decoded.filter(cond).dropDuplicates(["seq_no"])


def failure_rows(decoded: DataFrame, failed_at: Column | None = None) -> DataFrame:
    """Failure rows for undecodable records and submitted events lacking fields.

    ``decoded`` is the output of ``decode_records``.  Other event names are
    not failures.  ``failed_at`` defaults to the record's arrival time as UTC
    wall-clock time (the moment the failure is detected in a replay).
    """
    with_missing = missing_fields(decoded)
    when_failed = failed_at if failed_at is not None else F.col("arrived_at").cast("timestamp_ntz")
    undecodable = ~F.col("decoded")
    lacking = (F.col("decoded") & (F.col("event_name") == F.lit(SUBMITTED))
               & (F.size("missing") > 0))
    return (with_missing
            .filter(undecodable | lacking)
            .select(
                "seq_no",
                F.col("partition_key").alias("key"),
                F.when(undecodable, F.lit("decode")).otherwise(F.lit("require_fields")).alias("stage"),
                F.when(undecodable, F.lit(DECODE_ERROR))
                 .otherwise(F.concat(F.lit(MISSING_ERROR_PREFIX),
                                     F.array_join("missing", ", "))).alias("error"),
                when_failed.alias("failed_at")))
