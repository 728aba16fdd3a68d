"""Ticket events as stream records: ``(key, value)`` with UTF-8 JSON values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUBMITTED = "TicketSubmitted"


def item_event(df: DataFrame):
    """Event struct for a current-ticket item (name fields: the one full name)."""
    return F.struct(
        F.lit(SUBMITTED).alias("eventName"),
        F.col("ticket_id").alias("ticketId"),
        F.col("submitted_at").cast("string").alias("submittedAt"),
        F.struct(
            F.col("subject").alias("subject"),
            F.col("description").alias("description"),
            F.struct(F.col("customer_name").alias("full_name"),
                     F.col("customer_email").alias("email")).alias("customer_contact_information"),
            F.struct(F.col("product").alias("product"),
                     F.col("issue_type").alias("issue_type")).alias("product_issue_information"),
        ).alias("data"))


def ticket_event(df: DataFrame):
    """Event struct for a synthetic ticket with separate name fields."""
    return F.struct(
        F.col("eventName"), F.col("ticket_id").alias("ticketId"), F.col("submitted_at").alias("submittedAt"),
        F.struct("subject", "description",
                 F.struct("first_name", "last_name", "full_name", "email", "company").alias("customer_contact_information"),
                 F.struct("product", "issue_type").alias("product_issue_information")).alias("data"))


def to_json_bytes(event) -> "F.Column":
    """UTF-8 JSON bytes of a struct, nulls written as JSON null."""
    return F.encode(F.to_json(event, {"ignoreNullFields": "false"}), "UTF-8")


def to_event_records(items: DataFrame) -> DataFrame:
    """``(key, value)`` records keyed by ticket id, ready for a stream sink."""
    return items.select(F.col("ticket_id").alias("key"), to_json_bytes(item_event(items)).alias("value"))


def publish_records(records: DataFrame, fmt: str, options: dict | None = None, path: str | None = None):
    """Write ``(key, value)`` records to a sink format (``kafka``, ``parquet``, ...)."""
    writer = records.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return writer.save()
    return writer.mode("append").save(path)
