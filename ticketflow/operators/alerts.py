"""Alert messages for the shared alert outbox ``(kind, key, subject, message)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALERT_SUBJECT = "High Priority Ticket Alert"
ALERT_TEMPLATE = "HIGH priority ticket detected %s submitted at %s: %s"
ALERT_PRIORITIES = ("HIGH",)


def alert_message(ticket_id: Column, submitted_at: Column, reasoning: Column) -> Column:
    """Alert body; a null value prints as ``null``."""
    return F.format_string(ALERT_TEMPLATE, ticket_id, submitted_at, reasoning)


def high_priority_alerts(items: DataFrame, priorities: tuple[str, ...] = ALERT_PRIORITIES) -> DataFrame:
    """One alert per item whose priority is exactly one of ``priorities`` (default ``HIGH``)."""
    return (items.filter(F.col("priority").isin(*priorities))
            .select(F.lit("high_priority").alias("kind"), F.col("ticket_id").alias("key"),
                    F.lit(ALERT_SUBJECT).alias("subject"),
                    alert_message(F.col("ticket_id"), F.col("submitted_at").cast("string"),
                                  F.col("priority_reasoning")).alias("message")))


def failure_alarm_message(minute_start: Column, failures: Column) -> Column:
    return F.format_string("Workflow failures: %d failed executions in the minute starting %s UTC",
                           failures, F.date_format(minute_start, "yyyy-MM-dd HH:mm"))
