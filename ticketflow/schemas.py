"""Schemas of the tables the jobs read and write, declared once.

Nothing in the package infers a schema: JSON is always parsed against one of
these, and outputs are projected to these column lists.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Ticket event envelope as producers publish it on the stream.
CONTACT_FIELDS = ["first_name", "last_name", "full_name", "email", "company"]
ISSUE_FIELDS = ["product", "issue_type"]

EVENT_SCHEMA = T.StructType([
    T.StructField("eventName", T.StringType()),
    T.StructField("ticketId", T.StringType()),
    T.StructField("submittedAt", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("subject", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("customer_contact_information", T.StructType(
            [T.StructField(f, T.StringType()) for f in CONTACT_FIELDS])),
        T.StructField("product_issue_information", T.StructType(
            [T.StructField(f, T.StringType()) for f in ISSUE_FIELDS])),
    ])),
])

# Fields the workflow needs before it spends money on model calls, in the
# order failure messages list them, with their paths in the event.
REQUIRED_EVENT_FIELDS = [
    ("ticketId", "ticket_id"),
    ("submittedAt", "submitted_at"),
    ("subject", "subject"),
    ("description", "description"),
    ("full_name", "full_name"),
    ("email", "email"),
    ("product", "product"),
    ("issue_type", "issue_type"),
]

# The 19-column processed ticket, in warehouse table order.
WAREHOUSE_COLUMNS = [
    ("ticket_id", T.StringType()),
    ("submitted_at", T.TimestampNTZType()),
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_full_name", T.StringType()),
    ("customer_email", T.StringType()),
    ("product", T.StringType()),
    ("issue_type", T.StringType()),
    ("subject", T.StringType()),
    ("description", T.StringType()),
    ("response_text", T.StringType()),
    ("sentiment", T.StringType()),
    ("sentiment_score_mixed", T.DoubleType()),
    ("sentiment_score_negative", T.DoubleType()),
    ("sentiment_score_neutral", T.DoubleType()),
    ("sentiment_score_positive", T.DoubleType()),
    ("priority", T.StringType()),
    ("priority_reasoning", T.StringType()),
    ("processed_at", T.TimestampNTZType()),
]
WAREHOUSE_NAMES = [n for n, _ in WAREHOUSE_COLUMNS]
WAREHOUSE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in WAREHOUSE_COLUMNS])
SCORE_COLUMNS = ["sentiment_score_mixed", "sentiment_score_negative",
                 "sentiment_score_neutral", "sentiment_score_positive"]
TIMESTAMP_COLUMNS = ["submitted_at", "processed_at"]

# Warehouse DDL: the two NOT NULL columns and the byte widths of strings.
REQUIRED_WAREHOUSE_COLUMNS = ["ticket_id", "submitted_at"]
WAREHOUSE_BYTE_WIDTHS = {
    "ticket_id": 50, "customer_first_name": 50, "customer_last_name": 50,
    "customer_full_name": 50, "customer_email": 50, "product": 50,
    "issue_type": 50, "subject": 500, "description": 5000,
    "response_text": 5000, "sentiment": 20, "priority": 20,
    "priority_reasoning": 5000,
}

# Archive objects carry the warehouse fields as JSON text; older writers
# used a single customer_name instead of the three name fields.
ARCHIVE_TEXT_FIELDS = ["customer_name"] + WAREHOUSE_NAMES

# Older 17-column warehouse layout.
LEGACY_COLUMNS = [
    ("ticket_id", T.StringType()), ("submitted_at", T.StringType()),
    ("customer_name", T.StringType()), ("customer_email", T.StringType()),
    ("product", T.StringType()), ("issue_type", T.StringType()),
    ("subject", T.StringType()), ("description", T.StringType()),
    ("sentiment", T.StringType()),
    ("sentiment_score_mixed", T.DoubleType()), ("sentiment_score_negative", T.DoubleType()),
    ("sentiment_score_neutral", T.DoubleType()), ("sentiment_score_positive", T.DoubleType()),
    ("response_text", T.StringType()), ("priority", T.StringType()),
    ("priority_reasoning", T.StringType()), ("processed_at", T.StringType()),
]

# Current-ticket item: 13 attributes keyed by ticket_id.
ITEM_COLUMNS = [
    ("ticket_id", T.StringType()), ("submitted_at", T.StringType()),
    ("customer_name", T.StringType()), ("customer_email", T.StringType()),
    ("product", T.StringType()), ("issue_type", T.StringType()),
    ("subject", T.StringType()), ("description", T.StringType()),
    ("sentiment", T.StringType()),
    ("sentiment_score", T.MapType(T.StringType(), T.DoubleType())),
    ("response_text", T.StringType()), ("priority", T.StringType()),
    ("priority_reasoning", T.StringType()),
]
ITEM_NAMES = [n for n, _ in ITEM_COLUMNS]
SCORE_MAP_KEYS = ["Mixed", "Negative", "Neutral", "Positive"]

# Failures table and alert outbox shared by the triage stream and alarms.
FAILURE_SCHEMA = "key string, stage string, error string, failed_at timestamp_ntz"
OUTBOX_SCHEMA = "kind string, key string, subject string, message string"

# Rubric criteria in report order.
CRITERIA = ["contextual_relevance", "technical_accuracy", "professional_tone",
            "actionable_guidance"]
ALL_CRITERIA = CRITERIA + ["response_appropriateness"]

# Labels.
SENTIMENT_LABELS = ["POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED"]
PRIORITY_LABELS = ["HIGH", "MEDIUM", "NORMAL"]
