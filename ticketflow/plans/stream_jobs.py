"""Streaming jobs over the ticket stream and failures log, run to completion.

Each job replays its table through the file stream source with a
checkpoint under a fresh run folder of the work folder, drains what is
available (``availableNow``), and returns the final state it maintained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.operators.model_calls import latest_answers_by_ticket
from ticketflow.schemas import ITEM_NAMES, WAREHOUSE_SCHEMA
from ticketflow.session import job_dir
from ticketflow.sinks.outbox import folder_exists
from ticketflow.sinks.stored_table import item_table
from ticketflow.sources.tables import (FAILURE_LOG, FAILURE_LOG_SCHEMA, MODEL_CALLS, STREAM_SCHEMA, TICKET_ITEMS, TICKET_STREAM,
                                       TICKET_WAREHOUSE, read_table, stream_table)
from ticketflow.streaming import jobs
from ticketflow.streaming.publisher import event_log, run_publisher


def stream_event_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counts of distinct stream records by event name (undecodable ones included)."""
    run = run_dir or job_dir(spark, "event_counts")
    stream = stream_table(spark, tables_dir, TICKET_STREAM, STREAM_SCHEMA, max_files_per_trigger)
    jobs.run_event_counts(stream, f"{run}/counts", f"{run}/checkpoint")
    return jobs.current_counts(spark.read.parquet(f"{run}/counts"))


def failure_alarm(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                  max_files_per_trigger: int | None = None, threshold: int = 0) -> DataFrame:
    """Minutes with more than ``threshold`` distinct failures, alarmed once each in the outbox."""
    run = run_dir or job_dir(spark, "failure_alarm")
    stream = stream_table(spark, tables_dir, FAILURE_LOG, FAILURE_LOG_SCHEMA, max_files_per_trigger)
    jobs.run_failure_alarm(stream, f"{run}/minutes", f"{run}/outbox", f"{run}/checkpoint", threshold)
    return jobs.alarm_table(spark.read.schema(jobs.FAILURE_MINUTES_SCHEMA).parquet(f"{run}/minutes"), threshold)


def current_items_from_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Ticket fields upserted by ticket id from the stream; the latest arriving valid event wins."""
    run = run_dir or job_dir(spark, "current_items")
    stream = stream_table(spark, tables_dir, TICKET_STREAM, STREAM_SCHEMA, max_files_per_trigger)
    jobs.run_current_items(stream, f"{run}/items", f"{run}/checkpoint")
    return item_table(spark, f"{run}/items").read().select("ticket_id", "seq_no", *ITEM_NAMES[1:8])


def maintain_current_tickets(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The current-ticket table after triaging the stream: each ticket's latest triaged event replaces its item.

    Starts from ``ticket_items`` when the run folder has no table yet, else
    from the table there.
    """
    run = run_dir or job_dir(spark, "current_tickets")
    table = item_table(spark, f"{run}/items")
    if not folder_exists(spark, f"{run}/items/manifest"):
        order = [F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(None).cast("long").alias("seq_no")]
        table.merge(read_table(spark, tables_dir, TICKET_ITEMS).select(*ITEM_NAMES, *order))
    path = job_dir(spark, "answers")
    latest_answers_by_ticket(read_table(spark, tables_dir, MODEL_CALLS)).write.parquet(path)
    stream = stream_table(spark, tables_dir, TICKET_STREAM, STREAM_SCHEMA, max_files_per_trigger)
    jobs.run_ticket_maintenance(stream, spark.read.parquet(path), f"{run}/items", f"{run}/failures", f"{run}/checkpoint")
    return table.read().select(*ITEM_NAMES)


def triage_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """End-to-end triage of the stream with the rule backends; returns the processed rows."""
    run = run_dir or job_dir(spark, "triage")
    stream = stream_table(spark, tables_dir, TICKET_STREAM, STREAM_SCHEMA, max_files_per_trigger)
    jobs.run_triage(stream, f"{run}/out", f"{run}/checkpoint")
    return jobs.triage_output(spark.read.parquet(f"{run}/out/staging"))


def publish_processed_tickets(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Every processed ticket of the warehouse as an event, published once however often its row was loaded."""
    run = run_dir or job_dir(spark, "publisher")
    stream = stream_table(spark, tables_dir, TICKET_WAREHOUSE, WAREHOUSE_SCHEMA, max_files_per_trigger)
    run_publisher(stream, f"{run}/events", f"{run}/checkpoint")
    return event_log(spark, f"{run}/events").select(F.col("key").alias("ticket_id"), "processed_at", "value")


def _decoded_cte() -> str:
    from ticketflow.plans.stream_reports import DECODED_STREAM_CTE
    return DECODED_STREAM_CTE


STREAM_EVENT_COUNTS_SQL = _decoded_cte() + """
SELECT date_trunc('hour', arrived_at) AS window_start,
       CASE WHEN NOT decoded THEN '(undecodable)' ELSE coalesce(event_name, '(none)') END AS event_name,
       count(*) AS records
FROM decoded GROUP BY 1, 2
"""

FAILURE_ALARM_SQL = """
WITH f AS (SELECT DISTINCT failure_id, failed_at FROM failure_log)
SELECT date_trunc('minute', failed_at) AS minute_start, count(*) AS failures,
       'Workflow failures: ' || count(*) || ' failed executions in the minute starting '
       || strftime(date_trunc('minute', failed_at), '%Y-%m-%d %H:%M') || ' UTC' AS message
FROM f GROUP BY 1
"""

CURRENT_ITEMS_FROM_STREAM_SQL = _decoded_cte() + """
, valid AS (SELECT * FROM decoded WHERE decoded AND event_name = 'TicketSubmitted' AND ticket_id IS NOT NULL
            AND submitted_at IS NOT NULL AND subject IS NOT NULL AND description IS NOT NULL
            AND full_name IS NOT NULL AND email IS NOT NULL AND product IS NOT NULL AND issue_type IS NOT NULL)
SELECT ticket_id, seq_no, submitted_at, full_name AS customer_name, email AS customer_email, product,
       issue_type, subject, description
FROM valid QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY arrived_at DESC, seq_no DESC) = 1
"""


def _maintain_sql() -> str:
    from ticketflow.plans.ticket_jobs import _score_sql, _valid_and_answers_sql
    return _valid_and_answers_sql() + f"""
, win AS (SELECT * FROM enriched WHERE sentiment IS NOT NULL AND response IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY arrived_at DESC, seq_no DESC) = 1)
SELECT ticket_id, submitted_at, full_name AS customer_name, email AS customer_email, product, issue_type, subject, description,
  sentiment, MAP {{'Mixed': {_score_sql('score_mixed')}, 'Negative': {_score_sql('score_negative')},
                   'Neutral': {_score_sql('score_neutral')}, 'Positive': {_score_sql('score_positive')}}} AS sentiment_score,
  response AS response_text, priority, priority_reasoning
FROM win
UNION ALL SELECT * FROM ticket_items i WHERE NOT EXISTS (SELECT 1 FROM win WHERE win.ticket_id = i.ticket_id)
"""


MAINTAIN_CURRENT_TICKETS_SQL = _maintain_sql()


def _triage_sql() -> str:
    from ticketflow.operators.rules import (ESCALATION_WINDOWS, NEGATIVE_CUES, POSITIVE_CUES,
                                            PRIORITY_REASONS, RULE_PRIORITIES)
    from ticketflow.plans.item_reports import _RULE_SQL, _weight_sql

    def lit(text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    required = " AND ".join(f"{c} IS NOT NULL" for c in [
        "ticket_id", "submitted_at", "subject", "description", "full_name", "email", "product", "issue_type"])
    window = "CASE priority " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in ESCALATION_WINDOWS.items()) \
        + " ELSE '1-2 business days' END"
    prod, issue = "coalesce(product, 'our service')", "lower(coalesce(issue_type, 'issue'))"
    ack = (f"CASE sentiment "
           f"WHEN 'NEGATIVE' THEN 'We sincerely apologise for the trouble with ' || {prod} || "
           f"' and understand how serious the ' || {issue} || ' is for your team.' "
           f"WHEN 'MIXED' THEN 'Thank you for your feedback on ' || {prod} || '; we are sorry about the ' || "
           f"{issue} || ' and want to resolve it quickly.' "
           f"WHEN 'POSITIVE' THEN 'Thank you for the kind words about ' || {prod} || "
           f"'; we are glad to help with the ' || {issue} || '.' "
           f"ELSE 'Thank you for reporting the ' || {issue} || ' with ' || {prod} || '.' END")
    reply = (f"'Dear ' || coalesce(first_name, 'there') || ',' || chr(10) || chr(10) || {ack} || "
             f"{lit(chr(10) * 2 + 'Please try the following steps:' + chr(10) + '1. Check the ')} || {prod} || "
             + lit(" console and confirm the affected resource is active.\n"
                   "2. Review the request log and the configuration for recent changes.\n"
                   "3. Apply the latest patch version and clear the client cache.\n\n"
                   "If the problem persists, please send us the request IDs and timestamps involved.\n"
                   "You can expect an update within ")
             + f" || {window} || " + lit(".\n\nKind regards,\nSupport Team\nReference: ")
             + " || coalesce(ticket_id, '')")
    prio = "CASE rule " + " ".join(f"WHEN {k} THEN '{v}'" for k, v in RULE_PRIORITIES.items()) + " END"
    reason = "CASE rule " + " ".join(f"WHEN {k} THEN {lit(v)}" for k, v in PRIORITY_REASONS.items()) + " END"
    return _decoded_cte() + f"""
, valid AS (SELECT * FROM decoded WHERE decoded AND event_name = 'TicketSubmitted' AND {required})
, w AS (SELECT *, ({_weight_sql("description", NEGATIVE_CUES)}) AS neg,
               ({_weight_sql("description", POSITIVE_CUES)}) AS pos FROM valid)
, s AS (SELECT *, 2 * least(neg, pos) AS r_mixed, neg - least(neg, pos) AS r_neg, 1 AS r_neu,
               pos - least(neg, pos) AS r_pos, (neg + pos + 1)::DOUBLE AS tot FROM w)
, l AS (SELECT *, CASE greatest(r_mixed, r_neg, r_neu, r_pos) WHEN r_neu THEN 'NEUTRAL' WHEN r_mixed THEN 'MIXED'
                    WHEN r_neg THEN 'NEGATIVE' ELSE 'POSITIVE' END AS sentiment FROM s)
, r AS (SELECT *, {_RULE_SQL} AS rule FROM l)
, p AS (SELECT *, {prio} AS priority, {reason} AS priority_reasoning FROM r)
SELECT seq_no, ticket_id, submitted_at, first_name AS customer_first_name, last_name AS customer_last_name,
       full_name AS customer_full_name, email AS customer_email, product, issue_type, subject, description,
       {reply} AS response_text, sentiment,
       r_mixed / tot AS sentiment_score_mixed, r_neg / tot AS sentiment_score_negative,
       r_neu / tot AS sentiment_score_neutral, r_pos / tot AS sentiment_score_positive,
       priority, priority_reasoning, arrived_at AT TIME ZONE 'UTC' AS processed_at
FROM p
"""


TRIAGE_STREAM_SQL = _triage_sql()
