"""Jobs over the current-ticket store (``ticket_items``).

The store holds one item per ticket with the model's sentiment, reply and
priority.  These jobs run the offline rule backends beside the stored
answers, attach response windows, raise alerts and re-publish items as
events.  ``*_SQL`` constants state the exact results in SQL (DuckDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions.numbers import pct
from ticketflow.functions.text import cue_pattern
from ticketflow.operators.rules import (BUSINESS_RISK_CUES, ESCALATION_WINDOWS, LOW_IMPACT_CUES,
                                        NEGATIVE_CUES, OUTAGE_CUES, POSITIVE_CUES, PRODUCTION_CUES,
                                        STRONG_NEGATIVE_CUES, with_cue_sentiment,
                                        priority_rule, rule_priority)
from ticketflow.operators.rules import escalation_window as window_for_priority
from ticketflow.operators.alerts import high_priority_alerts as alerts_for
from ticketflow.operators.events import to_event_records
from ticketflow.sources.tables import TICKET_ITEMS, read_table


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TICKET_ITEMS)


def _cue_sql(text: str, phrase: str) -> str:
    return f"coalesce(regexp_matches({text}, '{cue_pattern(phrase)[4:]}', 'i'), false)"


def _weight_sql(text: str, cues: dict) -> str:
    return " + ".join(f"CASE WHEN {_cue_sql(text, c)} THEN {w} ELSE 0 END" for c, w in cues.items())


def _any_sql(text: str, cues: list) -> str:
    return "(" + " OR ".join(_cue_sql(text, c) for c in cues) + ")"


_CUE_SCORES_CTE = f"""
WITH w AS (
  SELECT *, ({_weight_sql("coalesce(description, '')", NEGATIVE_CUES)}) AS neg,
            ({_weight_sql("coalesce(description, '')", POSITIVE_CUES)}) AS pos
  FROM ticket_items
), s AS (
  SELECT *, 2 * least(neg, pos) AS r_mixed, neg - least(neg, pos) AS r_neg, 1 AS r_neu,
            pos - least(neg, pos) AS r_pos, (neg + pos + 1)::DOUBLE AS tot FROM w
), cue AS (
  SELECT *, CASE greatest(r_mixed, r_neg, r_neu, r_pos)
              WHEN r_neu THEN 'NEUTRAL' WHEN r_mixed THEN 'MIXED'
              WHEN r_neg THEN 'NEGATIVE' ELSE 'POSITIVE' END AS rule_sentiment
  FROM s
)
"""

# ---------------------------------------------------------------- sentiment_cue_scores
SENTIMENT_CUE_SCORES_SQL = _CUE_SCORES_CTE + """
SELECT ticket_id, rule_sentiment AS sentiment, r_mixed / tot AS score_mixed, r_neg / tot AS score_negative,
       r_neu / tot AS score_neutral, r_pos / tot AS score_positive
FROM cue
"""


def sentiment_cue_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-backend sentiment label and four scores for each stored description."""
    return with_cue_sentiment(_items(spark, tables_dir).select("ticket_id", "description")).select(
        "ticket_id", "sentiment", "score_mixed", "score_negative", "score_neutral", "score_positive")


# ---------------------------------------------------------------- sentiment_rule_agreement
SENTIMENT_RULE_AGREEMENT_SQL = _CUE_SCORES_CTE + """
SELECT sentiment, rule_sentiment, count(*) AS tickets FROM cue GROUP BY ALL
"""


def sentiment_rule_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts: stored model sentiment against the rule-backend sentiment."""
    return (with_cue_sentiment(_items(spark, tables_dir).select("sentiment", "description"), prefix="rule_")
            .select("sentiment", "rule_sentiment")
            .groupBy("sentiment", "rule_sentiment").agg(F.count(F.lit(1)).alias("tickets")))


# ---------------------------------------------------------------- classify_priority
_T = "(coalesce(subject, '') || chr(10) || coalesce(description, ''))"
_RULE_SQL = f"""CASE
    WHEN {_any_sql(_T, BUSINESS_RISK_CUES)} THEN 1
    WHEN sentiment IS NOT DISTINCT FROM 'POSITIVE' THEN 2
    WHEN {_any_sql(_T, OUTAGE_CUES)} THEN 3
    WHEN sentiment IS NOT DISTINCT FROM 'NEGATIVE' AND ({_any_sql(_T, PRODUCTION_CUES)} OR {_any_sql(_T, STRONG_NEGATIVE_CUES)}) THEN 4
    WHEN sentiment IS NOT DISTINCT FROM 'NEGATIVE' OR sentiment IS NOT DISTINCT FROM 'MIXED' THEN 5
    WHEN {_any_sql(_T, PRODUCTION_CUES)} THEN 6
    WHEN {_any_sql(_T, LOW_IMPACT_CUES)} THEN 7
    ELSE 8 END"""
_RULES_CTE = f"""
WITH r AS (SELECT *, CAST({_RULE_SQL} AS INTEGER) AS rule FROM ticket_items),
rp AS (SELECT *, CASE WHEN rule IN (1, 3, 4) THEN 'HIGH' WHEN rule IN (2, 7) THEN 'NORMAL'
                      ELSE 'MEDIUM' END AS rule_priority FROM r)
"""
CLASSIFY_PRIORITY_SQL = _RULES_CTE + "SELECT ticket_id, rule_priority AS priority, rule FROM rp"


def classify_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-backend priority and the number of the rule that decided it."""
    rule = priority_rule(F.col("subject"), F.col("description"), F.col("sentiment"))
    return (_items(spark, tables_dir).select("ticket_id", rule.alias("rule"))
            .select("ticket_id", rule_priority(F.col("rule")).alias("priority"), "rule"))


# ---------------------------------------------------------------- priority_rule_agreement
PRIORITY_RULE_AGREEMENT_SQL = _RULES_CTE + """
SELECT product, count(*) AS tickets,
       count(*) FILTER (WHERE priority = rule_priority) AS agree,
       round_even(100.0 * count(*) FILTER (WHERE priority = rule_priority) / count(*) * 100, 0) / 100 AS agree_pct
FROM rp GROUP BY product
"""


def priority_rule_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, how often the stored priority equals the rule-backend priority."""
    rule = priority_rule(F.col("subject"), F.col("description"), F.col("sentiment"))
    agree = F.coalesce(F.col("priority") == rule_priority(rule), F.lit(False))
    return (_items(spark, tables_dir)
            .select("product", agree.alias("_agree"))
            .groupBy("product")
            .agg(F.count(F.lit(1)).alias("tickets"), F.count_if("_agree").alias("agree"))
            .withColumn("agree_pct", pct(F.col("agree"), F.col("tickets"))))


# ---------------------------------------------------------------- escalation_window
ESCALATION_WINDOW_SQL = "SELECT ticket_id, priority, CASE priority " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in ESCALATION_WINDOWS.items()) + " END AS window FROM ticket_items"


def escalation_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current ticket with the response window its priority promises."""
    return _items(spark, tables_dir).select(
        "ticket_id", "priority", window_for_priority(F.col("priority")).alias("window"))


# ---------------------------------------------------------------- high_priority_alerts
HIGH_PRIORITY_ALERTS_SQL = """
SELECT 'high_priority' AS kind, ticket_id AS key, 'High Priority Ticket Alert' AS subject,
       'HIGH priority ticket detected ' || coalesce(ticket_id, 'null') || ' submitted at '
       || coalesce(submitted_at, 'null') || ': ' || coalesce(priority_reasoning, 'null') AS message
FROM ticket_items WHERE priority = 'HIGH'
"""


def high_priority_alerts(spark: SparkSession, tables_dir: str, outbox_dir: str | None = None) -> DataFrame:
    """Alert rows for current tickets whose priority is exactly ``HIGH``.

    The alerts are appended to the outbox (``outbox_dir``, or a new run
    folder), once per ticket even when the job is replayed.
    """
    from ticketflow.session import job_dir
    from ticketflow.sinks.outbox import append_once
    alerts = alerts_for(_items(spark, tables_dir))
    append_once(alerts, outbox_dir or job_dir(spark, "outbox"))
    return alerts


# ---------------------------------------------------------------- publish_ticket_events
def publish_ticket_events(spark: SparkSession, tables_dir: str, sink_dir: str | None = None) -> DataFrame:
    """Current tickets as ``TicketSubmitted`` records: key ticket_id, value UTF-8 JSON.

    The records are written as Parquet to ``sink_dir`` (or a new run
    folder) and returned from there; ``operators.events.publish_records``
    sends them to Kafka instead.
    """
    from ticketflow.session import job_dir
    path = sink_dir or job_dir(spark, "events")
    to_event_records(_items(spark, tables_dir)).write.mode("append").parquet(path)
    return spark.read.parquet(path)


PUBLISH_TICKET_EVENTS_SQL = """
SELECT ticket_id AS key, encode(CAST(to_json({
  'eventName': 'TicketSubmitted', 'ticketId': ticket_id, 'submittedAt': submitted_at,
  'data': {'subject': subject, 'description': description,
           'customer_contact_information': {'full_name': customer_name, 'email': customer_email},
           'product_issue_information': {'product': product, 'issue_type': issue_type}}}) AS VARCHAR)) AS value
FROM ticket_items
"""
