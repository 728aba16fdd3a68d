"""Jobs over recorded model invocations (``model_calls``).

Attempts are grouped into calls (see ``operators.model_calls``), answers
are parsed strictly per step, and usage is summarised for cost and capacity
planning.  ``*_SQL`` constants state the exact results in SQL (DuckDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions.numbers import pct
from ticketflow.operators.model_calls import (STEP_STAGES, parsed_answers, retried_calls,
                                              with_answer)
from ticketflow.sources.tables import MODEL_CALLS, read_table


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MODEL_CALLS)


CALLS_CTE = """
WITH o AS (
  SELECT *, lag(attempt, 1) OVER w AS a1, lag(attempt, 2) OVER w AS a2, lag(attempt, 3) OVER w AS a3,
         lag(step, 1) OVER w AS s1, lag(step, 2) OVER w AS s2, lag(step, 3) OVER w AS s3,
         lag(ticket_id, 1) OVER w AS t1, lag(ticket_id, 2) OVER w AS t2, lag(ticket_id, 3) OVER w AS t3,
         row_number() OVER w AS pos
  FROM model_calls WINDOW w AS (ORDER BY call_id)
), c AS (
  SELECT *, CASE
    WHEN attempt = 2 AND a1 = 1 AND s1 IS NOT DISTINCT FROM step AND t1 IS NOT DISTINCT FROM ticket_id THEN pos - 1
    WHEN attempt = 3 AND a1 = 2 AND a2 = 1 AND s1 IS NOT DISTINCT FROM step AND t1 IS NOT DISTINCT FROM ticket_id
         AND s2 IS NOT DISTINCT FROM step AND t2 IS NOT DISTINCT FROM ticket_id THEN pos - 2
    WHEN attempt = 4 AND a1 = 3 AND a2 = 2 AND a3 = 1 AND s1 IS NOT DISTINCT FROM step AND t1 IS NOT DISTINCT FROM ticket_id
         AND s2 IS NOT DISTINCT FROM step AND t2 IS NOT DISTINCT FROM ticket_id
         AND s3 IS NOT DISTINCT FROM step AND t3 IS NOT DISTINCT FROM ticket_id THEN pos - 3
    ELSE pos END AS start
  FROM o
), calls AS (
  SELECT min(call_id) AS first_call_id, arg_min(step, pos) AS step, arg_min(ticket_id, pos) AS ticket_id,
         arg_min(model, pos) AS model, CAST(count(*) AS INTEGER) AS attempts,
         arg_max(status, pos) AS final_status, count(*) FILTER (WHERE status = 'ok') AS oks,
         sum(latency_ms) AS total_latency_ms, arg_max(called_at, pos) AS last_called_at,
         arg_max(raw_output, pos) AS final_output
  FROM c GROUP BY start
)
"""

# ---------------------------------------------------------------- retry_outcomes
RETRY_OUTCOMES_SQL = CALLS_CTE + """
SELECT first_call_id, step, ticket_id, attempts, final_status, coalesce(final_status = 'ok', false) AS succeeded,
       attempts = 4 AND oks = 0 AS exhausted, total_latency_ms FROM calls
"""


def retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model call (attempts grouped) and how it ended after its retries."""
    return retried_calls(_calls(spark, tables_dir), with_output=False).select(
        "first_call_id", "step", "ticket_id", "attempts", "final_status", "succeeded", "exhausted",
        "total_latency_ms")


# ---------------------------------------------------------------- call_success_rates
CALL_SUCCESS_RATES_SQL = CALLS_CTE + """
SELECT step, model, count(*) AS calls, count(*) FILTER (WHERE final_status = 'ok') AS succeeded,
       count(*) FILTER (WHERE attempts = 4 AND oks = 0) AS exhausted,
       count(*) FILTER (WHERE attempts > 1) AS retried,
       round_even(100.0 * count(*) FILTER (WHERE final_status = 'ok') / count(*) * 100, 0) / 100 AS success_pct
FROM calls GROUP BY step, model
"""


def call_success_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step and model: calls, successes after retries, exhausted and retried calls."""
    calls = retried_calls(_calls(spark, tables_dir), with_output=False)
    return (calls.groupBy("step", "model")
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if("succeeded").alias("succeeded"),
                 F.count_if("exhausted").alias("exhausted"),
                 F.count_if(F.col("attempts") > 1).alias("retried"))
            .withColumn("success_pct", pct(F.col("succeeded"), F.col("calls"))))


# ---------------------------------------------------------------- model_failure_rows
def model_failure_rows_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rows for calls that ended badly or whose final reply answer is unusable."""
    calls = retried_calls(_calls(spark, tables_dir))
    stage = F.element_at(F.create_map(*[x for k, v in STEP_STAGES.items()
                                        for x in (F.lit(k), F.lit(v))]), F.col("step"))
    calls = with_answer(calls, "final_output", "reply", "_reply")
    unusable = (F.col("step") == "reply") & F.col("succeeded") & ~F.col("_reply.parsed")
    return (calls.filter(~F.col("succeeded") | unusable)
            .select("first_call_id", F.col("ticket_id").alias("key"), stage.alias("stage"),
                    F.when(~F.col("succeeded"), F.col("final_status"))
                     .otherwise(F.lit("unparsable answer")).alias("error"),
                    F.col("last_called_at").cast("timestamp_ntz").alias("failed_at")))


def model_failure_rows(spark: SparkSession, tables_dir: str, failures_dir: str | None = None) -> DataFrame:
    """Failure rows for exhausted or unusable model calls, appended to the failures table."""
    from ticketflow.session import job_dir
    from ticketflow.sinks.outbox import append_failures
    rows = model_failure_rows_frame(spark, tables_dir)
    target = failures_dir or job_dir(spark, "failures")
    staged = job_dir(spark, "model_failures")
    rows.write.parquet(staged)
    out = spark.read.parquet(staged)
    append_failures(out, target)
    return out


# ---------------------------------------------------------------- token_usage_daily
TOKEN_USAGE_DAILY_SQL = """
SELECT CAST(called_at AT TIME ZONE 'UTC' AS DATE) AS day, model, step, count(*) AS calls,
       count(*) FILTER (WHERE status = 'ok') AS ok_calls,
       coalesce(sum(input_tokens), 0) AS input_tokens, coalesce(sum(output_tokens), 0) AS output_tokens
FROM model_calls GROUP BY ALL
"""


def token_usage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily calls and token sums per model and step, every attempt counted."""
    return (_calls(spark, tables_dir)
            .groupBy(F.to_date("called_at").alias("day"), "model", "step")
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status") == "ok").alias("ok_calls"),
                 F.coalesce(F.sum(F.col("input_tokens").cast("long")), F.lit(0)).alias("input_tokens"),
                 F.coalesce(F.sum(F.col("output_tokens").cast("long")), F.lit(0)).alias("output_tokens")))


# ---------------------------------------------------------------- model_latency_quantiles
def model_latency_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 latency of successful calls per step (exact counts)."""
    ok = _calls(spark, tables_dir).filter((F.col("status") == "ok") & F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return (ok.groupBy("step").agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
            .select("step", "calls", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


# ---------------------------------------------------------------- parse_*_answers
def parse_reply_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded reply answers parsed into reply text, priority and reasoning."""
    return parsed_answers(_calls(spark, tables_dir), "reply").select(
        "call_id", "ticket_id", "parsed", "response", "priority", "priority_reasoning")


def parse_judge_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded judge answers parsed into the four verdicts (non-booleans null)."""
    return parsed_answers(_calls(spark, tables_dir), "judge").select(
        "call_id", "ticket_id", "parsed", "contextual_relevance", "technical_accuracy",
        "professional_tone", "actionable_guidance")


def parse_sentiment_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded sentiment answers parsed into a label and four scores."""
    return parsed_answers(_calls(spark, tables_dir), "sentiment").select(
        "call_id", "ticket_id", "parsed", "sentiment", "score_mixed", "score_negative",
        "score_neutral", "score_positive")


def parse_synthesis_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded synthesis answers parsed into ticket content and its word count."""
    return parsed_answers(_calls(spark, tables_dir), "synthesis").select(
        "call_id", "parsed", "subject", "description", "first_name", "last_name", "full_name",
        "email", "company", "product", "issue_type", "description_words")


ANSWERS_CTE = r"""
WITH t0 AS (
  SELECT *, regexp_replace(raw_output, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS tr FROM model_calls WHERE status = 'ok'
), t1 AS (
  SELECT *, CASE WHEN regexp_matches(tr, '^```[^\n]*\n(.*)\n[ \t\r]*```$', 's')
                 THEN regexp_extract(tr, '^```[^\n]*\n(.*)\n[ \t\r]*```$', 1, 's') ELSE tr END AS a FROM t0
), ans0 AS (
  SELECT *, coalesce(json_valid(a) AND regexp_matches(a, '^[ \t\r\n]*\{.*\}[ \t\r\n]*$', 's')
                     AND try(json_type(a)) = 'OBJECT', false) AS ok FROM t1
), ans AS (SELECT * EXCLUDE (a), CASE WHEN ok THEN a END AS a FROM ans0
)
"""

PARSE_REPLY_ANSWERS_SQL = ANSWERS_CTE + """
, r AS (SELECT call_id, ticket_id, ok AND coalesce(json_type(a, '$.output') = 'OBJECT', false)
          AND coalesce(json_type(a, '$.output.customer_response') = 'VARCHAR', false) AS parsed, a
        FROM ans WHERE step = 'reply')
SELECT call_id, ticket_id, parsed,
  CASE WHEN parsed THEN json_extract_string(a, '$.output.customer_response') END AS response,
  CASE WHEN parsed AND json_type(a, '$.output.priority') = 'VARCHAR' THEN json_extract_string(a, '$.output.priority') END AS priority,
  CASE WHEN parsed AND json_type(a, '$.output.priority_reasoning') = 'VARCHAR' THEN json_extract_string(a, '$.output.priority_reasoning') END AS priority_reasoning
FROM r
"""

PARSE_JUDGE_ANSWERS_SQL = ANSWERS_CTE + """
, r AS (SELECT call_id, ticket_id, ok AND coalesce(json_type(a, '$.output') = 'OBJECT', false) AS parsed, a
        FROM ans WHERE step = 'judge')
SELECT call_id, ticket_id, parsed,
""" + ",\n".join(
    f"  CASE WHEN parsed AND json_type(a, '$.output.{c}') = 'BOOLEAN' THEN json_extract(a, '$.output.{c}')::BOOLEAN END AS {c}"
    for c in ["contextual_relevance", "technical_accuracy", "professional_tone", "actionable_guidance"]) + "\nFROM r"

PARSE_SENTIMENT_ANSWERS_SQL = ANSWERS_CTE + """
SELECT call_id, ticket_id, ok AS parsed,
  CASE WHEN ok AND json_type(a, '$.Sentiment') = 'VARCHAR' THEN json_extract_string(a, '$.Sentiment') END AS sentiment,
""" + ",\n".join(
    f"  CASE WHEN NOT ok THEN NULL WHEN json_type(a, '$.SentimentScore.{k}') IS NULL OR json_type(a, '$.SentimentScore.{k}') = 'NULL' THEN 0.0 "
    f"WHEN json_type(a, '$.SentimentScore.{k}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(a, '$.SentimentScore.{k}')::DOUBLE END AS {n}"
    for n, k in [("score_mixed", "Mixed"), ("score_negative", "Negative"), ("score_neutral", "Neutral"),
                 ("score_positive", "Positive")]) + "\nFROM ans WHERE step = 'sentiment'"

_SYN = [("subject", "subject"), ("description", "description"),
        ("first_name", "customer_contact_information.first_name"),
        ("last_name", "customer_contact_information.last_name"),
        ("full_name", "customer_contact_information.full_name"),
        ("email", "customer_contact_information.email"),
        ("company", "customer_contact_information.company"),
        ("product", "product_issue_information.product"),
        ("issue_type", "product_issue_information.issue_type")]
PARSE_SYNTHESIS_ANSWERS_SQL = ANSWERS_CTE + """
, r AS (SELECT call_id, ok AND coalesce(json_type(a, '$.output') = 'OBJECT', false) AS parsed, a
        FROM ans WHERE step = 'synthesis')
, f AS (SELECT call_id, parsed,
""" + ",\n".join(
    f"  CASE WHEN parsed AND json_type(a, '$.output.{p}') = 'VARCHAR' THEN json_extract_string(a, '$.output.{p}') END AS {n}"
    for n, p in _SYN) + """
  FROM r)
SELECT *, CAST(len(regexp_extract_all(description, '[^\\t\\n\\x{0B}\\f\\r \\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+')) AS INTEGER) AS description_words FROM f
"""


_FENCE_SQL = r"'^```[^\n]*\n(.*)\n[ \t\r]*```$'"
MODEL_FAILURE_ROWS_SQL = CALLS_CTE + r"""
, f AS (SELECT *, regexp_replace(final_output, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS tr FROM calls)
, g AS (SELECT *, CASE WHEN regexp_matches(tr, """ + _FENCE_SQL + """, 's')
                  THEN regexp_extract(tr, """ + _FENCE_SQL + r""", 1, 's') ELSE tr END AS a0 FROM f)
, h AS (SELECT *, coalesce(json_valid(a0) AND regexp_matches(a0, '^[ \t\r\n]*\{.*\}[ \t\r\n]*$', 's')
                           AND try(json_type(a0)) = 'OBJECT', false) AS ok FROM g)
, k AS (SELECT *, CASE WHEN ok THEN a0 END AS a FROM h)
, p AS (SELECT *, ok AND coalesce(json_type(a, '$.output') = 'OBJECT', false)
                  AND coalesce(json_type(a, '$.output.customer_response') = 'VARCHAR', false) AS parsed FROM k)
SELECT first_call_id, ticket_id AS key,
  CASE step WHEN 'reply' THEN 'generate_response' WHEN 'sentiment' THEN 'detect_sentiment'
            WHEN 'judge' THEN 'evaluate_response' WHEN 'synthesis' THEN 'generate_ticket' END AS stage,
  CASE WHEN NOT coalesce(final_status = 'ok', false) THEN final_status ELSE 'unparsable answer' END AS error,
  last_called_at AT TIME ZONE 'UTC' AS failed_at
FROM p
WHERE NOT coalesce(final_status = 'ok', false) OR (step = 'reply' AND final_status = 'ok' AND NOT parsed)
"""
