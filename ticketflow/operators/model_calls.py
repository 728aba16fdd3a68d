"""Recorded model invocations: answers, retried calls and their outcomes.

``model_calls`` has one row per attempt.  Answers are parsed strictly: one
enclosing code fence is removed, and the rest must be exactly one JSON
object; truncated answers or answers with leading prose are not repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.json_text import (computed_once, parse_variant_into, strip_code_fence,
                                            variant_boolean, variant_kind, variant_number,
                                            variant_string)
from ticketflow.functions.text import word_count
from ticketflow.operators.sequence import with_position, with_predecessors
from ticketflow.schemas import CRITERIA

TRANSIENT_STATUSES = ("throttled", "timeout", "service_error", "model_not_ready")
MAX_ATTEMPTS = 4

# Failure stage of each model step.
STEP_STAGES = {"reply": "generate_response", "sentiment": "detect_sentiment",
               "judge": "evaluate_response", "synthesis": "generate_ticket"}


def _is_object(v: Column, path: str) -> Column:
    return F.coalesce(variant_kind(v, path).startswith("OBJECT<"), F.lit(False))


def _reply_fields(ok: Column, v: Column) -> Column:
    response = variant_string(v, "$.output.customer_response")
    parsed = ok & _is_object(v, "$.output") & response.isNotNull()
    return F.struct(parsed.alias("parsed"),
                    F.when(parsed, response).alias("response"),
                    F.when(parsed, variant_string(v, "$.output.priority")).alias("priority"),
                    F.when(parsed, variant_string(v, "$.output.priority_reasoning")).alias("priority_reasoning"))


def _judge_fields(ok: Column, v: Column) -> Column:
    parsed = ok & _is_object(v, "$.output")
    return F.struct(parsed.alias("parsed"),
                    *[F.when(parsed, variant_boolean(v, f"$.output.{c}")).alias(c) for c in CRITERIA])


SCORE_KEYS = [("score_mixed", "Mixed"), ("score_negative", "Negative"),
              ("score_neutral", "Neutral"), ("score_positive", "Positive")]


def _sentiment_fields(ok: Column, v: Column) -> Column:
    fields = [ok.alias("parsed"), F.when(ok, variant_string(v, "$.Sentiment")).alias("sentiment")]
    for name, key in SCORE_KEYS:
        fields.append(F.when(ok, variant_number(v, f"$.SentimentScore.{key}", 0.0)).alias(name))
    return F.struct(*fields)


SYNTHESIS_FIELDS = [("subject", "$.output.subject"), ("description", "$.output.description"),
                    ("first_name", "$.output.customer_contact_information.first_name"),
                    ("last_name", "$.output.customer_contact_information.last_name"),
                    ("full_name", "$.output.customer_contact_information.full_name"),
                    ("email", "$.output.customer_contact_information.email"),
                    ("company", "$.output.customer_contact_information.company"),
                    ("product", "$.output.product_issue_information.product"),
                    ("issue_type", "$.output.product_issue_information.issue_type")]


def _synthesis_fields(ok: Column, v: Column) -> Column:
    parsed = ok & _is_object(v, "$.output")
    fields = [parsed.alias("parsed")]
    for name, path in SYNTHESIS_FIELDS:
        fields.append(F.when(parsed, variant_string(v, path)).alias(name))
    fields.append(word_count(F.when(parsed, variant_string(v, "$.output.description"))).alias("description_words"))
    return F.struct(*fields)


ANSWER_FIELDS = {"reply": _reply_fields, "judge": _judge_fields, "sentiment": _sentiment_fields,
                 "synthesis": _synthesis_fields}


def with_answer(df: DataFrame, raw_col: str, step: str, out: str = "_a") -> DataFrame:
    """Add struct ``out`` with the parsed answer of ``step`` from text column ``raw_col``.

    The answer is trimmed, one enclosing code fence removed, and the rest
    parsed once as a JSON object (``parsed`` tells whether it is usable):
    reply ``(response, priority, priority_reasoning)``, judge (four
    booleans, non-booleans null), sentiment (label and scores, absent scores
    0.0) or synthesis (ticket content and ``description_words``).
    """
    parsed = parse_variant_into(df, strip_code_fence(F.col(raw_col)), "_aok", "_av")
    return computed_once(parsed, {out: ANSWER_FIELDS[step](F.col("_aok"), F.col("_av"))}).drop("_aok", "_av")


def parsed_answers(calls: DataFrame, step: str) -> DataFrame:
    """``ok`` calls of one step with their parsed answer fields flattened."""
    ok_calls = (calls.filter((F.col("step") == step) & (F.col("status") == "ok"))
                .select("call_id", "ticket_id", "called_at", "raw_output"))
    return with_answer(ok_calls, "raw_output", step).select("call_id", "ticket_id", "called_at", "_a.*")


def latest_answers(calls: DataFrame, step: str) -> DataFrame:
    """Per ticket, the latest ``ok`` answer of ``step`` that parses (ties: greatest call_id).

    ``max_by`` is a partial aggregate, so a ticket with many calls is
    combined map-side before the shuffle.
    """
    answers = parsed_answers(calls.filter(F.col("ticket_id").isNotNull()), step).filter("parsed")
    fields = [c for c in answers.columns if c not in ("ticket_id", "parsed")]
    return (answers.groupBy("ticket_id")
            .agg(F.max_by(F.struct(*fields), F.struct("called_at", "call_id")).alias("_w"))
            .select("ticket_id", "_w.*"))


def retried_calls(calls: DataFrame, with_log: bool = False, with_output: bool = True) -> DataFrame:
    """Group attempts into calls: one row per call with its outcome.

    In ``call_id`` order a call is an attempt-1 row plus the rows right after
    it with attempts 2, 3, 4 in sequence, the same step and the same ticket
    (nulls equal).  Any other row is a call of its own.  Returns
    ``first_call_id, step, ticket_id, model, attempts, final_status,
    succeeded, exhausted, total_latency_ms, last_called_at, final_output``
    and, with ``with_log``, ``attempt_log``: the ``(status, raw_output)`` of
    each attempt in order (at most four per call).  Without ``with_output``
    the answers, the bulk of the log, are neither read nor returned.
    """
    output = ["raw_output"] if with_output or with_log else []
    slim = calls.select("call_id", "step", "ticket_id", "attempt", "model", "status",
                        "latency_ms", "called_at", *output)
    pos = with_position(slim, "call_id")
    depth = MAX_ATTEMPTS - 1
    nb = with_predecessors(pos, "_pos", ["attempt", "step", "ticket_id"], depth)
    a = F.col("attempt")

    def link(k: int) -> Column:
        return (F.coalesce(F.col(f"_has_{k}"), F.lit(False))
                & (F.col(f"attempt_{k}") == a - k)
                & F.col(f"step_{k}").eqNullSafe(F.col("step"))
                & F.col(f"ticket_id_{k}").eqNullSafe(F.col("ticket_id")))

    continues = F.lit(False)
    for n in range(2, MAX_ATTEMPTS + 1):
        chain = F.lit(True)
        for k in range(1, n):
            chain = chain & link(k)
        continues = continues | ((a == n) & chain)
    start = F.when(continues, F.col("_pos") - (a - 1)).otherwise(F.col("_pos"))
    grouped = (nb.select(start.alias("_start"), "_pos", "call_id", "step", "ticket_id", "model",
                         "status", "latency_ms", "called_at", *output)
               .groupBy("_start")
               .agg(F.min("call_id").alias("first_call_id"),
                    F.min_by("step", "_pos").alias("step"),
                    F.min_by("ticket_id", "_pos").alias("ticket_id"),
                    F.min_by("model", "_pos").alias("model"),
                    F.count(F.lit(1)).cast("int").alias("attempts"),
                    F.max_by("status", "_pos").alias("final_status"),
                    F.count_if(F.col("status") == "ok").alias("_oks"),
                    F.sum(F.col("latency_ms").cast("long")).alias("total_latency_ms"),
                    F.max_by("called_at", "_pos").alias("last_called_at"),
                    *[F.max_by(c, "_pos").alias("final_output") for c in output],
                    *([F.transform(F.sort_array(F.collect_list(F.struct("_pos", "status", "raw_output"))),
                                   lambda x: F.struct(x["status"].alias("status"),
                                                      x["raw_output"].alias("raw_output")))
                       .alias("attempt_log")] if with_log else [])))
    return (grouped
            .withColumn("succeeded", F.coalesce(F.col("final_status") == "ok", F.lit(False)))
            .withColumn("exhausted", (F.col("attempts") == MAX_ATTEMPTS) & (F.col("_oks") == 0))
            .drop("_start", "_oks"))


def call_outcome(attempts: str, most: int = MAX_ATTEMPTS) -> Column:
    """``struct(text, error, attempts)`` of a call from the column with its attempts ``(status, raw_output)`` in order.

    An attempt that is missing where a call needs it ends the call, as the
    model was not asked again.
    """
    log = F.slice(attempts, 1, most)
    final = F.get(F.filter(log, lambda a: ~a["status"].isin(*TRANSIENT_STATUSES)), F.lit(0))
    used = F.coalesce(F.greatest(F.size(log), F.lit(0)), F.lit(0))
    place = F.when(final.isNotNull(), F.array_position(F.transform(log, lambda a: ~a["status"].isin(*TRANSIENT_STATUSES)), True))
    text = F.when(final["status"] == "ok", final["raw_output"])
    error = (F.when(final["status"] == "ok", F.when(text.isNull(), "empty answer")).when(final.isNotNull(), final["status"])
             .when(used >= most, F.element_at(log, -1)["status"]).otherwise("no recorded answer"))
    return F.struct(text.alias("text"), error.alias("error"),
                    F.coalesce(place, F.least(used + 1, F.lit(most))).cast("int").alias("attempts"))


def latest_answers_by_ticket(calls: DataFrame, steps: tuple[str, ...] = ("sentiment", "reply")) -> DataFrame:
    """One row per ticket with the latest usable answer of each step as a struct column.

    A single scan and a single aggregation serve all steps: each ``ok`` call
    is parsed with its step's rules, and per ticket ``max_by`` keeps, for
    every step, the answer with the greatest ``(called_at, call_id)`` among
    those that parse (unusable answers have a null ordering and are
    skipped).  A step without a usable answer gives a null struct.
    """
    ok = (calls.filter(F.col("step").isin(*steps) & (F.col("status") == "ok") & F.col("ticket_id").isNotNull())
          .select("call_id", "ticket_id", "called_at", "step", "raw_output"))
    parsed = parse_variant_into(ok, strip_code_fence(F.col("raw_output")), "_aok", "_av")
    parsed = computed_once(parsed, {
        s: F.when(F.col("step") == s, ANSWER_FIELDS[s](F.col("_aok"), F.col("_av"))) for s in steps})
    order = F.struct("called_at", "call_id")
    return parsed.groupBy("ticket_id").agg(*[
        F.max_by(F.col(s), F.when(F.coalesce(F.col(s)["parsed"], F.lit(False)), order)).alias(s)
        for s in steps])
