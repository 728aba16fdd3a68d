"""Model-backed steps with a live client: reply generation and reply judging.

Both follow the same path: build the prompt as a column, call the model
once per row through ``inference.complete`` (retries inside), parse the
answer strictly, and split the rows into results and failure rows.  The
answers are written to the session's work folder before anything else reads
them, since model calls cost money and are not repeatable.  ``settings``
(``model``, ``temperature``, ``max_tokens``) override those of the step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.operators.enrich import with_response_prompt
from ticketflow.operators.inference import STEP_SETTINGS, complete
from ticketflow.operators.model_calls import SYNTHESIS_FIELDS, with_answer
from ticketflow.operators.prompts import evaluation_prompt
from ticketflow.schemas import CRITERIA
from ticketflow.session import job_dir


def _answers(asked: DataFrame, client_factory: Callable[[], object], step: str, keep: tuple[str, ...],
             settings: dict | None = None, **call_options) -> DataFrame:
    """One call per row of ``asked``, stored, with the parsed answer."""
    done = complete(asked, client_factory, keep=keep, settings={**STEP_SETTINGS.get(step, {}), **(settings or {})},
                    **call_options)
    path = job_dir(asked.sparkSession, "answers")
    done.write.parquet(path)
    return with_answer(asked.sparkSession.read.schema(done.schema).parquet(path), "text", step)


def _split(answered: DataFrame, stage: str, key: str, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    ok = F.col("error").isNull() & F.coalesce(F.col("_a.parsed"), F.lit(False))
    results = answered.filter(ok).select(*[c for c in answered.columns if c not in ("_a", "text", "error", "attempts")],
                                         *[F.col(f"_a.{f}").alias(f) for f in fields])
    failures = answered.filter(~ok).select(
        F.col(key).alias("key"), F.lit(stage).alias("stage"),
        F.coalesce(F.col("error"), F.lit("unparsable answer")).alias("error"),
        F.current_timestamp().cast("timestamp_ntz").alias("failed_at"))
    return results, failures


def replies_with_client(inputs: DataFrame, client_factory: Callable[[], object],
                        **call_options) -> tuple[DataFrame, DataFrame]:
    """Replies from a live model for the eight reply inputs (see ``enrich.model_inputs``).

    Returns ``(replies, failures)``: replies carry ``response``, ``priority``
    and ``priority_reasoning``; unanswered or unusable rows become failure
    rows with stage ``generate_response``.
    """
    prompts = with_response_prompt(inputs)
    keep = tuple(c for c in prompts.columns if c != "prompt")
    answered = _answers(prompts, client_factory, "reply", keep, **call_options)
    return _split(answered, "generate_response", "ticket_id", ["response", "priority", "priority_reasoning"])


def tickets_with_client(prompts: DataFrame, client_factory: Callable[[], object], key: str = "row_id",
                        **call_options) -> tuple[DataFrame, DataFrame]:
    """Tickets that a live model writes for ``prompts (row_id, prompt)``, one call each.

    Returns ``(tickets, failures)``: tickets carry ``key``, ``called_at`` and the
    answer's fields; unusable answers become failure rows with stage ``synthesis``.
    """
    asked = prompts.select(key, "prompt", F.current_timestamp().alias("called_at"))
    answered = _answers(asked, client_factory, "synthesis", (key, "called_at"), **call_options)
    return _split(answered, "synthesis", key, [name for name, _ in SYNTHESIS_FIELDS])


def verdicts_with_client(rows: DataFrame, client_factory: Callable[[], object],
                         **call_options) -> tuple[DataFrame, DataFrame]:
    """Judge stored replies with a live model; returns ``(verdicts, failures)``.

    A null reply fails all four criteria without a call.  Verdicts that are
    not JSON booleans count as false (doubt is a fail); answers that do not
    parse become failure rows with stage ``evaluate_response``.
    """
    base = rows.select("ticket_id", "processed_at", "subject", "description", "response_text")
    no_reply = base.filter(F.col("response_text").isNull()).select(
        "ticket_id", "processed_at", *[F.lit(False).alias(c) for c in CRITERIA])
    to_judge = base.filter(F.col("response_text").isNotNull()).withColumn(
        "prompt", evaluation_prompt(F.col("subject"), F.col("description"), F.col("response_text")))
    answered = _answers(to_judge, client_factory, "judge", ("ticket_id", "processed_at"), **call_options)
    judged, failures = _split(answered, "evaluate_response", "ticket_id", CRITERIA)
    judged = judged.select("ticket_id", "processed_at",
                           *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in CRITERIA])
    verdicts = judged.unionByName(no_reply)
    overall = F.lit(True)
    for c in CRITERIA:
        overall = overall & F.col(c)
    return verdicts.withColumn("response_appropriateness", overall), failures


def question_verdicts_with_client(questions: DataFrame, client_factory: Callable[[], object],
                                  **call_options) -> tuple[DataFrame, DataFrame]:
    """Answers of a live judge to ``(question, subject, description, response_text)``, one call each.

    Returns ``(answers, failures)``, both keyed by question; a verdict that is not a JSON boolean counts as false.
    """
    prompts = questions.select("question", evaluation_prompt(F.col("subject"), F.col("description"), F.col("response_text"))
                               .alias("prompt"))
    answers, failures = _split(_answers(prompts, client_factory, "judge", ("question",), **call_options),
                               "evaluate_response", "question", CRITERIA)
    return answers.select("question", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in CRITERIA]), failures


def sentiment_with_client(rows: DataFrame, client_factory: Callable[[], object], text: str = "description",
                          key: str = "ticket_id", **call_options) -> tuple[DataFrame, DataFrame]:
    """Sentiment from a live sentiment service, one call per row on ``text`` alone.

    The service answers ``{"Sentiment": ..., "SentimentScore": {"Mixed": ..., ...}}``;
    returns ``(scored, failures)`` where scored rows carry ``sentiment`` and
    the four ``score_*`` columns, and refused or unusable answers become
    failure rows with stage ``detect_sentiment``.
    """
    keep = tuple(c for c in rows.columns if c != "prompt")
    asked = rows.withColumn("prompt", F.col(text))
    answered = _answers(asked, client_factory, "sentiment", keep, **call_options)
    return _split(answered, "detect_sentiment", key,
                  ["sentiment", "score_mixed", "score_negative", "score_neutral", "score_positive"])
