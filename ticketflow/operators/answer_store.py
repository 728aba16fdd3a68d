"""Judging replies with stored answers: a question is put to the judge once, in this run or an earlier one.

A question is what the judge sees: subject, description and reply.  Its key is
a digest of these texts and the judge's settings, so another model or
temperature asks anew.  Usable answers are appended to the store before
anything reads them; failed calls leave nothing there and are repeated by the
next run.  One writer at a time.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.operators.evaluation import with_appropriateness, write_evaluations
from ticketflow.operators.inference import STEP_SETTINGS
from ticketflow.operators.rules import actionable_guidance, on_topic, professional_tone, technical_terms_found
from ticketflow.schemas import CRITERIA, FAILURE_SCHEMA
from ticketflow.session import job_dir
from ticketflow.sinks.outbox import append_failures, read_or_empty

ANSWER_SCHEMA = "question string, " + ", ".join(f"{c} boolean" for c in CRITERIA)
RULE_JUDGE_SETTINGS = {"model": "rubric-rules", **STEP_SETTINGS["judge"]}
_NO_DAY = -2 ** 31  # replies without a processing time come before every day

# Takes (question, subject, description, response_text); returns the answers
# (question and four booleans) and a failure row for each question without one.
Judge = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def rule_judge(questions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The offline judge: rubric rules over what a question holds."""
    reply = F.col("response_text")
    answers = questions.select(
        "question", on_topic(reply, F.col("subject"), F.col("description")).alias("contextual_relevance"),
        (technical_terms_found(reply) > 0).alias("technical_accuracy"),
        professional_tone(reply).alias("professional_tone"), actionable_guidance(reply).alias("actionable_guidance"))
    return answers, questions.sparkSession.createDataFrame([], FAILURE_SCHEMA)


def client_judge(client_factory: Callable[[], object], settings: dict, **call_options) -> Judge:
    """A live model as judge, one call per question (see `inference.complete`)."""
    from ticketflow.operators.model_steps import question_verdicts_with_client
    return lambda questions: question_verdicts_with_client(questions, client_factory, settings=settings, **call_options)


def _settings_id(settings: dict) -> str:
    return hashlib.sha256(json.dumps(settings, sort_keys=True).encode()).hexdigest()[:16]


def question_key(settings: dict, *texts: Column) -> Column:
    """Digest of the settings and the texts; lengths keep ("ab", "c") and ("a", "bc") apart."""
    sized = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(F.lit(_settings_id(settings)), *sized), 256)


def judge_once(rows: DataFrame, answers_dir: str, verdicts_dir: str, judge: Judge = rule_judge,
               settings: dict = RULE_JUDGE_SETTINGS) -> DataFrame:
    """Judge every stored reply, asking only what the store at ``answers_dir`` can't answer.

    Verdicts of all rows go to ``verdicts_dir``, replacing those of the last
    run; a null reply fails all four criteria unasked.  Rows whose question
    got no usable answer have no verdict; the question is logged in
    ``<verdicts_dir>_failures``.  Returns per processing day ``(day, replies,
    no_reply, asked, reused)``; a question counts as asked on its first day.
    """
    spark = rows.sparkSession
    answers_path = f"{answers_dir.rstrip('/')}/settings={_settings_id(settings)}"
    texts = [F.coalesce("subject", F.lit("")).alias("subject"), F.coalesce("description", F.lit("")).alias("description"),
             "response_text"]
    keyed = (rows.select("ticket_id", "processed_at", F.to_date("processed_at").alias("day"), *texts)
             .withColumn("question", question_key(settings, F.col("subject"), F.col("description"), F.col("response_text"))))
    replied = keyed.where(F.col("response_text").isNotNull())

    # Repeated questions combine before the shuffle; a day's number keeps the aggregate hash-based.
    questions = (replied.groupBy("question", "subject", "description", "response_text")
                 .agg(F.min(F.coalesce(F.unix_date("day"), F.lit(_NO_DAY))).alias("first_day")))
    stored = read_or_empty(spark, answers_path, ANSWER_SCHEMA)
    asked_path = job_dir(spark, "asked")
    questions.join(stored.select("question"), "question", "left_anti").write.parquet(asked_path)
    asked = spark.read.parquet(asked_path)

    answers, failures = judge(asked.drop("first_day"))
    answers.select("question", *CRITERIA).write.mode("append").parquet(answers_path)
    append_failures(failures, f"{verdicts_dir.rstrip('/')}_failures")

    known = read_or_empty(spark, answers_path, ANSWER_SCHEMA)
    judged = replied.select("ticket_id", "processed_at", "question").join(known, "question").drop("question")
    unasked = keyed.where(F.col("response_text").isNull()).select(
        "ticket_id", "processed_at", *[F.lit(False).alias(c) for c in CRITERIA])
    write_evaluations(with_appropriateness(judged.unionByName(unasked)), verdicts_dir)

    by_day = keyed.groupBy("day").agg(F.count(F.lit(1)).alias("replies"), F.count_if(F.col("response_text").isNull()).alias("no_reply"),
                                      F.lit(0).cast("long").alias("asked"))
    first = F.when(F.col("first_day") > _NO_DAY, F.date_from_unix_date("first_day"))
    new = asked.groupBy(first.alias("day")).agg(F.lit(0).cast("long").alias("replies"), F.lit(0).cast("long").alias("no_reply"),
                                                F.count(F.lit(1)).alias("asked"))
    return (by_day.unionByName(new).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("replies", "no_reply", "asked")])
            .withColumn("reused", F.col("replies") - F.col("no_reply") - F.col("asked")))
