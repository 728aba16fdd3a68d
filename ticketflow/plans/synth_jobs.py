"""Synthetic ticket generation from the scenario catalogue (``scenarios``).

``n`` defaults to the number of records in ``ticket_stream`` so the
synthetic load mirrors the real event volume; pass it explicitly to
generate any amount.  Output depends only on ``seed`` and the row id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.operators import synth
from ticketflow.functions.timefmt import instant_to_ntz
from ticketflow.operators.events import ticket_event, to_json_bytes
from ticketflow.operators.model_calls import SYNTHESIS_FIELDS, parsed_answers
from ticketflow.operators.model_steps import tickets_with_client
from ticketflow.operators.prompts import generation_prompt
from ticketflow.session import job_dir
from ticketflow.sinks.outbox import append_failures
from ticketflow.sources.tables import MODEL_CALLS, SCENARIOS, TICKET_STREAM, read_table

DEFAULT_SEED = 42


def _n(spark: SparkSession, tables_dir: str, n: int | None) -> int:
    return n if n is not None else read_table(spark, tables_dir, TICKET_STREAM).count()


def _scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCENARIOS)


def assign_scenarios(spark: SparkSession, tables_dir: str, n: int | None = None,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """A (product, issue_type) per synthetic row, uniform over distinct catalogue pairs."""
    rows = spark.range(_n(spark, tables_dir, n)).withColumnRenamed("id", "row_id")
    return synth.assign_scenarios(rows, _scenarios(spark, tables_dir), seed).select(
        "row_id", "product", "issue_type")


def _targets_and_scenarios(spark, tables_dir, n, seed) -> DataFrame:
    count = _n(spark, tables_dir, n)
    targets = synth.weighted_targets(spark, count, seed)
    return synth.assign_scenarios(targets, _scenarios(spark, tables_dir), seed)


def generation_prompts(spark: SparkSession, tables_dir: str, n: int | None = None,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """The ticket-writing prompt per synthetic row from target sentiment, product and issue."""
    rows = _targets_and_scenarios(spark, tables_dir, n, seed)
    return rows.select("row_id", "target", "product", "issue_type",
                       generation_prompt(F.col("target"), F.col("product"), F.col("issue_type")).alias("prompt"))


def synthetic_ticket_content(spark: SparkSession, tables_dir: str, n: int | None = None,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """Ticket content per generation prompt, written by the rule backend."""
    rows = _targets_and_scenarios(spark, tables_dir, n, seed)
    content = synth.rule_ticket_content(rows, seed)
    return content.select("row_id", "target", "product", "issue_type", "subject", "description",
                          "first_name", "last_name", "full_name", "email", "company")


SYNTHETIC_COLUMNS = ["ticket_id", "eventName", "submitted_at", "subject", "description", "first_name",
                     "last_name", "full_name", "email", "company", "product", "issue_type"]


def synthesize_tickets(spark: SparkSession, tables_dir: str, n: int | None = None,
                       seed: int = DEFAULT_SEED, sink_dir: str | None = None) -> DataFrame:
    """``n`` synthetic ticket events, published as UTF-8 JSON records keyed by ticket id."""
    rows = _targets_and_scenarios(spark, tables_dir, n, seed)
    tickets = synth.submission_times(synth.rule_ticket_content(rows, seed), seed) \
        .withColumn("eventName", F.lit("TicketSubmitted"))
    path = sink_dir or job_dir(spark, "synthetic_events")
    (tickets.select(F.col("ticket_id").alias("key"), to_json_bytes(ticket_event(tickets)).alias("value"), *SYNTHETIC_COLUMNS)
     .write.mode("append").parquet(path))
    return spark.read.parquet(path).select(*SYNTHETIC_COLUMNS)


def synthesize_tickets_with_model(spark: SparkSession, tables_dir: str, run_dir: str | None = None, client=None,
                                  n: int | None = None, seed: int = DEFAULT_SEED, **call_options) -> DataFrame:
    """Ticket events from a model's answers, published as JSON records keyed by ticket id.

    The answers are the recorded synthesis calls, or with ``client`` (a
    client factory) those of a live model to ``n`` generation prompts, whose
    rows then stand for the calls.  Unusable answers go to the failures
    table.
    """
    run = run_dir or job_dir(spark, "model_tickets")
    fields = [name for name, _ in SYNTHESIS_FIELDS]
    if client is None:
        calls = read_table(spark, tables_dir, MODEL_CALLS)
        answers = parsed_answers(calls, "synthesis").select("call_id", "called_at", "parsed", *fields)
        answers.write.parquet(f"{run}/answers")
        answers = spark.read.parquet(f"{run}/answers")
        failures = answers.where(~F.col("parsed")).select(
            F.col("call_id").cast("string").alias("key"), F.lit("synthesis").alias("stage"),
            F.lit("unparsable answer").alias("error"), instant_to_ntz(F.col("called_at")).alias("failed_at"))
        answers = answers.where("parsed")
    else:
        answers, failures = tickets_with_client(generation_prompts(spark, tables_dir, n, seed), client, **call_options)
        answers = answers.withColumnRenamed("row_id", "call_id")
    append_failures(failures.withColumn("key", F.col("key").cast("string")), f"{run}/failures")
    tickets = synth.answer_tickets(answers, seed).select("call_id", *SYNTHETIC_COLUMNS)
    (tickets.select(F.col("ticket_id").alias("key"), to_json_bytes(ticket_event(tickets)).alias("value"), *tickets.columns)
     .write.parquet(f"{run}/events"))
    return spark.read.parquet(f"{run}/events").select(*tickets.columns)


def _draw_sql(name: str, seed: int = DEFAULT_SEED) -> str:
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST(row_id AS VARCHAR) || ':{name}'), 1, 8)) AS UBIGINT)"


def _targets_sql(seed: int = DEFAULT_SEED) -> str:
    u = f"({_draw_sql('target', seed)} / 4294967296.0)"
    acc, cases = 0.0, []
    for label, w in synth.TARGET_WEIGHTS[:-1]:
        acc += w
        cases.append(f"WHEN {u} < {acc!r} THEN '{label}'")
    return f"CASE {' '.join(cases)} ELSE '{synth.TARGET_WEIGHTS[-1][0]}' END"


_ROWS_CTE = f"""
WITH cat AS (SELECT product, issue_type, row_number() OVER (ORDER BY product, issue_type) - 1 AS idx
             FROM (SELECT DISTINCT product, issue_type FROM scenarios)),
rows AS (SELECT range AS row_id FROM range((SELECT count(*) FROM ticket_stream))),
drawn AS (SELECT row_id, {_targets_sql()} AS target,
                 {_draw_sql('scenario')} % (SELECT count(*) FROM cat) AS idx FROM rows),
assigned AS (SELECT d.row_id, d.target, c.product, c.issue_type FROM drawn d JOIN cat c USING (idx))
"""

ASSIGN_SCENARIOS_SQL = _ROWS_CTE + "SELECT row_id, product, issue_type FROM assigned"


def _generation_prompts_sql() -> str:
    from ticketflow.operators.prompts import GENERATION_PROMPT_PARTS, prompt_sql
    return _ROWS_CTE + f"SELECT row_id, target, product, issue_type, {prompt_sql(GENERATION_PROMPT_PARTS)} AS prompt FROM assigned"


GENERATION_PROMPTS_SQL = _generation_prompts_sql()


def _pick_sql(name: str, options: list[str]) -> str:
    arr = "[" + ", ".join("'" + o.replace("'", "''") + "'" for o in options) + "]"
    return f"{arr}[CAST({_draw_sql(name)} % {len(options)} AS INTEGER) + 1]"


def _content_sql() -> str:
    opening = "CASE " + " ".join(
        f"WHEN target = '{t}' THEN replace(replace('{text}', '{{p}}', product), '{{i}}', lower(issue_type))"
        for t, text in synth.OPENINGS.items()) + " END"
    body = ", ".join(_pick_sql(f"body{k}", synth.BODY_SENTENCES) for k in range(8))
    return _ROWS_CTE + f"""
, picked AS (SELECT *, {_pick_sql('first_name', synth.FIRST_NAMES)} AS first_name,
                   {_pick_sql('last_name', synth.LAST_NAMES)} AS last_name,
                   {_pick_sql('company', synth.COMPANIES)} AS company,
                   concat_ws(' ', {opening}, {body}, '{synth.CLOSING}') AS description
             FROM assigned)
, content AS (SELECT row_id, target, product, issue_type, product || ': ' || issue_type AS subject, description,
                     first_name, last_name, concat_ws(' ', first_name, last_name) AS full_name,
                     lower(first_name) || '.' || lower(last_name) || '@'
                       || lower(regexp_replace(company, '[^A-Za-z]+', '', 'g')) || '.example' AS email,
                     company
              FROM picked)
"""


SYNTHETIC_TICKET_CONTENT_SQL = _content_sql() + """
SELECT row_id, target, product, issue_type, subject, description, first_name, last_name, full_name, email, company
FROM content
"""


def _synthesize_sql() -> str:
    span = synth.SPAN_DAYS * 86_400 * 1_000_000
    ts = (f"make_timestamp(CAST(epoch_us(TIMESTAMP '{synth.SPAN_START}') + "
          f"(CAST({_draw_sql('submitted_at')} AS BIGINT) * 1000003) % {span} AS BIGINT))")
    return _content_sql() + f"""
, timed AS (SELECT c.*, {ts} AS ts, 1000 + {_draw_sql('ticket_suffix')} % 9000 AS suffix FROM content c)
SELECT 'TKT-' || strftime(ts, '%Y%m%d') || '-' || CAST(suffix AS VARCHAR) AS ticket_id,
       'TicketSubmitted' AS eventName,
       CASE WHEN microsecond(ts) % 1000000 = 0 THEN strftime(ts, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') END AS submitted_at,
       subject, description, first_name, last_name, full_name, email, company, product, issue_type
FROM timed
"""


SYNTHESIZE_TICKETS_SQL = _synthesize_sql()


def _model_tickets_sql(seed: int = DEFAULT_SEED) -> str:
    from ticketflow.plans.model_reports import PARSE_SYNTHESIS_ANSWERS_SQL
    number = f"CAST(('0x' || substr(md5('{seed}:' || CAST(call_id AS VARCHAR) || ':number'), 1, 8)) AS UBIGINT) % 9000 + 1000"
    at = "(c.called_at AT TIME ZONE 'UTC')"
    return f"""
SELECT p.call_id, 'TKT-' || strftime({at}, '%Y%m%d') || '-' || {number.replace('call_id', 'p.call_id')} AS ticket_id,
  'TicketSubmitted' AS eventName,
  CASE WHEN microsecond({at}) % 1000000 = 0 THEN strftime({at}, '%Y-%m-%dT%H:%M:%S')
       ELSE strftime({at}, '%Y-%m-%dT%H:%M:%S.%f') END AS submitted_at,
  subject, description, first_name, last_name, full_name, email, company, product, issue_type
FROM ({PARSE_SYNTHESIS_ANSWERS_SQL}) p JOIN model_calls c USING (call_id) WHERE parsed
"""


SYNTHESIZE_TICKETS_WITH_MODEL_SQL = _model_tickets_sql()
