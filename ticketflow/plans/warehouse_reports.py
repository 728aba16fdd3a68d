"""Jobs over the append-only warehouse table (``ticket_warehouse``).

Loads append without merging, so several views here first pick the latest
version of each ticket.  Reply checks run the rule backends over every
stored row.  ``*_SQL`` constants state the exact results in SQL (DuckDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions.numbers import pct
from ticketflow.functions.text import CONTRACTION_PATTERN, EMOJI_PATTERN, WORD_PATTERN, cue_pattern
from ticketflow.functions.timefmt import iso_text, seconds_between
from ticketflow.operators.rules import (DEFAULT_TECH_TERMS, DEFAULT_VENDORS, actionable_guidance,
                                        professional_tone, relevance, reply_style,
                                        rubric_verdicts as add_verdicts, technical_terms_found)
from ticketflow.functions.text import numbered_steps
from ticketflow.operators.warehouse import exact_duplicates, latest_per_ticket
from ticketflow.schemas import WAREHOUSE_NAMES
from ticketflow.sinks.archive import archive_key
from ticketflow.sources.tables import TICKET_WAREHOUSE, read_table


def _warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TICKET_WAREHOUSE)


_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in WAREHOUSE_NAMES)
LATEST_CTE = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY processed_at DESC NULLS LAST, {_ORDER_SQL}) AS rn,
         count(*) OVER (PARTITION BY ticket_id) AS versions
  FROM ticket_warehouse
), latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
"""


# ---------------------------------------------------------------- warehouse_latest_version
WAREHOUSE_LATEST_VERSION_SQL = LATEST_CTE + f"SELECT {', '.join(WAREHOUSE_NAMES)}, versions FROM latest"


def warehouse_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest loaded version of each ticket, with its number of versions."""
    return latest_per_ticket(_warehouse(spark, tables_dir))


# ---------------------------------------------------------------- warehouse_exact_duplicates
WAREHOUSE_EXACT_DUPLICATES_SQL = f"""
SELECT ticket_id, processed_at, count(*) AS copies FROM ticket_warehouse
GROUP BY {', '.join(WAREHOUSE_NAMES)} HAVING count(*) > 1
"""


def warehouse_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded more than once: groups identical in all 19 columns."""
    return exact_duplicates(_warehouse(spark, tables_dir))


# ---------------------------------------------------------------- archive_locations
ARCHIVE_LOCATIONS_SQL = """
SELECT ticket_id, processed_at,
  'tickets/' || strftime(processed_at, '%Y/%m/%d') || '/ticket_' || ticket_id || '.json' AS object_key,
  'store://archive/tickets/' || strftime(processed_at, '%Y/%m/%d') || '/ticket_' || ticket_id || '.json' AS location
FROM ticket_warehouse
"""


def archive_locations(spark: SparkSession, tables_dir: str, root: str = "store://archive") -> DataFrame:
    """Archive key and full location of each processed ticket, by processing day."""
    key = archive_key(F.col("ticket_id"), F.col("processed_at"))
    return _warehouse(spark, tables_dir).select(
        "ticket_id", "processed_at", key.alias("object_key"),
        F.concat(F.lit(root.rstrip("/") + "/"), key).alias("location"))


# ---------------------------------------------------------------- iso_timestamp_text
def _iso_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN microsecond({c}) % 1000000 = 0 "
            f"THEN strftime({c}, '%Y-%m-%dT%H:%M:%S') ELSE strftime({c}, '%Y-%m-%dT%H:%M:%S.%f') END")


ISO_TIMESTAMP_TEXT_SQL = f"""
SELECT ticket_id, submitted_at, processed_at, {_iso_sql('submitted_at')} AS submitted_text,
       {_iso_sql('processed_at')} AS processed_text FROM ticket_warehouse
"""


def iso_timestamp_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse timestamps rendered as archive ISO text (fraction only when non-zero)."""
    return _warehouse(spark, tables_dir).select(
        "ticket_id", "submitted_at", "processed_at",
        iso_text(F.col("submitted_at")).alias("submitted_text"),
        iso_text(F.col("processed_at")).alias("processed_text"))


# ---------------------------------------------------------------- processing_delay_by_day
PROCESSING_DELAY_BY_DAY_SQL = """
WITH d AS (SELECT DISTINCT * FROM ticket_warehouse WHERE processed_at IS NOT NULL),
x AS (SELECT CAST(submitted_at AS DATE) AS day,
             (epoch_us(processed_at) - epoch_us(submitted_at)) / 1e6 AS delay FROM d)
SELECT day, count(*) AS rows, avg(delay) AS avg_delay, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay > 14400) AS over_4h
FROM x GROUP BY day
"""


def processing_delay_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submission-to-processing delay per submission day (exact duplicates collapsed)."""
    rows = _warehouse(spark, tables_dir).filter(F.col("processed_at").isNotNull()).dropDuplicates()
    delay = seconds_between(F.col("processed_at"), F.col("submitted_at"))
    return (rows.select(F.to_date("submitted_at").alias("day"), delay.alias("delay"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("delay").alias("avg_delay"),
                 F.max("delay").alias("max_delay"), F.count_if(F.col("delay") > 14400).alias("over_4h")))


# ---------------------------------------------------------------- priority_mix_by_product
PRIORITY_MIX_BY_PRODUCT_SQL = LATEST_CTE + """
SELECT product, count(*) AS tickets,
  count(*) FILTER (WHERE priority = 'HIGH') AS high,
  count(*) FILTER (WHERE priority = 'MEDIUM') AS medium,
  count(*) FILTER (WHERE priority = 'NORMAL') AS normal,
  count(*) FILTER (WHERE priority IS NULL OR priority NOT IN ('HIGH', 'MEDIUM', 'NORMAL')) AS other,
  round_even(100.0 * count(*) FILTER (WHERE priority = 'HIGH') / count(*) * 100, 0) / 100 AS high_pct
FROM latest GROUP BY product
"""


def priority_mix_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priority shares per product over the latest version of each ticket."""
    latest = latest_per_ticket(_warehouse(spark, tables_dir), with_versions=False)
    p = F.col("priority")
    out = (latest.groupBy("product")
           .agg(F.count(F.lit(1)).alias("tickets"),
                F.count_if(p == "HIGH").alias("high"),
                F.count_if(p == "MEDIUM").alias("medium"),
                F.count_if(p == "NORMAL").alias("normal"),
                F.count_if(p.isNull() | ~p.isin("HIGH", "MEDIUM", "NORMAL")).alias("other")))
    return out.withColumn("high_pct", pct(F.col("high"), F.col("tickets")))


# ---------------------------------------------------------------- sentiment_mix_by_day
SENTIMENT_MIX_BY_DAY_SQL = LATEST_CTE + """
SELECT CAST(submitted_at AS DATE) AS day, sentiment, count(*) AS tickets,
       avg(sentiment_score_negative) AS avg_negative
FROM latest GROUP BY ALL
"""


def sentiment_mix_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sentiment distribution over the latest version of each ticket."""
    latest = latest_per_ticket(_warehouse(spark, tables_dir), with_versions=False)
    return (latest.groupBy(F.to_date("submitted_at").alias("day"), "sentiment")
            .agg(F.count(F.lit(1)).alias("tickets"), F.avg("sentiment_score_negative").alias("avg_negative")))


# ---------------------------------------------------------------- reply checks
_WS_WORDS = f"len(regexp_extract_all(response_text, '{WORD_PATTERN}'))"
_CONTR = "regexp_matches(response_text, '" + CONTRACTION_PATTERN.replace("'", "''") + "')"
_EMOJI = f"regexp_matches(response_text, '{EMOJI_PATTERN}')"

REPLY_STYLE_CHECKS_SQL = f"""
SELECT ticket_id, processed_at, CAST({_WS_WORDS} AS INTEGER) AS words, {_CONTR} AS contraction,
       {_EMOJI} AS emoji,
       coalesce({_WS_WORDS} < 150 AND NOT {_CONTR} AND NOT {_EMOJI}, false) AS style_ok
FROM ticket_warehouse
"""


def reply_style_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored replies against the style rules: under 150 words, no contractions, no emoji."""
    return reply_style(_warehouse(spark, tables_dir)).select(
        "ticket_id", "processed_at", "words", "contraction", "emoji", "style_ok")


def _short_product_sql(vendors) -> str:
    cond = " OR ".join(f"starts_with(product, '{v} ')" for v in vendors)
    return f"CASE WHEN {cond} THEN regexp_replace(product, '^[^ ]+ ', '') ELSE product END"


_RELEVANCE_SQL = (f"coalesce(contains(lower(response_text), lower({_short_product_sql(DEFAULT_VENDORS)})) "
                  f"AND contains(lower(response_text), lower(issue_type)), false)")
RUBRIC_RELEVANCE_SQL = f"SELECT ticket_id, processed_at, {_RELEVANCE_SQL} AS contextual_relevance FROM ticket_warehouse"


def rubric_relevance(spark: SparkSession, tables_dir: str, vendors: list[str] = DEFAULT_VENDORS) -> DataFrame:
    """Offline relevance: the reply names the short product name and the issue type."""
    return _warehouse(spark, tables_dir).select(
        "ticket_id", "processed_at",
        relevance(F.col("response_text"), F.col("product"), F.col("issue_type"), vendors)
        .alias("contextual_relevance"))


_TERMS_SQL = "(" + " + ".join(
    f"coalesce(regexp_matches(response_text, '{cue_pattern(t)[4:]}', 'i'), false)::INTEGER"
    for t in DEFAULT_TECH_TERMS) + ")"
RUBRIC_TECHNICAL_TERMS_SQL = f"""
SELECT ticket_id, processed_at, {_TERMS_SQL} > 0 AS technical_accuracy,
       CAST({_TERMS_SQL} AS INTEGER) AS terms_found FROM ticket_warehouse
"""


def rubric_technical_terms(spark: SparkSession, tables_dir: str,
                           terms: list[str] = DEFAULT_TECH_TERMS) -> DataFrame:
    """Offline accuracy proxy: how many listed technical terms the reply contains."""
    found = technical_terms_found(F.col("response_text"), terms)
    return _warehouse(spark, tables_dir).select(
        "ticket_id", "processed_at", (found > 0).alias("technical_accuracy"), found.alias("terms_found"))


_TONE_SQL = (f"coalesce(NOT (contains(response_text, '!') OR {_EMOJI} OR {_CONTR}), false)")
RUBRIC_TONE_SQL = f"SELECT ticket_id, processed_at, {_TONE_SQL} AS professional_tone FROM ticket_warehouse"


def rubric_tone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline tone check: no '!', emoji or contraction; a possessive 's passes."""
    return _warehouse(spark, tables_dir).select(
        "ticket_id", "processed_at", professional_tone(F.col("response_text")).alias("professional_tone"))


_STEPS_SQL = ("CAST(coalesce(len(list_filter(string_split(response_text, chr(10)), "
              "lambda l: regexp_matches(l, '^[ \\t]*[0-9]+[.)][ \\t]'))), 0) AS INTEGER)")
RUBRIC_STEPS_SQL = f"""
SELECT ticket_id, processed_at, {_STEPS_SQL} AS steps, {_STEPS_SQL} BETWEEN 2 AND 3 AS actionable_guidance
FROM ticket_warehouse
"""


def rubric_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline guidance check: two or three numbered steps."""
    steps = numbered_steps(F.col("response_text"))
    return _warehouse(spark, tables_dir).select(
        "ticket_id", "processed_at", steps.alias("steps"), steps.between(2, 3).alias("actionable_guidance"))


RUBRIC_VERDICTS_SQL = f"""
WITH v AS (SELECT ticket_id, processed_at, {_RELEVANCE_SQL} AS contextual_relevance,
  {_TERMS_SQL} > 0 AS technical_accuracy, {_TONE_SQL} AS professional_tone,
  {_STEPS_SQL} BETWEEN 2 AND 3 AS actionable_guidance FROM ticket_warehouse)
SELECT *, contextual_relevance AND technical_accuracy AND professional_tone AND actionable_guidance
  AS response_appropriateness FROM v
"""


def rubric_verdicts(spark: SparkSession, tables_dir: str, vendors: list[str] = DEFAULT_VENDORS,
                    terms: list[str] = DEFAULT_TECH_TERMS) -> DataFrame:
    """Offline judge: the four rubric verdicts and their AND for every stored reply."""
    return add_verdicts(_warehouse(spark, tables_dir), vendors=vendors, terms=terms).select(
        "ticket_id", "processed_at", "contextual_relevance", "technical_accuracy",
        "professional_tone", "actionable_guidance", "response_appropriateness")
