"""Reports over imported reply verdicts (``verdicts``).

Each verdict row holds four rubric booleans from a judge model; nulls are
verdicts the judge did not give.  ``*_SQL`` constants state the exact
results in SQL (DuckDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions.numbers import mean_pct
from ticketflow.operators.evaluation import (criterion_counts as counts_of,
                                             criterion_counts_long as long_counts_of,
                                             pass_rates as rates_of, with_appropriateness)
from ticketflow.operators.warehouse import latest_per_ticket
from ticketflow.schemas import ALL_CRITERIA, CRITERIA
from ticketflow.sources.tables import TICKET_WAREHOUSE, VERDICTS, read_table

_APPROP_SQL = " AND ".join(f"coalesce({c}, true)" for c in CRITERIA)
VERDICTS_CTE = f"WITH v AS (SELECT *, {_APPROP_SQL} AS response_appropriateness FROM verdicts)\n"


def _verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, VERDICTS)


# ---------------------------------------------------------------- appropriateness
APPROPRIATENESS_SQL = VERDICTS_CTE + (
    "SELECT verdict_id, ticket_id, " + ", ".join(CRITERIA) + ", response_appropriateness FROM v")


def appropriateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each verdict with the AND of its four criteria (missing ones skipped)."""
    return with_appropriateness(_verdicts(spark, tables_dir)).select(
        "verdict_id", "ticket_id", *CRITERIA, "response_appropriateness")


# ---------------------------------------------------------------- criterion_counts
CRITERION_COUNTS_SQL = VERDICTS_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS criterion, count(*) FILTER (WHERE {c}) AS true_count, "
    f"count(*) FILTER (WHERE NOT {c}) AS false_count FROM v" for c in ALL_CRITERIA)


def criterion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and false counts for the four criteria and overall appropriateness."""
    return counts_of(_verdicts(spark, tables_dir))


# ---------------------------------------------------------------- criterion_counts_long
CRITERION_COUNTS_LONG_SQL = VERDICTS_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS criterion, {val} AS value, count(*) FILTER (WHERE {c} = {val}) AS count FROM v"
    for c in ALL_CRITERIA for val in ("true", "false"))


def criterion_counts_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Criterion counts melted to ``(criterion, value, count)`` for charting, zeros kept."""
    return long_counts_of(_verdicts(spark, tables_dir))


# ---------------------------------------------------------------- pass_rates
PASS_RATES_SQL = VERDICTS_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS criterion, round_even(avg({c}::INTEGER) * 10000, 0) / 100 AS percentage_true FROM v"
    for c in ALL_CRITERIA)


def pass_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of verdicts passing each criterion and overall, to two decimals."""
    return rates_of(_verdicts(spark, tables_dir))


# ---------------------------------------------------------------- pass_rates_by_judge_model
PASS_RATES_BY_JUDGE_MODEL_SQL = VERDICTS_CTE + "\nUNION ALL\n".join(
    f"SELECT judge_model, '{c}' AS criterion, count({c}) AS judged, "
    f"round_even(avg({c}::INTEGER) * 10000, 0) / 100 AS percentage_true FROM v GROUP BY judge_model"
    for c in ALL_CRITERIA)


def pass_rates_by_judge_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass rates per criterion for each judge model."""
    return rates_of(_verdicts(spark, tables_dir), group=["judge_model"], with_judged=True).select(
        "judge_model", "criterion", "judged", "percentage_true")


# ---------------------------------------------------------------- pass_rates_by_product
_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "ticket_id", "submitted_at", "customer_first_name", "customer_last_name", "customer_full_name",
    "customer_email", "product", "issue_type", "subject", "description", "response_text", "sentiment",
    "sentiment_score_mixed", "sentiment_score_negative", "sentiment_score_neutral",
    "sentiment_score_positive", "priority", "priority_reasoning", "processed_at"])
PASS_RATES_BY_PRODUCT_SQL = VERDICTS_CTE + f"""
, ranked AS (
  SELECT ticket_id, product, row_number() OVER (PARTITION BY ticket_id
         ORDER BY processed_at DESC NULLS LAST, {_ORDER_SQL}) AS rn FROM ticket_warehouse
), latest AS (SELECT ticket_id, product FROM ranked WHERE rn = 1)
SELECT l.product, count(*) AS verdicts,
       round_even(avg(v.response_appropriateness::INTEGER) * 10000, 0) / 100 AS appropriate_pct
FROM v JOIN latest l ON v.ticket_id = l.ticket_id
GROUP BY l.product
"""


def pass_rates_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall reply pass rate per product, joining verdicts to each ticket's latest version.

    The latest-version side has one row per ticket; both sides are shuffled
    on ``ticket_id`` (adaptive execution may broadcast it when it is small
    at run time, and splits skewed partitions of a hot ticket id).
    """
    latest = latest_per_ticket(read_table(spark, tables_dir, TICKET_WAREHOUSE),
                               with_versions=False).select("ticket_id", "product")
    judged = with_appropriateness(_verdicts(spark, tables_dir)).filter(F.col("ticket_id").isNotNull())
    joined = judged.select("ticket_id", "response_appropriateness").join(latest, "ticket_id")
    return (joined.groupBy("product")
            .agg(F.count(F.lit(1)).alias("verdicts"),
                 mean_pct(F.avg(F.col("response_appropriateness").cast("int"))).alias("appropriate_pct")))
