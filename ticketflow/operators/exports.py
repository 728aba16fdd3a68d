"""Exports of processed tickets as JSON Lines, and the evaluation of such files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions.numbers import mean_pct
from ticketflow.operators.evaluation import criterion_counts, read_evaluations, write_evaluations
from ticketflow.operators.rules import rubric_verdicts
from ticketflow.schemas import CRITERIA, WAREHOUSE_NAMES, WAREHOUSE_SCHEMA
from ticketflow.sinks.outbox import append_failures
from ticketflow.sources.tables import read_processed_jsonl


def write_export(rows: DataFrame, path: str) -> None:
    """One JSON object per row and line, UTF-8, with all 19 fields; nulls are written as such."""
    (rows.select(*WAREHOUSE_NAMES).write.option("ignoreNullFields", "false").option("encoding", "UTF-8")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path))


def evaluate_export(spark: SparkSession, path: str, verdicts_dir: str, judge_client: Callable[[], object] | None = None,
                    **call_options) -> DataFrame:
    """``(criterion, true_count, false_count, percentage_true)`` over every reply in the export at ``path``.

    The rubric rules judge, or a live model with ``judge_client`` (a client
    factory); replies that it gives no usable verdict on go to
    ``<verdicts_dir>_failures``.  Verdicts are saved with their ticket ids
    and replace those of the previous run.  Blank lines are skipped, a
    malformed line stops the job, and an empty export has null percentages.
    """
    rows = read_processed_jsonl(spark, path, WAREHOUSE_SCHEMA)
    if judge_client is None:
        verdicts = rubric_verdicts(rows)
    else:
        from ticketflow.operators.model_steps import verdicts_with_client
        verdicts, failures = verdicts_with_client(rows, judge_client, **call_options)
        append_failures(failures, f"{verdicts_dir.rstrip('/')}_failures")
    write_evaluations(verdicts.select("ticket_id", "processed_at", *CRITERIA), verdicts_dir)
    counts = criterion_counts(read_evaluations(spark, verdicts_dir))
    judged = F.col("true_count") + F.col("false_count")
    return counts.withColumn("percentage_true", mean_pct(F.col("true_count") / F.when(judged > 0, judged)))
