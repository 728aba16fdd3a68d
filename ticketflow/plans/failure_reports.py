"""Reports over the workflow failures log (``failure_log``).

A failure re-logged later repeats its whole row, so every count here is of
distinct ``failure_id``.  ``*_SQL`` constants state the exact results (DuckDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.sources.tables import FAILURE_LOG, read_table

# ---------------------------------------------------------------- failures_per_minute
FAILURES_PER_MINUTE_SQL = """
SELECT date_trunc('minute', failed_at) AS minute_start, count(DISTINCT failure_id) AS failures,
       count(DISTINCT key) AS keys
FROM failure_log GROUP BY 1
"""


def distinct_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A re-logged failure repeats its whole row: a keys-only hash aggregate
    # over the row is exact and combines copies before the shuffle.
    return read_table(spark, tables_dir, FAILURE_LOG).distinct()


def failures_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct failed executions and distinct keys per minute with any failure."""
    f = distinct_failures(spark, tables_dir)
    return (f.groupBy(F.date_trunc("minute", F.col("failed_at")).cast("timestamp_ntz").alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("failures"), F.countDistinct("key").alias("keys")))


# ---------------------------------------------------------------- failures_by_stage_daily
FAILURES_BY_STAGE_DAILY_SQL = """
WITH f AS (SELECT failure_id, any_value(stage) AS stage, any_value(error) AS error,
                  any_value(failed_at) AS failed_at, any_value(logged_at) AS logged_at
           FROM failure_log GROUP BY failure_id)
SELECT CAST(failed_at AS DATE) AS day, stage, count(*) AS failures,
       count(*) FILTER (WHERE epoch_us(logged_at AT TIME ZONE 'UTC') - epoch_us(failed_at) > 300000000) AS late,
       count(*) FILTER (WHERE contains(error, chr(10)) OR contains(error, chr(13))) AS with_trace
FROM f GROUP BY ALL
"""


def failures_by_stage_daily(spark: SparkSession, tables_dir: str, late_seconds: int = 300) -> DataFrame:
    """Daily failures per stage, with how many were logged late and how many carry a trace."""
    f = distinct_failures(spark, tables_dir)
    lag_us = F.unix_micros(F.col("logged_at")) - F.unix_micros(F.col("failed_at").cast("timestamp"))
    return (f.groupBy(F.to_date("failed_at").alias("day"), "stage")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.count_if(lag_us > late_seconds * 1_000_000).alias("late"),
                 F.count_if(F.col("error").rlike("[\r\n]")).alias("with_trace")))
