"""Append-only tables shared by the jobs: alert outbox and failures.

Both are plain Parquet folders.  Writes are made replay-safe by the callers'
keys: the outbox never receives a second row for the same ``(kind, key)``,
so a replayed batch or a restarted stream cannot send an alert twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.schemas import FAILURE_SCHEMA, OUTBOX_SCHEMA


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the job's file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if folder_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def key_month(key) -> "F.Column":
    """The month an alert key belongs to: the first six digits in it (``YYYYMM``).

    Ticket ids (``TKT-YYYYMMDD-NNNN``) and minute keys (``YYYY-MM-DDTHH:MM:SS``)
    both start their digits with the date.  Months keep partitions few and
    large while a micro-batch still touches only one or two of them.
    """
    digits = F.regexp_replace(key, "[^0-9]", "")
    return F.when(F.length(digits) >= 6, F.substring(digits, 1, 6))


def append_once(alerts: DataFrame, outbox_dir: str, keys: tuple[str, ...] = ("kind", "key")) -> DataFrame:
    """Append the alerts whose ``keys`` are not yet in the outbox; returns what was new.

    The outbox is partitioned by ``kind`` and key month, so the check reads
    only the partitions the new alerts can collide with (one or two
    months per micro-batch), not the whole outbox.  New rows are de-duplicated on
    the keys too, so one batch cannot carry the same alert twice.
    """
    spark = alerts.sparkSession
    fresh = (alerts.dropDuplicates(list(keys))
             .select("kind", "key", "subject", "message")
             .withColumn("key_month", key_month(F.col("key"))))
    staged_path = f"{outbox_dir.rstrip('/')}_staging/{uuid.uuid4().hex}"
    fresh.write.parquet(staged_path)
    fresh = spark.read.parquet(staged_path)
    touched = [(r["kind"], r["key_month"]) for r in fresh.select("kind", "key_month").distinct().collect()]
    if not touched:
        return fresh.drop("key_month")
    if folder_exists(spark, outbox_dir):
        existing = spark.read.schema(OUTBOX_SCHEMA + ", key_month string").parquet(outbox_dir)
        kinds = sorted({k for k, _ in touched})
        months = sorted({d for _, d in touched if d is not None})
        cond = F.col("kind").isin(kinds) & (F.col("key_month").isin(months) | F.col("key_month").isNull())
        fresh = fresh.join(existing.filter(cond).select(*keys), on=list(keys), how="left_anti")
    fresh.hint("rebalance", "kind", "key_month").write.mode("append") \
        .partitionBy("kind", "key_month").parquet(outbox_dir)
    return fresh.drop("key_month")


def append_failures(failures: DataFrame, failures_dir: str) -> None:
    """Append ``(key, stage, error, failed_at)`` rows to the failures table."""
    cols = [c.strip().split(" ")[0] for c in FAILURE_SCHEMA.split(",")]
    failures.select(*cols).write.mode("append").parquet(failures_dir)
