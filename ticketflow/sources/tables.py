"""Readers for the Parquet tables the jobs consume.

Each table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of
files).  Batch reads go through ``read_table``; streaming reads replay the
same files through the file source so that a job can be run incrementally
with a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.session import ensure_utc

TICKET_STREAM = "ticket_stream"
ARCHIVE_OBJECTS = "archive_objects"
TICKET_ITEMS = "ticket_items"
TICKET_WAREHOUSE = "ticket_warehouse"
VERDICTS = "verdicts"
SCENARIOS = "scenarios"
FAILURE_LOG = "failure_log"
ALERT_OUTBOX = "alert_outbox"
MODEL_CALLS = "model_calls"

STREAM_SCHEMA = "seq_no bigint, partition_key string, value binary, arrived_at timestamp"
FAILURE_LOG_SCHEMA = ("failure_id bigint, key string, stage string, error string, "
                      "failed_at timestamp_ntz, logged_at timestamp")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a table's files as a stream (file source, declared schema).

    A table stored as a folder is streamed file by file; a table stored as
    one file is picked out of its folder with a glob filter.
    """
    ensure_utc(spark)
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def read_ticket_stream(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                       options: dict | None = None, schema: str = STREAM_SCHEMA) -> DataFrame:
    """The ticket event stream from files or Kafka, as ``(seq_no, partition_key, value, arrived_at)``.

    Files are replayed with the file source (``maxFilesPerTrigger`` in
    ``options`` bounds a micro-batch).  For Kafka (``fmt="kafka"``, with
    ``kafka.bootstrap.servers``, ``subscribe`` and e.g. ``startingOffsets``
    and ``maxOffsetsPerTrigger`` in ``options``), the record key is the
    partition key, the broker timestamp the arrival time, and the sequence
    number combines partition and offset so a redelivered record keeps it.
    """
    ensure_utc(spark)
    reader = spark.readStream.options(**(options or {}))
    if fmt != "kafka":
        return reader.schema(schema).format(fmt).load(path)
    raw = reader.format("kafka").load()
    return raw.select(
        (F.shiftleft(F.col("partition").cast("long"), 40) + F.col("offset")).alias("seq_no"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("value"),
        F.col("timestamp").alias("arrived_at"))


def read_processed_jsonl(spark: SparkSession, path: str, schema) -> DataFrame:
    """Processed tickets exported as UTF-8 JSON Lines; blank lines are skipped, a bad line fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
