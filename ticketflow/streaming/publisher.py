"""Processed tickets as events, each published once.

A row that was loaded twice is one event, however far apart its copies
arrive, also after a restart or a repeated batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.timefmt import iso_text
from ticketflow.operators.events import to_json_bytes
from ticketflow.schemas import SCORE_COLUMNS, TIMESTAMP_COLUMNS, WAREHOUSE_NAMES
from ticketflow.sinks.outbox import folder_exists
from ticketflow.streaming.jobs import run_available

EVENT_LOG_SCHEMA = "key string, processed_at timestamp_ntz, value binary, digest string, batch_id long, month string"


def _finite(score: Column) -> Column:
    """JSON has no NaN and no infinity; minus zero equals zero and is written like it."""
    return F.when(score == 0, F.lit(0.0)).when(F.abs(score) < float("inf"), score)


def processed_events(rows: DataFrame) -> DataFrame:
    """``(key, processed_at, value, digest, month)`` per warehouse row.

    ``value`` is a JSON object of the 19 fields.  ``digest`` tells rows apart, also by
    scores that JSON can't hold; ``month`` (of processing) is where copies of a row are found.
    """
    def field(name: str) -> Column:
        c = F.col(name)
        return (_finite(c) if name in SCORE_COLUMNS else iso_text(c) if name in TIMESTAMP_COLUMNS else c).alias(name)

    odd_scores = [F.coalesce(F.when(_finite(F.col(c)).isNull(), F.col(c).cast("string")), F.lit("")) for c in SCORE_COLUMNS]
    valued = rows.select(F.col("ticket_id").alias("key"), "processed_at",
                         to_json_bytes(F.struct(*[field(n) for n in WAREHOUSE_NAMES])).alias("value"),
                         F.concat_ws(",", *odd_scores).alias("_odd"))
    return valued.select("key", "processed_at", "value",
                         F.sha2(F.concat(F.col("value"), F.encode("_odd", "UTF-8")), 256).alias("digest"),
                         F.coalesce(F.date_format("processed_at", "yyyy-MM"), F.lit("none")).alias("month"))


def run_publisher(stream: DataFrame, events_dir: str, checkpoint: str, **trigger) -> None:
    """Publish warehouse rows of a stream into ``events_dir``, one folder per batch.

    A batch leaves out what earlier batches published; to know, it reads the
    digests of the months it touches.  A repeated batch replaces its own folder.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = processed_events(batch).distinct()
        if batch_id > 0 and folder_exists(spark, events_dir):
            months = [r["month"] for r in processed_events(batch).select("month").distinct().collect()]
            earlier = event_log(spark, events_dir).where((F.col("batch_id") < batch_id) & F.col("month").isin(months))
            fresh = fresh.join(earlier.select("digest"), "digest", "left_anti")
        (fresh.select("key", "processed_at", "value", "digest", "month").write.mode("overwrite").partitionBy("month")
         .parquet(f"{events_dir.rstrip('/')}/batch_id={batch_id}"))
    run_available(stream, process, checkpoint, no_data_batches=False, **trigger)


def event_log(spark, events_dir: str) -> DataFrame:
    """All published events with their batch."""
    if not folder_exists(spark, events_dir):
        return spark.createDataFrame([], EVENT_LOG_SCHEMA)
    return spark.read.schema(EVENT_LOG_SCHEMA).parquet(events_dir)
