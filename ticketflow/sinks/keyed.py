"""Per-micro-batch folders: replay-safe writes with merge-on-read views.

A streaming ``foreachBatch`` writes each batch's rows to
``<base>/batch_id=<n>`` with overwrite, so a replayed batch replaces its own
output instead of adding to it.  Readers fold the batches into the current
state (latest row per key).  Compaction rewrites the folded state into a
new folder; the folder being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.sinks.outbox import folder_exists


def write_batch(df: DataFrame, base: str, batch_id: int, *partitions: str) -> str:
    path = f"{base.rstrip('/')}/batch_id={batch_id}"
    df.write.mode("overwrite").partitionBy(*partitions).parquet(path)
    return path

