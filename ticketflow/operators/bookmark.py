"""Load progress over an object listing: which archive objects were loaded.

A bookmark is a Parquet folder of loaded ``object_key`` values.  A run
reads only keys absent from it (an anti join, shuffled on the key since the
bookmark grows with the archive), and the caller records the run's keys only
after its writes succeed, so a failed or rejected run leaves its objects
for the next run.  A key rewritten after it was loaded is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.sinks.outbox import read_or_empty

BOOKMARK_SCHEMA = "object_key string, loaded_at timestamp"


def unseen(objects: DataFrame, bookmark_dir: str) -> DataFrame:
    """Listed objects whose key the bookmark has not recorded."""
    seen = read_or_empty(objects.sparkSession, bookmark_dir, BOOKMARK_SCHEMA).select("object_key")
    return objects.join(seen, "object_key", "left_anti")


def advance(loaded_keys: DataFrame, bookmark_dir: str) -> None:
    """Record the keys of a successful run."""
    (loaded_keys.select("object_key").distinct()
     .withColumn("loaded_at", F.current_timestamp())
     .write.mode("append").parquet(bookmark_dir))
