"""The dated JSON archive sink.

Objects are filed by processing day under ``year=/month=/day=`` folders, one
object per (day, ticket): the latest write of a day wins.  Many objects
share a file (small files are the object store's problem, not Spark's); the
logical key ``tickets/YYYY/MM/DD/ticket_<id>.json`` is kept as a column.  A
replay overwrites only the day partitions it touches, so it replaces its own
objects instead of duplicating them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.schemas import WAREHOUSE_NAMES


#: Rows of a day that one task writes.
TASK_ROWS = 500_000


def spread_by_day(df: DataFrame, slices: int = 1) -> DataFrame:
    """Deal the days, or ``slices`` parts of each, over a fixed number of tasks.

    Opening a folder costs more than writing a quiet day, so the folders have
    to be shared out; left to itself, adaptive execution packs small days into
    few tasks that write one folder after another.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, "year", "month", "day", F.pmod(F.xxhash64("ticket_id"), F.lit(slices)))


def day_slices(processed: DataFrame) -> int:
    """In how many parts each day has to be written so that the busiest one fits the tasks; reads one column."""
    busiest = processed.groupBy(F.to_date("processed_at")).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    return 1 + (busiest or 0) // TASK_ROWS


def archive_key(ticket_id, processed_at):
    """``tickets/YYYY/MM/DD/ticket_<id>.json`` dated by processing day."""
    return F.concat(F.lit("tickets/"), F.date_format(processed_at, "yyyy/MM/dd"),
                    F.lit("/ticket_"), ticket_id, F.lit(".json"))


def archive_rows(processed: DataFrame) -> DataFrame:
    """Latest row per (processing day, ticket_id), with its archive key.

    Greatest ``processed_at``; ties go to the greatest 19 values in table
    order, nulls first.  ``max`` of a struct combines map-side.
    """
    order = F.struct(F.col("processed_at").alias("_p"), *[F.col(c) for c in WAREHOUSE_NAMES])
    kept = (processed.groupBy(F.to_date("processed_at").alias("_day"), "ticket_id")
            .agg(F.max(order).alias("_w"))
            .select(*[F.col("_w")[c].alias(c) for c in WAREHOUSE_NAMES]))
    return kept.select(archive_key(F.col("ticket_id"), F.col("processed_at")).alias("object_key"),
                       *WAREHOUSE_NAMES)


def write_archive(rows: DataFrame, path: str, slices: int = 1) -> None:
    """Write archive rows as JSON partitioned by year/month/day, null fields kept.

    ``slices`` divides each day's rows among tasks (`day_slices`).
    """
    (rows.withColumn("year", F.year("processed_at"))
     .withColumn("month", F.month("processed_at"))
     .withColumn("day", F.dayofmonth("processed_at"))
     .transform(spread_by_day, slices)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month", "day")
     .option("ignoreNullFields", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .json(path))
