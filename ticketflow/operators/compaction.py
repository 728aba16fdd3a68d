"""Rewrites an archive of one small file per ticket as few files per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.operators.loads import day_of_key
from ticketflow.schemas import WAREHOUSE_NAMES
from ticketflow.sources.archive import parse_archive

COMPACTED_SCHEMA = f"object_key string, {', '.join(f'{n} string' for n in WAREHOUSE_NAMES)}, day date"


def compact(objects: DataFrame, out_dir: str, file_bytes: int = 128 << 20) -> None:
    """Write the newest version of each object to ``<out_dir>/objects``, by day, in files of about ``file_bytes``.

    A day that fits one file gets one.  The 19 fields stay text as they were;
    only the older layout's single customer name moves to the full name.
    Objects whose newest body is not one JSON object go to ``<out_dir>/broken``
    with key and body, also if an older version was whole.  The original
    objects are not touched.
    """
    spark = objects.sparkSession
    newest = (objects.groupBy("object_key").agg(F.max_by("body", "modified_at").alias("body")))
    fields = [F.coalesce(n, "customer_name").alias(n) if n == "customer_full_name" else F.col(n) for n in WAREHOUSE_NAMES]
    (parse_archive(newest, keep=("object_key", "body"))
     .select("object_key", "parsed", F.octet_length("body").alias("bytes"), F.when(~F.col("parsed"), F.col("body")).alias("body"),
             day_of_key(F.col("object_key")).alias("day"), *fields).write.parquet(f"{out_dir}/staging"))
    staged = spark.read.parquet(f"{out_dir}/staging")
    staged.where(~F.col("parsed")).select("object_key", "body").write.parquet(f"{out_dir}/broken")
    whole = staged.where("parsed")
    # One row per calendar day.
    files = whole.groupBy(F.col("day").alias("of")).agg(F.ceil(F.sum("bytes") / F.lit(file_bytes)).alias("files"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (whole.join(F.broadcast(files), F.col("day").eqNullSafe(F.col("of")))
     .repartition(tasks, "day", F.pmod(F.xxhash64("object_key"), "files")).select("object_key", *WAREHOUSE_NAMES, "day")
     .write.partitionBy("day").option("ignoreNullFields", "false").json(f"{out_dir}/objects"))


def read_compacted(spark: SparkSession, out_dir: str) -> DataFrame:
    """The compacted objects; ``day`` is null for keys without a date."""
    return spark.read.schema(COMPACTED_SCHEMA).json(f"{out_dir}/objects").select("object_key", "day", *WAREHOUSE_NAMES)
