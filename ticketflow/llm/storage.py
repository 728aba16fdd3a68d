"""Shared plumbing: intermediate tables, Arrow batches and documents as whole rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.session import job_dir, ship_package


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared work folder and read it back.

    Cuts the lineage in a way that survives lost executors, and later reads
    fetch only the columns they need.
    """
    path = job_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, column: str, buckets: int) -> DataFrame:
    """Like `saved`, but in hash buckets of ``column``: joins and groups on it shuffle nothing of the table.

    Spark keeps the description of buckets in its catalog alone, so an entry
    exists until the table is opened; the table returned and its files
    outlive it.  Where the session does not merge small partitions, there are
    no fewer buckets than any shuffle has partitions.
    """
    spark, name = df.sparkSession, f"buckets_{uuid.uuid4().hex}"
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") != "true":
        buckets = max(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    buckets = min(buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    (df.repartition(buckets, column).write.format("parquet").option("path", job_dir(spark, "buckets"))
     .bucketBy(buckets, column).saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``DataFrame.mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed(docs: DataFrame) -> DataFrame:
    """The id and text of each document beside the whole row, so that names never clash.

    ``key`` identifies the row's content: rows with equal id and text share
    it, rows that only share an id do not.
    """
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"),
                       F.xxhash64(docs["doc_id"], docs["text"]).alias("key"),
                       F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
