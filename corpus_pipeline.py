"""Prepares a text corpus for training in five stages, each stored before the next one reads it.

`run` takes the folder of the tables ``documents``, ``labels`` and
``benchmark`` and returns the sharded corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm import decontamination, jaccard_join, sharding, source_mixing, toxicity
from ticketflow.llm.storage import saved, table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(table(spark, tables_dir, "documents"), labels)
    return toxicity.drop_toxic_documents(docs, model)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose 5-word shingles agree to 80 % or more."""
    return jaccard_join.keep_one_of_each_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, re-parameterised ones included."""
    return decontamination.drop_benchmark_documents(docs, table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target weights."""
    return source_mixing.mix_sources(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its shard and its slot there."""
    return sharding.shard_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("source mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir))
    return docs
