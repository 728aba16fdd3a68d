"""Mixes sources to target weights by systematic sampling.

Every document of a source gets the same expected number of copies: the
source's target size over its size.  Summed up in order of size class, from one
random offset on, these expectations cross whole numbers; a document is taken
once for each crossing.  Neighbours in the order are of similar size, so that
what a source yields stays within about one document of its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.llm.storage import packed, saved, table

#: Documents that are ranked together in one task. It only divides the work; the order is the same for any value.
CELL_ROWS = 1_000_000
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes (source, source_size)``, one row per source.

    Sources in code-point order, null last, take ``weights`` in turn and
    divide ``share`` times all sizes in proportion.  No target exceeds
    ``most`` times its source's size; what is left over goes to the others.
    The windows run over one row per source, not over documents.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("weight", weight[F.pmod(F.row_number().over(everything) - 1, F.lit(len(weights)))])
              .withColumn("cap", most * F.col("source_size")))
    # Sources reach their caps in this order while the common level (target over weight) rises.
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, rest, total = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing), \
        Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    goal = share * F.sum("source_size").over(total)
    level = (goal - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(rest)
    return (ranked.withColumn("level", level).withColumn("level", F.max("level").over(total))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def copies_to_take(rows: DataFrame, weights: list[float], share: float, most: float, seed: int) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` to ``rows (key, source, size, ...)``."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of")
    # Cells follow the size class, then a hash; a class of many rows is cut into ranges of that hash.
    rows = rows.withColumn("bin", F.floor(8 * F.log2(F.col("size") + 1)).cast("int"))
    cells = (rows.groupBy("source", "bin").agg(F.count(F.lit(1)).alias("n"))
             .select(F.col("source").alias("of"), F.col("bin").alias("of_bin"),
                     F.ceil(F.col("n") / CELL_ROWS).alias("parts")))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 1)
    rows = (rows.join(cells, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("of_bin")))
            .drop("of", "of_bin").withColumn("draw", draw)
            .withColumn("part", F.floor(F.col("draw") / float(1 << 63) * F.col("parts"))).drop("parts"))
    before = Window.partitionBy("source").orderBy("bin", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("source", "bin", "part").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .select(F.col("source").alias("of"), F.col("bin").alias("of_bin"), F.col("part").alias("of_part"), "start"))
    starts = starts.join(targets.withColumnRenamed("of", "of_source"), F.col("of").eqNullSafe(F.col("of_source")))
    cell = Window.partitionBy("source", "bin", "part").orderBy("draw", "key")
    rank = F.col("start") + F.col("place") - 1
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed + 2), "source"), F.lit(1 << 30)) / float(1 << 30)
    return (rows.withColumn("place", F.row_number().over(cell))
            .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("of_bin"))
                  & (F.col("part") == F.col("of_part")))
            .withColumn("copies", F.floor((rank + 1) * each + offset) - F.floor(rank * each + offset))
            .drop("of", "of_bin", "of_part", "of_source", "start", "place", "draw", "bin", "part"))


def mix_sources(docs: DataFrame, weights: list[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 42) -> DataFrame:
    """``docs (doc_id, text, source, ...)`` with each row repeated as often as the mix takes it, possibly never.

    Sizes are words.  Documents of no size follow their source's rate.  A null
    source is a source of its own.  Repeated rows are taken equally often.
    The same input and seed give the same mix.
    """
    docs = packed(docs)
    rows = saved(docs.select("key", F.col("row.source").cast("string").alias("source"), _size().alias("size"))
                 .dropDuplicates(["key"]))
    taken = copies_to_take(rows, list(weights), share, most, seed).where("copies > 0").select("key", "copies")
    return (docs.select("key", "row").join(taken, "key")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))


def _size() -> F.Column:
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORDS)).cast("long")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and how many of its words the mix takes."""
    docs = table(spark, tables_dir, "documents")
    rows = saved(docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("key"),
                             docs["source"].cast("string").alias("source"), _size().alias("size")))
    taken = copies_to_take(rows, [5, 2, 1], 1.5, 2.0, seed=42)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
