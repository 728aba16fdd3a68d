"""Order-dependent logic without a single-partition window.

Some records only make sense relative to their neighbours in a global
order (a retried model call is the rows right after its first attempt).
A window ``ORDER BY`` with no partition would pull the whole table into
one task, so instead:

1. rows are range-partitioned and sorted on the order key, and a dense
   global position is derived from per-partition counts (one small job
   whose result has one row per partition);
2. neighbours are read with ``lag`` inside fixed-size blocks of positions,
   after copying the last few rows of each block into the next block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.session import work_dir


def with_position(df: DataFrame, order_col: str | list[str], pos_col: str = "_pos",
                  partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based position in ``order_col`` order (ties broken arbitrarily).

    The sorted frame is checkpointed (to the session's checkpoint folder) so
    that partition ids and in-partition order are fixed before positions
    are computed from them.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, total = {}, 0
    for row in sorted(sizes, key=lambda r: r["_pid"]):
        offsets[row["_pid"]] = total
        total += row["_n"]
    # One literal entry per partition, not per row.
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) \
        if offsets else F.create_map().cast("map<int,bigint>")
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ranged.withColumn(pos_col, F.element_at(offset_map, F.col("_pid")).cast("long") + local)
            .drop("_pid", "_mono"))


def with_predecessors(df: DataFrame, pos_col: str, cols: list[str], depth: int,
                      block: int = 1 << 16) -> DataFrame:
    """Add ``<col>_<k>`` = value of ``col`` at position ``pos - k`` for k = 1..depth.

    Missing predecessors (at the start) are null; ``_has_<k>`` tells whether
    the row exists.  Works within blocks of ``block`` positions, copying the
    last ``depth`` rows of each block into the next one, so each window
    partition is bounded by ``block + depth`` rows.
    """
    blk = F.floor(F.col(pos_col) / block)
    base = df.withColumn("_blk", blk).withColumn("_copy", F.lit(False))
    tail = (df.filter(F.pmod(F.col(pos_col), F.lit(block)) >= block - depth)
            .withColumn("_blk", blk + 1).withColumn("_copy", F.lit(True)))
    both = base.unionByName(tail)
    w = Window.partitionBy("_blk").orderBy(pos_col)
    out = both
    for k in range(1, depth + 1):
        out = out.withColumn(f"_has_{k}", F.lag(F.col(pos_col), k).over(w) == F.col(pos_col) - k)
        for c in cols:
            out = out.withColumn(f"{c}_{k}", F.lag(F.col(c), k).over(w))
    return out.filter(~F.col("_copy")).drop("_blk", "_copy")
