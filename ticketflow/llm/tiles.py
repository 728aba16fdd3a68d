"""Compares rows that share a key, block against block, with bounded memory.

A key's rows are dealt into blocks by hash, and each two blocks meet in one
tile.  Tiles are spread over all tasks, so a key that holds a large part of
the rows is compared by many of them.  Rows that are alone under their key
are left out before anything is moved by tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.storage import map_batches

#: Tiles are handled together up to this number of rows; a larger tile is handled alone.
PACK_ROWS = 128


def compare_in_tiles(rows: DataFrame, identity: str, block_rows: Column | int, compare: Callable, schema: str) -> DataFrame:
    """The results of ``compare`` over all rows of ``rows (key, ...)`` that share a key.

    ``compare(pack, meets)`` gets an Arrow table and a square matrix that
    tells which two of its rows to compare, and returns a record batch or
    None.  Each two rows under one key meet in one tile.  ``identity`` tells
    rows of a key apart; a block takes about ``block_rows`` of them.
    """
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    size = block_rows if isinstance(block_rows, Column) else F.lit(block_rows)
    blocks = (rows.join(shared, "key").withColumn("blocks", F.ceil(F.col("rows") / size))
              .withColumn("block", F.pmod(F.xxhash64(identity), "blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = (blocks.withColumn("other", other)
              .withColumn("tile", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")))
              .withColumn("side", F.signum(F.col("block") - F.col("other")).cast("int"))
              .select("tile", "side", *[c for c in rows.columns if c != "key"]))
    placed = placed.repartition("tile").sortWithinPartitions("tile")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack in _packs(batches):
            tile, side = pack["tile"].to_numpy(), pack["side"].to_numpy()
            # Within one block (side 0) all rows meet, between two blocks only rows of different sides.
            meets = (tile[:, None] == tile) & ((side[:, None] != side) | (side == 0))
            found = compare(pack, meets)
            if found is not None:
                yield found

    return map_batches(placed, run, schema)


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cuts a stream of rows, sorted by tile, into tables of whole tiles."""
    held = None
    for batch in chain(batches, [None]):
        if batch is not None:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
        if held is None:
            return
        tile = held["tile"].to_numpy()
        cuts = (np.flatnonzero(tile[1:] != tile[:-1]) + 1).tolist()
        if batch is None:  # only now is the last tile known to be complete
            cuts.append(len(tile))
        start = last = 0
        for cut in cuts:
            if cut - start > PACK_ROWS and last > start:
                yield held.slice(start, last - start)
                start = last
            last = cut
        if last > start:
            yield held.slice(start, last - start)
        held = held.slice(last)
