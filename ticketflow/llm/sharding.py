"""Splits documents into shards of nearly equal bytes by a histogram sort.

Documents are ordered by the hash of their text, then by id.  The splitters
are found before any document moves: probes divide the key range, one
aggregation counts the exact bytes and rows below each, and only the ranges
in which a splitter still lies are probed again, until each splitter meets
its tolerance.  Then the documents are exchanged once.

Texts whose copies fill a good part of a shard would stand in the way of the
splitters.  They are few, so they are dealt to shards first, whole, and the
splitters divide what is left over the remaining room.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.llm.storage import packed, saved, table

#: First probes for each range that one task sorts.
PROBES_PER_CELL = 16
#: New probes within a range that is looked at again.
FINER_PROBES = 64
#: A splitter may miss its target by this share of a shard.
TOLERANCE = 0.005

_LOW = -(1 << 63)


@dataclass(frozen=True)
class Range:
    """Keys of one hash range, or ids of one hash; ``below``: bytes before it."""

    low: int
    high: int
    below: int
    size: int
    rows: int
    hash: int | None = None

    def holds(self, target: float) -> bool:
        return self.below < target < self.below + self.size


def _histogram(keys: DataFrame, ranges: list[Range], probes: int) -> dict[int, list[Range]]:
    """Divides each range evenly and measures the parts: their least and greatest key, bytes and rows."""
    which, part = F, F
    for i, r in enumerate(ranges):
        column = F.col("h") if r.hash is None else F.col("id")
        inside = column.between(F.lit(r.low), F.lit(r.high))
        if r.hash is not None:
            inside &= F.col("h") == F.lit(r.hash)
        width = max(1, -(-(r.high - r.low + 1) // probes))
        offset = F.floor(column.cast("decimal(20,0)") - F.lit(r.low).cast("decimal(20,0)")) / F.lit(width).cast("decimal(20,0)")
        which, part = which.when(inside, F.lit(i)), part.when(inside, F.floor(offset).cast("long"))
    by_id = F.array(*[F.lit(r.hash is not None) for r in ranges])[F.col("range")]
    value = F.when(by_id, F.col("id")).otherwise(F.col("h"))
    found = (keys.withColumn("range", which).where("range is not null").withColumn("part", part)
             .groupBy("range", "part").agg(F.min(value).alias("low"), F.max(value).alias("high"),
                                           F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
             .orderBy("range", "part").collect())  # at most ``probes`` rows for each range
    out: dict[int, list[Range]] = {i: [] for i in range(len(ranges))}
    for row in found:
        parts = out[row["range"]]
        below = parts[-1].below + parts[-1].size if parts else ranges[row["range"]].below
        parts.append(Range(row["low"], row["high"], below, row["size"], row["n"], ranges[row["range"]].hash))
    return out


def deal_large_groups(keys: DataFrame, shards: int) -> tuple[dict[int, int], list[float]]:
    """The shard of each text whose copies exceed the tolerance but not a shard, and the room left in each shard.

    There are at most ``shards / TOLERANCE`` such texts.  The largest goes
    first, each to the emptiest shard.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    shard = total / shards
    groups = (keys.groupBy("h").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("copies"))
              .where((F.col("copies") > 1) & F.col("size").between(TOLERANCE * shard, shard)).orderBy(F.desc("size"), "h").collect())
    held, place = [0] * shards, {}
    for r in groups:
        place[r["h"]] = held.index(min(held))
        held[place[r["h"]]] += r["size"]
    # The other documents fill the shards up to one level.
    left, level = total - sum(held), 0.0
    for i, low in enumerate(sorted(held)):
        level = max(low, (left + sum(sorted(held)[:i + 1])) / (i + 1))
        if i + 1 == shards or level <= sorted(held)[i + 1]:
            break
    return place, [max(level - x, 0.0) for x in held]


def find_splitters(keys: DataFrame, room: list[float], per_shard: int) -> list[tuple[int, int]]:
    """The first ``(h, id)`` after each splitter of ``keys (h, id, size)``; ``room`` tells how much each shard takes.

    Every ``per_shard``-th splitter divides two shards and meets the
    tolerance; the others only bound what one task sorts.
    """
    cells = len(room) * per_shard
    targets = [sum(room[:j // per_shard]) + room[j // per_shard] * (j % per_shard) / per_shard for j in range(cells)]
    top = keys.agg(F.min("h"), F.max("h"), F.sum("size"), F.count(F.lit(1))).first()
    if not top[3]:
        return []
    total = top[2]
    parts = _histogram(keys, [Range(top[0], top[1], 0, total, top[3])], cells * PROBES_PER_CELL)[0]
    shard = max(room)
    found: dict[int, tuple[int, int]] = {}
    held = {j: parts for j in range(1, cells)}
    while held:
        again: dict[Range, list[int]] = {}
        for j, parts in held.items():
            target, edge = targets[j], j % per_shard == 0
            allowed = TOLERANCE * shard if edge else total / cells / 4
            inside = next((i for i, r in enumerate(parts) if r.holds(target)), None)
            if inside is None:
                at = next((r for r in parts if r.below >= target), None)
                found[j] = _start(at) if at else (1 << 63, 0)
                continue
            r = parts[inside]
            off = min(target - r.below, r.below + r.size - target)
            one_text = r.hash is not None or r.low == r.high
            whole = r.rows == 1 or r.hash is not None and r.low == r.high or one_text and r.hash is None and r.size <= TOLERANCE * shard
            if off <= allowed or whole:
                if target - r.below <= r.below + r.size - target:
                    found[j] = _start(r)
                else:
                    found[j] = _start(parts[inside + 1]) if inside + 1 < len(parts) else _after(r)
            else:
                again.setdefault(r, []).append(j)
        held = {}
        if again:
            ranges = []
            for r in again:
                if r.hash is None and r.low == r.high:
                    ids = keys.where(F.col("h") == r.low).agg(F.min("id"), F.max("id")).first()
                    ranges.append(Range(ids[0], ids[1], r.below, r.size, r.rows, r.low))
                else:
                    ranges.append(r)
            finer = _histogram(keys, ranges, FINER_PROBES)
            held = {j: finer[i] for i, js in enumerate(again.values()) for j in js}
    return [found[j] for j in sorted(found)]


def _start(r: Range) -> tuple[int, int]:
    return (r.low, _LOW) if r.hash is None else (r.hash, r.low)


def _after(r: Range) -> tuple[int, int]:
    return (r.high + 1, _LOW) if r.hash is None else (r.hash, r.high + 1)


def _cell(splitters: list[tuple[int, int]]) -> F.Column:
    """The number of splitters at or before a row's ``(h, id)``, by halving."""
    def among(a: int, b: int) -> F.Column:
        if a == b:
            return F.lit(a)
        mid = (a + b) // 2
        h, i = splitters[mid]
        if h >= 1 << 63:
            return among(a, mid)
        before = F.col("h") < h if i == _LOW else (F.col("h") < h) | (F.col("h") == h) & (F.col("id") < i)
        return F.when(before, among(a, mid)).otherwise(among(mid + 1, b))

    return among(0, len(splitters))


def place_in_shards(rows: DataFrame, shards: int = 16) -> DataFrame:
    """Adds ``shard`` and ``slot`` to ``rows (h, id, size, ...)``; slots count from 0 without gaps.

    ``rows`` is read several times, of which only the last reads every column.
    """
    per_shard = math.ceil(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) / shards)
    large, room = deal_large_groups(rows.select("h", "size"), shards)
    large = rows.sparkSession.createDataFrame(list(large.items()), "h long, large int")
    rows = rows.join(F.broadcast(large), "h", "left")  # a bounded number of texts
    keys = rows.select("h", "id", "size", "large")
    splitters = find_splitters(keys.where("large is null"), room, per_shard)
    # A shard's cells are the ranges between its splitters, then as many for the copies that were dealt to it.
    within = _cell(splitters)
    cell = F.when(F.col("large").isNotNull(), (2 * F.col("large") + 1) * per_shard + F.pmod(F.xxhash64("id"), F.lit(per_shard))).otherwise(
        within + F.floor(within / per_shard) * per_shard).cast("int")
    counts = {r[0]: r[1] for r in keys.groupBy(cell.alias("cell")).count().collect()}  # one row for each cell
    starts, at = [], 0
    for c in range(2 * shards * per_shard):
        at = 0 if c % (2 * per_shard) == 0 else at
        starts.append(F.lit(at))
        at += counts.get(c, 0)
    window = Window.partitionBy("cell").orderBy("h", "id", "size")
    return (rows.withColumn("cell", cell).withColumn("place", F.row_number().over(window))
            .withColumn("shard", F.floor(F.col("cell") / (2 * per_shard)).cast("int"))
            .withColumn("slot", F.array(*starts)[F.col("cell")].cast("long") + F.col("place") - 1)
            .drop("cell", "place", "large"))


def _keyed(docs: DataFrame, *more: F.Column) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.xxhash64(text).alias("h"), F.coalesce("doc_id", F.lit(_LOW)).alias("id"),
                       (F.octet_length(text) + 1).cast("long").alias("size"), *more)


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Every row of ``docs (doc_id, text, ...)`` and its ``shard`` and ``slot``, which replace columns of these names.

    Equal texts lie in one shard unless they are larger than a shard.  Null texts count as empty, and rows without an id come first
    among equal texts.  An empty table gives an empty result.
    """
    placed = place_in_shards(_keyed(packed(docs), F.col("row")), shards)
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*[F.col("row").getField(c).alias(c) for c in names], "shard", "slot")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, checksum, shard and slot, for 16 shards of nearly equal bytes."""
    docs = table(spark, tables_dir, "documents")
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    rows = saved(_keyed(docs, F.col("doc_id"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")))
    return place_in_shards(rows).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))
