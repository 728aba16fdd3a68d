"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Sets of shingles form a metric space, and the join divides it around pivots:

1. *Rings.*  The empty set is the first pivot; its distance to a document is
   the document's size.  Documents fall into rings of similar size.  By the
   triangle inequality a link spans at most two neighbouring rings, and only
   documents within a window above a ring's border are copied into the ring
   below it.
2. *Regions.*  Within a ring two linked documents differ in at most ``H``
   shingles.  The space is split by hash into ``H + 1`` subspaces, so linked
   documents coincide in one of them at least.  Each distinct projection is a
   pivot there, and the documents at distance 0 from it are its region.
   (Whole documents do not serve as pivots at this step: unrelated texts all
   lie at distance 1 from each other, so every window would cover everything.)
   A few spare subspaces let most documents leave crowded regions, those of
   passages that very many texts quote: a link then shows in another region.
3. *Recursion.*  In each region the least member becomes the pivot and its
   true distance to the others is computed.  Links found so are joined into
   components.  Regions that still hold several components are joined again
   without their pivot, between members whose distances to it differ by no
   more than a link allows.

Equal sets are reduced to one before all this.  Nothing is sampled or capped:
every pair that reaches the threshold ends up in one component.  Sets are
compared through 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ticketflow.llm import text_arrays as ta
from ticketflow.llm.components import connected_components, merged_components
from ticketflow.llm.storage import bucketed, map_batches, packed, saved, table

RING_RATIO = 1.3
#: Distinct sets in a region from which on members leave it if their other regions suffice.
CROWD = 16
#: 64-bit words of a sketch. Its bins must outnumber the shingles in which texts of usual length may differ.
SKETCH_WORDS = 16
#: Least region keys that a set carries, to tell which of their common regions reports a pair.
FIRST_REGIONS = 16
_LARGEST_SET = 1 << 40


def _ring_borders(percent: int) -> np.ndarray:
    """Least set size of each ring; a link never skips a whole ring."""
    ratio, borders = max(RING_RATIO, 105 / percent), [1]
    while borders[-1] < _LARGEST_SET:
        borders.append(max(borders[-1] + 1, int(borders[-1] * ratio)))
    return np.array(borders)


def _allowed(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each ring the most shingles in which a link's sets differ, and the number of spare subspaces."""
    allowed = (100 - percent) * (_ring_borders(percent)[1:] - 1) // percent
    return allowed, (allowed + 2) // 5


def _regions(h: np.ndarray, start: np.ndarray, size: np.ndarray, ring: np.ndarray, allowed: np.ndarray,
             spare: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers and region keys of sets in the given rings, and how many regions each set can do without.

    The key's upper 7 bits are the ring.
    """
    parts = (allowed + 1 + spare).astype(np.uint64)
    row = np.repeat(np.arange(len(size)), size)
    x = h[np.arange(len(row)) + np.repeat(start - np.cumsum(size) + size, size)]
    part = ((x >> np.uint64(32)) * parts[row]) >> np.uint64(32)
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (part[1:] != part[:-1])
    cut = np.flatnonzero(new)
    content, row, part = np.add.reduceat(ta.mix(x), cut), row[cut], part[cut]
    # Two sets may coincide in empty subspaces alone, but only if each has more of those than there are spare ones.
    empty = parts.astype(np.int64) - np.bincount(row, minlength=len(size))
    for r in np.flatnonzero(empty > spare):
        gaps = np.setdiff1d(np.arange(int(parts[r]), dtype=np.uint64), part[row == r])
        row, part = np.append(row, np.full(len(gaps), r)), np.append(part, gaps)
        content = np.append(content, np.zeros(len(gaps), np.uint64))
    place = ring[row].astype(np.uint64) << np.uint64(40) | part
    return row, ring[row].astype(np.uint64) << np.uint64(57) | ta.mix(content + ta.mix(place)) >> np.uint64(7), (spare - empty)[row]


def _sketch(h: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """For each row, the parity of its hashes in each bin. Sets differ in as many shingles as bits, or more."""
    bins = 64 * SKETCH_WORDS
    at = np.repeat(np.arange(len(begin) - 1), np.diff(begin)) * bins + ((h >> np.uint64(3)) % np.uint64(bins)).astype(int)
    odd = np.bincount(at, minlength=(len(begin) - 1) * bins) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, SKETCH_WORDS)


def _profiler(k: int) -> Callable:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in ta.slices(batch.column("text")):
                h, begin = _sets(data, offsets, k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key")[a:b], batch.column("doc_id")[a:b], pa.array(np.diff(begin)), _nodes(h, begin, k),
                     *[pa.array(x) for x in _sketch(h, begin).T.copy()]],
                    ["key", "doc_id", "n_shingles", "node", *_BITS])

    return profile


def _region_finder(k: int, percent: int) -> Callable:
    borders = _ring_borders(percent)
    allowed, spare = _allowed(percent)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in ta.slices(batch.column("text")):
                h, begin = _sets(data, offsets, k)
                size, node = np.diff(begin), _nodes(h, begin, k)
                ring = np.searchsorted(borders, size, "right") - 1
                for visit in (0, 1):
                    # A set also visits the ring below if its smallest partners lie there.
                    at = np.maximum(ring - visit, 0)
                    rows = np.flatnonzero((size > 0) & (allowed[at] > 0) &
                                          ((visit == 0) | (ring > 0) & (percent * size <= 100 * (borders[ring] - 1))))
                    if len(rows):
                        r, key, room = _regions(h, begin[rows], size[rows], at[rows], allowed[at[rows]], spare[at[rows]])
                        yield pa.RecordBatch.from_arrays([node.take(pa.array(rows[r])), pa.array(key.view(np.int64)), pa.array(room)],
                                                         ["node", "region", "room"])

    return find


def _nodes(h: np.ndarray, begin: np.ndarray, k: int) -> pa.Array:
    """A hash of each row's whole set."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(ta.mix(h ^ np.uint64(k)))))
    return pa.array(ta.mix(total[begin[1:]] - total[begin[:-1]] + np.diff(begin).astype(np.uint64)).view(np.int64))


def _sets(data: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    data = ta.LOWER[data]
    starts, ends, first = ta.word_spans(data, offsets)
    return ta.distinct_per_row(*ta.shingle_hashes(ta.span_hashes(data, starts, ends), first, k))


def _set_reader(k: int) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in ta.slices(batch.column("text")):
                h, begin = _sets(data, offsets, k)
                yield pa.RecordBatch.from_arrays([_nodes(h, begin, k), ta.lists(h, begin)], ["node", "shingles"])

    return read


def _one_of_each_set(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The text that each of ``nodes`` names by its key, once. ``texts`` is in buckets of the key and stays in place."""
    return texts.join(nodes.select("key"), "key", "left_semi").dropDuplicates(["key"]).select("text")


def _measured(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """Adds each pair's sizes and true number of common shingles: ``(a, b, size_a, size_b, common)``."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    read = _one_of_each_set(texts, nodes.join(wanted, "node", "left_semi"))
    sets = saved(map_batches(read, _set_reader(k), "node long, shingles array<long>"))
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return (pairs.join(one, "a").join(two, "b")
            .select("a", "b", F.size("set_a").alias("size_a"), F.size("set_b").alias("size_b"),
                    F.size(F.array_intersect("set_a", "set_b")).alias("common")))


_BITS = [f"bits_{i}" for i in range(SKETCH_WORDS)]


def _near(percent: int, size: str, bits: str) -> str:
    """SQL: what a link's sizes and sketches must fulfil; the other side's names end in _2."""
    differ = " + ".join(f"bit_count({b} ^ {b}_2)" for b in bits.split())
    return f"""{percent}L * greatest({size}, {size}_2) <= 100L * least({size}, {size}_2)
        and {100 + percent}L * ({differ}) <= {100 - percent}L * ({size} + {size}_2)"""


def _linked(percent: int) -> F.Column:
    return F.expr(f"100L * common >= {percent}L * (size_a + size_b - common)")


def similarity_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, key)`` for every row of ``docs (doc_id, text)``.

    Two documents link when the Jaccard similarity of their sets of
    ``shingle_words``-word shingles is at least ``percent`` / 100;
    ``component_id`` is the least id that links lead to.  A text of fewer
    words has one shingle, all its words.  Null, empty and blank texts have
    none, link with nothing and are their own component.  Repeated rows link
    like other equal texts; a row without an id takes part and gets the least
    id of its component, null if there is none.  ``key`` is the row's, as in
    `storage.packed`.  Other columns are ignored.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"),
                        F.xxhash64("doc_id", "text").alias("key"))
    profile = saved(map_batches(texts, _profiler(shingle_words), "key long, doc_id long, n_shingles long, node long, "
                                + ", ".join(f"{b} long" for b in _BITS)))
    nodes = profile.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("key").alias("key"))
    sketches = (profile.where("n_shingles > 0").select("node", F.col("n_shingles").alias("size"), *_BITS)
                .dropDuplicates(["node"]))
    others = sketches.toDF(*[f"{c}_2" for c in sketches.columns])
    near = _near(percent, "size", " ".join(_BITS))

    # One row for each region and distinct set; the least set of a region is its pivot. The keys of a
    # set's regions outweigh its text, so texts are moved and the regions of one text of each set are found
    # afterwards. They are moved only once: measuring pairs reads them from the same buckets, two for each task
    # that read the texts (and wrote a file of the profile).
    texts = bucketed(texts.select("key", "text"), "key", 2 * max(len(profile.inputFiles()), 1))
    cells = map_batches(_one_of_each_set(texts, nodes), _region_finder(shingle_words, percent),
                        "node long, region long, room long")
    region = Window.partitionBy("region")
    shared = saved(cells.withColumn("crowd", F.count(F.lit(1)).over(region)).where("crowd > 1"))
    ring = F.shiftrightunsigned("region", 57).cast("int")
    # Linked sets may also coincide in empty subspaces, which are no regions: those use up spare ones as well.
    crowded = (shared.where(F.col("crowd") > CROWD).groupBy("node", ring.alias("ring"))
               .agg(F.count(F.lit(1)).alias("n"), F.min("room").alias("room")).where("n <= room").select("node", "ring", F.lit(True).alias("leaves")))
    stay = (shared.withColumn("ring", ring).join(crowded, ["node", "ring"], "left")
            .where((F.col("crowd") <= CROWD) | F.col("leaves").isNull()))
    members = saved(stay.select("node", "region", F.min("node").over(region.orderBy("node")).alias("pivot"))
                    .where("node > pivot"))
    pairs = members.select(F.col("pivot"), "node").distinct()
    pairs = pairs.join(sketches, "node").join(others, F.col("pivot") == F.col("node_2")).where(near)
    pairs = saved(pairs.select(F.col("pivot").alias("a"), F.col("node").alias("b")))
    tested = saved(_measured(pairs, texts, nodes, shingle_words))
    links = tested.where(_linked(percent)).select("a", "b")
    roots = connected_components(links)

    # Regions whose members still lie in several components are joined without the pivot.
    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("region").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    away = tested.select(F.col("a").alias("pivot"), F.col("b").alias("node"),
                         F.expr("size_a + size_b - 2 * common").alias("away"))
    left = saved(placed.join(mixed.select("region"), "region", "left_semi").join(away, ["pivot", "node"], "left")
                 .join(sketches, "node").drop("pivot"))
    # A pair that shares many regions is reported in the least of them, if both sets' first ones show it.
    first = left.groupBy("node").agg(F.slice(F.array_sort(F.collect_set("region")), 1, FIRST_REGIONS).alias("first"))
    left = left.join(first, "node")
    right = left.toDF(*[c if c == "region" else f"{c}_2" for c in left.columns])
    # away: in how many shingles a member differs from the pivot, where that was measured.
    window = f"""node < node_2 and root != root_2 and {near} and coalesce(
        {100 + percent}L * abs(away - away_2) <= {100 - percent}L * (size + size_2), true)
        and coalesce(array_min(array_intersect(first, first_2)), region) = region"""
    rest = left.join(right, "region").where(window).select(F.col("node").alias("a"),
                                                           F.col("node_2").alias("b")).distinct()
    rest = saved(rest)
    if not rest.isEmpty():
        more = _measured(rest, texts, nodes, shingle_words).where(_linked(percent)).select("a", "b")
        roots = merged_components(roots, saved(more))

    labels = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = labels.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = labels.join(least, "root").select("node", "component_id")
    return (profile.select("key", "doc_id", "n_shingles", "node").join(labels, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"), "key"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near-duplicates: of each group of linked documents the one with the least id stays.

    Blank texts link with nothing and all stay.  Of rows that repeat the
    document that stays, one is kept.  In a group without ids one row stays.
    """
    groups = similarity_groups(docs, shingle_words, percent).where("n_shingles > 0")
    same = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    stays = saved(same.groupBy("component_id").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("n")))
    out = groups.join(stays.select("key"), "key", "left_anti").select("key").distinct()
    rest = packed(docs).join(out, "key", "left_anti")
    again = stays.where("n > 1").select("key")
    if again.isEmpty():
        return rest.select("row.*")
    one = rest.join(again, "key", "left_semi").dropDuplicates(["key"])
    return rest.join(again, "key", "left_anti").union(one).select("row.*")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree to 90 % or more."""
    return similarity_groups(table(spark, tables_dir, "documents"), shingle_words=3, percent=90).drop("key")
