"""Near-duplicates by SimHash: similar texts get fingerprints that differ in few bits.

Fingerprints of 64 bits are cut into more blocks than the bits in which a pair
may differ.  Close pairs then agree in several whole blocks at least, so
fingerprints are joined on each choice of that many blocks, and the Hamming
distance is verified among those that meet.  With 6 blocks and 3 bits a key
has 3 blocks, about 32 bits, which unrelated texts rarely share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm import text_arrays as ta
from ticketflow.llm.components import connected_components
from ticketflow.llm.storage import map_batches, saved, table
from ticketflow.llm.tiles import compare_in_tiles

SEED = 42
BITS = 64
BLOCK_ROWS = 512
#: Hashes whose bits are counted in one step.
COUNTED = 1 << 16


def _shingle_spans(data: np.ndarray, offsets: np.ndarray, k: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The texts with one space between words; start and end of each run of ``k`` words, and each row's first run."""
    starts, ends, first = ta.word_spans(data, offsets)
    solid = ~ta.WHITE[data]
    keep = solid.copy()
    keep[ends[ends < len(data)]] = True  # the white space after a word becomes its space
    # A word that ends where the next row begins keeps that row's first byte, which is wanted anyway.
    place = np.concatenate(([0], np.cumsum(keep)))
    text = np.where(solid, data, np.uint8(32))[keep].tobytes()
    size = np.diff(first)
    count = np.where(size >= k, size - k + 1, np.minimum(size, 1))
    begin = np.concatenate(([0], np.cumsum(count)))
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], count)
    last = at + np.repeat(np.minimum(size, k), count) - 1
    return text, place[starts[at]], place[ends[last]], begin


def _fingerprints(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """For each row, the bits that are set in over half of its hashes."""
    total = np.zeros((len(begin) - 1, BITS), np.int64)
    row = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    for a in range(0, len(hashes), COUNTED):
        part, of = hashes[a:a + COUNTED], row[a:a + COUNTED]
        bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        cut = np.flatnonzero(np.diff(of, prepend=-1))
        total[of[cut]] += np.add.reduceat(bits, cut, axis=0, dtype=np.int64)
    return np.packbits(2 * total > np.diff(begin)[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def _fingerprinter(k: int) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in ta.slices(batch.column("text")):
                text, starts, ends, begin = _shingle_spans(ta.LOWER[data], offsets, k)
                digest = xxhash.xxh64_intdigest
                hashes = np.fromiter((digest(text[s:e], SEED) for s, e in zip(starts.tolist(), ends.tolist())),
                                     np.uint64, len(starts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key")[a:b], batch.column("doc_id")[a:b],
                     pa.array(_fingerprints(hashes, begin).view(np.int64))], ["key", "doc_id", "fingerprint"])

    return read


def _block_keys(distance: int, blocks: int) -> F.Column:
    """An array of join keys: each choice of ``blocks - distance`` blocks, with its number."""
    borders = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (high - low)) - 1) << low for low, high in zip(borders, borders[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, blocks - distance)):
        mask = sum(chosen)
        signed = mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask
        keys.append(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed).cast("long"))))
    return F.array(*keys)


def _linker(distance: int) -> Callable:
    def link(pack: pa.Table, meets: np.ndarray) -> pa.RecordBatch | None:
        """Joins each fingerprint to the least one that close pairs of these tiles lead to."""
        prints = pack["fingerprint"].to_numpy()
        code = prints.view(np.uint64)
        close = meets & (np.bitwise_count(code[:, None] ^ code) <= distance)
        np.fill_diagonal(close, True)
        if close.sum() == len(prints):
            return None
        least = np.arange(len(prints))
        while True:
            further = np.where(close, least, len(prints)).min(1)
            further = further[further]
            if (further == least).all():
                break
            least = further
        moved = np.flatnonzero(least != np.arange(len(prints)))
        return pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[least[moved]])], ["a", "b"])

    return link


def fingerprint_groups(docs: DataFrame, shingle_words: int = 5, distance: int = 3, blocks: int = 6) -> DataFrame:
    """``(doc_id, fingerprint, component_id, key)`` for every row of ``docs (doc_id, text)``.

    A bit of the fingerprint is set if it is set in over half of the XXH64
    hashes of the text's ``shingle_words``-word shingles, repeats included.
    A text of fewer words has one shingle, all its words; null, empty and
    blank texts have fingerprint zero and link like any other.  Two
    documents link when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the least id that links lead to, null if no row
    there has an id.  ``key`` is the row's, as in `storage.packed`.  More
    ``blocks`` make longer keys, for more documents.  An empty table gives an
    empty result, and other columns are ignored.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"),
                        F.xxhash64("doc_id", "text").alias("key"))
    prints = saved(map_batches(texts, _fingerprinter(shingle_words), "key long, doc_id long, fingerprint long"))
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    keyed = nodes.select("fingerprint", F.explode(_block_keys(distance, blocks)).alias("key"))
    links = saved(compare_in_tiles(keyed, "fingerprint", BLOCK_ROWS, _linker(distance), "a long, b long").distinct())
    roots = connected_components(links)
    labels = nodes.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = labels.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = labels.join(least, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "key")


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints over 3-word shingles of all documents, and the groups in which they differ by 3 bits or fewer."""
    return fingerprint_groups(table(spark, tables_dir, "documents"), shingle_words=3).drop("key")
