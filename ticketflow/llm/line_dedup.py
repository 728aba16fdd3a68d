"""Removes lines that repeat across many documents: menus, notices, licences, boilerplate sentences.

One pass over the corpus fills two Bloom filters of fixed size: the first
holds lines seen once, the second those seen again.  Each task fills its own
pair; pairs are merged segment by segment (a line that two tasks saw once was
seen twice).  Only lines in the second filter, the suspected repeats, are
shuffled and counted exactly.  A full filter lets more lines through to the
exact count; it never changes the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm import text_arrays as ta
from ticketflow.llm.storage import map_batches, packed, saved, table

FILTER_BYTES = 1 << 23
SEGMENT_BYTES = 1 << 17


def _line_keys(data: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, ...]:
    """Row, line number and two hashes of each line whose trimmed, lower-cased text is long enough."""
    breaks = np.flatnonzero(data == 10)
    count = np.diff(np.searchsorted(breaks, offsets)) + 1
    start = np.sort(np.concatenate((offsets[:-1], breaks + 1)), kind="stable")
    end = np.sort(np.concatenate((breaks, offsets[1:])), kind="stable")
    row = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    word_start, word_end, _ = ta.word_spans(data, offsets)
    at, last = np.searchsorted(word_start, start), np.searchsorted(word_end, end, "right") - 1
    full = np.flatnonzero(at <= last)
    a, b = word_start[at[full]], word_end[last[full]]
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    enough = chars[b] - chars[a] >= min_chars
    full, a, b = full[enough], a[enough], b[enough]
    low = ta.LOWER[data]
    return row[full], number[full], ta.span_hashes(low, a, b), ta.span_hashes(low, a, b, 1)


def _first_of_each(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys of a row together, and where each such group begins."""
    order = np.lexsort((key, row))
    new = np.ones(len(order), bool)
    new[1:] = (row[order][1:] != row[order][:-1]) | (key[order][1:] != key[order][:-1])
    return order, np.flatnonzero(new)


def _bits(key: np.ndarray) -> list[np.ndarray]:
    return [(key >> np.uint64(s)) % np.uint64(8 * FILTER_BYTES) for s in (0, 31)]


def _has(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _put(bits: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))


def _filler(min_chars: int) -> Callable:
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(FILTER_BYTES, np.uint8), np.zeros(FILTER_BYTES, np.uint8)
        for batch in batches:
            for _, _, data, offsets in ta.slices(batch.column("text")):
                row, _, key, _ = _line_keys(data, offsets, min_chars)
                order, first = _first_of_each(row, key)
                key, seen = np.unique(key[order][first], return_counts=True)
                at = _bits(key)
                again = (seen > 1) | _has(once, at[0]) & _has(once, at[1])
                for x in at:
                    _put(once, x)
                    _put(twice, x[again])
        for k in range(FILTER_BYTES // SEGMENT_BYTES):
            a, b = (x[k * SEGMENT_BYTES:(k + 1) * SEGMENT_BYTES] for x in (once, twice))
            if a.any():
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([zlib.compress(a, 1)]), pa.array([zlib.compress(b, 1)])],
                                                 ["segment", "once", "twice"])

    return fill


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for segment, once, twice in zip(*batch.columns, strict=True):
            a, b = (np.frombuffer(zlib.decompress(x.as_buffer()), np.uint8) for x in (once, twice))
            once, twice = held.get(segment.as_py(), (np.zeros_like(a), np.zeros_like(b)))
            held[segment.as_py()] = once | a, twice | b | once & a
    for k, (_, twice) in held.items():
        yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([twice.tobytes()])], ["segment", "twice"])


def _suspect_finder(repeated, min_chars: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(repeated.value, np.uint8)
        for batch in batches:
            for a, b, data, offsets in ta.slices(batch.column("text")):
                row, number, key, check = _line_keys(data, offsets, min_chars)
                at = _bits(key)
                known = np.flatnonzero(_has(bits, at[0]) & _has(bits, at[1]))
                row, number, key, check = row[known], number[known], key[known], check[known]
                order, first = _first_of_each(row, key)
                one = order[first]
                lines = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)).astype(np.int32)),
                                                 pa.array(number[order].astype(np.int32)))
                docs = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [docs.column("key").take(pa.array(row[one])), docs.column("doc_id").take(pa.array(row[one])),
                     pa.array(key[one].view(np.int64)), pa.array(check[one].view(np.int64)), lines],
                    ["key", "doc_id", "line", "line_check", "numbers"])

    return find


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = [], []
        for text, drop in zip(batch.column("text"), batch.column("drop"), strict=True):
            text, drop = text.as_py() or "", drop.as_py()
            counts.append(text.count("\n") + 1)
            if drop:
                gone = set(drop)
                text = "\n".join([x for i, x in enumerate(text.split("\n")) if i not in gone])
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
             pa.array([len(x) if x.is_valid else 0 for x in batch.column("drop")], pa.int64())],
            names=["row", "kept", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                        keep_first: bool = False) -> DataFrame:
    """``(row, kept, n_lines, n_dropped)``: every row of ``docs (doc_id, text, ...)`` and its text without repeated lines.

    Lines end at ``\\n`` and are equal when their texts are, without white
    space at the ends and A-Z in lower case.  Lines of at least ``min_chars``
    characters in at least ``min_docs`` documents go everywhere, or stay in
    the document with the least id if ``keep_first``.  Null and empty texts
    hold one empty line.  Repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    docs = packed(docs)
    texts = docs.select("doc_id", "key", "text")
    parts = map_batches(texts.select("text"), _filler(min_chars), "segment long, once binary, twice binary")
    twice = np.zeros(FILTER_BYTES, np.uint8)
    merged = map_batches(parts.repartition("segment"), _merge, "segment long, twice binary")
    for k, bits in merged.collect():  # the filter has a fixed size
        twice[k * SEGMENT_BYTES:(k + 1) * SEGMENT_BYTES] = np.frombuffer(bits, np.uint8)
    suspects = saved(map_batches(texts, _suspect_finder(spark.sparkContext.broadcast(twice.tobytes()), min_chars),
                                 "key long, doc_id long, line long, line_check long, numbers array<int>"))
    repeated = (suspects.groupBy("line", "line_check").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
                .where(F.col("n") >= min_docs))
    gone = suspects.join(repeated, ["line", "line_check"])
    if keep_first:
        gone = gone.where("not (doc_id <=> first)")
    gone = (gone.select("key", "line", "numbers").distinct()
            .groupBy("key").agg(F.flatten(F.collect_list("numbers")).alias("drop")))
    cut = docs.select("key", "row", "text").join(gone, "key", "left").select("row", "text", "drop")
    row_type = docs.schema["row"].dataType.simpleString()
    return map_batches(cut, _cut, f"row {row_type}, kept string, n_lines long, n_dropped long")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many went because ten or more documents hold them, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = drop_repeated_lines(docs)
    return cut.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
