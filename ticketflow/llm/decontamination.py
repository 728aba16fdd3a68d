"""Finds benchmark items in documents, also when their numbers, names or units were changed.

Words are reduced to templates: numbers, names and units become typed
placeholders.  Windows of the templates are joined by hash, those with names
also in a second form that keeps the names as words.  Windows that line up
are checked together: wherever the item repeats a number, name or unit, the
document must repeat its replacement; otherwise only unchanged windows count.
An item is found by its share of matching windows, by the share of its words
that they cover (a changed word breaks several windows, but is one word), or
by one long passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm import text_arrays as ta
from ticketflow.llm.storage import map_batches, packed, saved, table

FILTER_BYTES = 1 << 20
#: Ordinary words without which a window's placeholders say too little; it then has to match word for word.
LEAST_WORDS = 2
#: Words in a row that give an item away, however long the rest of it is.
PASSAGE_WORDS = 13

#: Units of measurement and money that may follow a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb lbs ml l s sec min h hr hrs ms w kw v a hz mhz ghz kb mb gb tb "
         "inch inches foot feet yard yards mile miles meter meters metre metres gram grams kilogram kilograms "
         "liter liters litre litres second seconds minute minutes hour hours day days week weeks month months "
         "year years percent dollar dollars euro euros pound pounds cent cents usd eur gbp degrees").split()

_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SOLID = _DIGIT.copy()
_SOLID[65:91] = _SOLID[97:123] = _SOLID[128:] = True
_NUMBER, _NAME, _UNIT = (ta.mix(np.array([i], np.uint64))[0] for i in (1, 2, 3))


def _small_letters() -> np.ndarray:
    """For each code point of two or three UTF-8 bytes its small letter, if that has as many bytes."""
    points = np.arange(1 << 16)
    for i in range(128, 1 << 16):
        small = chr(i).lower()
        if len(small) == 1 and 128 <= ord(small) < 1 << 16 and (i < 2048) == (ord(small) < 2048):
            points[i] = ord(small)
    return points


_SMALL = _small_letters()


def small_letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes with all letters in lower case, and where capitals began.

    The few capitals whose small letter takes another number of bytes stay.
    """
    small = ta.LOWER[data]
    capital = small != data
    for lead, end, n in ((0xC2, 0xE0, 2), (0xE0, 0xF0, 3)):
        at = np.flatnonzero((data >= lead) & (data < end))
        at = at[at + n <= len(data)]
        for i in range(1, n):
            at = at[data[at + i] >> 6 == 2]
        point = data[at].astype(np.int64) & (0xFF >> (n + 1))
        for i in range(1, n):
            point = point << 6 | data[at + i] & 63
        change = np.flatnonzero(_SMALL[point] != point)
        at, point = at[change], _SMALL[point[change]]
        capital[at] = True
        for i in range(n - 1, 0, -1):
            small[at + i] = 128 | point & 63
            point = point >> 6
        small[at] = (0xF00 >> n & 0xFF) | point
    return small, capital


def _hash_words(words: list[str]) -> np.ndarray:
    data = "".join(words).encode()
    size = np.array([len(w) for w in words])
    return np.sort(ta.span_hashes(np.frombuffer(data, np.uint8), np.cumsum(size) - size, np.cumsum(size)))


_UNIT_HASHES = _hash_words(UNITS)


def templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template hash, slot value (0: an ordinary word) and own hash of each word, and each row's first word.

    Signs around a word are left out, and so are words of signs alone.
    """
    starts, ends, _ = ta.word_spans(data, offsets)
    solid = np.flatnonzero(_SOLID[data])
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends) - 1
    some = low <= high
    closes = np.isin(data[ends - 1], [ord(c) for c in ".!?:;"]) if len(ends) else np.zeros(0, bool)
    starts, ends, closes = solid[low[some]], solid[high[some]] + 1, closes[some]
    first = np.searchsorted(starts, offsets)
    small, capitals = small_letters(data)
    value = ta.span_hashes(small, starts, ends)
    digits = np.concatenate(([0], np.cumsum(_DIGIT[data])))
    number = 2 * (digits[ends] - digits[starts]) >= ends - starts
    # A capital inside a sentence marks a name, unless the whole word is in capitals.
    capital = capitals[starts]
    second = starts + 1 + (data[starts] >= 0xC0) + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
    breaks = np.concatenate(([0], np.cumsum(data == 10)))
    inside = np.zeros(len(starts), bool)
    inside[1:] = ~closes[:-1] & (breaks[starts[1:]] == breaks[starts[:-1]])
    inside[first[:-1][first[:-1] < len(starts)]] = False
    proper = capital & (second < ends)
    proper[proper] = ~capitals[second[proper]]
    name = proper & inside
    # Where a sentence starts, a name is a word that the text has as a name elsewhere, and never in small letters.
    place = ta.mix(value + np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first)) * np.uint64(0x9E3779B97F4A7C15))
    leads = np.flatnonzero(proper & ~inside)
    leads = leads[np.isin(place[leads], place[name])]
    name[leads[~np.isin(place[leads], place[~capital])]] = True
    unit = np.zeros(len(starts), bool)
    unit[1:] = number[:-1]
    unit &= _UNIT_HASHES[np.minimum(np.searchsorted(_UNIT_HASHES, value), len(_UNIT_HASHES) - 1)] == value
    unit &= ~number
    slot = number | name | unit
    shape = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, value)))
    return shape, np.where(slot, value | np.uint64(1), np.uint64(0)), value, first


def _windows(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Row, position, hash and first slot of each window of ``n`` templates, and the slots.

    Windows with names come twice, the second time with the names as ordinary
    words.  Windows of too few ordinary words come once, as they are written.
    """
    shape, slot, value, first = templates(data, offsets)
    count = np.maximum(np.diff(first) - n + 1, 0)
    row = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start = at + first[:-1][row]
    plain = np.concatenate(([0], np.cumsum(slot == 0)))
    bare = plain[start + n] - plain[start] < min(LEAST_WORDS, n)
    few, row, at, start = (row[bare], at[bare], start[bare]), row[~bare], at[~bare], start[~bare]
    name = shape == _NAME
    names = np.concatenate(([0], np.cumsum(name)))
    again = np.flatnonzero(names[start + n] > names[start])
    row, at = np.append(row, row[again]), np.append(at, at[again])
    row, at = np.append(row, few[0]), np.append(at, few[1])
    start = np.concatenate((start, start[again] + len(shape), few[2] + 2 * len(shape)))
    shape = np.concatenate((shape, np.where(name, value, shape), value))
    slot = np.concatenate((slot, np.where(name, np.uint64(0), slot), np.zeros(len(slot), np.uint64)))
    h = np.full(len(start), n, np.uint64)
    for i in range(n):
        h = (h ^ shape[start + i]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return row, at, h, start, slot


def _window_reader(lengths: list[int], known, id_name: str) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(known.value, np.uint8) if known else None
        for batch in batches:
            for a, b, data, offsets in ta.slices(batch.column("text")):
                for n in lengths:
                    row, at, h, start, slot = _windows(data, offsets, n)
                    if bits is not None:
                        place = h % np.uint64(8 * FILTER_BYTES)
                        some = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                        row, at, h, start = row[some], at[some], h[some], start[some]
                    slots = slot[start[:, None] + np.arange(n)] if len(start) else np.zeros((0, n), np.uint64)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(id_name)[a:b].take(pa.array(row)), pa.array(at.astype(np.int32)), pa.array(h.view(np.int64)),
                         ta.lists(slots.ravel(), np.arange(len(start) + 1) * n)], [id_name, "at", "window", "slots"])

    return read


def _word_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, offsets in ta.slices(batch.column("text")):
            yield pa.RecordBatch.from_arrays([batch.column("item")[a:b], batch.column("text")[a:b],
                                              pa.array(np.diff(templates(data, offsets)[-1]))], ["item", "text", "n_words"])


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(FILTER_BYTES, np.uint8)
    for batch in batches:
        place = batch.column("window").to_numpy().view(np.uint64) % np.uint64(8 * FILTER_BYTES)
        np.bitwise_or.at(bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))
    yield pa.RecordBatch.from_arrays([pa.array([bits.tobytes()])], ["bits"])


def _covered(places: str, n: str) -> F.Column:
    """The number of words in windows of ``n`` words at the given places, and the longest row of such words."""
    return F.expr(f"""aggregate(array_sort({places}), named_struct('words', 0, 'longest', 0, 'start', 0, 'stop', 0),
        (s, p) -> named_struct('words', s.words + p + {n} - greatest(p, s.stop),
                               'longest', greatest(s.longest, p + {n} - if(p <= s.stop, s.start, p)),
                               'start', if(p <= s.stop, s.start, p), 'stop', p + {n}))""")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = 5, share: float = 0.8) -> DataFrame:
    """``(key, doc_id, item_id, matched, windows)``: documents that hold benchmark items.

    A document holds an item if it has at least ``share`` of the item's
    windows, or of its words in matching windows (two windows' worth at
    least), or ``PASSAGE_WORDS`` of its words in a row.

    ``docs (doc_id, text)``, ``benchmark (item_id, text)``.  Items shorter than
    ``window`` words are looked for as a whole, and where an item has fewer
    than two ordinary words in a window, its numbers, names and units must be
    the same.  ``key`` is the document's, as in
    `storage.packed`.  Null and empty texts match nothing; repeated rows give
    one result; rows without an id are compared like others.
    """
    spark = docs.sparkSession
    items = benchmark.select(benchmark["item_id"].alias("item"), F.coalesce(benchmark["text"], F.lit("")).alias("text"))
    items = saved(map_batches(items.distinct(), _word_count, f"item {dict(items.dtypes)['item']}, text string, n_words long"))
    lengths = [r[0] for r in items.where("n_words > 0").select(F.least("n_words", F.lit(window)).cast("int")).distinct().collect()]
    parts = [map_batches(items.where((F.least("n_words", F.lit(window)) == n)), _window_reader([n], None, "item"),
                         f"item {dict(items.dtypes)['item']}, at int, window long, slots array<long>") for n in lengths]
    if not parts:
        return docs.select(F.xxhash64("doc_id", "text").alias("key"), docs["doc_id"].cast("long").alias("doc_id"),
                           F.lit(None).cast(dict(benchmark.dtypes)["item_id"]).alias("item_id"),
                           F.lit(0).alias("matched"), F.lit(0).alias("windows")).where("false")
    wanted = parts[0]
    for part in parts[1:]:
        wanted = wanted.union(part)
    wanted = saved(wanted)
    bits = np.zeros(FILTER_BYTES, np.uint8)
    for r in map_batches(wanted.select("window").distinct().coalesce(16), _fill, "bits binary").collect():
        bits |= np.frombuffer(r[0], np.uint8)
    known = spark.sparkContext.broadcast(bits.tobytes())  # of fixed size; a full one only lets more through to the join
    texts = docs.select(F.struct(F.xxhash64("doc_id", "text").alias("key"), docs["doc_id"].cast("long").alias("doc_id")).alias("doc"),
                        "text")
    found = map_batches(texts, _window_reader(sorted(lengths), known, "doc"),
                        "doc struct<key:bigint,doc_id:bigint>, at int, window long, slots array<long>").distinct()
    both = found.join(wanted.select("item", F.col("at").alias("item_at"), "window", F.col("slots").alias("item_slots")), "window")
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda x: x["item_slots"] != 0)
    same = F.when(F.col("item_slots") == F.col("slots"), F.col("item_at"))
    runs = (both.groupBy("doc", "item", (F.col("at") - F.col("item_at")).alias("shift"))
            .agg(F.collect_set("item_at").alias("places"), F.collect_set(same).alias("same"), F.max(F.size("slots")).alias("n"),
                 F.array_distinct(F.flatten(F.collect_set(pairs))).alias("slots"))
            .withColumn("places", F.expr("if(size(slots) = size(array_distinct(slots.item_slots)), places, same)"))
            .where("size(places) > 0").withColumn("longest", _covered("places", "n")["longest"]))
    total = (wanted.groupBy("item").agg(F.collect_set("at").alias("all"), F.max(F.size("slots")).alias("n"))
             .select("item", F.size("all").alias("windows"), _covered("all", "n")["words"].alias("words")))
    held = (runs.groupBy("doc", "item").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
                                            F.max("n").alias("n"), F.max("longest").alias("longest"))
            .select("doc", "item", F.size("places").alias("matched"), _covered("places", "n")["words"].alias("covered"), "longest"))
    enough = ((F.col("matched") >= share * F.col("windows")) | (F.col("longest") >= PASSAGE_WORDS) |
              (F.col("covered") >= F.greatest(share * F.col("words"), F.lit(2.0 * window))))
    return (held.join(total, "item").where(enough)
            .select("doc.key", "doc.doc_id", F.col("item").alias("item_id"), "matched", "windows"))


def drop_benchmark_documents(docs: DataFrame, benchmark: DataFrame, window: int = 5, share: float = 0.8) -> DataFrame:
    """``docs`` without those in which `find_benchmark_items` finds an item."""
    found = find_benchmark_items(docs.select("doc_id", "text"), benchmark, window, share).select("key").distinct()
    return packed(docs).join(found, "key", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, and how much of the item was found."""
    found = find_benchmark_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "matched", "windows")
