"""Groups spelling variants: words that one inserted, deleted or replaced letter makes equal.

Two different words are one edit apart exactly if their common prefix and
common suffix together reach the length of the longer word minus one.  Both
are measured for whole blocks of words at once, as padded matrices of code
points.  One edit leaves the first or the second half of the shorter word
whole, so only words that share such a half have to meet.

Each word then takes its most frequent neighbour as its usual form, if that is
clearly more frequent, and follows these forms to the root of its group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.storage import saved
from ticketflow.llm.tiles import compare_in_tiles

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words of usual length in a block; longer words fill it sooner.
BLOCK_WORDS = 256
USUAL_LENGTH = 64


def letter_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every run of letters in ``docs (doc_id, text)``, A-Z lower-cased; null texts have none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0)))
                       .alias("word"))


def frequent_words(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``(word, n)``: the distinct words of ``words (word)``, how often each occurs, without short and rare ones."""
    return (words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def _halves(words: DataFrame) -> DataFrame:
    """A row for each half of each word, as the shorter or the longer word of a pair.

    ``shorter`` is the length of the pair's shorter word; only its first
    ``half`` letters or all after them can be untouched by the edit.
    """
    length = F.char_length("word")
    rows = (words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter")).where("shorter >= 0")
            .withColumn("half", F.floor(F.col("shorter") / 2).cast("int")))
    first = F.struct(F.lit(True).alias("first"), F.substring("word", F.lit(1), F.col("half")).alias("part"))
    rest = F.struct(F.lit(False).alias("first"), F.right("word", F.col("shorter") - F.col("half")).alias("part"))
    return (rows.withColumn("side_of", F.explode(F.array(first, rest)))
            .select(F.xxhash64("shorter", "side_of.first", "side_of.part").alias("key"), "word", "n", "shorter",
                    F.col("side_of.first").alias("first")))


def _common_prefix(codes: np.ndarray, alive: np.ndarray) -> np.ndarray:
    """For each two rows of ``codes`` in ``alive``, the number of leading columns in which they agree."""
    common = np.zeros(alive.shape, np.int32)
    for column in codes.T:
        alive = alive & (column[:, None] == column)
        if not alive.any():
            break
        common += alive
    return common


def _codes(words: list[str]) -> np.ndarray:
    """Code points of the words, one row each, padded with zeros."""
    matrix = np.array(words)
    return matrix.view(np.uint32).reshape(len(words), -1)


def single_edits(words: list[str], meets: np.ndarray) -> np.ndarray:
    """Which two of the distinct ``words``, among those that meet, are one edit apart."""
    length = np.array([len(w) for w in words])
    shorter, longer = np.minimum(length[:, None], length), np.maximum(length[:, None], length)
    prefix = np.minimum(_common_prefix(_codes(words), meets), shorter)
    suffix = np.minimum(_common_prefix(_codes([w[::-1] for w in words]), meets), shorter)
    return meets & (prefix + suffix >= longer - 1)


def _neighbours(pack: pa.Table, meets: np.ndarray) -> pa.RecordBatch | None:
    """Per word: how many neighbours it has in these tiles and which of them is the most frequent."""
    words, n = pack["word"].to_pylist(), pack["n"].to_numpy()
    shorter, first = pack["shorter"].to_numpy(), pack["first"].to_numpy()
    length = np.array([len(w) for w in words])
    meets &= np.minimum(length[:, None], length) == shorter
    np.fill_diagonal(meets, False)
    if not meets.any():
        return None
    near = single_edits(words, meets)
    if not first.all():
        # Pairs that share their first half as well were found there.
        half = shorter // 2
        prefix = _common_prefix(_codes([w[:h] for w, h in zip(words, half.tolist())]), near)
        near &= first | (prefix < half)
    rows = np.flatnonzero(near.any(1))
    if not len(rows):
        return None
    order = np.lexsort((np.array(words), -n))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    best = order[np.where(near[rows], rank, len(words)).min(1)]
    return pa.RecordBatch.from_arrays(
        [pack["word"].take(rows).combine_chunks(), pa.array(near[rows].sum(1)), pa.array(n[best]),
         pack["word"].take(best).combine_chunks()], ["word", "n_near", "best_n", "best"])


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms (word, form)``: each pass doubles the number of forms that a row has followed."""
    reached = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = saved(reached.join(onward, "root", "left"))
        if further.where("next is not null").isEmpty():
            return reached
        reached = further.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each row of ``words (word, n)``.

    ``n_near`` counts the other words that are one edit away.  ``form`` is the
    most frequent of them (the first in code-point order among equals) if it
    occurs at least ``times`` times as often as the word, else null.
    ``root`` is where the forms lead, the word itself if it has none.  Words
    must be distinct; nulls are left out.
    """
    words = saved(words.where("word is not null"))
    size = F.greatest(F.lit(1.0), BLOCK_WORDS * USUAL_LENGTH / F.greatest("shorter", F.lit(USUAL_LENGTH)))
    found = compare_in_tiles(_halves(words), "word", size, _neighbours, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word")))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    known = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= times * F.col("n"), F.struct(F.col("best.word").alias("form"), (-F.col("best.less")).alias("n")))
        .alias("best")))
    roots = _roots(known.where("best is not null").select("word", F.col("best.form").alias("form")))
    return known.join(roots, "word", "left").select(
        "word", F.col("best.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.col("best.n").alias("form_n"))


def document_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of ``docs (doc_id, text)``; see `group_variants`."""
    return group_variants(frequent_words(letter_runs(docs)))
