"""Language of web pages by fusing several kinds of evidence with Bayes' rule.

* The main text's byte triples, under models counted over all documents.
* The language that the page's markup declares, as reliable as declarations
  of that language prove to be over all pages.
* A prior for the host, smoothed towards that of its address suffix, which is
  smoothed towards that of all pages.

The priors are grouped sums of what the texts alone say; each page's own part
is taken out before they are applied to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm import text_arrays as ta
from ticketflow.llm.html_text import page_blocks
from ticketflow.llm.storage import map_batches, saved, table

BINS = 1 << 14
#: Neighbouring triples overlap, so each counts for less than an independent one.
TRIPLE_WEIGHT = 0.3
#: Pages that a wider group's prior counts for.
SMOOTHING = 5.0


def _bins(data: np.ndarray) -> np.ndarray:
    """The bin of each byte triple of the lower-cased text; white space is all alike and runs of it count once."""
    data = np.where(ta.WHITE[data], np.uint8(32), ta.LOWER[data])
    data = np.concatenate(([np.uint8(32)], data, [np.uint8(32)])).astype(np.uint32)
    data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))]
    code = (data[:-2] * np.uint32(65599) + data[1:-1]) * np.uint32(65599) + data[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(18)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for a, _, data, offsets in ta.slices(batch.column("text")):
            for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                n = np.bincount(_bins(data[start:end]), minlength=BINS)
                total[languages[a + i]] = total.get(languages[a + i], 0) + n
    for language, n in total.items():
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(at)), pa.array(at), pa.array(n[at])], ["lang", "bin", "n"])


def triple_models(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each bin, from all of ``docs (text, lang)`` with a language."""
    counted = map_batches(docs.where("lang is not null").select("text", F.lower("lang").alias("lang")), _count,
                          "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    rows = counted.collect()  # at most BINS rows for each language
    languages = sorted({r["lang"] for r in rows})
    n = np.full((len(languages), BINS), 0.5)
    for r in rows:
        n[languages.index(r["lang"]), r["bin"]] += r["n"]
    return languages, np.log(n / n.sum(axis=1, keepdims=True))


def _reader(models: np.ndarray) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            declared, weights = [], []
            for page in batch.column("html"):
                blocks, _, language = page_blocks(page.as_py() or "")
                text = np.frombuffer("\n".join(blocks).encode("utf-8", "replace"), np.uint8)
                log = TRIPLE_WEIGHT * models[:, _bins(text)].sum(axis=1) if len(text) else np.zeros(len(models))
                weights.append((log - log.max()).tolist())
                declared.append(language)
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(declared, pa.string()),
                                              pa.array(weights, pa.list_(pa.float64()))],
                                             ["page_id", "url", "declared", "log_text"])

    return read


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``(page_id, url, lang, probability, text_lang, declared)`` for every row of ``pages (page_id, url, html)``.

    ``docs (text, lang)`` are texts of known language; the answer is one of
    theirs, null if there are none.  Null or empty pages rest on the markup
    and the host alone; pages without a URL share one prior.  Ties go to the
    language first in the alphabet.  No pages give an empty result.
    """
    languages, models = triple_models(docs)
    pages = pages.select(pages["page_id"].cast("long").alias("page_id"), "url", "html")
    if not languages:
        empty = F.lit(None).cast("string")
        return pages.select("page_id", "url", empty.alias("lang"), F.lit(None).cast("double").alias("probability"),
                            empty.alias("text_lang"), empty.alias("declared"))
    each = range(len(languages))
    rows = map_batches(pages, _reader(models), "page_id long, url string, declared string, log_text array<double>")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1)), F.lit(""))
    total = sum((F.exp(F.col("log_text")[i]) for i in each), F.lit(0.0))
    rows = saved(rows.withColumn("host", host).withColumn("suffix", F.substring_index("host", ".", -1))
                 .withColumn("declared", F.coalesce("declared", F.lit("")))
                 .withColumn("p", F.array(*[F.exp(F.col("log_text")[i]) / total for i in each])))

    def sums(by: str) -> DataFrame:
        return rows.groupBy(by).agg(F.array(*[F.sum(F.col("p")[i]) for i in each]).alias(f"{by}_sums"))

    everywhere = rows.agg(F.array(*[F.sum(F.col("p")[i]) for i in each])).first()[0]
    everywhere = [x or 0.0 for x in everywhere]  # the sums are null without pages
    joined = rows.join(sums("host"), "host").join(sums("suffix"), "suffix").join(sums("declared"), "declared")
    n = sum(everywhere)
    scores = []
    for i in each:
        own = F.col("p")[i]
        base = F.lit((everywhere[i] + 1) / (n + len(languages)))
        of = {by: F.greatest(F.col(f"{by}_sums")[i] - own, F.lit(0.0)) for by in ("host", "suffix", "declared")}
        size = {by: F.aggregate(f"{by}_sums", F.lit(0.0), lambda a, x: a + x) - 1 for by in ("host", "suffix")}
        suffix = (of["suffix"] + SMOOTHING * base) / (size["suffix"] + SMOOTHING)
        prior = (of["host"] + SMOOTHING * suffix) / (size["host"] + SMOOTHING)
        # How often pages in this language declare what this page declares.
        declares = (of["declared"] + 0.5) / F.lit(everywhere[i] + 0.5 * (len(languages) + 1))
        scores.append(F.col("log_text")[i] + F.log(prior) + F.log(declares))
    names = F.array(*[F.lit(x) for x in languages])
    best = F.array_max("score")
    return (joined.withColumn("score", F.array(*scores))
            .select("page_id", "url", names[F.array_position("score", best).cast("int") - 1].alias("lang"),
                    (1 / F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - best))).alias("probability"),
                    names[F.array_position("p", F.array_max("p")).cast("int") - 1].alias("text_lang"),
                    F.nullif("declared", F.lit("")).alias("declared")))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its language and how sure that is."""
    return identify_languages(table(spark, tables_dir, "pages"), table(spark, tables_dir, "documents"))
