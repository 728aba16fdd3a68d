"""Main text of web pages: the article without menus, notices, adverts and other page furniture.

A page that marks its article (``<article>``, ``<main>``) is taken at its
word.  In other pages furniture is what a host repeats.  Their words form one
long token stream per host, whose suffixes are brought in order by their
first ``RUN_WORDS`` words, as in a suffix array; neighbours that agree belong
to a string of at least that length that several pages share.  Words covered
by such strings go, unique runs stay.  The order is kept by hash partitions,
so no host has to fit into one task.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm import text_arrays as ta
from ticketflow.llm.storage import map_batches, saved, table

RUN_WORDS = 8

#: Elements whose content is never article text.
FURNITURE = frozenset("aside button canvas dialog footer form head header iframe menu nav noscript object "
                      "script select style svg template textarea title".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that do not begin a new block of text.
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Words in class, id or role that mark furniture.
FURNITURE_NAMES = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
                            "consent cookie cookies copyright disclaimer footer gdpr header masthead menu modal nav "
                            "navbar navigation newsletter notice pagination popup promo related share sharing sidebar "
                            "signup social sponsor sponsored subscribe toolbar widget".split())

#: Of these, the names of lists whose entries may be articles of their own.
ENTRIES = frozenset("comment comments related".split())
#: Elements that end where one of the named ones starts, unless an element of the last group lies between.
_SIBLINGS = {name: (frozenset(ends.split()), frozenset(within.split())) for names, ends, within in (
    ("li", "li", "ul ol menu table"), ("dt dd", "dt dd", "dl table"), ("td th", "td th caption", "tr table"),
    ("tr", "tr caption colgroup", "table"), ("thead tbody tfoot", "thead tbody tfoot caption colgroup", "table"),
    ("option optgroup", "option", "select")) for name in names.split()}

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Names such as has-sidebar and no-comments tell of the layout, not of the element.
_LAYOUT = re.compile(r"(?:\b|_)(?:has|no|with|without)[-_][\w-]+")
_LANG = re.compile(r"""\blang\s*=\s*["']?([a-zA-Z]+)""", re.I)


def _ended_by_start(opened: list[str], name: str) -> int:
    """Index of the open element that ends without an end tag where ``name`` starts, or their number."""
    ends, within = _SIBLINGS.get(name, ((), ()))
    if ends:
        for i in range(len(opened) - 1, -1, -1):
            if opened[i] in ends:
                return i
            if opened[i] in within:
                break
    if name not in INLINE and name not in VOID or name == "hr":
        for i in range(len(opened) - 1, -1, -1):
            if opened[i] == "p":
                return i
            if opened[i] not in INLINE:
                break
    return len(opened)


def _ended_by_end(opened: list[str], name: str) -> int:
    """Index of the open element that the end tag ``name`` ends, or -1."""
    for i in range(len(opened) - 1, -1, -1):
        if opened[i] == name:
            return i
        if name in INLINE and opened[i] not in INLINE or opened[i] == "table" and name not in ("article", "main", "body", "html"):
            break
    return -1


def page_blocks(page: str) -> tuple[list[str], bool, str | None]:
    """Blocks of text outside furniture, whether they come from a marked article, and the declared language.

    A class, id or role never hides the marked article: elements that are or
    hold it are read after all.  An article among comments is the marked one
    only if the page has no other.
    """
    kept: set[int] = set()
    while True:
        result, outside, hidden = _blocks(page, kept)
        wanted = {at for at, _, kinds in hidden if "main" in kinds}
        if not wanted and "article" not in outside:
            wanted = {at for at, names, _ in hidden if ENTRIES.isdisjoint(names)}
            if not wanted and "main" not in outside:
                wanted = {at for at, _, _ in hidden}
        if not wanted:
            return result
        kept |= wanted


def _blocks(page: str, kept: set[int]) -> tuple[tuple[list[str], bool, str | None], set[str], list[tuple]]:
    """`page_blocks` if the elements at ``kept`` are read whatever their names.

    Also the kinds of article marks outside furniture, and the elements left
    out for their names that hold such marks: place, names, kinds.
    """
    main: list[str] = []
    other: list[str] = []
    parts: list[str] = []
    opened: list[str] = []
    inside: list[int] = []   # open article elements
    skipped = buried = -1    # the open element that is left out, and the one in it that can't hold the article
    outside: set[str] = set()
    hidden: list[tuple] = []
    at, language = 0, None

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            (main if inside else other).append(text)

    tag = _TAG.search(page)
    while tag:
        if skipped < 0 and tag.start() > at:
            parts.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name:
            end = _ended_by_end(opened, name) if tag[1] else _ended_by_start(opened, name)
            if name not in INLINE and (skipped < 0 or 0 <= end < skipped):
                close()
            if 0 <= end < len(opened):
                del opened[end:]
                while inside and inside[-1] >= end:
                    inside.pop()
                skipped, buried = -1 if skipped >= end else skipped, -1 if buried >= end else buried
        if name and not tag[1]:
            if name == "html" and language is None:
                found = _LANG.search(tag[3])
                language = found[1].lower() if found else None
            names = {w for m in _NAMES.findall(tag[3]) for w in re.split(r"[^a-z]+", _LAYOUT.sub("", m.lower()))} if tag[3] else set()
            mark = name if name in ("article", "main") else "main" if "main" in names and "role" in tag[3].lower() else ""
            if skipped < 0:
                if name not in INLINE:
                    close()
                elif name == "br":
                    parts.append(" ")
            if name not in VOID and (mark or not tag[3].endswith("/")):
                if name in RAW:  # up to its end tag, whatever looks like markup in between
                    stop = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                    at = stop.end() if stop else len(page)
                else:
                    if name in FURNITURE:
                        buried = len(opened) if buried < 0 else buried
                        skipped = len(opened) if skipped < 0 else skipped
                    elif skipped < 0 and name not in ("html", "body") and not FURNITURE_NAMES.isdisjoint(names) and tag.start() not in kept:
                        skipped = len(opened)
                        place, held = (tag.start(), names), set()
                    if mark and skipped < 0:
                        inside.append(len(opened))
                        outside.add(mark)
                    elif mark and buried < 0:
                        if not held:
                            hidden.append((*place, held))
                        held.add(mark)
                    opened.append(name)
        tag = _TAG.search(page, at)
    if skipped < 0:
        parts.append(page[at:])
        close()
    return ((main, True, language) if main else (other, False, language)), outside, hidden


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [page_blocks(x.as_py() or "") for x in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in ("page_id", "url")], pa.array([f[0] for f in found], pa.list_(pa.string())),
             pa.array([f[1] for f in found], pa.bool_())], ["page_id", "url", "blocks", "marked"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The start of every run of ``RUN_WORDS`` words, counted in words, and the run's hash."""
    for batch in batches:
        for a, b, data, offsets in ta.slices(batch.column("text")):
            starts, ends, first = ta.word_spans(data, offsets)
            h, begin = ta.shingle_hashes(ta.span_hashes(ta.LOWER[data], starts, ends), first, RUN_WORDS)
            row = np.repeat(np.arange(b - a), np.diff(begin))
            at = np.arange(len(h)) - np.repeat(begin[:-1], np.diff(begin))
            docs = batch.slice(a, b - a)
            yield pa.RecordBatch.from_arrays([docs.column("host").take(pa.array(row)), docs.column("key").take(pa.array(row)),
                                              pa.array(h.view(np.int64)), pa.array(at.astype(np.int32))],
                                             ["host", "key", "run", "at"])


def _uncover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for blocks, shared in zip(batch.column("blocks").to_pylist(), batch.column("shared").to_pylist(), strict=True):
            gone = {i + j for i in shared or () for j in range(RUN_WORDS)}
            at, kept = 0, []
            for block in blocks:
                words = block.split(" ")
                rest = [w for i, w in enumerate(words, at) if i not in gone]
                at += len(words)
                if rest:
                    kept.append(" ".join(rest))
            out.append("\n".join(kept))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(out, pa.string())],
                                         ["page_id", "url", "text"])


def extract_text(pages: DataFrame, min_pages: int = 2, share: float = 0.5) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages (page_id, url, html)``.

    White space within a block becomes one space; blocks are joined by line
    ends in page order.  Null, empty and text-free pages give an empty text.
    Strings count as furniture of a host when ``min_pages`` of its pages and
    more than ``share`` of them hold them; pages of equal text count once.
    Pages without a URL form one host.  Other columns are ignored.
    """
    pages = pages.select(pages["page_id"].cast("long").alias("page_id"), "url", "html")
    read = saved(map_batches(pages, _read, "page_id long, url string, blocks array<string>, marked boolean"))
    marked = read.where("marked").select("page_id", "url", F.array_join("blocks", "\n").alias("text"))
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1), F.lit("")))
    other = (read.where("not marked").withColumn("host", host)
             .withColumn("key", F.xxhash64("host", F.array_join("blocks", "\n"))))
    once = other.select("host", "key", F.array_join("blocks", "\n").alias("text")).dropDuplicates(["key"])
    runs = map_batches(once, _runs, "host string, key long, run long, at int")
    total = once.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    shared = (runs.groupBy("host", "run").agg(F.countDistinct("key").alias("n")).where(F.col("n") >= min_pages)
              .join(total, "host").where(F.col("n") > share * F.col("pages")).select("host", "run"))
    covered = runs.join(shared, ["host", "run"]).groupBy("key").agg(F.collect_set("at").alias("shared"))
    rest = map_batches(other.join(covered, "key", "left").select("page_id", "url", "blocks", "shared"), _uncover,
                       "page_id long, url string, text string")
    return marked.union(rest)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its main text and the number of characters."""
    return extract_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
