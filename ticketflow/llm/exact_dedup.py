"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are
reduced to one row per digest, compared with the index by a sort-merge
anti-join that reads the index without a shuffle, and appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.storage import saved, table
from ticketflow.session import job_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The result of `document_copies`, stated in SQL.
DOCUMENT_COPIES_SQL = f"""
WITH d AS (SELECT doc_id, sha256(translate(coalesce(text, ''), '{UPPER}', '{LOWER}')) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""


class DigestIndex:
    """Digests of all texts seen so far and the document kept for each, in ``path``.

    ``buckets`` is fixed when the index is made; pass the same number when
    opening it again.  The session's catalog holds an entry for each path until
    `close`, which leaves the data where it is.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.name = spark, f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:32]}"
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'""")
        self.buckets = buckets

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append_new(self, groups: DataFrame) -> None:
        """Adds the rows of ``groups (digest, keep_id)`` whose digest is not in the index."""
        known = self.read().select("digest").hint("merge")
        fresh = saved(groups.join(known, "digest", "left_anti").select("digest", "keep_id"))
        (fresh.repartition(self.buckets, "digest").write.format("parquet").mode("append")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name))

    def held(self, groups: DataFrame) -> DataFrame:
        """``(digest, keep_id, group_size)``: the document that the index keeps for each of ``groups``."""
        return groups.drop("keep_id").join(self.read().hint("merge"), "digest")

    def close(self) -> None:
        self.spark.sql(f"DROP TABLE {self.name}")


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)`` for every row of ``docs (doc_id, text)``; updates ``index``.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  The document with the greatest id is kept, or the one that the
    index already holds.  Repeated rows of one id are all marked as kept;
    a group in which no row has an id keeps them too.  ``group_size`` counts
    rows of ``docs``.  Other columns are ignored.
    """
    low = F.translate(F.coalesce(docs["text"], F.lit("")), UPPER, LOWER)
    rows = saved(docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.unhex(F.sha2(low, 256)).alias("digest")))
    groups = saved(rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    index.append_new(groups)
    # Stored, so that both sides of the next join are shuffled and a text with very many copies can be split.
    kept = saved(index.held(groups))
    return (rows.join(kept, "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "digest"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the copy that is kept, the number of copies and the digest of the text."""
    index = DigestIndex(spark, job_dir(spark, "digests"))
    found = deduplicate(table(spark, tables_dir, "documents"), index)
    index.close()
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
