"""The processed-ticket archive: one JSON object per ticket and processing day.

Objects are written either on one line or indented over many lines, so they
are always read whole (one object per file or per table row) and parsed with
a declared all-text schema; nothing is inferred.  Each listed object version
is the pair ``(object_key, modified_at)``; a pair listed twice is one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketflow.functions.json_text import number_as_written, parse_object_into
from ticketflow.schemas import ARCHIVE_TEXT_FIELDS

ARCHIVE_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ARCHIVE_TEXT_FIELDS])


def archive_versions(objects: DataFrame) -> DataFrame:
    """One row per ``(object_key, modified_at)``; listings of the same pair are copies."""
    # Listings of one version are equal in every column, so a keys-only
    # hash aggregate over the whole row is exact (and partial before the shuffle).
    return objects.distinct()


def parse_archive(objects: DataFrame, body_col: str = "body",
                  keep: tuple[str, ...] = ("object_key", "modified_at")) -> DataFrame:
    """Add ``parsed`` and every processed-ticket field as JSON text.

    A JSON string is kept as is, a number, boolean or nested value becomes
    its JSON text, and an absent key or JSON null gives null.  A body that is
    not one JSON object gives ``parsed = false`` and null fields.
    """
    keep_cols = [c for c in keep if c in objects.columns]
    cols = list(dict.fromkeys(keep_cols + [body_col]))
    parsed = parse_object_into(objects.select(*cols), F.col(body_col), ARCHIVE_TEXT_SCHEMA, "parsed", "_b")
    return parsed.select(*keep_cols, "parsed",
                         *[number_as_written(F.col("_b")[f], f, F.col(body_col)).alias(f) for f in ARCHIVE_TEXT_FIELDS])


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Archive objects stored as files under ``path`` (any depth).

    Each file is one object; its whole text is the body, whatever the
    layout.  Returns ``(object_key, modified_at, size_bytes, body)`` with the
    key relative to ``path``, like a listing of the object store.
    """
    root = path.rstrip("/")
    files = (spark.read.option("recursiveFileLookup", True)
             .text(root, wholetext=True)
             .select(F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_modification_time").alias("modified_at"),
                     F.col("_metadata.file_size").alias("size_bytes"),
                     F.col("value").alias("body")))
    key = F.regexp_extract("_path", r"((?:tickets/).*)$", 1)
    return files.select(F.when(key != "", key).otherwise(F.col("_path")).alias("object_key"),
                        "modified_at", "size_bytes", "body")


def stream_archive_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New archive files under ``path`` as a stream of whole-file bodies.

    The file source's checkpoint is the load bookmark: each file is read
    once, and a file rewritten at the same path is not read again (write
    corrections as new files).  Returns ``(object_key, modified_at, body)``.
    """
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(path.rstrip("/")).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"))
    key = F.regexp_extract("_path", r"((?:tickets/).*)$", 1)
    return files.select(F.when(key != "", key).otherwise(F.col("_path")).alias("object_key"),
                        "modified_at", "body")
