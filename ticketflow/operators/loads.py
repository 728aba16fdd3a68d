"""Archive-to-warehouse loads: strict, quarantining, per-day gated and legacy.

Every load reads its batch once: new object versions are parsed, cast and
staged to Parquet under the run folder, and all counts, gates and writes
read the staged copy (one aggregate for the quality report, one write per
target).  The bookmark advances only after the writes succeed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.operators.bookmark import advance, unseen
from ticketflow.operators.warehouse import (NullValuesError, all_present, cast_to_warehouse,
                                            drop_missing_keys, legacy_projection,
                                            null_column_names, to_warehouse_row)
from ticketflow.schemas import LEGACY_COLUMNS, WAREHOUSE_NAMES
from ticketflow.sinks.warehouse import append_rows, ensure_table
from ticketflow.sources.archive import archive_versions, parse_archive

def fresh_folder(parent: str) -> str:
    """A new folder under ``parent`` for this run's staged copy (nothing is overwritten)."""
    return f"{parent.rstrip('/')}/{uuid.uuid4().hex}"


@dataclass
class LoadResult:
    rows_read: int = 0
    rows_written: int = 0
    rows_quarantined: int = 0
    rows_dropped: int = 0
    status: str = "empty"
    null_report: dict = field(default_factory=dict)
    staged_path: str | None = None


def stage_batch(objects: DataFrame, staging_dir: str, bookmark_dir: str | None = None) -> DataFrame:
    """Parse, cast and stage the new object versions (in a new folder under ``staging_dir``).

    Staged columns: object_key, modified_at, body, the 19 cast columns,
    ``customer_name`` (older layout), ``null_columns`` and ``clean``.
    """
    new = unseen(objects, bookmark_dir) if bookmark_dir else objects
    parsed = parse_archive(archive_versions(new), keep=("object_key", "modified_at", "body"))
    cast = cast_to_warehouse(parsed)
    staged = cast.withColumn("null_columns", null_column_names()).withColumn("clean", all_present())
    path = fresh_folder(staging_dir)
    staged.write.parquet(path)
    return objects.sparkSession.read.parquet(path)


def batch_report(staged: DataFrame) -> dict:
    """One aggregate: versions, clean versions and nulls per column."""
    row = staged.agg(F.count(F.lit(1)).alias("_n"), F.count_if("clean").alias("_clean"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in WAREHOUSE_NAMES]).first()
    per = {c: int(row[c]) for c in WAREHOUSE_NAMES}
    return {"rows": int(row["_n"]), "clean": int(row["_clean"]), "total": sum(per.values()),
            "columns": per}


def strict_load(objects: DataFrame, target_dir: str, staging_dir: str,
                bookmark_dir: str | None = None) -> LoadResult:
    """Append the batch only when no cell of the 19 columns is null.

    A batch with nulls raises ``NullValuesError`` (total and per-column
    counts) after writing nothing and leaving the bookmark where it was.
    An empty batch writes nothing and succeeds.
    """
    staged = stage_batch(objects, staging_dir, bookmark_dir)
    report = batch_report(staged)
    result = LoadResult(rows_read=report["rows"], null_report=report, staged_path=staging_dir)
    if report["rows"] == 0:
        return result
    if report["total"]:
        raise NullValuesError(report)
    ensure_table(objects.sparkSession, target_dir)
    append_rows(staged, target_dir)
    if bookmark_dir:
        advance(staged, bookmark_dir)
    result.rows_written, result.status = report["rows"], "loaded"
    return result


def quarantine_load(objects: DataFrame, target_dir: str, quarantine_dir: str, staging_dir: str,
                    bookmark_dir: str | None = None) -> LoadResult:
    """Append clean versions and set aside the others with their null column names."""
    staged = stage_batch(objects, staging_dir, bookmark_dir)
    report = batch_report(staged)
    result = LoadResult(rows_read=report["rows"], null_report=report, staged_path=staging_dir)
    if report["rows"] == 0:
        return result
    ensure_table(objects.sparkSession, target_dir)
    append_rows(staged.filter("clean"), target_dir)
    (staged.filter(~F.col("clean")).select("object_key", "modified_at", "body", "null_columns")
     .write.mode("append").parquet(quarantine_dir))
    if bookmark_dir:
        advance(staged, bookmark_dir)
    result.rows_written = report["clean"]
    result.rows_quarantined = report["rows"] - report["clean"]
    result.status = "loaded"
    return result


def day_of_key(object_key) -> F.Column:
    """The processing date in an archive key ``tickets/YYYY/MM/DD/...``."""
    text = F.regexp_extract(object_key, r"^tickets/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyy/MM/dd")))


def daily_gate(staged: DataFrame) -> DataFrame:
    """Per processing-day batch: versions, null cells over the 19 columns, accepted."""
    nulls = sum((F.col(c).isNull().cast("long") for c in WAREHOUSE_NAMES), F.lit(0).cast("long"))
    return (staged.select(day_of_key(F.col("object_key")).alias("day"), nulls.alias("_nulls"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("_nulls").alias("null_values"))
            .withColumn("accepted", F.col("null_values") == 0))


def daily_gated_load(objects: DataFrame, target_dir: str, staging_dir: str,
                     bookmark_dir: str | None = None) -> DataFrame:
    """Load each processing day's batch only when it has no null; rejected days stay pending.

    Returns the per-day gate.  The gate has one row per calendar day, so the
    accepted-day list joined back is bounded by the calendar, not the data.
    """
    staged = stage_batch(objects, staging_dir, bookmark_dir)
    gate = daily_gate(staged)
    gate_path = fresh_folder(staging_dir.rstrip("/") + "_gate")
    gate.write.parquet(gate_path)
    gate = objects.sparkSession.read.parquet(gate_path)
    accepted_days = gate.filter("accepted").select("day")
    accepted = (staged.withColumn("day", day_of_key(F.col("object_key")))
                .join(F.broadcast(accepted_days), "day", "left_semi"))
    ensure_table(objects.sparkSession, target_dir)
    append_rows(accepted, target_dir)
    if bookmark_dir:
        advance(accepted, bookmark_dir)
    return gate


def legacy_load(objects: DataFrame, target_dir: str, staging_dir: str,
                bookmark_dir: str | None = None) -> tuple[DataFrame, LoadResult]:
    """Older mode: 17 columns, rows without ticket id or submission time dropped."""
    new = unseen(objects, bookmark_dir) if bookmark_dir else objects
    parsed = parse_archive(archive_versions(new), keep=("object_key", "modified_at"))
    rows = legacy_projection(parsed, "object_key").withColumn("_keep", F.col("ticket_id").isNotNull()
                                                & F.col("submitted_at").isNotNull())
    path = fresh_folder(staging_dir)
    rows.write.parquet(path)
    staged = objects.sparkSession.read.parquet(path)
    counts = staged.agg(F.count(F.lit(1)).alias("n"), F.count_if("_keep").alias("k")).first()
    result = LoadResult(rows_read=int(counts["n"]), rows_written=int(counts["k"]),
                        rows_dropped=int(counts["n"]) - int(counts["k"]), staged_path=staging_dir,
                        status="loaded" if counts["n"] else "empty")
    kept = drop_missing_keys(staged).select(*[n for n, _ in LEGACY_COLUMNS])
    if counts["n"]:
        kept.write.mode("append").parquet(target_dir)
        if bookmark_dir:
            advance(staged, bookmark_dir)
    return kept, result

