"""Warehouse load jobs over the archive listing (``archive_objects``).

Each job runs a complete load into folders under a fresh run folder of the
session's work folder (``spark.checkpoint.dir``): staging, target table,
quarantine and bookmark.  The returned frame is what the load produced,
read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.operators import loads, table_load
from ticketflow.operators.bookmark import advance, unseen
from ticketflow.operators.compaction import compact, read_compacted
from ticketflow.operators.warehouse import NullValuesError, all_present, latest_per_ticket
from ticketflow.schemas import ITEM_NAMES, LEGACY_COLUMNS, WAREHOUSE_BYTE_WIDTHS, WAREHOUSE_NAMES, WAREHOUSE_SCHEMA
from ticketflow.session import job_dir
from ticketflow.sinks.warehouse import CatalogTable, append_rows, ensure_table, read_warehouse
from ticketflow.sources.archive import archive_versions, parse_archive
from ticketflow.sources.tables import ARCHIVE_OBJECTS, TICKET_ITEMS, TICKET_WAREHOUSE, read_table
from ticketflow.operators.warehouse import cast_to_warehouse
from ticketflow.operators.enrich import score_map
from ticketflow.sinks.outbox import folder_exists, read_or_empty


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ARCHIVE_OBJECTS)


def _write_report(spark: SparkSession, path: str, report: dict) -> None:
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "report string") \
        .write.text(path)


def load_warehouse(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Strict load: the batch is appended only when none of its 19 columns is null.

    A rejected batch writes nothing (the report with total and per-column
    null counts is saved beside the target) and returns no rows.
    """
    run = run_dir or job_dir(spark, "load_warehouse")
    target, bookmark = f"{run}/warehouse", f"{run}/bookmark"
    ensure_table(spark, target)
    try:
        loads.strict_load(_objects(spark, tables_dir), target, f"{run}/staging", bookmark)
    except NullValuesError as exc:
        _write_report(spark, loads.fresh_folder(f"{run}/rejected"), exc.report)
    return read_warehouse(spark, target)


def load_warehouse_quarantine(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Quarantining load: clean versions appended, the rest set aside with their null columns."""
    run = run_dir or job_dir(spark, "load_quarantine")
    target = f"{run}/warehouse"
    loads.quarantine_load(_objects(spark, tables_dir), target, f"{run}/quarantine",
                          f"{run}/staging", f"{run}/bookmark")
    ensure_table(spark, target)
    return read_warehouse(spark, target)


def load_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Rows read, written and quarantined by a quarantining load (no write when empty)."""
    run = run_dir or job_dir(spark, "load_counts")
    r = loads.quarantine_load(_objects(spark, tables_dir), f"{run}/warehouse", f"{run}/quarantine",
                              f"{run}/staging", f"{run}/bookmark")
    return spark.createDataFrame([(r.rows_read, r.rows_written, r.rows_quarantined)],
                                 "rows_read bigint, rows_written bigint, rows_quarantined bigint")


def load_warehouse_legacy(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Older 17-column load: scores cast, timestamps as text, rows without keys dropped."""
    run = run_dir or job_dir(spark, "load_legacy")
    kept, result = loads.legacy_load(_objects(spark, tables_dir), f"{run}/legacy", f"{run}/staging",
                                     f"{run}/bookmark")
    _write_report(spark, loads.fresh_folder(f"{run}/report"), {"rows_read": result.rows_read,
                                           "rows_dropped": result.rows_dropped,
                                           "rows_written": result.rows_written})
    return read_or_empty(spark, f"{run}/legacy", ", ".join(f"{n} {t.simpleString()}" for n, t in LEGACY_COLUMNS))


def daily_load_gate(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each processing day's archive folder as a batch: accepted when it has no null."""
    run = run_dir or job_dir(spark, "daily_gate")
    return loads.daily_gated_load(_objects(spark, tables_dir), f"{run}/warehouse", f"{run}/staging",
                                  f"{run}/bookmark")


INCREMENTAL_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def incremental_archive_load(spark: SparkSession, tables_dir: str,
                             cutoff: dt.datetime = INCREMENTAL_CUTOFF,
                             run_dir: str | None = None) -> DataFrame:
    """Second run of a bookmarked load: only keys the first run (listing at ``cutoff``) did not see.

    The first run loads every key listed at or before ``cutoff`` and records
    it; the second run, started from that bookmark, reads one version per new
    key; running it again returns nothing.
    """
    run = run_dir or job_dir(spark, "incremental")
    bookmark = f"{run}/bookmark"
    objects = _objects(spark, tables_dir)
    first = objects.filter(F.col("modified_at") <= F.lit(cutoff))
    advance(unseen(first, bookmark), bookmark)
    second = _new_keys(objects, bookmark)
    staging = loads.fresh_folder(f"{run}/second")
    second.write.parquet(staging)
    out = spark.read.parquet(staging)
    advance(out, bookmark)
    return out


def _new_keys(objects: DataFrame, bookmark: str) -> DataFrame:
    """One version per key the bookmark has not seen: ``(object_key, ticket_id)``."""
    fresh = unseen(objects, bookmark)
    parsed = parse_archive(fresh.select("object_key", "modified_at", "body"),
                           keep=("object_key", "modified_at"))
    # The newest readable version of each new key (what the run finds now).
    return (parsed.groupBy("object_key")
            .agg(F.max_by("ticket_id", F.struct("parsed", "modified_at")).alias("ticket_id")))


def idempotent_warehouse_append(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Clean archive rows not yet in the warehouse by (ticket_id, processed_at), appended once.

    The warehouse is the given table plus everything this job appended; a
    second run appends nothing.
    """
    run = run_dir or job_dir(spark, "idempotent_append")
    appended = f"{run}/appended"
    ensure_table(spark, appended)
    rows = _replay_safe_rows(spark, tables_dir, appended)
    staging = loads.fresh_folder(f"{run}/staging")
    rows.write.parquet(staging)
    out = spark.read.parquet(staging)
    append_rows(out, appended)
    return out


def _replay_safe_rows(spark: SparkSession, tables_dir: str, appended: str) -> DataFrame:
    parsed = parse_archive(archive_versions(_objects(spark, tables_dir)), keep=("object_key", "modified_at"))
    clean = cast_to_warehouse(parsed).filter(all_present())
    best = (clean.groupBy("ticket_id", "processed_at")
            .agg(F.max_by(F.struct(*WAREHOUSE_NAMES), F.struct("modified_at", "object_key")).alias("_w"))
            .select(*[F.col("_w")[c].alias(c) for c in WAREHOUSE_NAMES]))
    existing = (read_table(spark, tables_dir, TICKET_WAREHOUSE).select("ticket_id", "processed_at")
                .unionByName(read_warehouse(spark, appended).select("ticket_id", "processed_at")))
    return best.join(existing, on=["ticket_id", "processed_at"], how="left_anti").select(*WAREHOUSE_NAMES)


def refresh_current_items(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Merge archived tickets into the current-ticket store; the newest archived version wins whole.

    The merged store is written to a new folder (the input is never
    overwritten while it is read) and returned from there.
    """
    run = run_dir or job_dir(spark, "refresh_items")
    parsed = parse_archive(archive_versions(_objects(spark, tables_dir)), keep=("object_key", "modified_at"))
    usable = parsed.filter(F.col("parsed") & F.col("ticket_id").isNotNull())
    item = F.struct(
        F.col("submitted_at").alias("submitted_at"),
        F.coalesce(F.col("customer_full_name"), F.col("customer_name")).alias("customer_name"),
        F.col("customer_email"), F.col("product"), F.col("issue_type"), F.col("subject"),
        F.col("description"), F.col("sentiment"),
        score_map(F.col("sentiment_score_mixed").try_cast("double"),
                  F.col("sentiment_score_negative").try_cast("double"),
                  F.col("sentiment_score_neutral").try_cast("double"),
                  F.col("sentiment_score_positive").try_cast("double")).alias("sentiment_score"),
        F.col("response_text"), F.col("priority"), F.col("priority_reasoning"))
    winners = (usable.groupBy("ticket_id")
               .agg(F.max_by(item, F.struct("modified_at", "object_key")).alias("_w"))
               .select("ticket_id", "_w.*"))
    items = read_table(spark, tables_dir, TICKET_ITEMS)
    kept = items.join(winners.select("ticket_id"), "ticket_id", "left_anti")
    merged = winners.select(*ITEM_NAMES).unionByName(kept.select(*ITEM_NAMES))
    target = loads.fresh_folder(f"{run}/items")
    merged.write.parquet(target)
    return spark.read.parquet(target)


def load_named_table(spark: SparkSession, tables_dir: str, run_dir: str | None = None, table: str | None = None) -> DataFrame:
    """All rows of a named warehouse table after the archive was loaded into it, next to those of ``ticket_warehouse``.

    Without ``table`` the job uses a name of its own, which it gives up at
    the end; the rows stay in the run folder.
    """
    run = run_dir or job_dir(spark, "named_table")
    name = table or f"tickets_{uuid.uuid4().hex}"
    target = CatalogTable(spark, name, f"{run}/table")
    first = not folder_exists(spark, f"{run}/table")
    target.create()
    if first:
        target.append(read_table(spark, tables_dir, TICKET_WAREHOUSE))
    table_load.load_table(_objects(spark, tables_dir), target, f"{run}/load")
    if table:
        return target.read()
    spark.sql(f"DROP TABLE {name}")  # the rows of a table with a location stay where they are
    return read_warehouse(spark, f"{run}/table")


def compact_archive(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The archive rewritten as few files per day; broken objects are set aside in the run folder."""
    run = run_dir or job_dir(spark, "compacted")
    compact(_objects(spark, tables_dir), run)
    return read_compacted(spark, run)


def archive_tickets(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Write processed tickets as a dated JSON archive, one object per processing day and ticket."""
    from ticketflow.sinks.archive import archive_rows, day_slices, write_archive
    path = archive_dir or job_dir(spark, "archive")
    processed = read_table(spark, tables_dir, TICKET_WAREHOUSE)
    write_archive(archive_rows(processed), path, day_slices(processed))
    return (spark.read.schema(f"object_key string, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in WAREHOUSE_SCHEMA.fields)}")
            .json(path).select("object_key", *WAREHOUSE_NAMES))


def _sql():
    from ticketflow.plans.archive_reports import CAST_ARCHIVE_CTE, PARSED_ARCHIVE_CTE
    return CAST_ARCHIVE_CTE, PARSED_ARCHIVE_CTE


_CAST_CTE, _PARSED_CTE = _sql()
_W = ", ".join(WAREHOUSE_NAMES)
_CLEAN = " AND ".join(f"{c} IS NOT NULL" for c in WAREHOUSE_NAMES)

LOAD_WAREHOUSE_SQL = _CAST_CTE + f"""
SELECT {_W} FROM casted WHERE (SELECT count(*) FROM casted WHERE NOT ({_CLEAN})) = 0
"""

LOAD_WAREHOUSE_QUARANTINE_SQL = _CAST_CTE + f"SELECT {_W} FROM casted WHERE {_CLEAN}"

LOAD_COUNTS_SQL = _CAST_CTE + f"""
SELECT count(*) AS rows_read, count(*) FILTER (WHERE {_CLEAN}) AS rows_written,
       count(*) FILTER (WHERE NOT ({_CLEAN})) AS rows_quarantined FROM casted
"""

LOAD_WAREHOUSE_LEGACY_SQL = _PARSED_CTE + """
SELECT ticket_id, submitted_at, coalesce(customer_name, customer_full_name) AS customer_name, customer_email,
  product, issue_type, subject, description, sentiment,
  try_cast(sentiment_score_mixed AS DOUBLE) AS sentiment_score_mixed,
  try_cast(sentiment_score_negative AS DOUBLE) AS sentiment_score_negative,
  try_cast(sentiment_score_neutral AS DOUBLE) AS sentiment_score_neutral,
  try_cast(sentiment_score_positive AS DOUBLE) AS sentiment_score_positive,
  response_text, priority, priority_reasoning, processed_at
FROM parsed WHERE ticket_id IS NOT NULL AND submitted_at IS NOT NULL
"""

_NULL_CELLS = " + ".join(f"({c} IS NULL)::INTEGER" for c in WAREHOUSE_NAMES)
DAILY_LOAD_GATE_SQL = _CAST_CTE + f"""
SELECT try_strptime(regexp_extract(object_key, '^tickets/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1), '%Y/%m/%d')::DATE AS day,
       count(*) AS versions, sum({_NULL_CELLS}) AS null_values, sum({_NULL_CELLS}) = 0 AS accepted
FROM casted GROUP BY 1
"""

COMPACT_ARCHIVE_SQL = _PARSED_CTE + f"""
, newest AS (SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY modified_at DESC) = 1)
SELECT object_key,
  try_strptime(regexp_extract(object_key, '^tickets/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1), '%Y/%m/%d')::DATE AS day,
  {', '.join('coalesce(customer_full_name, customer_name)' if n == 'customer_full_name' else n for n in WAREHOUSE_NAMES)}
FROM newest WHERE parsed
"""

LOAD_NAMED_TABLE_SQL = _CAST_CTE + f"""
SELECT {_W} FROM ticket_warehouse
UNION ALL SELECT {_W} FROM casted WHERE {_CLEAN} AND {' AND '.join(
    f"octet_length(encode({c})) <= {width}" for c, width in WAREHOUSE_BYTE_WIDTHS.items())}
"""

INCREMENTAL_ARCHIVE_LOAD_SQL = _PARSED_CTE + """
SELECT object_key, ticket_id FROM parsed
WHERE object_key IN (SELECT object_key FROM parsed GROUP BY object_key
                     HAVING min(modified_at) > TIMESTAMPTZ '2026-01-01 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY parsed DESC, modified_at DESC) = 1
"""

IDEMPOTENT_WAREHOUSE_APPEND_SQL = _CAST_CTE + f"""
, cand AS (SELECT * FROM casted WHERE {_CLEAN}
           QUALIFY row_number() OVER (PARTITION BY ticket_id, processed_at
                                      ORDER BY modified_at DESC, object_key DESC) = 1)
SELECT {_W} FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM ticket_warehouse w
                  WHERE w.ticket_id = c.ticket_id AND w.processed_at = c.processed_at)
"""

REFRESH_CURRENT_ITEMS_SQL = _PARSED_CTE + """
, win AS (SELECT * FROM parsed WHERE parsed AND ticket_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY modified_at DESC, object_key DESC) = 1)
SELECT ticket_id, submitted_at, coalesce(customer_full_name, customer_name) AS customer_name, customer_email,
  product, issue_type, subject, description, sentiment,
  MAP {'Mixed': try_cast(sentiment_score_mixed AS DOUBLE), 'Negative': try_cast(sentiment_score_negative AS DOUBLE),
       'Neutral': try_cast(sentiment_score_neutral AS DOUBLE), 'Positive': try_cast(sentiment_score_positive AS DOUBLE)}
    AS sentiment_score, response_text, priority, priority_reasoning
FROM win
UNION ALL
SELECT * FROM ticket_items i WHERE NOT EXISTS (SELECT 1 FROM win WHERE win.ticket_id = i.ticket_id)
"""

_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in WAREHOUSE_NAMES)
ARCHIVE_TICKETS_SQL = f"""
SELECT 'tickets/' || strftime(processed_at, '%Y/%m/%d') || '/ticket_' || ticket_id || '.json' AS object_key, {_W}
FROM ticket_warehouse
QUALIFY row_number() OVER (PARTITION BY CAST(processed_at AS DATE), ticket_id
                           ORDER BY processed_at DESC NULLS LAST, {_ORDER}) = 1
"""
