"""Jobs over all ticket stores at once: where tickets got lost, and erasing a customer.

The ``*_SQL`` constants state the same results in plain SQL (DuckDB dialect);
the tests compare both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.operators import erasure
from ticketflow.operators.decode import decode_records, submitted_only
from ticketflow.plans.archive_reports import PARSED_ARCHIVE_CTE
from ticketflow.plans.stream_reports import DECODED_STREAM_CTE
from ticketflow.session import job_dir
from ticketflow.sources.archive import parse_archive
from ticketflow.sources.tables import (ALERT_OUTBOX, ARCHIVE_OBJECTS, FAILURE_LOG, MODEL_CALLS, TICKET_ITEMS, TICKET_STREAM,
                                       TICKET_WAREHOUSE, VERDICTS, read_table)

PLACES = ["submitted", "in_items", "in_archive", "in_warehouse", "failed"]


def reconcile_ticket_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticket id, whether it was submitted, which stores have it, whether a failure was logged, and whether it is lost.

    Each place sets one bit and all places are combined in a single
    aggregate, so a ticket with very many rows is reduced before the shuffle.
    Ids known only from failures are left out.
    """
    def table(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    ids = [submitted_only(decode_records(table(TICKET_STREAM))).select("ticket_id"),
           table(TICKET_ITEMS).select("ticket_id"),
           parse_archive(table(ARCHIVE_OBJECTS).select("body")).select("ticket_id"),
           table(TICKET_WAREHOUSE).select("ticket_id"),
           table(FAILURE_LOG).where("stage <> 'decode'").select(F.col("key").alias("ticket_id"))]
    marked = reduce(DataFrame.unionByName, [rows.withColumn("place", F.lit(1 << k)) for k, rows in enumerate(ids)])
    found = marked.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(F.bit_or("place").alias("places"))
    flags = [((F.col("places").bitwiseAND(F.lit(1 << k))) != 0).alias(name) for k, name in enumerate(PLACES)]
    only_failed = 1 << PLACES.index("failed")
    return found.where(F.col("places") != only_failed).select("ticket_id", *flags, (F.col("places") == 1).alias("lost"))


RECONCILE_TICKET_STORES_SQL = DECODED_STREAM_CTE + ", " + PARSED_ARCHIVE_CTE.strip()[len("WITH "):] + """
, found AS (
  SELECT ticket_id, 'submitted' AS place FROM decoded WHERE event_name = 'TicketSubmitted'
  UNION SELECT ticket_id, 'items' FROM ticket_items
  UNION SELECT ticket_id, 'archive' FROM parsed
  UNION SELECT ticket_id, 'warehouse' FROM ticket_warehouse
  UNION SELECT key, 'failed' FROM failure_log WHERE stage <> 'decode')
, f AS (
  SELECT ticket_id, bool_or(place = 'submitted') AS submitted, bool_or(place = 'items') AS in_items,
         bool_or(place = 'archive') AS in_archive, bool_or(place = 'warehouse') AS in_warehouse, bool_or(place = 'failed') AS failed
  FROM found WHERE ticket_id IS NOT NULL GROUP BY ticket_id)
SELECT *, submitted AND NOT (in_items OR in_archive OR in_warehouse OR failed) AS lost
FROM f WHERE submitted OR in_items OR in_archive OR in_warehouse
"""

DEFAULT_ADDRESS = "noc-bot@gravelpoint.example"
CUSTOMER_STORES = [TICKET_ITEMS, ARCHIVE_OBJECTS, TICKET_WAREHOUSE, VERDICTS, MODEL_CALLS, FAILURE_LOG, ALERT_OUTBOX]


def erase_customer(spark: SparkSession, tables_dir: str, email: str = DEFAULT_ADDRESS, run_dir: str | None = None) -> DataFrame:
    """Write every store without the customer with this address; rows removed and kept per store."""
    stores = {name: read_table(spark, tables_dir, name) for name in CUSTOMER_STORES}
    return erasure.erase_customer(stores, email, run_dir or job_dir(spark, "erased"))


def _erase_sql(email: str = DEFAULT_ADDRESS) -> str:
    holds = f"coalesce(lower(trim(customer_email)) = '{email}', false)"
    body = "CASE WHEN json_valid(body) AND try(json_type(body)) = 'OBJECT' THEN try(json_extract_string(body, '$.{}')) END"
    keyed = {VERDICTS: "ticket_id", MODEL_CALLS: "ticket_id", FAILURE_LOG: "key", ALERT_OUTBOX: "key"}
    gone = {TICKET_ITEMS: f"{holds} OR coalesce(ticket_id IN (FROM t), false)",
            TICKET_WAREHOUSE: f"{holds} OR coalesce(ticket_id IN (FROM t), false)",
            **{name: f"coalesce({key} IN (FROM t), false)" for name, key in keyed.items()}}
    parts = [f"SELECT '{name}' AS store, count(*) FILTER (WHERE {g}) AS rows_removed, count(*) FILTER (WHERE NOT ({g})) AS rows_kept "
             f"FROM {name}" for name, g in gone.items()]
    archive = (f"{holds} OR coalesce(ticket_id IN (FROM t), false) "
               "OR coalesce(regexp_extract(object_key, '/ticket_(.*)\\.json$', 1) IN (FROM t), false)")
    parts.append(f"SELECT 'archive_objects', count(*) FILTER (WHERE {archive}), count(*) FILTER (WHERE NOT ({archive})) FROM a")
    return f"""
WITH a AS MATERIALIZED (SELECT object_key, {body.format('ticket_id')} AS ticket_id, {body.format('customer_email')} AS customer_email
                        FROM archive_objects),
t AS MATERIALIZED (SELECT DISTINCT ticket_id FROM (
  SELECT ticket_id, customer_email FROM ticket_items UNION ALL SELECT ticket_id, customer_email FROM ticket_warehouse
  UNION ALL SELECT ticket_id, customer_email FROM a) WHERE {holds} AND ticket_id IS NOT NULL)
""" + "\nUNION ALL ".join(parts)


ERASE_CUSTOMER_SQL = _erase_sql()
