"""Ticket lifecycle: how long tickets take from the stream to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions.timefmt import seconds_between
from ticketflow.operators.decode import valid_tickets
from ticketflow.sources.tables import TICKET_STREAM, TICKET_WAREHOUSE, read_table


def ticket_lifecycle_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of a ticket's first valid arrival: tickets, how many reached the warehouse,
    and the average and longest wait from first arrival to first load, in seconds.

    Both sides are first reduced to one row per ticket id (partial
    aggregates, so a ticket id resent many times is combined map-side), then
    joined on the id.
    """
    arrivals = (valid_tickets(read_table(spark, tables_dir, TICKET_STREAM))
                .groupBy("ticket_id").agg(F.min("arrived_at").alias("first_arrival")))
    loaded = (read_table(spark, tables_dir, TICKET_WAREHOUSE)
              .groupBy("ticket_id").agg(F.min("processed_at").alias("first_load")))
    joined = arrivals.join(loaded, "ticket_id", "left")
    wait = seconds_between(F.col("first_load"), F.col("first_arrival"))
    return (joined.groupBy(F.to_date("first_arrival").alias("day"))
            .agg(F.count(F.lit(1)).alias("tickets"), F.count("first_load").alias("loaded"),
                 F.avg(wait).alias("avg_wait_seconds"), F.max(wait).alias("max_wait_seconds")))


def _sql() -> str:
    from ticketflow.plans.stream_reports import DECODED_STREAM_CTE
    required = " AND ".join(f"{c} IS NOT NULL" for c in [
        "ticket_id", "submitted_at", "subject", "description", "full_name", "email", "product", "issue_type"])
    return DECODED_STREAM_CTE + f"""
, a AS (SELECT ticket_id, min(arrived_at) AS first_arrival FROM decoded
        WHERE decoded AND event_name = 'TicketSubmitted' AND {required} GROUP BY ticket_id)
, l AS (SELECT ticket_id, min(processed_at) AS first_load FROM ticket_warehouse GROUP BY ticket_id)
, j AS (SELECT a.first_arrival, l.first_load,
               (epoch_us(l.first_load) - epoch_us(a.first_arrival)) / 1e6 AS wait
        FROM a LEFT JOIN l ON a.ticket_id = l.ticket_id)
SELECT CAST(first_arrival AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS tickets, count(first_load) AS loaded,
       avg(wait) AS avg_wait_seconds, max(wait) AS max_wait_seconds
FROM j GROUP BY 1
"""


TICKET_LIFECYCLE_LATENCY_SQL = _sql()


# Promised windows: hours for HIGH, business days (Monday to Friday) for the others.
WINDOW_HOURS = {"HIGH": 4}
WINDOW_BUSINESS_DAYS = {"MEDIUM": 2, "NORMAL": 3}


def escalation_window_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per priority of the latest ticket versions: tickets, how many were processed within the
    promised window, and the share in percent.

    HIGH must be processed within 4 hours of submission; MEDIUM and NORMAL
    within 2 and 3 business days, counting the weekdays after the submission
    day up to the processing day.  Tickets of other priorities or without
    both times are counted but never within the window.
    """
    from ticketflow.functions.numbers import pct
    from ticketflow.operators.warehouse import latest_per_ticket
    latest = latest_per_ticket(read_table(spark, tables_dir, TICKET_WAREHOUSE), with_versions=False)
    sub, proc = F.col("submitted_at"), F.col("processed_at")
    days = F.sequence(F.date_add(F.to_date(sub), 1), F.to_date(proc))
    weekdays = F.size(F.filter(F.when(F.to_date(proc) > F.to_date(sub), days).otherwise(F.array()),
                               lambda d: ~F.dayofweek(d).isin(1, 7)))
    hours_ok = seconds_between(proc, sub) <= F.lit(WINDOW_HOURS["HIGH"] * 3600.0)
    within = (F.when(F.col("priority") == "HIGH", hours_ok)
              .when(F.col("priority") == "MEDIUM", weekdays <= WINDOW_BUSINESS_DAYS["MEDIUM"])
              .when(F.col("priority") == "NORMAL", weekdays <= WINDOW_BUSINESS_DAYS["NORMAL"]))
    ok = F.coalesce(within & proc.isNotNull() & (proc >= sub), F.lit(False))
    return (latest.select("priority", ok.alias("_ok"))
            .groupBy("priority")
            .agg(F.count(F.lit(1)).alias("tickets"), F.count_if("_ok").alias("within_window"))
            .withColumn("within_pct", pct(F.col("within_window"), F.col("tickets"))))


def _compliance_sql() -> str:
    from ticketflow.plans.warehouse_reports import LATEST_CTE
    return LATEST_CTE + """
, d AS (SELECT priority, submitted_at, processed_at,
          CASE WHEN CAST(processed_at AS DATE) > CAST(submitted_at AS DATE)
               THEN len(list_filter(generate_series(CAST(submitted_at AS DATE) + 1, CAST(processed_at AS DATE), INTERVAL 1 DAY),
                                    lambda x: dayofweek(x) NOT IN (0, 6)))
               ELSE 0 END AS weekdays
        FROM latest)
, o AS (SELECT priority, coalesce(CASE
          WHEN priority = 'HIGH' THEN (epoch_us(processed_at) - epoch_us(submitted_at)) / 1e6 <= 14400
          WHEN priority = 'MEDIUM' THEN weekdays <= 2
          WHEN priority = 'NORMAL' THEN weekdays <= 3 END
          AND processed_at IS NOT NULL AND processed_at >= submitted_at, false) AS ok FROM d)
SELECT priority, count(*) AS tickets, count(*) FILTER (WHERE ok) AS within_window,
       round_even(100.0 * count(*) FILTER (WHERE ok) / count(*) * 100, 0) / 100 AS within_pct
FROM o GROUP BY priority
"""


ESCALATION_WINDOW_COMPLIANCE_SQL = _compliance_sql()


# Parts into which each ticket's loads are dealt, so that no task gets all loads of one ticket.
LOAD_SLICES = 16


def failure_recovery_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workflow stage: failed tickets, how many reached the warehouse after their first
    failure, the share in percent, and the average hours until they did.

    Failures keyed by a ticket id (decode failures have none) are reduced to
    the first failure per (stage, ticket).  Each ticket's distinct load times
    are dealt into slices, which a copy of its failures meets, and the least
    later time of each slice is combined: one ticket may hold most loads.
    """
    from ticketflow.functions.numbers import pct
    from ticketflow.sources.tables import FAILURE_LOG
    failures = (read_table(spark, tables_dir, FAILURE_LOG)
                .filter((F.col("stage") != "decode") & F.col("key").isNotNull())
                .groupBy("stage", F.col("key").alias("ticket_id"))
                .agg(F.min("failed_at").alias("first_failed")))
    loads = read_table(spark, tables_dir, TICKET_WAREHOUSE).select("ticket_id", "processed_at") \
        .filter(F.col("processed_at").isNotNull()).distinct() \
        .withColumn("slice", F.pmod(F.xxhash64("processed_at"), F.lit(LOAD_SLICES)).cast("int"))
    copies = failures.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(LOAD_SLICES - 1))))
    recovered = (loads.join(copies, ["ticket_id", "slice"]).filter(F.col("processed_at") > F.col("first_failed"))
                 .groupBy("stage", "ticket_id").agg(F.min("processed_at").alias("recovered_at")))
    later = failures.join(recovered, ["stage", "ticket_id"], "left")
    hours = seconds_between(F.col("recovered_at"), F.col("first_failed")) / F.lit(3600.0)
    return (later.groupBy("stage")
            .agg(F.count(F.lit(1)).alias("failed_tickets"), F.count("recovered_at").alias("recovered"),
                 F.avg(hours).alias("avg_hours_to_recover"))
            .withColumn("recovered_pct", pct(F.col("recovered"), F.col("failed_tickets")))
            .select("stage", "failed_tickets", "recovered", "recovered_pct", "avg_hours_to_recover"))


FAILURE_RECOVERY_RATE_SQL = """
WITH f AS (SELECT stage, key AS ticket_id, min(failed_at) AS first_failed FROM failure_log
           WHERE stage <> 'decode' AND key IS NOT NULL GROUP BY stage, key)
, l AS (SELECT f.stage, f.ticket_id, f.first_failed,
               min(w.processed_at) FILTER (WHERE w.processed_at > f.first_failed) AS recovered_at
        FROM f LEFT JOIN ticket_warehouse w ON w.ticket_id = f.ticket_id
        GROUP BY f.stage, f.ticket_id, f.first_failed)
SELECT stage, count(*) AS failed_tickets, count(recovered_at) AS recovered,
       round_even(100.0 * count(recovered_at) / count(*) * 100, 0) / 100 AS recovered_pct,
       avg((epoch_us(recovered_at) - epoch_us(first_failed)) / 1e6 / 3600.0) AS avg_hours_to_recover
FROM l GROUP BY stage
"""
