"""Structured Streaming jobs over the ticket stream and the failures log.

All jobs share one shape: a streaming source, stateless transforms and a
``foreachBatch`` sink that writes each micro-batch to its own ``batch_id``
folder (replay-safe) and then derives the side outputs.  Copies are removed
within each batch and when the batches are folded, not by streaming state: a
watermark would silently drop records that arrive late.
The checkpoint makes a restart resume exactly where the last committed
batch ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.timefmt import instant_to_ntz, iso_to_ntz
from ticketflow.operators.alerts import ALERT_SUBJECT, alert_message, failure_alarm_message
from ticketflow.operators.decode import (DECODE_ERROR, MISSING_ERROR_PREFIX, decode_records,
                                         missing_fields, submitted_only)
from ticketflow.operators.enrich import item_rows, score_map, with_answers
from ticketflow.operators.rules import (priority_rule, rule_priority, rule_reason, rule_reply,
                                        with_cue_sentiment)
from ticketflow.schemas import REQUIRED_EVENT_FIELDS, SCORE_COLUMNS, WAREHOUSE_NAMES
from ticketflow.sinks.archive import archive_rows
from ticketflow.sinks.keyed import write_batch
from ticketflow.sinks.outbox import append_once
from ticketflow.sinks.stored_table import archive_table, item_table


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", available_now: bool = True,
                  processing_time: str | None = None, no_data_batches: bool = True):
    """Start ``stream`` with a ``foreachBatch`` sink and wait when draining available data."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    spark = stream.sparkSession
    previous = spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled")
    if not no_data_batches:
        # The setting is captured when the query starts.
        spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", previous)
    if available_now:
        query.awaitTermination()
    return query


# --------------------------------------------------------------------- event counts
UNDECODABLE = "(undecodable)"
NO_EVENT_NAME = "(none)"


def hourly_events(records: DataFrame) -> DataFrame:
    """Arrival hour and event name of each distinct record: ``(seq_no, window_start, event_name)``."""
    d = decode_records(records)
    name = (F.when(~F.col("decoded"), F.lit(UNDECODABLE))
            .otherwise(F.coalesce(F.col("event_name"), F.lit(NO_EVENT_NAME))))
    return d.select("seq_no", F.date_trunc("hour", "arrived_at").alias("window_start"), name.alias("event_name")).distinct()


def run_event_counts(stream: DataFrame, out_dir: str, checkpoint: str, **trigger) -> None:
    """Log each batch's events; however late a record arrives, `current_counts` includes it once."""
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(hourly_events(batch), out_dir, batch_id)
    run_available(stream, process, checkpoint, no_data_batches=False, **trigger)


def current_counts(log: DataFrame) -> DataFrame:
    """Distinct records per (window, event name) over all written batches."""
    return (log.select("seq_no", "window_start", "event_name").distinct()
            .groupBy("window_start", "event_name").agg(F.count(F.lit(1)).alias("records")))


# --------------------------------------------------------------------- failure alarm
FAILURE_MINUTES_SCHEMA = "failure_id long, failed_at timestamp_ntz, minute_start timestamp_ntz, month int"


def failures_by_minute(log: DataFrame) -> DataFrame:
    """Distinct failures per minute of ``failed_at``; a re-logged failure counts once."""
    return (log.select("failure_id", "failed_at", "minute_start").distinct()
            .groupBy("minute_start").agg(F.count(F.lit(1)).alias("failures")))


def run_failure_alarm(failures: DataFrame, log_dir: str, outbox_dir: str, checkpoint: str,
                      threshold: int = 0, **trigger) -> None:
    """Alarm on every minute whose failures exceed ``threshold``.

    Each batch logs its failures by month and counts again the minutes that it
    touches, over all batches, so a failure logged days late still raises its
    alarm; only the months of these minutes are read.  The outbox receives one alarm per minute (anti join on its key),
    also after a restart.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        minute = F.date_trunc("minute", F.col("failed_at")).cast("timestamp_ntz")
        rows = (batch.where("failed_at is not null").select("failure_id", "failed_at", minute.alias("minute_start"))
                .withColumn("month", F.date_format("minute_start", "yyyyMM").cast("int")))
        new = spark.read.schema(FAILURE_MINUTES_SCHEMA).parquet(write_batch(rows.distinct(), log_dir, batch_id, "month"))
        months = [r["month"] for r in new.select("month").distinct().collect()]
        touched = new.select("minute_start").distinct()
        log = spark.read.schema(FAILURE_MINUTES_SCHEMA).parquet(log_dir).where(F.col("month").isin(months))
        counts = failures_by_minute(log.join(touched, "minute_start", "left_semi"))
        alarms = (counts.filter(F.col("failures") > threshold)
                  .select(F.lit("failure_alarm").alias("kind"),
                          F.date_format("minute_start", "yyyy-MM-dd'T'HH:mm:ss").alias("key"),
                          F.lit("Ticket workflow failures").alias("subject"),
                          failure_alarm_message(F.col("minute_start"), F.col("failures")).alias("message")))
        append_once(alarms, outbox_dir)
    run_available(failures, process, checkpoint, no_data_batches=False, **trigger)


def alarm_table(log: DataFrame, threshold: int = 0) -> DataFrame:
    """Final alarms: failures per minute over all batches, above the threshold, with the message."""
    return (failures_by_minute(log).filter(F.col("failures") > threshold)
            .select("minute_start", "failures",
                    failure_alarm_message(F.col("minute_start"), F.col("failures")).alias("message")))


# --------------------------------------------------------------------- current items
def valid_events(decoded: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for _, c in REQUIRED_EVENT_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return submitted_only(decoded).filter(cond)


def run_current_items(stream: DataFrame, table_dir: str, checkpoint: str, **trigger) -> None:
    """Merge each batch's ticket fields into the stored current-ticket table (`sinks.stored_table.item_table`).

    Attributes that only a model can give stay null.  A redelivered record
    is the same version again and changes nothing.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        table = item_table(batch.sparkSession, table_dir)
        events = valid_events(decode_records(batch)).select(
            "*", F.col("full_name").alias("customer_name"), F.col("email").alias("customer_email"))
        table.merge(events.select(*[(F.col(f.name) if f.name in events.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                                    for f in table.schema.fields]))
    run_available(stream, process, checkpoint, no_data_batches=False, **trigger)


def run_ticket_maintenance(stream: DataFrame, answers: DataFrame, table_dir: str, failures_dir: str, checkpoint: str,
                           **trigger) -> None:
    """Keep the stored current-ticket table up to date with the triaged tickets of a stream.

    ``answers`` holds each ticket's sentiment and reply
    (`model_calls.latest_answers_by_ticket`).  A ticket that lacks either has
    failed triage: it becomes a failure row and leaves its stored item as it is.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        items = item_rows(with_answers(valid_events(decode_records(batch)), answers), "arrived_at")
        items = spark.read.parquet(write_batch(items, f"{failures_dir.rstrip('/')}_staging", batch_id))
        done = F.col("sentiment").isNotNull() & F.col("response_text").isNotNull()
        item_table(spark, table_dir).merge(items.where(done))
        stage = F.when(F.col("sentiment").isNull(), "detect_sentiment").otherwise("generate_response")
        write_batch(items.where(~done).dropDuplicates(["seq_no"])
                    .select(F.col("ticket_id").alias("key"), stage.alias("stage"), F.lit("no usable model answer").alias("error"),
                            instant_to_ntz(F.col("arrived_at")).alias("failed_at")), failures_dir, batch_id)
    run_available(stream, process, checkpoint, no_data_batches=False, **trigger)


# --------------------------------------------------------------------- triage
def with_client_sentiment(flagged: DataFrame, sentiment_client, **call_options) -> DataFrame:
    """Sentiment of the valid rows from a live service; refused rows turn from valid to failed."""
    from ticketflow.operators.model_steps import sentiment_with_client
    asked = flagged.filter("valid").select("seq_no", "description")
    scored, refused = sentiment_with_client(asked, sentiment_client, key="seq_no", **call_options)
    names = ["sentiment", "score_mixed", "score_negative", "score_neutral", "score_positive"]
    answers = (scored.select("seq_no", *[F.col(c).alias(f"_s_{c}") for c in names])
               .unionByName(refused.select(F.col("key").alias("seq_no"), F.col("error").alias("_refused")),
                            allowMissingColumns=True))
    refused = F.col("_refused").isNotNull()
    return (flagged.drop("_refused").join(answers, "seq_no", "left")
            .withColumn("valid", F.col("valid") & ~refused).withColumn("failed", F.col("failed") | refused))


def triage_batch(records: DataFrame, sentiment_client=None, **call_options) -> DataFrame:
    """Decode, validate and enrich one batch with the rule backends, in one pass.

    With ``sentiment_client`` (a client factory) the sentiment comes from a
    live service, and priority and reply follow from it.

    Returns every record once with ``valid``/``failed`` flags, the
    processed-ticket columns for valid ones and ``stage``/``error``/
    ``failed_at`` for failed ones (other event names are neither).  The
    rules only run on valid records.
    """
    decoded = missing_fields(decode_records(records))
    valid_cond = F.lit(True)
    for _, c in REQUIRED_EVENT_FIELDS:
        valid_cond = valid_cond & F.col(c).isNotNull()
    submitted = F.col("decoded") & F.coalesce(F.col("event_name") == F.lit("TicketSubmitted"), F.lit(False))
    flagged = (decoded.withColumn("valid", submitted & valid_cond)
               .withColumn("failed", ~F.col("decoded") | (submitted & ~valid_cond))
               .withColumn("_text", F.when(F.col("valid"), F.col("description")))
               .withColumn("_refused", F.lit(None).cast("string")))
    scored = (with_cue_sentiment(flagged, "_text", prefix="_s_") if sentiment_client is None
              else with_client_sentiment(flagged, sentiment_client, **call_options))
    rule = F.when(F.col("valid"), priority_rule(F.col("subject"), F.col("description"), F.col("_s_sentiment")))
    enriched = (scored.withColumn("_rule", rule)
                .withColumn("priority", rule_priority(F.col("_rule"))))
    v = F.col("valid")
    return enriched.select(
        "seq_no", "partition_key", "valid", "failed", "ticket_id", "submitted_at",
        F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"),
        F.col("full_name").alias("customer_full_name"),
        F.col("email").alias("customer_email"), "company", "product", "issue_type", "subject", "description",
        F.when(v, rule_reply(F.col("ticket_id"), F.col("first_name"), F.col("product"),
                             F.col("issue_type"), F.col("_s_sentiment"), F.col("priority")))
        .alias("response_text"),
        F.col("_s_sentiment").alias("sentiment"),
        F.col("_s_score_mixed").alias("sentiment_score_mixed"),
        F.col("_s_score_negative").alias("sentiment_score_negative"),
        F.col("_s_score_neutral").alias("sentiment_score_neutral"),
        F.col("_s_score_positive").alias("sentiment_score_positive"),
        "priority", F.when(v, rule_reason(F.col("_rule"))).alias("priority_reasoning"),
        instant_to_ntz(F.col("arrived_at")).alias("processed_at"),
        F.when(F.col("failed"), F.when(~F.col("decoded"), F.lit("decode"))
               .when(F.col("_refused").isNotNull(), F.lit("detect_sentiment")).otherwise(F.lit("require_fields")))
        .alias("stage"),
        F.when(F.col("failed"), F.when(~F.col("decoded"), F.lit(DECODE_ERROR))
               .when(F.col("_refused").isNotNull(), F.col("_refused"))
               .otherwise(F.concat(F.lit(MISSING_ERROR_PREFIX), F.array_join("missing", ", "))))
        .alias("error"),
        F.when(F.col("failed"), instant_to_ntz(F.col("arrived_at"))).alias("failed_at"))


TRIAGE_COLUMNS = ["seq_no", "ticket_id", "submitted_at", "customer_first_name", "customer_last_name",
                  "customer_full_name", "customer_email", "product", "issue_type", "subject",
                  "description", "response_text", "sentiment", "sentiment_score_mixed",
                  "sentiment_score_negative", "sentiment_score_neutral", "sentiment_score_positive",
                  "priority", "priority_reasoning", "processed_at"]


def with_client_replies(triaged: DataFrame, reply_client, **call_options) -> DataFrame:
    """Replace the rule replies of valid rows with a live model's replies.

    Rows whose call fails or whose answer is unusable become failures with
    stage ``generate_response`` (they are not stored or alerted on).
    """
    from ticketflow.operators.model_steps import replies_with_client
    valid = triaged.filter(F.coalesce(F.col("valid"), F.lit(False)))
    inputs = valid.select("seq_no", "ticket_id", "subject", "description",
                          F.col("customer_full_name").alias("customer_name"), "company",
                          "sentiment", "product", "issue_type")
    replies, _ = replies_with_client(inputs, reply_client, **call_options)
    answered = replies.select("seq_no", F.col("response").alias("_resp"), F.col("priority").alias("_prio"),
                              F.col("priority_reasoning").alias("_reason"), F.lit(True).alias("_answered"))
    out = triaged.join(answered, "seq_no", "left")
    ok = F.coalesce(F.col("_answered"), F.lit(False))
    was_valid = F.coalesce(F.col("valid"), F.lit(False))
    return (out.withColumn("response_text", F.when(ok, F.col("_resp")).otherwise(F.col("response_text")))
            .withColumn("priority", F.when(ok, F.col("_prio")).otherwise(F.col("priority")))
            .withColumn("priority_reasoning", F.when(ok, F.col("_reason")).otherwise(F.col("priority_reasoning")))
            .withColumn("failed", F.col("failed") | (was_valid & ~ok))
            .withColumn("stage", F.when(was_valid & ~ok, F.lit("generate_response")).otherwise(F.col("stage")))
            .withColumn("error", F.when(was_valid & ~ok, F.lit("no usable model answer")).otherwise(F.col("error")))
            .withColumn("failed_at", F.when(was_valid & ~ok, F.col("processed_at")).otherwise(F.col("failed_at")))
            .withColumn("valid", was_valid & ok)
            .drop("_resp", "_prio", "_reason", "_answered"))


def run_triage(stream: DataFrame, out_dir: str, checkpoint: str, reply_client=None,
               call_options: dict | None = None, sentiment_client=None, buckets: int = 64, archive_slices: int = 1,
               **trigger) -> None:
    """The triage workflow as one streaming query.

    Per micro-batch: enrich once and stage the result (model answers are
    never recomputed), merge it into the current-ticket table and the dated archive, write
    the failures, and only then append alerts for exact ``HIGH`` tickets.
    Sentiment, priority and reply come from the rule backends; with
    ``reply_client`` (a client factory) the reply, priority and reasoning
    come from a live model instead, with ``sentiment_client`` the sentiment.  Layout under ``out_dir``: staging,
    items, archive, failures, outbox.  ``buckets`` and ``archive_slices`` (parts of each day) keep what a merge
    rewrites in one task small; they stay as they were when the tables were made.
    """
    base = out_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        triaged = triage_batch(batch.dropDuplicates(["seq_no"]), sentiment_client, **(call_options or {}))
        if reply_client is not None:
            triaged = with_client_replies(triaged, reply_client, **(call_options or {}))
        staged = spark.read.parquet(write_batch(triaged, f"{base}/staging", batch_id))
        valid = staged.filter(F.coalesce(F.col("valid"), F.lit(False)))
        items = valid.select(
            "ticket_id", "submitted_at", F.col("customer_full_name").alias("customer_name"), "customer_email", "product",
            "issue_type", "subject", "description", "sentiment",
            score_map(*[F.col(c) for c in SCORE_COLUMNS]).alias("sentiment_score"), "response_text", "priority",
            "priority_reasoning", F.col("processed_at").cast("timestamp").alias("arrived_at"), "seq_no")
        item_table(spark, f"{base}/items", buckets).merge(items)
        archive_table(spark, f"{base}/archive", archive_slices).merge(archive_rows(valid.select(*WAREHOUSE_NAMES).withColumn(
            "submitted_at", iso_to_ntz(F.col("submitted_at")))))
        write_batch(staged.filter(F.coalesce(F.col("failed"), F.lit(False)))
                    .select(F.col("partition_key").alias("key"), "stage", "error", "failed_at"),
                    f"{base}/failures", batch_id)
        alerts = (valid.filter(F.col("priority") == "HIGH")
                  .select(F.lit("high_priority").alias("kind"), F.col("ticket_id").alias("key"),
                          F.lit(ALERT_SUBJECT).alias("subject"),
                          alert_message(F.col("ticket_id"), F.col("submitted_at"),
                                        F.col("priority_reasoning")).alias("message")))
        append_once(alerts, f"{base}/outbox")

    # Copies that arrive in a later batch repeat their record's output, which readers fold by key.
    run_available(stream, process, checkpoint, no_data_batches=False, **trigger)


def triage_output(staging: DataFrame) -> DataFrame:
    """Processed rows of all staged batches, one per distinct valid record."""
    valid = staging.filter(F.coalesce(F.col("valid"), F.lit(False)))
    return valid.dropDuplicates(["seq_no"]).select(*TRIAGE_COLUMNS)


# --------------------------------------------------------------------- archive file loads
def run_file_load(spark, archive_path: str, target_dir: str, checkpoint: str, mode: str = "strict",
                  quarantine_dir: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Load new archive files into the warehouse; the stream checkpoint is the bookmark.

    ``strict``: a micro-batch with any null is rejected with its null
    counts, nothing is written and the query stops before committing, so the
    batch is read again by the next run.  ``quarantine``: clean versions are
    appended and the rest set aside.  ``legacy``: the older 17-column layout.

    Each batch records its keys after its writes, so a batch that was loaded
    but not committed is not appended again when the stream repeats it.  Only
    a stop between the write and that record still repeats rows.
    """
    from ticketflow.operators import loads
    from ticketflow.sources.archive import stream_archive_files

    def process(batch: DataFrame, batch_id: int) -> None:
        staging = f"{checkpoint.rstrip('/')}_staging/batch_id={batch_id}"
        loaded = f"{checkpoint.rstrip('/')}_loaded/batch_id={batch_id}"
        objects = batch.withColumn("size_bytes", F.octet_length("body"))
        if mode == "strict":
            loads.strict_load(objects, target_dir, staging, loaded)
        elif mode == "quarantine":
            loads.quarantine_load(objects, target_dir, quarantine_dir or f"{target_dir}_quarantine", staging, loaded)
        elif mode == "legacy":
            loads.legacy_load(objects, target_dir, staging, loaded)
        else:
            raise ValueError(f"unknown load mode {mode!r}")

    stream = stream_archive_files(spark, archive_path, max_files_per_trigger)
    run_available(stream, process, checkpoint, no_data_batches=False)
