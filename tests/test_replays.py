"""Replaying a write replaces its own output instead of adding to it."""

import os

from ticketflow.plans import item_reports
from ticketflow.sinks.archive import archive_rows, write_archive


def test_archive_replay_replaces_objects(spark, data_root, scratch):
    wh = spark.read.parquet(os.path.join(data_root, "odd", "ticket_warehouse.parquet"))
    rows = archive_rows(wh)
    path = os.path.join(scratch, "archive")
    write_archive(rows, path)
    first = spark.read.json(path).count()
    write_archive(rows, path)
    again = spark.read.json(path)
    assert again.count() == first == rows.count()
    assert again.select("object_key", "ticket_id").distinct().count() == first


def test_alert_replay_sends_nothing_new(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    outbox = os.path.join(scratch, "outbox")
    sent = item_reports.high_priority_alerts(spark, tables, outbox_dir=outbox).count()
    item_reports.high_priority_alerts(spark, tables, outbox_dir=outbox)
    stored = spark.read.parquet(outbox)
    assert stored.count() == sent == stored.select("kind", "key").distinct().count()
