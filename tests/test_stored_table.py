"""Stored tables: merges, interrupted runs and the ticket maintenance. All rows are made up for the tests."""

import datetime as dt
import glob
import os

import pytest
from ticketflow.sinks.stored_table import item_table

FIELDS = ("ticket_id string, submitted_at string, customer_name string, customer_email string, product string, issue_type string, "
          "subject string, description string, sentiment string, sentiment_score map<string,double>, response_text string, "
          "priority string, priority_reasoning string, arrived_at timestamp, seq_no long")
T0 = dt.datetime(2025, 3, 1)


def items(spark, *rows):
    """Rows given as (ticket, subject, hour of arrival or None, number)."""
    return spark.createDataFrame(
        [(t, None, None, None, None, None, s, None, "MIXED", {"Mixed": 1.0}, None, None, None,
          None if h is None else T0 + dt.timedelta(hours=h), n) for t, s, h, n in rows], FIELDS)


def state(table):
    return {r.ticket_id: r.subject for r in table.read().collect()}


def test_the_latest_version_stays_whatever_the_order_of_batches(spark, scratch):
    table = item_table(spark, f"{scratch}/t", buckets=4)
    assert state(table) == {}
    table.merge(items(spark, ("a", "stored", None, None), ("b", "stored", None, None)))
    table.merge(items(spark, ("a", "late", 5, 1), ("c", "x", 1, 2), ("c", "y", 1, 3)))
    table.merge(items(spark, ("a", "early", 2, 4)))
    table.merge(items(spark).where("false"))
    assert state(table) == {"a": "late", "b": "stored", "c": "y"} == state(item_table(spark, f"{scratch}/t", buckets=4))
    table.merge(items(spark, ("a", None, 6, 5)))
    assert state(table) == {"a": None, "b": "stored", "c": "y"}


def test_only_touched_buckets_are_written_again(spark, scratch):
    table = item_table(spark, f"{scratch}/t", buckets=16)
    table.merge(items(spark, *[(f"t{i}", "old", 1, i) for i in range(100)]))
    before = set(glob.glob(f"{scratch}/t/data/*/bucket=*"))
    table.merge(items(spark, ("t5", "new", 2, 200)))
    assert len(before) == 16 and len(set(glob.glob(f"{scratch}/t/data/*/bucket=*")) - before) == 1
    assert table.read().count() == 100 and state(table)["t5"] == "new"


def test_a_merge_that_was_not_published_leaves_the_table(spark, scratch):
    table = item_table(spark, f"{scratch}/t", buckets=2)
    table.merge(items(spark, ("a", "one", 1, 1)))
    table.merge(items(spark, ("a", "two", 2, 2)))
    os.remove(os.path.join(max(glob.glob(f"{scratch}/t/manifest/*")), "_SUCCESS"))  # as if the run had stopped there
    assert state(table) == {"a": "one"}
    table.merge(items(spark, ("a", "two", 2, 2)))
    assert state(table) == {"a": "two"}


def test_another_layout_is_refused(spark, scratch):
    item_table(spark, f"{scratch}/t", buckets=2).merge(items(spark, ("a", "one", 1, 1)))
    with pytest.raises(ValueError):
        item_table(spark, f"{scratch}/t", buckets=3).read()
