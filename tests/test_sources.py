"""Archive files read whole in either layout, once each (files made up for the tests)."""

import json
import os

from ticketflow.sources.archive import parse_archive, read_archive_files, stream_archive_files
from tests.test_archive import body


def write(folder, day, name, obj, indent=None):
    d = os.path.join(folder, "tickets", "2025", "05", day)
    os.makedirs(d, exist_ok=True)
    with open(os.path.join(d, name), "w") as fh:
        fh.write(json.dumps(obj, indent=indent))


def test_archive_files_in_both_layouts(spark, scratch):
    write(scratch, "01", "ticket_a.json", body(ticket_id="a"))
    write(scratch, "02", "ticket_b.json", body(ticket_id="b"), indent=2)
    got = {r.object_key: r.ticket_id for r in parse_archive(read_archive_files(spark, scratch)).collect()}
    assert got == {"tickets/2025/05/01/ticket_a.json": "a", "tickets/2025/05/02/ticket_b.json": "b"}


def test_streamed_files_are_read_once(spark, scratch):
    src, out, ck = (os.path.join(scratch, n) for n in ("src", "out", "ck"))
    write(src, "01", "ticket_a.json", body(ticket_id="a"), indent=2)

    def run():
        q = (stream_archive_files(spark, src).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", ck).trigger(availableNow=True).start())
        q.awaitTermination()

    run()
    write(src, "02", "ticket_b.json", body(ticket_id="b"))
    run()
    run()
    keys = sorted(r.object_key for r in spark.read.parquet(out).collect())
    assert keys == ["tickets/2025/05/01/ticket_a.json", "tickets/2025/05/02/ticket_b.json"]


def test_file_load_leaves_rejected_batch_pending(spark, scratch):
    import pytest
    from pyspark.errors import StreamingQueryException
    from ticketflow.streaming.jobs import run_file_load
    src, wh, ck = (os.path.join(scratch, n) for n in ("src", "wh", "ck"))
    write(src, "01", "ticket_a.json", body(ticket_id="a"))
    run_file_load(spark, src, wh, ck)
    assert [r.ticket_id for r in spark.read.parquet(wh).collect()] == ["a"]
    write(src, "02", "ticket_b.json", body(ticket_id="b", customer_email=None))
    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            run_file_load(spark, src, wh, ck)
    assert spark.read.parquet(wh).count() == 1
    run_file_load(spark, src, wh, ck + "_quarantining", mode="quarantine")
    assert sorted(r.ticket_id for r in spark.read.parquet(wh).collect()) == ["a", "a"]


def test_uncommitted_file_batch_is_loaded_once(spark, scratch):
    from ticketflow.streaming.jobs import run_file_load
    src = os.path.join(scratch, "src")
    write(src, "01", "ticket_a.json", body(ticket_id="a"))
    for mode in ("strict", "quarantine", "legacy"):
        wh, ck = (os.path.join(scratch, f"{mode}_{n}") for n in ("wh", "ck"))
        run_file_load(spark, src, wh, ck, mode=mode)
        # As after a stop between the load and the stream's commit of its batch.
        for name in ("0", ".0.crc"):
            os.remove(os.path.join(ck, "commits", name))
        run_file_load(spark, src, wh, ck, mode=mode)
        assert os.path.exists(os.path.join(ck, "commits", "0"))
        assert [r.ticket_id for r in spark.read.parquet(wh).collect()] == ["a"]
