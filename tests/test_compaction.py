"""Compaction of an archive of small files. The objects are made up for the test."""

import datetime as dt
import glob
import json

from ticketflow.operators import compaction

T0 = dt.datetime(2025, 3, 1)


def test_few_files_newest_versions_and_broken_objects(spark, scratch):
    key = "tickets/2025/03/{:02}/ticket_{}.json".format
    rows = [(key(d, i), T0, json.dumps({"ticket_id": f"t{i}", "sentiment_score_mixed": "n/a"}, indent=i % 3 or None)) for d in (1, 2) for i in range(40)]
    rows += [(key(1, 0), T0 + dt.timedelta(hours=1), '{"ticket_id": null, "customer_name": "Ann Example"}'),
             (key(1, 1), T0 + dt.timedelta(hours=1), '{"ticket_id": "t1"'), ("undated.json", T0, "{}"), ("empty.json", T0, "")]
    objects = spark.createDataFrame([(k, m, len(b), b) for k, m, b in rows], "object_key string, modified_at timestamp, size_bytes long, body string")
    compaction.compact(objects.repartition(8), f"{scratch}/one")
    found = {r.object_key: r for r in compaction.read_compacted(spark, f"{scratch}/one").collect()}
    broken = {r.object_key: r.body for r in spark.read.parquet(f"{scratch}/one/broken").collect()}
    assert broken == {key(1, 1): '{"ticket_id": "t1"', "empty.json": ""}
    assert len(found) == 80 and set(found) | set(broken) == {r[0] for r in rows}
    assert found[key(1, 0)].ticket_id is None and found[key(1, 0)].customer_full_name == "Ann Example"
    assert found[key(2, 5)].day == dt.date(2025, 3, 2) and found[key(2, 5)].sentiment_score_mixed == "n/a" and found["undated.json"].day is None
    assert len(glob.glob(f"{scratch}/one/objects/day=2025-03-01/*.json")) == 1
    compaction.compact(objects, f"{scratch}/many", file_bytes=500)
    assert len(glob.glob(f"{scratch}/many/objects/day=2025-03-01/*.json")) > 1
    assert sorted(map(str, found.values())) == sorted(map(str, compaction.read_compacted(spark, f"{scratch}/many").collect()))
