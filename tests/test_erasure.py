"""Erasing a customer: what goes, what stays, which files are written again. All rows are made up for the tests."""

import json

from pyspark.sql import functions as F

from ticketflow.operators.erasure import erase_customer, object_key_ids, read_store

WHO = "ann@x.example"


def write(spark, path, *files):
    for rows in files:
        spark.createDataFrame(rows[1:], rows[0]).coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def stores(spark, base):
    items, keyed = "ticket_id string, customer_email string", "key string, n int"
    archive = "object_key string, body string"
    return {
        "items": write(spark, f"{base}/my items", [items, ("t1", " ANN@x.example "), ("t2", "bob@x.example"), (None, WHO)],
                       [items, ("t3", "bob@x.example"), ("t4", None)]),
        "archive": write(spark, f"{base}/archive",
                         [archive, ("p/ticket_t1.json", "{broken"), ("p/other.json", json.dumps({"ticket_id": "t1"})),
                          ("p/ticket_t5.json", json.dumps({"ticket_id": "t6", "customer_email": WHO}, indent=1)),
                          ("p/ticket_T1.json", "{}"), ("p/ticket_t9.json", json.dumps({"ticket_id": "t9"}))]),
        "failures": write(spark, f"{base}/failures", [keyed, ("t1", 1), ("t1", 1), ("T1", 2), (None, 3)], [keyed, ("t6", 4)],
                          [keyed, ("t5", 5)])}


def report(df):
    return {r.store: (r.rows_removed, r.rows_kept) for r in df.collect()}


def test_rows_of_the_customer_go_and_other_files_stay(spark, scratch):
    before = stores(spark, f"{scratch}/in")
    assert report(erase_customer(before, WHO, f"{scratch}/out")) == {"items": (2, 3), "archive": (3, 2), "failures": (3, 3)}
    after = {name: read_store(spark, f"{scratch}/out", name) for name in before}
    assert sorted(map(str, [r.ticket_id for r in after["items"].collect()])) == ["t2", "t3", "t4"]
    assert sorted(r.object_key for r in after["archive"].collect()) == ["p/ticket_T1.json", "p/ticket_t9.json"]
    assert sorted(r.n for r in after["failures"].collect()) == [2, 3, 5]
    assert all(after[n].columns == before[n].columns for n in before)
    assert len(set(before["failures"].inputFiles()) & set(after["failures"].inputFiles())) == 1  # the file without hits
    assert report(erase_customer(after, WHO, f"{scratch}/again")) == {"items": (0, 3), "archive": (0, 2), "failures": (0, 3)}
    assert before["items"].count() == 5


def test_ids_in_object_keys(spark):
    keys = ["a/ticket_1.json", "a/ticket_x/ticket_y.json", "a/ticket_.json", "ticket_1.json", "a/ticket_1.txt", "a/ticket_1.json\n", None]
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select(object_key_ids(F.col("k")).alias("ids")).collect()
    assert [sorted(r.ids or []) for r in rows] == [["1"], ["x/ticket_y", "y"], [""], [], [], [], []]
