"""Publishing items as events and decoding them again gives the items back."""

import os

from pyspark.sql import functions as F

from ticketflow.operators.decode import decode_records
from ticketflow.operators.events import to_event_records


def test_publish_then_decode_round_trip(spark, data_root):
    items = spark.read.parquet(os.path.join(data_root, "odd", "ticket_items.parquet"))
    extra = spark.createDataFrame(
        [("TKT-1", None, "Zoë \U0001F642", None, "Café", "x\ty", "s\r\n", "d \"quoted\"", None, None, None, None, None)],
        items.schema)
    items = items.unionByName(extra)
    records = to_event_records(items).select(F.col("key").alias("seq_key"), "value")
    decoded = decode_records(records.withColumn("seq_no", F.monotonically_increasing_id()),
                             keep=("seq_no", "seq_key"))
    got = {r.seq_key: r for r in decoded.collect()}
    for item in items.collect():
        d = got[item.ticket_id]
        assert d.decoded and d.event_name == "TicketSubmitted"
        assert (d.ticket_id, d.submitted_at, d.full_name, d.email, d.product, d.issue_type, d.subject,
                d.description) == (item.ticket_id, item.submitted_at, item.customer_name, item.customer_email,
                                   item.product, item.issue_type, item.subject, item.description)


def test_round_trip_of_arbitrary_text(spark):
    import random
    rng = random.Random(11)
    alphabet = ("abcXYZ019 \t\r\n\"'\\/{}[]:,é€  " + "\U0001F642\U0001F680" + "\u0000\u001f")
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 40))) for _ in range(300)] + [None]
    rows = [(f"T{i}", "2025-01-01T00:00:00", t, "a@b.c", "P", "I", t, t) for i, t in enumerate(texts)]
    items = spark.createDataFrame(rows, "ticket_id string, submitted_at string, customer_name string, "
                                        "customer_email string, product string, issue_type string, "
                                        "subject string, description string")
    for c in ["sentiment", "response_text", "priority", "priority_reasoning"]:
        items = items.withColumn(c, F.lit(None).cast("string"))
    items = items.withColumn("sentiment_score", F.lit(None).cast("map<string,double>"))
    records = to_event_records(items).withColumn("seq_no", F.monotonically_increasing_id())
    decoded = decode_records(records.withColumnRenamed("key", "k"), keep=("seq_no", "k"))
    got = {r.k: (r.decoded, r.subject, r.description, r.full_name) for r in decoded.collect()}
    for i, t in enumerate(texts):
        assert got[f"T{i}"] == (True, t, t, t)
