"""Per-ticket views on a table where one ticket id holds a third of the rows.

The result is compared with a brute-force computation in plain Python.
"""

import datetime as dt
import random

from ticketflow.operators.warehouse import latest_per_ticket
from ticketflow.schemas import WAREHOUSE_NAMES, WAREHOUSE_SCHEMA


def _row(rng, tid):
    base = dt.datetime(2025, 1, 1)
    proc = rng.choice([None, base + dt.timedelta(minutes=rng.randrange(5))])
    vals = {n: None for n in WAREHOUSE_NAMES}
    vals.update(ticket_id=tid, submitted_at=base, processed_at=proc,
                priority=rng.choice([None, "HIGH", "MEDIUM"]), subject=rng.choice(["a", "b", None]),
                sentiment_score_mixed=rng.choice([None, 0.5, 0.25]))
    return tuple(vals[n] for n in WAREHOUSE_NAMES)


def _key(row):
    # processed_at first with nulls lowest, then the 19 values with nulls first
    order = [row[WAREHOUSE_NAMES.index("processed_at")]] + list(row)
    return tuple((v is not None, v if v is not None else 0) for v in order)


def test_latest_version_with_a_hot_ticket(spark):
    rng = random.Random(3)
    rows = [_row(rng, "HOT") for _ in range(300)] + [_row(rng, f"T{rng.randrange(150)}") for _ in range(600)]
    rows += rows[:50]                                   # exact repeats
    df = spark.createDataFrame(rows, WAREHOUSE_SCHEMA).repartition(7)
    got = {r.ticket_id: (tuple(r[n] for n in WAREHOUSE_NAMES), r.versions)
           for r in latest_per_ticket(df).collect()}
    want = {}
    for r in rows:
        tid = r[0]
        best, n = want.get(tid, (None, 0))
        want[tid] = (r if best is None or _key(r) > _key(best) else best, n + 1)
    assert got == want
    assert got["HOT"][1] == sum(1 for r in rows if r[0] == "HOT")


def test_recovery_of_a_ticket_with_most_loads(spark, scratch):
    from ticketflow.plans.lifecycle_reports import failure_recovery_rate
    from ticketflow.sources.tables import FAILURE_LOG_SCHEMA
    t0 = dt.datetime(2025, 1, 1)
    loads = [("HOT", t0 + dt.timedelta(hours=h)) for h in range(-50, 50) for _ in range(2)] + [("B", t0), ("C", None)]
    spark.createDataFrame([(t, None, *[None] * 16, p) for t, p in loads], WAREHOUSE_SCHEMA).write.parquet(f"{scratch}/ticket_warehouse.parquet")
    failures = [(1, "HOT", "store_item", "e", t0 + dt.timedelta(minutes=30), t0), (2, "HOT", "store_item", "e", t0 + dt.timedelta(hours=9), t0),
                (3, "B", "store_item", "e", t0, t0), (4, "C", "store_item", "e", t0, t0), (5, None, "decode", "e", t0, t0)]
    spark.createDataFrame(failures, FAILURE_LOG_SCHEMA).write.parquet(f"{scratch}/failure_log.parquet")
    assert [tuple(r) for r in failure_recovery_rate(spark, scratch).collect()] == [("store_item", 3, 1, 33.33, 0.5)]
