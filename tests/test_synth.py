"""Synthetic tickets: reproducible for any partitioning, uniform over catalogue pairs."""

import math
import re

from pyspark.sql import functions as F

from ticketflow.operators import synth

PAIRS = [("Strata Vault Backup", "Timeout"), ("Vault Backup", "Timeout"), ("Vault Backup", "Data Loss"),
         ("Café Point-of-Sale", "Login Failure")]


def build(spark, n, partitions, seed=7):
    cat = spark.createDataFrame(PAIRS + PAIRS[:1], "product string, issue_type string")
    rows = spark.range(0, n, numPartitions=partitions).withColumnRenamed("id", "row_id")
    rows = rows.withColumn("target", synth.weighted_label(seed, F.col("row_id")))
    out = synth.submission_times(synth.rule_ticket_content(synth.assign_scenarios(rows, cat, seed), seed), seed)
    return out


def test_same_output_for_any_partitioning(spark):
    a = sorted(tuple(r) for r in build(spark, 300, 1).select("row_id", "ticket_id", "description", "email").collect())
    b = sorted(tuple(r) for r in build(spark, 300, 7).select("row_id", "ticket_id", "description", "email").collect())
    assert a == b and len(a) == 300


def test_content_laws(spark):
    rows = build(spark, 400, 4).collect()
    for r in rows:
        assert 100 <= len(r.description.split()) <= 200
        assert re.fullmatch(r"TKT-\d{8}-\d{4}", r.ticket_id) and 1000 <= int(r.ticket_id[-4:]) <= 9999
        assert r.ticket_id[4:12] == r.submitted_at[:10].replace("-", "")
        assert "@" in r.email and r.subject and r.company and r.full_name == f"{r.first_name} {r.last_name}"


def test_pairs_uniform_and_targets_weighted(spark):
    n = 4000
    rows = build(spark, n, 8)
    p = len(PAIRS)
    se = math.sqrt(n * (1 / p) * (1 - 1 / p))
    for r in rows.groupBy("product", "issue_type").count().collect():
        assert abs(r["count"] - n / p) <= 4 * se
    shares = {r.target: r["count"] / n for r in rows.groupBy("target").count().collect()}
    for label, w in synth.TARGET_WEIGHTS:
        assert abs(shares[label] - w) < 4 * math.sqrt(w * (1 - w) / n)
