"""Approximate reports stay within their stated error of the exact answer."""

import math
import os

from ticketflow.plans import model_reports
from tests.sql_compare import duck


def test_latency_quantiles_within_one_percent_of_rank(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    con = duck(tables)
    for r in model_reports.model_latency_quantiles(spark, tables).collect():
        values = sorted(v[0] for v in con.execute(
            "SELECT latency_ms FROM model_calls WHERE status = 'ok' AND latency_ms IS NOT NULL AND step = ?",
            [r.step]).fetchall())
        assert r.calls == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want_rank = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - want_rank) for k in ranks) <= 0.01 * len(values) + 1
