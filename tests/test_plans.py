"""Physical plans: JVM-only rule backends, pruned scans, one parse per payload."""

import os

from ticketflow.plans import warehouse_reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_backends_run_in_the_jvm(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    p = plan(warehouse_reports.rubric_verdicts(spark, tables))
    assert "Python" not in p and "MapInPandas" not in p


def test_scans_read_only_needed_columns_and_push_filters(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    p = plan(warehouse_reports.rubric_tone(spark, tables))
    read = p[p.index("ReadSchema"):].split("\n")[0]
    assert "response_text" in read and "description" not in read
    p = plan(warehouse_reports.processing_delay_by_day(spark, tables))
    assert "IsNotNull(processed_at)" in p


def test_null_report_scans_the_archive_once(spark, data_root):
    from ticketflow.plans import archive_reports
    tables = os.path.join(data_root, "sf0.001")
    p = plan(archive_reports.null_counts(spark, tables))
    assert p.count("FileScan parquet") == 1
