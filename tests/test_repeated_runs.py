"""Loads that run again in the folder of an earlier run."""

import os

import pytest

from ticketflow.plans import load_jobs


@pytest.fixture()
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_second_append_and_second_incremental_run_add_nothing(spark, tables, scratch):
    assert load_jobs.idempotent_warehouse_append(spark, tables, run_dir=f"{scratch}/a").count() > 0
    assert load_jobs.idempotent_warehouse_append(spark, tables, run_dir=f"{scratch}/a").count() == 0
    assert load_jobs.incremental_archive_load(spark, tables, run_dir=f"{scratch}/b").count() > 0
    assert load_jobs.incremental_archive_load(spark, tables, run_dir=f"{scratch}/b").count() == 0


def test_rejected_and_legacy_loads_run_twice(spark, tables, scratch):
    first = load_jobs.load_warehouse(spark, tables, run_dir=f"{scratch}/a").count()
    assert load_jobs.load_warehouse(spark, tables, run_dir=f"{scratch}/a").count() == first
    rows = load_jobs.load_warehouse_legacy(spark, tables, run_dir=f"{scratch}/b").count()
    assert rows > 0
    assert load_jobs.load_warehouse_legacy(spark, tables, run_dir=f"{scratch}/b").count() == rows


def test_legacy_load_of_an_empty_archive(spark, tables, scratch):
    objects = spark.read.parquet(f"{tables}/archive_objects.parquet")
    objects.where("false").write.parquet(f"{scratch}/in/archive_objects.parquet")
    assert load_jobs.load_warehouse_legacy(spark, f"{scratch}/in", run_dir=f"{scratch}/run").count() == 0
