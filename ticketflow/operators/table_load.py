"""Loads archived tickets into a named warehouse table, each object version once.

Append-only tables have no transaction that spans their rows and the load's
own progress, so a load leaves a plan before it appends: the rows to add and
how many the table held.  A later run compares the table with the plan and
either records the load or appends again.  Nothing else may write to the
table between a stopped load and the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.operators.loads import LoadResult
from ticketflow.operators.warehouse import cast_to_warehouse, contract_violations, null_column_names
from ticketflow.sinks.outbox import read_or_empty
from ticketflow.sources.archive import archive_versions, parse_archive

VERSION = ["object_key", "modified_at"]
_PLAN = "load string, rows_before long, rows_added long"


def refusal_reasons() -> F.Column:
    """``'<column>:null'`` for each null among the 19 columns and ``'<column>:width'`` for each value too wide."""
    nulls = F.transform(null_column_names(), lambda c: F.concat(c, F.lit(":null")))
    return F.array_union(nulls, contract_violations())


def _record(spark: SparkSession, work_dir: str, load: str) -> None:
    """Adds the versions of a finished load to the progress; recording twice changes nothing."""
    staged = spark.read.parquet(f"{work_dir}/staging/{load}")
    staged.select(*VERSION).write.mode("overwrite").parquet(f"{work_dir}/loaded/load={load}")


def _finish_stopped_load(spark: SparkSession, table, work_dir: str) -> None:
    plans = read_or_empty(spark, f"{work_dir}/plans", _PLAN)
    done = read_or_empty(spark, f"{work_dir}/loaded", "load string").select("load").distinct()
    for plan in plans.join(done, "load", "left_anti").collect():  # at most one, as each run finishes the last
        held = table.read().count()
        if held == plan["rows_before"]:
            _append(spark, table, work_dir, plan["load"])
        elif held != plan["rows_before"] + plan["rows_added"]:
            raise RuntimeError(f"the table holds {held} rows and was written by others since load {plan['load']} stopped")
        _record(spark, work_dir, plan["load"])


def _append(spark: SparkSession, table, work_dir: str, load: str) -> None:
    table.append(spark.read.parquet(f"{work_dir}/staging/{load}").where("size(reasons) = 0"))


def load_table(objects: DataFrame, table, work_dir: str) -> LoadResult:
    """Append the object versions not loaded before to ``table`` and set refused ones aside.

    ``table`` is a `sinks.warehouse.CatalogTable` or `DatabaseTable`, created
    if missing.  A version is refused, with its reasons, if any of the 19
    columns is null or wider than the table takes; nothing is cut to fit.
    Progress, refused versions (``refused``) and staged rows lie under
    ``work_dir``.  Without new versions nothing is written.
    """
    spark, load = objects.sparkSession, uuid.uuid4().hex
    table.create()
    _finish_stopped_load(spark, table, work_dir)
    seen = read_or_empty(spark, f"{work_dir}/loaded", "object_key string, modified_at timestamp").select(*VERSION)
    new = archive_versions(objects).join(seen, VERSION, "left_anti")
    rows = cast_to_warehouse(parse_archive(new, keep=(*VERSION, "body"))).withColumn("reasons", refusal_reasons())
    rows.write.parquet(f"{work_dir}/staging/{load}")
    staged = spark.read.parquet(f"{work_dir}/staging/{load}")
    read, fit = staged.agg(F.count(F.lit(1)), F.count_if(F.size("reasons") == 0)).first()
    result = LoadResult(rows_read=read, rows_written=fit, rows_quarantined=read - fit, staged_path=f"{work_dir}/staging/{load}")
    if not read:
        return result
    staged.where("size(reasons) > 0").select(*VERSION, "body", "reasons").write.parquet(f"{work_dir}/refused/load={load}")
    if fit:
        plan = spark.createDataFrame([(load, table.read().count(), fit)], _PLAN)
        plan.coalesce(1).write.mode("append").parquet(f"{work_dir}/plans")
        _append(spark, table, work_dir, load)
    _record(spark, work_dir, load)
    result.status = "loaded"
    return result
