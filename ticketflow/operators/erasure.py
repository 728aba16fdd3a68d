"""Erasing one customer from every store.

An index of narrow rows (file, row number, ticket ids) tells which files hold
rows to remove.  Only those files are written again; the others stay part of
the store as they are, by a list of files.  Inputs are never changed.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.session import job_dir
from ticketflow.sources.archive import parse_archive

_PLACE = ["store", "file", "row"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _path(file: str) -> str:
    """A file as a plain path; Spark spells local files ``file:/`` or ``file:///`` and escapes special characters."""
    return re.sub(r"\Afile:/+", "file:/", unquote(file))


def same_address(address: Column, email: str) -> Column:
    """Equal e-mail addresses, ignoring ASCII case and outer spaces; null is no address."""
    def plain(c: Column) -> Column:
        return F.translate(F.trim(c), _UPPER, _LOWER)
    return F.coalesce(plain(address) == plain(F.lit(email)), F.lit(False))


def object_key_ids(object_key: Column) -> Column:
    """Every ticket id for which the key ends in ``/ticket_<id>.json``; an id may hold ``/ticket_`` itself."""
    parts = F.split(F.regexp_extract(object_key, r"(?s)\A(.*)\.json\z", 1), "/ticket_")
    n = F.size(parts)
    return F.when(n > 1, F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                                     lambda i: F.array_join(F.slice(parts, i, n), "/ticket_"))).otherwise(F.array().cast("array<string>"))


def _located(rows: DataFrame) -> DataFrame:
    return rows.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def _references(name: str, rows: DataFrame, email: str) -> DataFrame:
    """``(store, file, row, holds, ticket_id, ids)``: who a row names, and the ids it belongs to."""
    rows = _located(rows)
    if "body" in rows.columns:
        rows = parse_archive(rows, keep=("object_key", "file", "row"))
    ticket = F.col("ticket_id" if "ticket_id" in rows.columns else "key")
    ids = F.array(ticket)
    if "object_key" in rows.columns:
        ids = F.array_distinct(F.concat(ids, object_key_ids(F.col("object_key"))))
    holds = same_address(F.col("customer_email"), email) if "customer_email" in rows.columns else F.lit(False)
    return rows.select(F.lit(name).alias("store"), "file", "row", holds.alias("holds"), ticket.alias("ticket_id"), ids.alias("ids"))


def erase_customer(stores: dict[str, DataFrame], email: str, out_dir: str) -> DataFrame:
    """Write each store without the customer's rows; returns ``(store, rows_removed, rows_kept)``.

    ``stores`` are unpartitioned Parquet tables as read, by name.  The
    customer's tickets are those that stand beside the address in any of them.
    A row goes if it holds the address or belongs to such a ticket: by
    ``ticket_id``, by ``key`` where there is none, or, in an archive, by its
    body or its object key.  `read_store` reads the results.
    """
    spark = next(iter(stores.values())).sparkSession
    work = job_dir(spark, "erasure")
    reduce(DataFrame.unionByName, [_references(name, rows, email) for name, rows in stores.items()]).write.parquet(f"{work}/index")
    index = spark.read.parquet(f"{work}/index")
    index.where(F.col("holds") & F.col("ticket_id").isNotNull()).select("ticket_id").distinct().write.parquet(f"{work}/tickets")
    tickets = spark.read.parquet(f"{work}/tickets")
    owned = index.select(*_PLACE, F.explode("ids").alias("ticket_id")).join(tickets, "ticket_id", "left_semi").select(*_PLACE)
    owned.unionByName(index.where("holds").select(*_PLACE)).distinct().write.parquet(f"{work}/removed")
    removed = spark.read.parquet(f"{work}/removed")

    touched = {(r["store"], _path(r["file"])) for r in removed.select("store", "file").distinct().collect()}  # one row per file
    listed = {(name, _path(f)) for name, rows in stores.items() for f in rows.inputFiles()}
    if touched - listed:
        raise ValueError(f"files with rows to remove are not in the listing: {sorted(touched - listed)[:3]}")
    current = sorted(listed - touched)
    for name, rows in stores.items():
        again = sorted(f for store, f in touched if store == name)
        if again:
            gone = removed.where(F.col("store") == name).select("file", "row")
            kept = _located(spark.read.schema(rows.schema).parquet(*again)).join(gone, ["file", "row"], "left_anti")
            kept.select(*rows.columns).write.parquet(f"{out_dir}/{name}/data")
            current.append((name, f"{out_dir}/{name}/data"))
    spark.createDataFrame(current, "store string, path string").coalesce(1).write.parquet(f"{out_dir}/files")

    none = spark.createDataFrame([(name, 0, 0) for name in stores], "store string, total long, gone long")
    counts = (index.groupBy("store").agg(F.count(F.lit(1)).alias("total"), F.lit(0).cast("long").alias("gone"))
              .unionByName(removed.groupBy("store").agg(F.lit(0).cast("long").alias("total"), F.count(F.lit(1)).alias("gone")))
              .unionByName(none).groupBy("store").agg(F.sum("total").alias("total"), F.sum("gone").alias("gone")))
    return counts.select("store", F.col("gone").alias("rows_removed"), (F.col("total") - F.col("gone")).alias("rows_kept"))


def read_store(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A store as `erase_customer` left it."""
    files = spark.read.parquet(f"{out_dir}/files").where(F.col("store") == name)
    return spark.read.parquet(*[r["path"] for r in files.collect()])
