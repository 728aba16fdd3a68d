"""Warehouse table sink: create-if-missing and append-only writes.

The target is a Parquet folder (optionally registered in the catalog).  It
is written by column name in table order, never merged or overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ticketflow.operators.warehouse import to_warehouse_row
from ticketflow.schemas import WAREHOUSE_SCHEMA
from ticketflow.sinks.outbox import folder_exists

WAREHOUSE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in WAREHOUSE_SCHEMA.fields)


def ensure_table(spark: SparkSession, path: str, table: str | None = None) -> None:
    """Create the 19-column table at ``path`` when it is missing (empty, typed)."""
    if not folder_exists(spark, path):
        spark.createDataFrame([], WAREHOUSE_SCHEMA).write.mode("append").parquet(path)
    if table:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({WAREHOUSE_DDL}) USING parquet LOCATION '{path}'")


def append_rows(rows: DataFrame, path: str) -> None:
    """Append rows projected to the warehouse columns in table order."""
    to_warehouse_row(rows).write.mode("append").parquet(path)


def read_warehouse(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WAREHOUSE_SCHEMA).parquet(path)


@dataclass(frozen=True)
class CatalogTable:
    """A warehouse table that the session's catalog knows by name; ``location`` is used when it has to be created."""

    spark: SparkSession
    name: str
    location: str | None = None

    def create(self) -> None:
        if not self.spark.catalog.tableExists(self.name):
            place = f" LOCATION '{self.location}'" if self.location else ""
            self.spark.sql(f"CREATE TABLE {self.name} ({WAREHOUSE_DDL}) USING parquet{place}")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Values go to the table's columns by name."""
        to_warehouse_row(rows).write.mode("append").format("parquet").saveAsTable(self.name)


@dataclass(frozen=True)
class DatabaseTable:
    """A warehouse table in a database, reached over JDBC; driver class and credentials go in ``properties``."""

    spark: SparkSession
    url: str
    name: str
    properties: dict

    def create(self) -> None:
        """Appending no rows creates a missing table with the 19 columns."""
        self.append(self.spark.createDataFrame([], WAREHOUSE_SCHEMA))

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.name, properties=self.properties)

    def append(self, rows: DataFrame) -> None:
        append_rows_jdbc(rows, self.url, self.name, self.properties)


def append_rows_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                     batch_size: int = 10000) -> None:
    """Append rows to a warehouse table over JDBC, by column name in table order.

    No merge and no de-duplication (use the replay-safe anti join before a
    re-load).  The driver class and credentials go in ``properties``.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    to_warehouse_row(rows).write.jdbc(url, table, mode="append", properties=props)
