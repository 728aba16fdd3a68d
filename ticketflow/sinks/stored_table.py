"""Stored tables with one row per key, changed batch by batch.

A table is cut into parts (hash buckets or days).  A merge reads and rewrites
only the parts that its changes touch, into a new folder, and then publishes a
new manifest: the list of folders that make up the table.  Readers and restarts
follow the latest complete manifest, so a run that stops half-way changes
nothing, and merging the same changes again gives the same table.  Nothing is
deleted; superseded folders can be removed by age.

One writer at a time.  Parts must be small enough for one task each.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketflow.schemas import ITEM_COLUMNS, WAREHOUSE_COLUMNS
from ticketflow.sinks.outbox import folder_exists

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StoredTable:
    """``keys`` identify a row; of several versions the one with the greatest ``order`` columns stays.

    ``parts`` names the columns that cut the table and says how they follow
    from a row.  They must not change while the table exists; ``layout``
    describes them and is compared when the table is opened again.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    order: tuple[str, ...]
    parts: dict[str, Column]
    layout: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    def _manifest(self) -> tuple[int, dict[str, str]]:
        """The latest complete version and its folder for each part; one row per part, none per table row."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/manifest")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        for name in sorted(names, reverse=True):
            if folder_exists(self.spark, f"{self.path}/manifest/{name}/_SUCCESS"):
                rows = self.spark.read.schema("part string, folder string, layout string").json(f"{self.path}/manifest/{name}").collect()
                if {r["layout"] for r in rows} - {self.layout}:
                    raise ValueError(f"{self.path} is stored by {rows[0]['layout']}, not by {self.layout}")
                return int(name.split("-")[0]), {r["part"]: r["folder"] for r in rows}
        return 0, {}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).format(self.fmt).load([f"{self.path}/{f}" for f in folders])

    def read(self) -> DataFrame:
        """The table as the last merge left it."""
        return self._read(sorted(self._manifest()[1].values()))

    def _latest(self, rows: DataFrame) -> DataFrame:
        """The winning version of each key, with the part columns; versions combine before a shuffle."""
        by = [*self.parts, *self.keys]
        others = [f.name for f in self.schema.fields if f.name not in self.keys]
        kept = rows.groupBy(*by).agg(F.max_by(F.struct(*others), F.struct(*self.order)).alias("_row"))
        return kept.select(*by, "_row.*")

    def merge(self, changes: DataFrame) -> None:
        """Replaces or adds the rows of ``changes`` that are newer than the stored ones; empty changes write nothing."""
        spark, run = self.spark, uuid.uuid4().hex
        names = [f.name for f in self.schema.fields]
        self._latest(changes.select(*names).withColumns(self.parts)).write.parquet(f"{self.path}/staging/{run}")
        staged = spark.read.parquet(f"{self.path}/staging/{run}")
        touched = ["/".join(f"{c}={NO_VALUE if r[c] is None else r[c]}" for c in self.parts)
                   for r in staged.select(*self.parts).distinct().collect()]
        if not touched:
            return
        version, folders = self._manifest()
        stored = self._read([folders[p] for p in touched if p in folders]).withColumns(self.parts)
        # Grouping by part and key keeps this distribution, so that each part is written by one task.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows = staged.unionByName(stored).repartition(tasks, *self.parts)
        (self._latest(rows).select(*names, *self.parts).write.partitionBy(*self.parts)
         .options(**self.options).format(self.fmt).save(f"{self.path}/data/{run}"))
        folders.update({p: f"data/{run}/{p}" for p in touched})
        (spark.createDataFrame([(p, f, self.layout) for p, f in folders.items()], "part string, folder string, layout string")
         .coalesce(1).write.json(f"{self.path}/manifest/{version + 1:012d}-{run}"))


def item_table(spark: SparkSession, path: str, buckets: int = 64) -> StoredTable:
    """The current-ticket table: one item per ticket, the latest arriving event wins (then the greatest ``seq_no``).

    Besides the 13 attributes it keeps ``arrived_at`` and ``seq_no``; items
    without them are older than any event.
    """
    fields = [*ITEM_COLUMNS, ("arrived_at", T.TimestampType()), ("seq_no", T.LongType())]
    return StoredTable(spark, path, T.StructType([T.StructField(n, t) for n, t in fields]), ("ticket_id",),
                       ("arrived_at", "seq_no"), {"bucket": F.pmod(F.xxhash64("ticket_id"), F.lit(buckets)).cast("int")},
                       f"{buckets} buckets")


def archive_table(spark: SparkSession, path: str, slices: int = 1) -> StoredTable:
    """The dated JSON archive: one object per processing day and ticket, the last processed version wins.

    Days lie under ``year=/month=/day=``; ``slices`` cuts each of them
    further, for days too large for one task.
    """
    fields = [("object_key", T.StringType()), *WAREHOUSE_COLUMNS]
    parts = {"year": F.year("processed_at"), "month": F.month("processed_at"), "day": F.dayofmonth("processed_at")}
    if slices > 1:
        parts["slice"] = F.pmod(F.xxhash64("object_key"), F.lit(slices)).cast("int")
    return StoredTable(spark, path, T.StructType([T.StructField(n, t) for n, t in fields]), ("object_key",),
                       ("processed_at", *[n for n, _ in WAREHOUSE_COLUMNS]), parts, f"days in {slices} slices", "json",
                       {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
