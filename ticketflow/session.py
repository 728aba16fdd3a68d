"""Session helpers: UTC pinning and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "ticketflow",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way every job expects.

    UTC session time, adaptive execution with skew handling, no UI.
    ``master`` is only set when given, so cluster launches keep theirs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All timestamp conversions in the package assume a UTC session."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, staged batches and job outputs.

    Taken from ``spark.checkpoint.dir`` (the folder the cluster shares), or
    from a checkpoint folder set on the Spark context.  Only a local session
    may fall back to a fresh temporary folder; on a cluster an unset value
    is an error, since executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    value = spark.conf.get(WORK_DIR_CONF, None)
    if value:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(value)
        return value.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {WORK_DIR_CONF} to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticketflow-"))
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the work folder, unique to one run of a job."""
    run = f"{work_dir(spark)}/run-{uuid.uuid4().hex}"
    return "/".join([run, *parts]) if parts else run


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (like ``--py-files``).

    Python tasks (``mapInPandas``) unpickle functions by module name, so
    the workers need the package; it is zipped once per Spark context and
    added with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="ticketflow-code-"), "ticketflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
