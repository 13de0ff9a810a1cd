"""Session settings and the shared work folder used for written tables."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings a study needs regardless of cluster size: adaptive execution re-plans joins
# and coalesces small shuffle partitions, skew handling splits hot join keys, and Arrow
# carries batches to the Python workers that run the matrix work.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The instrument stream remembers every path it has emitted; RocksDB keeps that
    # growing state on local disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "dairyspec",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_SHIPPED: dict[str, str] = {}


def ship_package(spark: SparkSession) -> str:
    """Send this package to the executors once per application; returns the archive.

    Functions that run in Python tasks are imported there by module name, so every
    executor needs the package, as ``spark-submit --py-files`` would give it.  The
    archive is built on the driver in a new folder and served by ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return _SHIPPED[app]
    package = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="dairyspec-code-"), "dairyspec.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(package):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED[app] = archive
    return archive


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if found:
        return found
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The configured checkpoint folder.

    Where none is set, a local session gets ``fallback`` or a new temporary folder.  On a
    cluster the executors could not see such a folder, so there it is an error.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master
    if not re.fullmatch(r"local(\[[^\]]*\])?", master):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
    spark.sparkContext.setCheckpointDir(fallback or tempfile.mkdtemp(prefix="run-"))
    return checkpoint_dir(spark)


def work_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder for tables a job writes: ``out_dir`` if given, else the checkpoint folder,
    else the session's warehouse folder (both shared locations on a cluster)."""
    if out_dir:
        return out_dir.rstrip("/")
    found = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not found:
        raise ValueError("no output folder: pass out_dir or set spark.checkpoint.dir")
    return found.rstrip("/") + "/dairyspec"


def fresh_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A new, never-used folder for one written table, so no earlier output is replaced."""
    return f"{work_dir(spark, out_dir)}/{name}/{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new path and read it back.

    The reread cuts the lineage, so later stages (and task retries after a lost executor)
    start from the written files instead of recomputing the whole plan.  A partitioned
    table is read back with its own schema, so partition values keep their types (a
    bucket named '3' stays text) and the columns keep their order.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if partition_by:
        return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str = "stage", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used where a plan feeds several branches: the branches (and task retries after a
    lost executor) read the files instead of recomputing the plan.  Unlike an RDD
    checkpoint, the plan runs once.  ``partition_by`` lays the files out by those columns,
    so a later filter on them reads only its own folders.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    return write_and_reload(df, fresh_path(spark, f"stages/{name}"), partition_by)
