"""Session construction and the shared folders that jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "ledgerflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Return a session configured the way the operators expect.

    Zone-free timestamps are used throughout, so the session time zone only
    matters for values crossing into Python; it is pinned to UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if driver_memory:
        # Only takes effect when this call starts the JVM (local runs).
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local session without one
    gets a private folder, so that tests and single-machine runs work; a
    cluster session without the setting is an error, because a machine-local
    folder is not visible to executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
        root = spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder under the shared root for one job run."""
    path = f"{shared_root(spark)}/{job}-{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make ``ledgerflow`` importable by Python workers (once per context).

    Operators that run Python on executors call this first.  The package is
    zipped and added with ``addPyFile``, as ``--py-files`` would; the zip is
    written under the shared root when that is a local path, else to a
    temporary file that Spark itself distributes.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_ledgerflow_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    root = shared_root(spark)
    local = root.removeprefix("file:") if root.startswith(("file:", "/")) else None
    folder = os.path.join(local, "ledgerflow-code") if local else tempfile.mkdtemp()
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"ledgerflow-{uuid.uuid4().hex}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".txt", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)
    sc._ledgerflow_shipped = True


def materialize(df, name: str):
    """Write ``df`` once to a fresh folder under the shared root and read it back.

    Used where a result feeds several later steps: it is computed exactly
    once, and its lineage is cut, so a lost executor only costs the read.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/data"
    df.write.parquet(path)
    return spark.read.parquet(path)
