"""Session and working-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "shelfsync", shuffle_partitions: int = 8,
                  extra: dict | None = None, driver_memory: str = "16g") -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE on, UI off.

    ``driver_memory`` only takes effect when this call starts the JVM (local mode).
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) as the cluster
    names it. Only a local session without either gets a private temporary folder; on a
    cluster a machine-local folder would not be shared, so the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster (for example on HDFS or S3)")
        root = tempfile.mkdtemp(prefix="shelfsync-ckpt-")
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    # A path without a scheme belongs to the cluster's default file system, not to this machine.
    path = sc._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh path under the shared checkpoint root for one run of one job; writers create it."""
    return f"{checkpoint_root(spark)}/shelfsync/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Steps that run Python on executors (the name-key UDF, grouped cursor walks, the
    HTTP fetcher) import it there; ``addPyFile`` ships a zip of the package source.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_shelfsync_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="shelfsync-pkg-"), "shelfsync.zip")
    with zipfile.ZipFile(out, "w") as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    sc._shelfsync_shipped = True
