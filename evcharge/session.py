"""Session settings and the shared work folder.

Jobs that write intermediate tables, models or stream checkpoints put them
under the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir`` or the context's checkpoint directory). Only a local
session without one gets a fresh private folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "evcharge", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, Arrow, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Make the session render and parse timestamps in UTC, as all jobs assume."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory;
    a local session without either gets a new private folder. The context is
    pointed at the folder too, so ``DataFrame.checkpoint`` can use it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="evcharge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def reuse(df):
    """Materialise an intermediate that several branches of a job read, cutting its lineage.

    Uses a reliable checkpoint in the shared checkpoint folder, so the result
    survives the loss of the executors that computed it and is computed once
    however many branches read it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a file: scheme so a local path can be checked with the os module."""
    return path[len("file:"):] if path.startswith("file:") else path


def package_archive(root: str) -> str:
    """Zip this package into the folder ``root``; returns the archive's path.

    Python imports a subpackage from an archive only if it has an ``__init__.py``.
    """
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(root, f"evcharge-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    return archive


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark application.

    Jobs with grouped Pandas functions or stateful stream functions run code
    from this package in Python workers. On a cluster the package is normally
    passed with ``--py-files`` or installed on every node; when the shared
    work folder is a local path (a local session), the package is zipped
    there and added with ``addPyFile``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = local_path(checkpoint_root(spark))
    if "://" in root:
        _SHIPPED.add(app)
        return
    spark.sparkContext.addPyFile(package_archive(root))
    _SHIPPED.add(app)
