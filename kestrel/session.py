"""Session construction and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "kestrel",
                  conf: dict | None = None, shuffle_partitions: int | None = None,
                  large_state: bool = False) -> SparkSession:
    """Return a session with UTC time, adaptive execution and the UI off.

    On a cluster leave ``master`` unset so the launcher decides; tests pass
    ``local[N]``.  ``shuffle_partitions`` sets the initial shuffle width:
    size it for the largest shuffle (about 200 MB per partition) and adaptive
    execution coalesces small ones.  Streams fix their state partitions to it
    on first start.  ``large_state`` keeps streaming state in RocksDB on local
    disk instead of executor memory, for windows over large key spaces; it is
    slower for small state.  ``conf`` overrides any default.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if large_state:
        settings.update(LARGE_STATE_CONF)
    for key, value in {**settings, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str | None:
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    Jobs that write intermediate tables, stream checkpoints or sink output use
    this folder.  The root is ``spark.checkpoint.dir`` as the session names it.
    Only a local-mode session without that setting gets a private temporary
    root, because a machine-local folder is not visible to other executors.
    """
    root = _checkpoint_root(spark)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="kestrel-")
        spark.sparkContext.setCheckpointDir(root)
        root = _checkpoint_root(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder and return it."""
    scratch_dir(spark, "probe")
    return _checkpoint_root(spark)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make ``kestrel`` importable by Python workers, like ``--py-files`` would.

    Operators that run Python on executors (grouped or per-partition functions,
    RDD formats) call this.  The package is zipped once per application on the
    driver and distributed by Spark's file server; when the library is already
    installed on the workers this only costs the small upload.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="kestrel-lib-"), "kestrel.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(zip_path)
    _SHIPPED.add(app)
