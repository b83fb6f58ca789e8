"""Session set-up and the shared work folder for job state.

Streaming checkpoints, staging tables and lineage cuts live under the folder
that the cluster names in ``spark.checkpoint.dir``: a shared file system that
every executor and a restarted driver can reach.  A folder of our own is made
only when that setting is absent, which is the case in local tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in the package relies on: UTC wall clock, adaptive
# execution (partition coalescing and skew-join splitting at run time).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # streaming state (bars, join buffers, seen URLs) in RocksDB: off-heap, spills to disk
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # commit a batch's state changes as a change log instead of uploading a snapshot each time
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "tickstream",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and Spark runs in local mode, a fresh folder is made
    and registered; on a cluster a missing setting is an error, because a
    machine-local folder would be lost with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            current = spark.sparkContext._jsc.sc().getCheckpointDir()
            root = current.get() if current.isDefined() else None
        except Exception:  # no JVM context to ask (Spark Connect): the setting above is the only source
            root = None
    if not root:
        try:
            local = spark.sparkContext.master.startswith("local")
        except Exception:
            local = False
        if not local:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="tickstream-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` under the checkpoint root, unique per call."""
    return f"{checkpoint_root(spark)}/tickstream/{job}-{uuid.uuid4().hex[:12]}"
