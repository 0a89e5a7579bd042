"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}
_LOCK = threading.Lock()


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "visitml",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A single-machine session with the settings the jobs are tuned for.

    On a cluster, build the session with the cluster's own master and memory
    settings and pass it to the jobs instead; only the SQL settings below
    matter to them.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, where jobs write tables and state.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset and the
    session runs in local mode, a fresh temporary folder is made once per
    Spark context and also used for ``DataFrame.checkpoint``. On a cluster an
    unset value is an error, because a machine-local folder would not be seen
    by the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    with _LOCK:
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="visitml-")
            _LOCAL_ROOTS[sc.applicationId] = root
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(f"{root}/checkpoints")
    return root
