"""Session helpers: a local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "eventlens") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is shared storage every executor can reach). Only a
    local-mode session without the setting gets a private folder of its own, since there
    the driver and the executors share one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="eventlens-checkpoints-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/runs/{job}-{uuid.uuid4().hex[:12]}"


def ensure_stream_state_store(spark: SparkSession) -> None:
    """Stateful processors need the RocksDB state store; set it when nothing else is set."""
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be handed to local-only tools."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def materialize(df, name: str = "stage"):
    """Cut a DataFrame's lineage by writing it as a Parquet table in the shared checkpoint folder
    and reading it back.

    Used between chained passes that each read their input twice, so a later pass reads the
    stored rows (columnar, prunable) instead of recomputing every earlier pass. The table lives
    on shared storage, so losing an executor does not lose it.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
