"""Spark session settings and the shared work folder for lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library relies on: ANSI SQL (explicit try_cast everywhere),
# adaptive execution for runtime broadcast decisions, partition coalescing and skew-join
# splitting, UTC for every timestamp, and streaming state on disk instead of in memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "quadrules",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    for getter in (
        lambda: spark.conf.get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getCheckpointDir(),
    ):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value
    return None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a distributed file system path every executor can
    reach); the library never falls back to a machine-local folder there. In local mode
    an unset value is replaced by a fresh temporary folder for this session.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a shared folder of the cluster"
        )
    path = tempfile.mkdtemp(prefix="quadrules-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one job run."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "quadrules", f"{purpose}-{uuid.uuid4().hex}")
