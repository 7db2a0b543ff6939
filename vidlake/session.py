"""Session construction and the shared working folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every vidlake job relies on: UTC for all date and instant
# arithmetic, adaptive execution for runtime join and partition choices.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "vidlake",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session configured for vidlake jobs.

    On a cluster leave ``master`` unset so the launcher decides, and set
    ``spark.checkpoint.dir`` to a shared folder in the cluster config.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master and master.startswith("local"):
        settings.setdefault("spark.driver.memory", "8g")
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Compute dates and instants in UTC, as every landing time and trending day is defined."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only when none is named.

    A cluster has to name a shared folder in ``spark.checkpoint.dir``; the
    local fallback is for single-machine runs and tests.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
        named = tempfile.mkdtemp(prefix="vidlake-ckpt-")
    spark.sparkContext.setCheckpointDir(named)
    return spark.sparkContext.getCheckpointDir() or named


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, for tables a job writes to cut lineage."""
    base = ensure_checkpoint_dir(spark)
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:") or "://" not in base:
        local = base[5:] if base.startswith("file:") else base
        os.makedirs(local, exist_ok=True)
        return tempfile.mkdtemp(prefix=prefix + "-", dir=local)
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    import uuid
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(fs_path, f"{prefix}-{uuid.uuid4().hex}")
    fs.mkdirs(target)
    return target.toString()
