"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew-join splitting,
# Arrow for the few pandas steps, and no web UI.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Constraint inference over the wide feature projections costs seconds of planning per
    # query and adds nothing the explicit filters do not already push down.
    "spark.sql.constraintPropagation.enabled": "false",
}

# Runtime SQL settings every job applies to whatever session it is given.
RUNTIME_SQL_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cirrus",
                  extra: dict[str, str] | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.driver.memory"] = driver_memory
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on (UTC time zone, lean planning)."""
    ship_package(spark)
    for key, value in RUNTIME_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Python steps are pickled by reference, so workers have to import the package; they need no
    installed copy and no PYTHONPATH this way.
    """
    application = spark.sparkContext.applicationId
    if application not in _shipped_to:
        package = Path(__file__).resolve().parent
        folder = tempfile.mkdtemp(prefix=f"{package.name}-package-")
        archive = shutil.make_archive(os.path.join(folder, package.name), "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        _shipped_to.add(application)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it. A local session without the
    setting (a laptop or a test) gets a fresh folder under the system temp directory; on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir is not set: name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="cirrus-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder for intermediate tables and stream state."""
    return os.path.join(checkpoint_dir(spark), *parts)
