"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# broadcast of small sides, skew-join splitting, partition coalescing) and
# Arrow transfer for the Python stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "vitrine") -> SparkSession:
    """A local session for tests and benchmarks, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the session's checkpoint folder, and send the package to the
    workers. Only a local session may have no such folder; it gets one."""
    ship_package(spark)
    root = checkpoint_root(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("spark.checkpoint.dir is not set; on a cluster it must name a shared folder")
    root = tempfile.mkdtemp(prefix="vitrine-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def shared_dir(spark: SparkSession, label: str) -> str:
    """A stable folder under the shared checkpoint folder, for artifacts that
    later jobs of the same deployment reuse (such as a built index)."""
    root = checkpoint_root(spark)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return f"{root.rstrip('/')}/vitrine/shared/{label}"


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return f"{root.rstrip('/')}/vitrine/{label}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once per application,
    so that jobs run on a cluster where only the driver has it installed."""
    context = spark.sparkContext
    if getattr(context, "_vitrine_shipped", False):
        return
    package = Path(__file__).parent
    path = os.path.join(tempfile.mkdtemp(prefix="vitrine-package-"), "vitrine.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for file in sorted(package.rglob("*.py")):
            archive.write(file, file.relative_to(package.parent))
    context.addPyFile(path)
    context._vitrine_shipped = True
