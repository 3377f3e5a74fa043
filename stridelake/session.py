"""Session helpers: a local session for development and shared scratch folders.

Jobs never pick a machine-local temporary folder themselves.  Anything they
stage goes below the checkpoint directory the session names
(``spark.checkpoint.dir``), which on a cluster is a shared file system.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A local session with the settings the library assumes: UTC, AQE, ANSI, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("stridelake")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # FIT archives travel to Python whole: bound Arrow batches by bytes, not only rows
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint directory.  A local session without one gets a new
    temporary folder; on a cluster, where executors could not see it, that is an error."""
    context = spark.sparkContext
    found = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found and (context.master == "local" or context.master.startswith("local[")):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="stridelake-checkpoints-"))
        found = context.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(or call SparkContext.setCheckpointDir) before running stridelake jobs"
        )
    return found.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path in this application's scratch folder, which lies below the
    checkpoint directory and is removed when the session's JVM ends."""
    context = spark.sparkContext
    scratch = f"{checkpoint_dir(spark)}/stridelake-{context.applicationId}"
    folder = context._jvm.org.apache.hadoop.fs.Path(scratch)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    if not files.exists(folder):
        files.mkdirs(folder)
        files.deleteOnExit(folder)
    return f"{scratch}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Send this package's sources to the workers, once per session, so that Python steps run
    where it is not installed."""
    context = spark.sparkContext
    if getattr(context, "_stridelake_shipped", False):
        return
    package = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="stridelake-package-")) / "stridelake-sources.zip"
    with zipfile.ZipFile(archive, "w") as sources:
        for file in sorted(package.rglob("*.py")):
            sources.write(file, file.relative_to(package.parent))
    context.addPyFile(str(archive))
    context._stridelake_shipped = True
