"""Session settings the pipeline relies on, and its shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC so that hour truncation and day partitions
# mean UTC hours and days; ANSI so that overflowing casts raise instead of
# wrapping; adaptive execution so that joins pick their strategy from
# measured sizes and skewed partitions are split at runtime. Listings compress
# well, so a task gets fewer bytes of a file or a shuffle than by default.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume to a session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return read_arrays_by_row(spark)


def read_arrays_by_row(spark: SparkSession) -> SparkSession:
    """Have Parquet tables with arrays read row by row.

    The columnar reader decodes 4,096 rows at once. A landed document is one row with
    an array of all its listings, so that can be a whole table in the memory of one task.
    """
    spark.conf.set("spark.sql.parquet.enableNestedColumnVectorizedReader", "false")
    return spark


def local_session(app_name: str = "listing-analytics", cores: str = "*") -> SparkSession:
    """A single-machine session for development and tests."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables, stream progress and lineage cuts live below it. When the
    session names none (single-machine runs and tests), a fresh folder is
    made and registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _ROOTS:
        return _ROOTS[app]
    root = sc.getConf().get("spark.checkpoint.dir", None)
    root = root or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="listing-analytics-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    _ROOTS[app] = root
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
