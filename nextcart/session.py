"""Session helpers: a local session for scripts and tests, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "nextcart") -> SparkSession:
    """A local session tuned for small runs: adaptive execution on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session, then the context's checkpoint
    folder. Jobs that cut lineage or write intermediate tables place them below it,
    so every executor can read them back after a loss.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        # Tasks run in this process, so a temporary folder of this machine is shared by all.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nextcart-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs that write intermediates"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() has a target; returns the folder in use."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return f"{root}/nextcart-{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table below a run's shared folder and read it back, which cuts its lineage."""
    path = join_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_path(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])
    return os.path.join(base, *parts)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executor Python workers (once per application).

    Tasks that run NumPy kernels refer to functions of this package, so executors need
    it on their path. The package is zipped on the driver and handed to
    ``SparkContext.addPyFile``, the same mechanism as ``spark-submit --py-files``; a
    deployment that installs the package on every executor makes this a no-op.
    """
    import shutil

    import nextcart

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(nextcart.__file__))
    staging = tempfile.mkdtemp(prefix="nextcart-ship-")
    archive = shutil.make_archive(os.path.join(staging, "nextcart"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="nextcart")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def task_parallelism(spark: SparkSession) -> int:
    """Partitions to give a CPU-heavy Python stage: the larger of the default parallelism
    and the configured shuffle partitions. Set explicitly, so adaptive execution does not
    coalesce a small-in-bytes but heavy-in-compute input into a single task."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, shuffle)
