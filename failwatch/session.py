"""Session construction and cluster-wide settings used by the jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension (rows) that is shipped to every executor instead of shuffled.
DEFAULT_BROADCAST_ROWS = 2_000_000


# Sizing for a large cluster reading many terabytes: scan splits and target
# shuffle partitions of about 256 MB, and a wide initial shuffle that adaptive
# execution coalesces down to what each stage actually holds.
CLUSTER_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
}


def build_session(app_name: str = "failwatch", master: str | None = None,
                  shuffle_partitions: int | None = None, cluster_sizing: bool = True) -> SparkSession:
    """Return a session with adaptive execution on and the UI off.

    On a cluster the master comes from spark-submit and ``CLUSTER_SETTINGS``
    size scans and shuffles for large inputs; local runs pass ``master`` and
    a small ``shuffle_partitions`` and may turn the sizing off.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    # The sizing settings are runtime SQL settings, so they follow the master
    # the session really got (spark-submit may choose it).
    if cluster_sizing and not spark.sparkContext.master.startswith("local"):
        for key, value in CLUSTER_SETTINGS.items():
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster names it. Only a local-mode session (a test or a laptop run)
    without it gets a fresh folder under the system temp directory; on a
    cluster a machine-local folder would not survive lost executors, so the
    setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile
        root = tempfile.mkdtemp(prefix="failwatch-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written in this run, in whatever store it lies."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that the side is small enough.

    Dimension tables can grow with the data; beyond ``max_rows`` the join
    falls back to Spark's shuffle join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Operators that run Python inside tasks (archive unpacking, per-series
    forecasting, tree attributions) call this; it zips the package on the
    driver and hands it to ``addPyFile``, which distributes it to executors.
    """
    sc = spark.sparkContext
    if getattr(sc, "_failwatch_shipped", False):
        return
    import tempfile
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="failwatch-pyfiles-"), "failwatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    sc._failwatch_shipped = True
