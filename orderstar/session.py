"""Session helpers: a tuned local session and the places where jobs write."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.orderstar.outputDir"


def build_session(master: str | None = None, app_name: str = "orderstar",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are written for.

    Without ``master`` and ``shuffle_partitions`` the submitted configuration decides them.
    Checkpoints that nothing uses any more are removed by Spark.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time, and its skew-join handling splits the partition of a hot customer.
    Timestamps in the tables carry no zone, so the session zone is pinned to UTC.
    A low file open cost lets a small table split by row group across all
    cores instead of landing in one task.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Small inputs split by row group across all cores; large inputs are
        # still cut at spark.sql.files.maxPartitionBytes.
        .config("spark.sql.files.openCostInBytes", str(512 * 1024))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, taken from the session.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder. Only a
    local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderstar-checkpoint-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their layers.

    ``spark.orderstar.outputDir`` wins; otherwise the session's SQL warehouse
    folder, which on a cluster must be a shared location. Its default lies in
    the working directory, which may be shared or not, so that one is tried.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        default = warehouse.removeprefix("file:").replace("//", "/") == f"{os.getcwd()}/spark-warehouse"
        if default and not spark.sparkContext.master.startswith("local") and not _is_shared(spark, warehouse):
            raise RuntimeError(f"set {OUTPUT_DIR_CONF} or spark.sql.warehouse.dir to a shared folder")
        root = warehouse + "/orderstar"
    return root.rstrip("/")


_SHARED: dict[tuple[str, str], bool] = {}


def _is_shared(spark: SparkSession, folder: str) -> bool:
    """Whether all files that tasks write under ``folder`` can be seen from here; tried once per application."""
    key = (spark.sparkContext.applicationId, folder)
    if key not in _SHARED:
        tasks = spark.sparkContext.defaultParallelism
        trial = f"{folder}/orderstar-trial-{uuid.uuid4().hex}"
        spark.range(0, tasks, 1, tasks).write.parquet(trial)
        path = spark._jvm.org.apache.hadoop.fs.Path(trial)
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        _SHARED[key] = len(fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{trial}/part-*")) or ()) == tasks
        fs.delete(path, True)
    return _SHARED[key]


def source_tag(source_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(source_dir.rstrip("/"))) or "source"
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def layer_path(spark: SparkSession, source_dir: str, layer: str, table: str) -> str:
    """Path of one written table: ``<root>/<source tag>/<layer>/<table>``."""
    return f"{output_root(spark)}/{source_tag(source_dir)}/{layer}/{table}"
