"""Session settings and the shared work folder used for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with
# partition coalescing and skewed-join splitting, and strict ANSI casts
# (request data always goes through try_* functions).  Shuffle partitions
# should be set generously for the cluster (thousands for tens of
# terabytes); adaptive execution coalesces them towards the advisory size,
# and scans split files at ``maxPartitionBytes``.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "marquee", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or return a session configured for the library's jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.ansi.enabled":
            continue
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.
    Only a local session without the setting gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs")
    folder = tempfile.mkdtemp(prefix="marquee-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables, under the shared checkpoint root."""
    path = f"{checkpoint_root(spark)}/marquee/{label}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def materialize(df, label: str = "stage"):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, but in one job: an RDD
    checkpoint computes its input a second time to save it unless it is
    cached, whereas this write computes it once.  The files sit beside
    Spark's own checkpoints, on storage every executor reaches, so a lost
    executor costs nothing that must be recomputed from the start.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    path = f"{root}/marquee-stages/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    staged = spark.read.parquet(path)
    staged._stage_path = path
    return staged


def release(staged) -> None:
    """Delete the folder behind a frame returned by :func:`materialize`,
    once nothing will read it again.  Only folders this process wrote are
    ever removed; any other frame is left alone."""
    path = getattr(staged, "_stage_path", None)
    if path is None:
        return
    staged._stage_path = None
    spark = staged.sparkSession
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
