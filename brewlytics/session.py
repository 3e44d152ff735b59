"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI arithmetic, wall-clock timestamps read
# without a zone shift, and adaptive execution so broadcast, coalescing and
# skew splitting are decided on measured sizes rather than estimates.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()  # folders of materialized tables


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "brewlytics",
                  extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the checkpoint folder the cluster names in ``spark.checkpoint.dir``.
    When none is set (a plain local session), falls back to a folder under the
    session's warehouse directory and registers it as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = os.path.join(warehouse.replace("file:", ""), "_brewlytics_work")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root` for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    Cuts the lineage like a reliable checkpoint, but computes the plan only
    once; later stages (and retries after a lost executor) read the files.
    Its shuffle files go at once, not when the driver next collects garbage.
    """
    spark = df.sparkSession
    path, before = new_work_dir(spark, name), spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    table = spark.read.parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table from :func:`materialize` that nothing will read again."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
