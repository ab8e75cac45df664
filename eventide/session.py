"""Session helpers: a tuned SparkSession and the shared working folder.

Jobs that write tables, cut lineage or keep streaming checkpoints put them
under the folder named by ``spark.checkpoint.dir``. On a cluster that folder
must be shared storage set by the deployment; only a local session with no
setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "eventide", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    Times are handled as instants, so the session zone only changes how they
    print; UTC keeps printed values equal to the stored epoch values.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        # Only effective before the JVM starts; in local mode the driver heap
        # is also every executor thread's heap.
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for written tables, checkpoints and streaming state.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a private folder is created and registered;
    a cluster session without the setting is an error, because a folder local
    to the driver is not visible to executors.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "visible to every executor before running these jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A unique folder name under the shared folder for one job run.

    Spark's writers create the folder in whichever file system holds it.
    """
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system that Spark resolves it to."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
