"""Spark session settings and the shared working folder.

Jobs that keep state (silver history, bronze extracts, streaming checkpoints) write
under the folder the cluster names in ``spark.checkpoint.dir``: it is shared by all
executors and survives the loss of any one of them. The library never invents a
machine-local folder; a session without a checkpoint folder is an error.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE re-plans joins at runtime (it turns a
# sort-merge join into a broadcast join only after measuring the smaller side) and
# splits skewed shuffle partitions; partition sizes are sized for large executors.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream state (dedup keys, first versions, both sides of the order-line join)
    # lives in RocksDB off the JVM heap and is checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "quayside", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session's cluster uses for checkpoints."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: stateful jobs need a folder shared by "
            "the whole cluster")
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/quayside/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet below ``spark.checkpoint.dir`` and read back.

    Later steps read the files instead of repeating the work, also after an executor
    is lost.
    """
    folder = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0,
        second: int = 0) -> datetime:
    """A timezone-aware UTC instant, used for injected run clocks."""
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def run_concurrently(tasks, max_workers: int = 5) -> list:
    """Run independent Spark jobs from driver threads; results in task order.

    Small jobs on separate tables (one extract per source table, one silver or gold
    table each) do not fill a cluster one at a time; submitting them together lets
    the scheduler interleave their tasks. The first failure is raised after all
    submitted jobs have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1 or max_workers <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
