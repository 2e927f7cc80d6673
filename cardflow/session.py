"""Session helpers: a tuned local session for tests and a shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "cardflow",
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    Dates and months are computed in UTC, so the session time zone is pinned.
    AQE stays on so partition counts and skewed joins are re-planned at run time.
    In local mode the driver's heap holds every executor thread, so it is sized
    explicitly (Spark's default is 1 GB).
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def ensure_utc(spark: SparkSession) -> None:
    """Month, day and year columns are defined in UTC; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting (a test run on one machine)
    gets a fresh temporary folder; a cluster session without it is an error,
    since a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
        configured = tempfile.mkdtemp(prefix="cardflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint, after making sure that a checkpoint folder is set."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings for jobs over ``input_bytes`` of input on ``total_cores`` cores.

    * Scan splits of 128 MB keep a task's page texts and records well inside
      executor memory; a landing folder of many small statements is packed by
      the open cost.
    * Shuffles start with enough partitions for about ``target_partition_bytes``
      of input each (at least three per core, at most 50,000 so map-output
      bookkeeping stays small); most shuffles here follow a partial
      aggregation and AQE coalesces them to the advisory size at run time.
    * AQE splits a skewed join partition (a merchant key with a third of all
      rows) into several tasks.
    * Dimension-sized frames are broadcast explicitly after a row-count bound
      (``operators.joins.small_side``); the planner's own threshold stays
      moderate so estimated sizes never broadcast a growing table.
    """
    partitions = min(max(3 * total_cores, -(-input_bytes // target_partition_bytes)), 50_000)
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.files.maxPartitionBytes": str(128 << 20),
        "spark.sql.files.openCostInBytes": str(4 << 20),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.autoBroadcastJoinThreshold": str(32 << 20),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Streaming state (running totals) lives in RocksDB on local disk, not the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on an existing session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
