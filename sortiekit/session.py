"""Session helpers: table paths, the shared checkpoint folder and sane defaults."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

MISSION_TABLES = (
    "mission_records",
    "mission_export_lines",
    "anomaly_reviews",
    "name_rules",
    "aircraft_types",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of one Parquet table inside a data directory."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (it must be a
    shared file system such as HDFS or an object store). When it is unset and Spark
    runs in local mode, a fresh private folder is created and registered, so tests
    and single-machine runs work without configuration. On a cluster with no
    setting, this raises rather than silently using a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="sortiekit-ckpt-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, object store)"
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run's intermediates."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably in the shared checkpoint folder.

    Used by iterative operators (connected components, k-means refinement) so
    their plans stay short and a lost executor only recomputes one step.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Spark settings sized for a run over ``input_bytes`` of mission data on
    ``total_cores`` executor cores, to apply to a session builder or with
    ``spark.conf.set`` before the jobs start.

    * shuffle partitions: enough that each holds about ``target_partition_bytes``
      of shuffled data (the cleaning keeps about half the columns), at least two
      waves of tasks, so sorts and aggregates fit in executor memory without spill;
    * adaptive execution with partition coalescing, an advisory partition size,
      and skew-join splitting for hot keys (a unit or target holding a large
      share of rows);
    * file splits of 256 MiB for the scans;
    * RocksDB as the streaming state store, since the latest-version and alert
      state grows with the number of mission ids;
    * checkpoint cleaning, so materialized lookups, report rows and iteration
      states are removed from the shared folder once no longer referenced.
    """
    shuffle = max(2 * total_cores, int(input_bytes // 2 // target_partition_bytes) + 1)
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
