"""Session set-up and the shared work folder.

Streaming checkpoints, stream outputs and lineage cuts all live under the
folder the cluster names in ``spark.checkpoint.dir``, which must be shared
storage (HDFS, object store) on a real cluster so that work survives the loss
of an executor. Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


# Streaming state kept in RocksDB (off the JVM heap, incremental checkpoints):
# for running counts over a large vocabulary or many seen (actor, keyword) pairs.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str = "local[*]", app_name: str = "loglens", large_state: bool = False, **conf: str
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``large_state=True`` keeps streaming state in RocksDB; use it on clusters
    where running counts or de-duplication state outgrow executor memory.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(LARGE_STATE_CONF if large_state else {}), **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(input_bytes: int, total_cores: int, partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Settings sizing a cluster run over ``input_bytes`` of input tables.

    Scan splits are ``partition_bytes`` each. The shuffles move pruned columns
    after map-side partial aggregation, typically well under a quarter of the
    raw line bytes, so the shuffle starts with one partition per
    ``partition_bytes`` of a quarter of the input and at least two per core.
    Adaptive execution then coalesces partitions that turn out small and
    splits skewed ones, so every task fits in executor memory.
    """
    wanted = input_bytes // 4 // partition_bytes
    partitions = max(2 * total_cores, wanted)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up where it is missing.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one gets a temporary folder; a cluster session without one
    is an error, since a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
        root = tempfile.mkdtemp(prefix="loglens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df: DataFrame, job: str) -> DataFrame:
    """The rows written to a fresh folder as Parquet and read back, which cuts their lineage.

    Unlike ``checkpoint()`` the files are compressed, so this suits large tables.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (stream checkpoints and outputs)."""
    return f"{checkpoint_root(spark)}/loglens/{job}/{uuid.uuid4().hex}"
