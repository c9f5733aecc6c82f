"""Session settings and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins at run time
# (broadcasting only sides whose measured size is under the threshold), splits
# skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are coalesced or split toward this size, so one setting
    # of spark.sql.shuffle.partitions serves small and very large windows.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # A partition counts as skewed at 4x the median and over 256 MB (one employer
    # can hold a tenth of all rows); skewed join partitions are split.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    # Sides are broadcast only when their measured size at run time is below this
    # bound (run tables, rule tables, one-row aggregates); the ledger and history
    # always shuffle.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MILLIS",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Noting the caller's line at every column function makes plans with many columns
    # take seconds to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Payload bodies are whole provider responses (kilobytes each), so smaller
    # vectorized read batches keep a task's read buffers small.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Emitted-key state of the new-key stream grows with distinct keys and is
    # never expired, so it lives in RocksDB rather than the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app: str = "hirestream",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; for tests and local runs."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster the folder comes from ``spark.checkpoint.dir`` (a shared file
    system).  Only a local session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="hirestream-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint folder for one job's output."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/hirestream/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet in a new folder under the checkpoint folder and read
    it back.

    Later uses of the result read the written files instead of recomputing the
    lineage (JSON parsing, windows, joins), and a lost executor recomputes from
    the files, not from the sources.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Round-robin a batch scan that arrives in fewer splits than the session has
    cores, so CPU-heavy per-row work (JSON parsing) runs on every core.  A scan of
    a large, many-file table already has enough splits and is left as it is."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
