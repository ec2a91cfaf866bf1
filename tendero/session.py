"""Session helpers: sensible defaults for the reports and a reliable checkpoint folder."""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the reports rely on. They are applied only when a caller builds the
# session through build_session; an existing session keeps its own, except that
# widen_shuffles raises the numbers of partitions that adaptive execution starts from and keeps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (current orders, per-order changelog state) grows with the
    # number of orders; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tendero", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, wiring it into the SparkContext.

    Iterative jobs cut their lineage with reliable ``DataFrame.checkpoint()``,
    which needs a folder every executor can reach. The folder is taken from the
    session setting ``spark.checkpoint.dir``; the caller's cluster configuration
    owns it, so it is an error to run such a job without one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        # In local mode the driver's disk is the only storage every task sees.
        configured = tempfile.mkdtemp(prefix="tendero-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written tables, under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/tendero/{name}/{uuid.uuid4().hex}"


def scale_conf(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024,
               min_partitions: int = 200) -> dict[str, str]:
    """Shuffle settings sized to the input so each shuffle partition stays near the target.

    The initial partition count covers the whole input at the target size; AQE
    then coalesces small partitions and splits skewed ones at run time, so the
    same settings serve a small day and a full history.
    """
    partitions = max(min_partitions, -(-int(input_bytes) // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 512 * 1024 * 1024)),
    }


# Input rows per shuffle partition. An aggregate or join of order lines takes about 400 bytes of memory for each.
PARTITION_ROWS = 1_000_000


def widen_shuffles(spark: SparkSession, rows: int) -> None:
    """Let shuffles of ``rows`` input rows use enough partitions that a task's memory does not grow with the input.

    Adaptive execution joins small partitions again, but by their compressed size,
    which for narrow rows is millions in one task; so it is also told how many to
    keep. The numbers are only ever raised; streams and sessions without adaptive
    coalescing keep ``spark.sql.shuffle.partitions``.
    """
    needed = -(-rows // PARTITION_ROWS)
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    kept = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
    if needed > int(spark.conf.get(first, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(first, str(needed))
    if needed > int(spark.conf.get(kept, None) or spark.sparkContext.defaultParallelism):
        spark.conf.set(kept, str(needed))


# The fewest partitions for the state of a stream on a cluster whose executors may not have started yet.
STATE_PARTITIONS = 8


@contextlib.contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Let streams that start within keep their state in ``partitions`` partitions; by default one for each core.

    Every micro-batch commits each state store of each partition, however little
    changed, and adaptive execution does not join partitions of a stream. So more
    of them than cores cost time and gain nothing. The default never exceeds
    ``spark.sql.shuffle.partitions``. A checkpoint keeps the number it began with.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions or min(int(before), max(spark.sparkContext.defaultParallelism, STATE_PARTITIONS))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but stores columnar files, which are
    cheaper to write and to scan; later jobs read the copy instead of
    recomputing the plan, and a lost executor recovers from the files.
    """
    path = scratch_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
