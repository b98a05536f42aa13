"""Session helpers: where jobs write, and a session for command-line use."""

from __future__ import annotations

import datetime as _dt
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every job that writes (layers, warehouse tables, quarantines, stream
    checkpoints) writes below this folder, so that executors on any machine
    see the same files and lost executors can be replaced without losing
    state.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the whole cluster (for example on HDFS or an object store)"
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder.

    Runs never share a folder, so a job never has to remove output of
    another run, and a rerun starts from the tables it is given.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/clearwatch/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the RDD checkpoint folder from the shared folder when unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/clearwatch/rdd-checkpoints")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, written below the shared folder and read again.

    Unlike a checkpoint, which keeps whole rows as they are in memory, the
    columns are compressed.
    """
    path = new_run_dir(df.sparkSession, "steps")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_session(app_name: str = "clearwatch", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time; the session time zone is UTC because every timestamp
    in the data is UTC.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system (no Spark job)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


TARGET_PARTITION_BYTES = 128 * 1024 * 1024
UNKNOWN_SIZE = 1 << 62


def input_bytes(df) -> int:
    """Bytes of the relations ``df`` reads (sum over the plan's leaf scans).

    Used instead of the planner's estimate for the whole plan, which
    multiplies the sides of a join and so overshoots by orders of magnitude.
    """
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    except Exception:
        return 0
    # Relations without statistics report Long.MaxValue; they are left out.
    return sum(x for x in sizes if x < UNKNOWN_SIZE)


def partition_count(df, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Partitions for writing ``df``: about ``target_bytes`` of input each, and
    never fewer than the cluster's default parallelism, so small inputs still
    use every core and large ones get evenly sized tasks and files."""
    sc = df.sparkSession.sparkContext
    return int(max(sc.defaultParallelism, -(-input_bytes(df) // target_bytes)))


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int):
    """Run the block with ``spark.sql.shuffle.partitions`` set to ``n``.

    Used when starting a streaming query with small, bounded state: the
    number of state partitions is fixed when the query first starts and is
    kept in its checkpoint, so the session setting is restored right after.
    """
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)
