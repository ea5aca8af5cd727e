"""Session helpers: a sensible default configuration and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "carelens", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with UTC time, adaptive execution and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cluster_conf(input_bytes: int, target_partition_bytes: int = 256 * 1024 ** 2,
                 min_partitions: int = 8) -> dict[str, str]:
    """Shuffle and scan settings sized for ``input_bytes`` of input.

    Initial shuffle partitions hold about ``target_partition_bytes`` of the
    input each, so a full shuffle of the fact table spills little per task;
    adaptive execution then coalesces small partitions and splits skewed ones.
    """
    partitions = max(min_partitions, -(-int(input_bytes) // target_partition_bytes))
    size = f"{target_partition_bytes // 1024 ** 2}m"
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }


def work_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names for checkpoints.

    Jobs that write intermediate tables or streaming checkpoints put them
    below this folder, so that every executor sees them and they outlive a
    lost executor.  It comes from ``spark.checkpoint.dir`` (or the checkpoint
    folder already set on the context), and the context's checkpoint folder
    is set from it when missing.  Only a local-mode session without the
    setting gets a fresh folder of its own; on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        # the setting itself cannot change at run time; the context's checkpoint folder can
        root = tempfile.mkdtemp(prefix="carelens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back.

    The shuffle files of the write go as soon as it ends, as later steps start from the table.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP)
        else:
            conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``new_run_folder`` named in this run."""
    own = spark._jvm.org.apache.hadoop.fs.Path(path)
    own.getFileSystem(spark._jsc.hadoopConfiguration()).delete(own, True)


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the work root and read back, so that later steps start from the files."""
    return write_table(df, new_run_folder(df.sparkSession, name))


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored_table``, but the folder goes at the end of the block; what is read from it must be stored by then."""
    path = new_run_folder(df.sparkSession, name)
    try:
        yield write_table(df, path)
    finally:
        remove_own_folder(df.sparkSession, path)
