"""Session-level helpers: reliable checkpoints for cutting lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context at the shared checkpoint folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder and sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        folder = tempfile.mkdtemp(prefix="driftload-checkpoints-")  # one machine runs everything
    if not folder:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame, label: str = "frame") -> DataFrame:
    """Write ``df`` under the checkpoint folder and return a frame that reads it back.

    Used where one result feeds several writes, or where a write replaces a
    table its own plan read: the result is computed once in a single job,
    survives lost executors, and cuts the lineage back to the source tables.
    The folder is deleted when the application ends: lazy results may read it
    until then.
    """
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/driftload-{label}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def stored_bytes(df: DataFrame) -> int | None:
    """Bytes on storage of a frame that reads files (e.g. one returned by ``materialize``)."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in df.inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(name)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


# Largest stored size (bytes) of a per-file side that joins are told to broadcast.
BROADCAST_CONF = "driftload.broadcastFilesBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast when the frame's stored size is within the configured bound.

    The frame must read files (so its size is known exactly); beyond the
    bound the join is left to Spark, which plans a shuffle join.
    """
    from pyspark.sql import functions as F

    limit = int(df.sparkSession.conf.get(BROADCAST_CONF, str(DEFAULT_BROADCAST_BYTES)))
    size = stored_bytes(df)
    return F.broadcast(df) if size is not None and size <= limit else df


def broadcast_if_few(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """Hint a broadcast of a narrow frame of ids while it has at most ``rows`` rows; beyond, Spark plans a shuffle join.

    ``df`` should be materialized: it is counted here.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.count() <= rows else df
