"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Makes Spark remove the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Where the frames were written whose folders this module named.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "quarry", checkpoint_dir: str | None = None
) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``checkpoint_dir`` is a folder that all machines share. It can only be set
    before the session starts; None leaves it to the cluster's own settings.
    """
    builder = SparkSession.builder if checkpoint_dir is None else SparkSession.builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share before the session starts")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "materialized", path: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet to ``path``, by default under the shared checkpoint folder, and read it from there.

    Used where an operator makes several passes over an expensive input: the
    passes read the written rows instead of recomputing them, the lineage is
    cut, and a lost executor costs a re-read, not a recomputation. One write
    job computes the input once (an unpersisted ``checkpoint()`` would compute
    it twice). The job's shuffle files go when it ends, since nothing reads them
    after that.
    """
    own, spark = path or work_dir(df.sparkSession, name), df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(own)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    written = spark.read.parquet(own)
    if path is None:
        _written[written] = own
    return written


def discard(*frames: DataFrame) -> None:
    """Deletes what ``materialize`` wrote for these frames, once nothing reads them any more.

    Only folders that it named itself in this run are deleted; other frames are left alone.
    """
    for df in frames:
        if path := _written.pop(df, None):
            spark = df.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
