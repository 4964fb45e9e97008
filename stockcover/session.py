"""Session helpers: building a session and locating shared storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "stockcover.store.dir"

_local_dirs: dict[int, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "stockcover",
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the library is tuned for.

    AQE is on so that shuffle partitions coalesce for small inputs and skewed
    partitions split for large ones; the session time zone is pinned to UTC so
    that dates round-trip unchanged.
    """
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir`` or the context's checkpoint
    directory.  Only a local-mode session without one gets a private temporary
    folder; on a cluster a missing setting is an error, because a folder local
    to one machine would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _local_dirs:
        _local_dirs[key] = tempfile.mkdtemp(prefix="stockcover-ckpt-")
    sc.setCheckpointDir(_local_dirs[key])
    return sc.getCheckpointDir() or _local_dirs[key]


def store_dir(spark: SparkSession) -> str:
    """Root folder of the stored tables (ledger, coverage, exports, state).

    ``stockcover.store.dir`` wins when set; otherwise a ``stockcover`` folder
    beside the session's shared checkpoint folder is used.
    """
    conf = spark.conf.get(STORE_CONF, None)
    if conf:
        return conf.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = os.path.dirname(checkpoint_dir(spark).rstrip("/"))
    return base.rstrip("/") + "/stockcover"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet under the shared checkpoint folder and read back.

    This cuts the lineage like ``checkpoint()`` but computes the input only
    once: an eager reliable checkpoint runs the plan a second time to write its
    files unless the data is also cached.  The copy lives in the shared folder,
    so it survives the loss of the executors that wrote it, and is removed when
    the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/stockcover-stage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(written)
    return spark.read.parquet(path)
