"""Helpers for idempotent micro-batch output.

A micro-batch that fails after writing part of its output is run again with
the same batch id after a restart.  Every output of a batch therefore goes to
a folder named after the batch id and is written in overwrite mode, so a rerun
replaces its own earlier attempt and never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a complete output folder under ``root`` (Spark's success marker present)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def latest_before(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """Output folder of the newest completed batch before ``batch_id``, if any."""
    earlier = [b for b in committed_batches(spark, root) if b < batch_id]
    return batch_path(root, earlier[-1]) if earlier else None


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All completed batch outputs under ``root`` as one table, with a ``batch_id`` column."""
    ids = committed_batches(spark, root)
    if not ids:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
    paths = [batch_path(root, b) for b in ids]
    out = spark.read.option("basePath", root).schema(schema + ", batch_id long").parquet(*paths)
    return out
