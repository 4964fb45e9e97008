"""Intermediate tables in the folder that the cluster's machines share."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from stockcover.session import checkpoint_dir


_staged: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new path under the session's shared checkpoint folder, removed when the application ends."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target)
    files.deleteOnExit(target)
    return path


def stage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """``df`` computed once, written as Parquet to shared storage and read back.

    Later steps read the files, so nothing is computed again when an executor is lost.
    """
    path = shared_folder(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _staged[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`stage` returned, once all that reads it has been written."""
    target = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_staged.pop(table))
    target.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
