"""Stored tables that are replaced together: readers find all of a new version or all of the last one.

Each version has a folder of its own.  It becomes valid when an empty file with
its name appears, which happens at once on every file system; the latest such
file counts.  A job lost before that leaves a folder that nobody reads.  Older
versions stay, as readers may still be at work on them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stockcover.session import store_dir


def _files(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _valid(spark: SparkSession, name: str) -> list[str]:
    """Names of the valid versions, the latest last."""
    files, folder = _files(spark, f"{store_dir(spark)}/{name}/valid")
    return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []


class NewVersion:
    """A version of the tables stored as ``name`` that is being written; nobody reads it before ``commit``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.id = spark, name, uuid.uuid4().hex

    def write(self, table: str, df: DataFrame) -> None:
        df.write.parquet(f"{store_dir(self.spark)}/{self.name}/{self.id}/{table}")

    def commit(self) -> None:
        last = _valid(self.spark, self.name)[-1:]
        number = int(last[0].split("-")[0]) + 1 if last else 0
        files, marker = _files(self.spark, f"{store_dir(self.spark)}/{self.name}/valid/{number:012d}-{self.id}")
        files.create(marker, False).close()


def publish(spark: SparkSession, name: str, tables: dict[str, DataFrame]) -> None:
    """Replace the tables stored as ``name`` by ``tables``, which may be computed from them."""
    version = NewVersion(spark, name)
    for table, df in tables.items():
        version.write(table, df)
    version.commit()


def published(spark: SparkSession, name: str, *tables: str) -> list[DataFrame] | None:
    """The given tables, all of the latest valid version, or None before the first one."""
    last = _valid(spark, name)[-1:]
    return [spark.read.parquet(f"{store_dir(spark)}/{name}/{last[0].split('-')[1]}/{t}") for t in tables] if last else None
