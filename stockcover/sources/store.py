"""Stored tables: Parquet folders under the session's shared store folder.

Each write replaces the whole table, so a rerun never appends to or mixes with
an earlier run.  When the data being written was itself read from the target,
it is first copied to the shared checkpoint folder, so the overwrite never
deletes files the job still has to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcover.session import materialize, store_dir


def table_location(spark: SparkSession, name: str) -> str:
    return f"{store_dir(spark)}/{name}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def _reads_from(df: DataFrame, path: str) -> bool:
    target = path.rstrip("/").replace("file://", "").replace("file:", "")
    return any(f.replace("file://", "").replace("file:", "").startswith(target + "/") for f in df.inputFiles())


def replace_table(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as table ``name``, replacing any earlier content; return the stored table."""
    path = table_location(spark, name)
    if exists(spark, path) and _reads_from(df, path):
        df = materialize(df)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def snapshot_once(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as table ``name`` only if that table does not exist yet; return the table.

    Save mode ``ignore`` leaves an existing copy untouched, so the snapshot is
    taken on the first run and kept on every later one.
    """
    path = table_location(spark, name)
    df.write.mode("ignore").parquet(path)
    return spark.read.parquet(path)
