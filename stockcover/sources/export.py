"""Tab-separated exports of result tables, and reading them back typed.

The export has one header line, no quoting, dates as ``yyyy-mm-dd`` and NULL
written as an empty field.  It is written as a folder of part files by many
tasks, never funnelled through one.  Reading it back turns every empty field
into NULL, so a blank text value survives the round trip only in a quoted export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "nullValue": "",
    "emptyValue": "",
    "quote": "",
    "escapeQuotes": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


# A quoted export writes a blank text as "" and NULL as an empty field, so that they differ.
QUOTED_OPTIONS = {k: v for k, v in TSV_OPTIONS.items() if k not in ("emptyValue", "quote", "escapeQuotes")} | {"escape": '"'}
# What a blank text is read as before it becomes blank again: Spark would else take it for an empty field.
_BLANK = "\x00blank\x00"


def write_tsv(df: DataFrame, path: str, partition_by: list[str] | None = None, quoted: bool = False) -> None:
    """Write ``df`` as tab-separated text with a header, replacing an earlier export at ``path``."""
    writer = df.write.mode("overwrite").options(**(QUOTED_OPTIONS if quoted else TSV_OPTIONS))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType | str, quoted: bool = False) -> DataFrame:
    """Read a tab-separated export with the given schema; empty fields come back NULL, and quoted ones blank."""
    if not quoted:
        return spark.read.schema(schema).options(**TSV_OPTIONS).csv(path)
    rows = spark.read.schema(schema).options(**QUOTED_OPTIONS, emptyValue=_BLANK).csv(path)
    return rows.select(*[F.when(F.col(c) == _BLANK, "").otherwise(F.col(c)).alias(c) if kind == "string" else c for c, kind in rows.dtypes])
