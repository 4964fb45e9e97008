"""Reading the exported planning report: text lines into positional fields.

The report is pipe-delimited text.  Every line is one record; quotes, tabs and
backslashes are ordinary characters, so files stay splittable and a stray quote
cannot swallow the lines after it.  Line order matters (balances follow it), so
every line carries its file name and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover.operators.scan import running_totals

FIELD_COUNT = 16
HEADER_WORD = "Material"


def field_names(n: int = FIELD_COUNT) -> list[str]:
    return [f"f{i}" for i in range(1, n + 1)]


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """The text files of a folder as ``(file_name, line_no, line)`` rows; only line feeds end a line.

    Line numbers are recovered from each line's file block and position in the
    scan, numbered per file with the chunked running count, so a large file is
    numbered by many tasks.  ``file_name`` leaves out the folders.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    numbered = running_totals(raw, ["file_name"], ["_block", "_pos"], F.col("_block"), position="line_no")
    return numbered.select("file_name", "line_no", "line")


def report_fields(lines: DataFrame, n_fields: int = FIELD_COUNT, sep: str = "|") -> DataFrame:
    """Each line split at every separator into ``f1 .. fN`` (untrimmed; missing fields NULL)."""
    parts = F.split(F.col("line"), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)
    # The line is split once into its own column; the fields then index that array.
    split = lines.select("file_name", "line_no", "line", parts.alias("_parts"))
    fields = [F.get(F.col("_parts"), i).alias(name) for i, name in enumerate(field_names(n_fields))]
    return split.select("file_name", "line_no", "line", *fields)


def is_data_row(header_word: str = HEADER_WORD) -> Column:
    """A data line: a date-shaped second field and a material that is not the header word.

    Date-shaped means ten characters between the field's outer spaces, the fifth and eighth of them ``-``.
    One pattern over the line tells this without splitting the lines that are dropped.
    """
    date = r"[^|]*\| *[^| ][^|]{3}-[^|]{2}-[^|][^| ] *\|"
    return F.coalesce(F.col("line").rlike(rf"^{date}(?! *\Q{header_word}\E *(?:\||\z))"), F.lit(False))


def data_rows(fields: DataFrame, header_word: str = HEADER_WORD) -> DataFrame:
    """Only the data lines: page titles, rules, column headers and truncated lines dropped."""
    return fields.where(is_data_row(header_word))
