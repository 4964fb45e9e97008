"""Output shaping: select and cast columns to a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Columns of ``df`` named in ``ddl``, in that order and cast to its types."""
    schema = _parse_datatype_string(ddl)
    assert isinstance(schema, StructType)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ddl_names(ddl: str) -> list[str]:
    """Column names of a DDL schema string, in order (commas inside type parentheses ignored)."""
    names, depth, field = [], 0, ""
    for ch in ddl + ",":
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            names.append(field.strip().split(" ")[0])
            field = ""
        else:
            field += ch
    return [n for n in names if n]
