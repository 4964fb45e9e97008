"""The planning ledger: typed report rows in report order, numbered per material.

A stored ledger has a ``row_ord`` giving each row's position in the report.
``seq`` numbers a material's rows from 1 in that order; it is the order every
running balance follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcover.functions.schema import ddl_names
from stockcover.operators.scan import bucket_of, running_totals

# Rows per chunk of the report order when numbering or summing per material.
DEFAULT_CHUNK_WIDTH = 1 << 20

LEDGER_DDL = (
    "material string, seq int, mrp_date date, description string, exception_code string, "
    "reschedule_date date, qty decimal(20,6), reported_qty decimal(20,6), base_unit string, "
    "location string, element string, element_text string, material_type string"
)
LEDGER_COLUMNS = ddl_names(LEDGER_DDL)


def sequence(ledger: DataFrame, order: str = "row_ord", chunk: Column | None = None,
             chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Add ``seq``: the row's 1-based position among its material's rows in ``order``."""
    if chunk is None:
        chunk = bucket_of(F.col(order), chunk_width)
    return running_totals(ledger, ["material"], [order], chunk, position="seq")
