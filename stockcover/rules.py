"""Planning rules held as data: which element counts in which scenario, and scope.

The five scenarios answer "when does stock run out" under successively stricter
assumptions.  Scenario 0 reproduces the planning system's own availability;
each further scenario leaves out more planned supply or demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Planning element rules: element code, element text, then whether the
# element's quantity counts in scenario 0, 1, 2, 3 and 4.
ELEMENT_RULES: list[tuple[str, str, int, int, int, int, int]] = [
    ("WB", "Plant stock", 1, 1, 1, 1, 1),
    ("LB", "Storage location stock", 0, 0, 0, 0, 0),
    ("BR", "Process order", 1, 1, 1, 1, 1),
    ("AR", "Dependent reservation", 1, 1, 1, 1, 1),
    ("PA", "Planned order", 1, 1, 1, 0, 0),
    ("SB", "Dependent requirement", 1, 1, 1, 1, 0),
    ("QM", "Inspection lot for quality management", 1, 1, 1, 1, 1),
    ("KB", "Individual customer stock", 1, 1, 1, 1, 1),
    ("VC", "Order", 1, 1, 1, 1, 1),
    ("VJ", "Delivery", 1, 1, 1, 1, 1),
    ("VP", "Planning", 1, 1, 1, 1, 1),
    ("PP", "Planned independent requirement", 1, 1, 1, 1, 0),
    ("BA", "Purchase requisition", 1, 1, 0, 0, 0),
    ("BE", "Order item schedule line", 1, 1, 1, 0, 0),
    ("FH", "End of planning time fence", 0, 0, 0, 0, 0),
    ("SH", "Safety stock", 1, 0, 0, 0, 0),
    ("DD", "Effective-out date", 0, 0, 0, 0, 0),
    ("VI", "Delivery Free of Charge", 1, 1, 1, 1, 1),
]

SCENARIOS = (0, 1, 2, 3, 4)

# Coverage columns, in scenario order 0 to 4.
RUN_OUT_COLUMNS = ("safety_stock", "purchase_req", "incoming_po", "forecast_demand", "scheduled_production")

# Material types that are planned and charted: packaging and raw materials.
INCLUDED_TYPES = ("ZPAK", "ZRAW")

# Storage locations that never count towards available stock.
EXCLUDED_LOCATIONS = ("DEST", "DIFF")

# Exception codes that ask to bring forward, postpone or cancel an element.
PULL_IN_CODE, PUSH_OUT_CODE, CANCEL_CODE = "10", "15", "20"

# A projected balance below this counts as run out (so exactly zero does).
RUN_OUT_THRESHOLD = "0.001"

# Largest difference between reported and computed balance that still agrees.
RECONCILE_TOLERANCE = "0.0001"

# Reschedule dates with an earlier year are placeholders meaning "none".
MIN_RESCHEDULE_YEAR = 2000

# Elements that are stock rather than open receipts or requirements.
STOCK_ELEMENTS = ("WB", "LB", "KB", "QM", "SH")


def scenario_elements(k: int) -> tuple[str, ...]:
    """Element codes whose quantity counts in scenario ``k``."""
    return tuple(r[0] for r in ELEMENT_RULES if r[2] > 0 and r[2 + k] > 0)


def known_elements() -> tuple[str, ...]:
    return tuple(r[0] for r in ELEMENT_RULES)


ELEMENT_RULES_SCHEMA = T.StructType(
    [T.StructField("element", T.StringType(), False), T.StructField("element_text", T.StringType(), False)]
    + [T.StructField(f"include_{k}", T.IntegerType(), False) for k in SCENARIOS]
)


def element_rules(spark: SparkSession) -> DataFrame:
    """The element rules as a small DataFrame (18 rows)."""
    return spark.createDataFrame(ELEMENT_RULES, ELEMENT_RULES_SCHEMA)

# Run date ("now") of the planning run the published reports are parameterised for.
DEFAULT_AS_OF = "2026-03-02"

# Look-ahead of the planners' shortage watchlist, in days.
WATCH_WINDOW_DAYS = 28
